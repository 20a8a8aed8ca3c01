"""Month-end runs that publish what has changed in the gold summary, for copies kept elsewhere."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.operators.view_changes import COPIES, net_changes, outer_join_begun, outer_join_changes, summed
from laminar.plans.layered_jobs import sources
from laminar.plans.pipeline import MONTH_END_CUTOFFS, POLICY_BUSINESS_COLUMNS, POLICY_SUMMARY_COLUMNS, LayeredLoad, Sources
from laminar.plans.warehouse import Warehouse

SUMMARY_CLAIM_COLUMNS = ("policy_id", *POLICY_SUMMARY_COLUMNS[len(POLICY_BUSINESS_COLUMNS) :])
VIEW_COLUMNS = {"sl_policies": POLICY_BUSINESS_COLUMNS, "sl_claims": SUMMARY_CLAIM_COLUMNS}


class FollowedLoad(LayeredLoad):
    """A layered load that keeps a table of the gold rows that each month-end run adds and removes.

    A merge notes which copies of which silver rows it takes away and brings, before its result takes
    the table's place. When the summary is published, its changes follow from those notes alone; unchanged
    policies and claims are neither compared nor joined with each other. Notes of runs whose summary
    was not published count for the next one.
    """

    def __init__(self, warehouse: Warehouse, sources: Sources):
        super().__init__(warehouse, sources)
        self.summary_changes = warehouse.name("gold", "policy_summary_changes")
        self.notes = {model: warehouse.name("audit", f"{model}_changes") for model in VIEW_COLUMNS}
        published = warehouse.partition_values(self.published, "run") if warehouse.exists(self.published) else []
        self.run = max(published, default=0)
        # Silver tables that were made since the summary was last published: their notes hold all their rows.
        self.begun: set[str] = set()

    @property
    def published(self) -> str:
        return self.wh.name("audit", "published_changes")

    def run_month_end(self, cutoff: dt.date) -> dict[str, str]:
        self.run += 1
        return super().run_month_end(cutoff)

    def silver_changing(self, model: str, before: DataFrame | None, after: DataFrame) -> None:
        if before is None:
            self.begun.add(model)
        self.wh.put_partition(self.notes[model], net_changes(VIEW_COLUMNS[model], before, after), "run", self.run)

    def _publish_policy_summary(self) -> None:
        super()._publish_policy_summary()
        noted = self._noted("sl_policies"), self._noted("sl_claims")
        if self.begun == set(VIEW_COLUMNS):
            changes = outer_join_begun(*noted, "policy_id")
        else:
            now = [self.spark.table(table).select(*VIEW_COLUMNS[model]) for model, table in (("sl_policies", self.sl_policies), ("sl_claims", self.sl_claims))]
            changes = outer_join_changes(*now, *noted, "policy_id")
        change = F.when(F.col(COPIES) > 0, "added").otherwise("removed").alias("change")
        self.wh.put_partition(
            self.summary_changes, changes.select(change, F.abs(COPIES).alias(COPIES), *POLICY_SUMMARY_COLUMNS), "run", self.run
        )
        published = self.spark.range(1).select(F.current_timestamp().alias("published_at"))
        self.wh.put_partition(self.published, published, "run", self.run)
        self.begun.clear()

    def _noted(self, model: str) -> DataFrame:
        """Changes of a silver table since the summary was last published."""
        columns = VIEW_COLUMNS[model]
        notes = self.wh.read(self.notes[model])
        if notes is None:
            return net_changes(columns, None, self.spark.table(getattr(self, model)).limit(0))
        done = max(self.wh.partition_values(self.published, "run"), default=0) if self.wh.exists(self.published) else 0
        # A repeated publication starts from the same notes.
        return summed(notes.filter(F.col("run") > min(done, self.run - 1)).select(*columns, COPIES))


def policy_summary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold rows that each of the six month-end runs added or removed, with their number of copies."""
    load = FollowedLoad(Warehouse.create(spark), sources(spark, data_dir))
    for cutoff in MONTH_END_CUTOFFS:
        load.run_month_end(cutoff)
    return spark.table(load.summary_changes).select(F.col("run").cast("bigint").alias("run"), "change", COPIES, *POLICY_SUMMARY_COLUMNS)
