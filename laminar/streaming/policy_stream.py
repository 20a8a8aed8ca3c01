"""Policy extracts processed as they arrive: emit each extract's new or changed policies.

Extracts arrive one extract_date at a time. Silver holds, per policy, the rows emitted
by its latest emitting extract. A row is emitted when silver has no row with its policy_id
and business hash; then silver's rows of every emitted key are replaced by the emitted rows.

Silver before an extract is rebuilt from the emitted rows of earlier micro-batches, so a
micro-batch that runs again emits exactly what it emitted the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laminar.functions.hashing import with_row_hash
from laminar.plans.pipeline import POLICY_BUSINESS_COLUMNS
from laminar.plans.warehouse import Warehouse
from laminar.sources.tables import POLICIES_SCHEMA
from laminar.streaming.claims_stream import write_epoch

SILVER_COLUMNS = (*POLICY_BUSINESS_COLUMNS, "hash_val")


def extract_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Policy extracts as a stream; run it once per extract, so that each is a micro-batch."""
    return spark.readStream.schema(POLICIES_SCHEMA).parquet(landing_dir)


def silver_from_emitted(emitted: DataFrame) -> DataFrame:
    """Per policy, the rows of its latest emitting micro-batch."""
    latest = Window.partitionBy("policy_id")
    return (
        emitted.withColumn("__last", F.max("epoch").over(latest))
        .filter(F.col("epoch") == F.col("__last"))
        .select(*SILVER_COLUMNS)
    )


class ExtractChanges:
    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.emitted = wh.name("audit", "policy_changes_emitted")
        self.silver = wh.name("silver", "sl_policies_stream")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        rows = with_row_hash(
            batch.filter(F.col("policy_id").isNotNull()).select("extract_date", *POLICY_BUSINESS_COLUMNS),
            "safe",
            exclude=("extract_date",),
        )
        stored = self.wh.read(self.emitted)
        if stored is not None:
            silver = silver_from_emitted(stored.filter(F.col("epoch") < epoch))
            rows = rows.join(silver.select("policy_id", "hash_val"), on=["policy_id", "hash_val"], how="left_anti")
        # Emitted rows are computed from the table they are written to, so they are
        # materialised in the shared checkpoint folder before the partition is replaced.
        write_epoch(self.wh, self.emitted, rows.select("extract_date", *SILVER_COLUMNS).checkpoint(), epoch)
        self.wh.create_table(self.silver, silver_from_emitted(self.wh.spark.table(self.emitted)))

    def result(self) -> DataFrame:
        return self.wh.spark.table(self.emitted).select("extract_date", *SILVER_COLUMNS)
