"""Erasing departed customers from every layer: merges never delete, so their rows would stay for good."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.operators.erasure import departed_customers, logged_id, policies_left_alone, with_match, without
from laminar.plans.layered_jobs import replayed_load
from laminar.plans.pipeline import MONTH_END_CUTOFFS, LayeredLoad, extract_date_for
from laminar.session import stored


@dataclass
class Erased:
    table_name: str
    rows_removed: int
    rows_left: int


def erase_departed(load: LayeredLoad, extract: DataFrame, counted_log_rows: Column | None = None) -> list[Erased]:
    """Erase the customers whom silver policies hold and the source's newest `extract` does not.

    Their policy rows go, then the claims of the policies that nobody else holds, and logged rows of either.
    Silver policies tell who has departed, so they are rewritten last: an erasure that was stopped is
    finished by running it again. Tables and raw batches without such rows are not rewritten. `counted_log_rows`
    restricts which removed and remaining rows of the failed-row log are reported, not which are removed.
    """
    wh, spark = load.wh, load.spark
    silver = spark.table(load.sl_policies)
    customers = stored(departed_customers(silver, extract))
    policies = stored(policies_left_alone(silver, customers))
    summary_before = load.table_rows("policy_summary")

    def replace(name: str, table: str, kept: DataFrame) -> None:
        if name == "raw_claims":
            touched = spark.table(table).join(policies, "policy_id", "left_semi").select("batch_id").distinct().collect()
            for batch in [r.batch_id for r in touched]:
                wh.overwrite_partition(table, kept.filter(F.col("batch_id") == batch), "batch_id", batch)
            return
        wh.replace(table, kept, bucket_by=["claim_id"] if name == "sl_claims" else [])
        if name != "failed_rows":
            load.document(name)

    def erase(name: str, table: str, *keys: tuple[DataFrame, Column | None], counted: Column | None = None) -> Erased:
        """Rewrite a table without the rows that have any of the keys. One scan before tells how many rows go and stay."""
        counted = counted if counted is not None else F.lit(True)
        marked = kept = spark.table(table)
        gone = F.lit(False)
        for i, (of, value) in enumerate(keys):
            marked = with_match(marked, of, f"__gone{i}", value)
            kept = without(kept, of, value)
            gone = gone | F.col(f"__gone{i}")
        rows = marked.agg(
            F.count_if(gone).alias("gone"), F.count_if(gone & counted).alias("removed"), F.count_if(~gone & counted).alias("left")
        ).first()
        if rows["gone"]:
            replace(name, table, kept)
        return Erased(name, rows["removed"], rows["left"])

    logged = (customers, logged_id("CUSTOMER_ID")), (policies, logged_id("POLICY_ID"))
    done = [
        erase("failed_rows", load.failed_log, *logged, counted=counted_log_rows),
        erase("raw_claims", load.raw_claims, (policies, None)),
        erase("raw_policies", load.raw_policies, (customers, None)),
        erase("sl_claims", load.sl_claims, (policies, None)),
        erase("sl_policies", load.sl_policies, (customers, None)),
    ]
    # The summary is a view of silver, and follows by itself.
    left = load.table_rows("policy_summary")
    return [*done, Erased("policy_summary", summary_before - left, left)]


def departed_customers_erase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed from each table, and left in it, when departed customers are erased after six month-end runs.

    For the failed-row log, rows of the delivered history are reported; what the runs logged is erased too.
    """
    load = replayed_load(spark, data_dir)
    newest = load.sources.policies.filter(F.col("extract_date") == F.lit(extract_date_for(MONTH_END_CUTOFFS[-1])))
    first_run = spark.table(load.run_audit).join(load.sources.run_audit.select("id"), "id", "left_anti").agg(F.min("start_ts")).first()[0]
    erased = erase_departed(load, newest, F.col("inserted_at") < F.lit(first_run))
    return spark.createDataFrame([(e.table_name, e.rows_removed, e.rows_left) for e in erased], "table_name string, rows_removed bigint, rows_left bigint")
