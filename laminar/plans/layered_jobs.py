"""Jobs of the layered load, each a function of (spark, data folder) returning a DataFrame.

Every job writes into a fresh :class:`~laminar.plans.warehouse.Warehouse` below the session's
shared folder, replays the month-end runs it needs, and returns the resulting table or log
as read back from the catalog.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.operators.audit import AUDIT_SCHEMA
from laminar.operators.checks import count_drift
from laminar.operators.incremental import assign_batch_id, high_watermark_filter, next_batch_id
from laminar.plans.check_jobs import configured_threshold
from laminar.plans.incremental_jobs import late_claims_missed
from laminar.plans.pipeline import (
    MONTH_END_CUTOFFS,
    MODELS,
    extract_date_for,
    POLICY_SUMMARY_COLUMNS,
    SL_CLAIMS as SL_CLAIMS_MODEL,
    LayeredLoad,
    Sources,
    together,
)
from laminar.plans.reports import summary_by_policy_type
from laminar.plans.warehouse import Warehouse
from laminar.session import stored
from laminar.sources.tables import (
    BROKEN_RECORD,
    CLAIMS_SCHEMA,
    read_claims,
    read_csv_delivery,
    read_failed_rows,
    read_policies,
    read_table,
    write_csv_delivery,
)

BATCHED_CLAIM_COLUMNS = ("batch_id", *CLAIMS_SCHEMA.fieldNames())


def sources(spark: SparkSession, data_dir: str, histories: bool = True) -> Sources:
    return Sources(
        claims=read_claims(spark, data_dir),
        policies=read_policies(spark, data_dir),
        failed_rows=read_failed_rows(spark, data_dir) if histories else None,
        run_audit=read_table(spark, data_dir, "run_audit") if histories else None,
    )


def new_load(spark: SparkSession, data_dir: str) -> LayeredLoad:
    """A load over a fresh warehouse."""
    return LayeredLoad(Warehouse.create(spark), sources(spark, data_dir))


def batched_claims(df: DataFrame) -> DataFrame:
    """A batched claims table with batch_id first (partitioned tables store it last)."""
    return df.select(*BATCHED_CLAIM_COLUMNS)


def raw_claims_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claims after six month-end landings, each followed by dropping the previous batch."""
    load = new_load(spark, data_dir)
    for cutoff in MONTH_END_CUTOFFS:
        load.land_raw_claims(cutoff)
    return batched_claims(spark.table(load.raw_claims))


def claims_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch of the six month-end landings kept in one append-only history table."""
    load = new_load(spark, data_dir)
    for cutoff in MONTH_END_CUTOFFS:
        load.land_raw_claims(cutoff, retain_previous=True)
    return batched_claims(spark.table(load.raw_claims))


def claims_batch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3's watermark selection numbered after the raw table left by runs 1 and 2."""
    load = new_load(spark, data_dir)
    for cutoff in MONTH_END_CUTOFFS[:2]:
        load.land_raw_claims(cutoff)
    target = spark.table(load.raw_claims)
    seen = load.sources.claims.filter(F.col("received_at") < F.lit(MONTH_END_CUTOFFS[2]).cast("timestamp_ntz"))
    return assign_batch_id(high_watermark_filter(seen, target), next_batch_id(target))


def raw_policies_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw policies after merging the six monthly extracts on policy_id."""
    load = new_load(spark, data_dir)
    for cutoff in MONTH_END_CUTOFFS:
        load.load_raw_policies(extract_date_for(cutoff))
    return spark.table(load.raw_policies)


def silver_claims_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver claims after six runs of landing, checks, capture, quarantine, merge and gate."""
    load = new_load(spark, data_dir)
    for cutoff in MONTH_END_CUTOFFS:
        load.run_claims(cutoff)
    return batched_claims(spark.table(load.sl_claims))


def silver_policies_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver policies after six runs of raw merge then business-hash change merge."""
    load = new_load(spark, data_dir)
    for cutoff in MONTH_END_CUTOFFS:
        load.run_policies(cutoff)
    return spark.table(load.sl_policies)


def replayed_load(spark: SparkSession, data_dir: str) -> LayeredLoad:
    load = new_load(spark, data_dir)
    for cutoff in MONTH_END_CUTOFFS:
        load.run_month_end(cutoff)
    return load


def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold view after the six-run replay: silver policies left joined to silver claims."""
    load = replayed_load(spark, data_dir)
    return spark.table(load.policy_summary).select(*POLICY_SUMMARY_COLUMNS)


def raw_checks_after_first_load(spark: SparkSession, data_dir: str) -> tuple[LayeredLoad, DataFrame]:
    """Land run 1 of raw claims and policies, check both, and log the failures."""
    load = LayeredLoad(Warehouse.create(spark), sources(spark, data_dir, histories=False))
    cutoff = MONTH_END_CUTOFFS[0]
    load.land_raw_claims(cutoff)
    load.load_raw_policies(extract_date_for(cutoff))
    verdicts = load.check_raw_claims().unionByName(load.check_raw_policies())
    return load, verdicts


VERDICT_COLUMNS = ("check_name", "table_name", "column_name", "severity", "status", "failures")


def raw_layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per raw-layer check after the first load (all warn severity)."""
    _, verdicts = raw_checks_after_first_load(spark, data_dir)
    return verdicts.select(*VERDICT_COLUMNS)


def failure_summary_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The error-summary rows written for the raw-layer checks that warned or failed."""
    load, _ = raw_checks_after_first_load(spark, data_dir)
    return spark.table(load.error_summary)


def failed_row_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed-row log entries written for the raw-layer checks after the first load."""
    load, _ = raw_checks_after_first_load(spark, data_dir)
    return spark.table(load.failed_log)


def silver_claims_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-severity key checks on silver claims after the six-run replay."""
    load = new_load(spark, data_dir)
    for cutoff in MONTH_END_CUTOFFS:
        load.run_claims(cutoff)
    return load.check_silver_claims().select(*VERDICT_COLUMNS)


def silver_policies_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error-severity key and type checks on silver policies after six runs, stored and logged."""
    load = new_load(spark, data_dir)
    for cutoff in MONTH_END_CUTOFFS:
        load.run_policies(cutoff)
    return load.check_silver_policies().select(*VERDICT_COLUMNS)


def schema_change_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver claims after two runs, the second with a column that the claims source has gained."""
    given = sources(spark, data_dir)
    earlier = LayeredLoad(Warehouse.create(spark), replace(given, claims=given.claims.drop("loss_cause")))
    earlier.run_claims(dt.date(2025, 3, 1))
    later = LayeredLoad(earlier.wh, given)
    later.run_claims(dt.date(2025, 4, 1))
    return batched_claims(spark.table(later.sl_claims))


def late_claims_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver claims after six runs and a backfill of the rows that their watermarks missed."""
    load = new_load(spark, data_dir)
    for cutoff in MONTH_END_CUTOFFS:
        load.run_claims(cutoff)
    load.backfill_claims(late_claims_missed(spark, data_dir).select(*CLAIMS_SCHEMA.fieldNames()))
    return batched_claims(spark.table(load.sl_claims))


PARALLEL_WRITERS, RUNS_EACH = 8, 5


def audit_open_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit rows of forty runs that eight loads, which share only the stored tables, open at the same time."""
    first = new_load(spark, data_dir)
    wh, given = first.wh, first.sources

    def open_runs() -> list[int]:
        load = LayeredLoad(Warehouse(spark, wh.location, wh.namespace, wh.buckets), given)
        return [load.open_audit(SL_CLAIMS_MODEL) for _ in range(RUNS_EACH)]

    opened = [run for runs in together(*[open_runs] * PARALLEL_WRITERS) for run in runs]
    new = spark.table(first.opened_runs).filter(F.col("id").isin(opened))
    return new.select(*AUDIT_SCHEMA.fieldNames())


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver claims after six runs and the release of quarantined claims that have been put right since."""
    load = new_load(spark, data_dir)
    for cutoff in MONTH_END_CUTOFFS:
        load.run_claims(cutoff)
    load.release_claims(MONTH_END_CUTOFFS[-1])
    return batched_claims(spark.table(load.sl_claims))


def claims_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end runs whose loaded rows differ from the rows received by the configured share or more."""
    threshold = configured_threshold(spark, data_dir, "sl_claims")
    runs = {}
    for k, cutoff in enumerate(MONTH_END_CUTOFFS, start=1):
        received = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
        if k > 1:
            received &= F.col("received_at") >= F.lit(MONTH_END_CUTOFFS[k - 2]).cast("timestamp_ntz")
        runs[str(k)] = (F.col("batch_id") == k, received)
    return count_drift(claims_batch_append(spark, data_dir), read_claims(spark, data_dir), runs, threshold)


def claims_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claims delivered as CSV files with header rows, loaded into a typed table.

    The delivery is made from the claims table. Records that do not fit the columns or types go to a
    quarantine table instead.
    """
    wh = Warehouse.create(spark)
    delivery = f"{wh.location}/delivery"
    write_csv_delivery(read_claims(spark, data_dir), delivery)
    parsed = stored(read_csv_delivery(spark, delivery, CLAIMS_SCHEMA))
    loaded, rejected = wh.name("raw", "csv_claims"), wh.name("audit", "csv_claims_rejected")
    wh.create_table(loaded, parsed.filter(F.col(BROKEN_RECORD).isNull()).drop(BROKEN_RECORD))
    wh.create_table(rejected, parsed.filter(F.col(BROKEN_RECORD).isNotNull()).select(BROKEN_RECORD))
    return spark.table(loaded)


def month_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every layer run once from empty tables at the first cutoff; rows written per model."""
    load = new_load(spark, data_dir)
    statuses = load.run_month_end(MONTH_END_CUTOFFS[0])
    rows = [(model, load.table_rows(model), statuses[model]) for model in MODELS]
    return spark.createDataFrame(rows, "model string, row_count bigint, status string")


def monthly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and table size per model after each of the six month-end runs."""
    load = new_load(spark, data_dir)
    rows = []
    for run, cutoff in enumerate(MONTH_END_CUTOFFS, start=1):
        statuses = load.run_month_end(cutoff)
        rows.extend((run, model, statuses[model], load.table_rows(model)) for model in MODELS)
    return spark.createDataFrame(rows, "run bigint, model string, status string, row_count bigint")


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver claims when run 3 stops after its raw landing and the load is resumed."""
    load = new_load(spark, data_dir)
    first, second, third, *rest = MONTH_END_CUTOFFS
    load.run_claims(first)
    load.run_claims(second)
    load.open_audit(SL_CLAIMS_MODEL)
    load.land_raw_claims(third)
    # The process stops here; a new driver resumes from what the tables hold.
    resumed = LayeredLoad(load.wh, load.sources)
    resumed.resume_claims()
    for cutoff in rest:
        resumed.run_claims(cutoff)
    return batched_claims(spark.table(resumed.sl_claims))


def full_refresh_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and silver claims dropped and rebuilt from the whole feed in one first run."""
    load = new_load(spark, data_dir)
    load.full_refresh_claims(MONTH_END_CUTOFFS[-1])
    return batched_claims(spark.table(load.sl_claims))


def policy_summary_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the gold view after the replay and report the descriptions in the catalog."""
    load = replayed_load(spark, data_dir)
    load.publish_policy_summary()
    table = spark.catalog.getTable(load.policy_summary)
    rows = [("policy_summary", table.description)] if table.description else []
    rows += [(c.name, c.description) for c in spark.catalog.listColumns(load.policy_summary) if c.description]
    return spark.createDataFrame(rows, "object string, description string")


def claims_by_policy_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per policy type of the gold summary: policies, policies with claims, claims, amounts by status."""
    return summary_by_policy_type(policy_summary(spark, data_dir))


# Reference SQL (DuckDB dialect, over views named after the tables) stating what each job returns.
# The raw watermark before run k is the greatest last_updated received before cutoff k-1 (run 1
# loads everything it sees; every later run loads everything above that), so which run loads a
# row follows from the row alone: the run whose cutoff first follows its receipt, if it is run
# 1 or its last_updated is above that run's watermark.

_LOADED_SQL = """
marks AS (
  SELECT 2 AS k, coalesce(max(last_updated) FILTER (WHERE received_at < TIMESTAMP '2025-08-01'), TIMESTAMP '1900-01-01') AS w FROM claims
  UNION ALL SELECT 3, coalesce(max(last_updated) FILTER (WHERE received_at < TIMESTAMP '2025-09-01'), TIMESTAMP '1900-01-01') FROM claims
  UNION ALL SELECT 4, coalesce(max(last_updated) FILTER (WHERE received_at < TIMESTAMP '2025-10-01'), TIMESTAMP '1900-01-01') FROM claims
  UNION ALL SELECT 5, coalesce(max(last_updated) FILTER (WHERE received_at < TIMESTAMP '2025-11-01'), TIMESTAMP '1900-01-01') FROM claims
  UNION ALL SELECT 6, coalesce(max(last_updated) FILTER (WHERE received_at < TIMESTAMP '2025-12-01'), TIMESTAMP '1900-01-01') FROM claims
),
seen AS (
  SELECT c.*, CASE WHEN received_at < TIMESTAMP '2025-08-01' THEN 1
                   WHEN received_at < TIMESTAMP '2025-09-01' THEN 2
                   WHEN received_at < TIMESTAMP '2025-10-01' THEN 3
                   WHEN received_at < TIMESTAMP '2025-11-01' THEN 4
                   WHEN received_at < TIMESTAMP '2025-12-01' THEN 5 ELSE 6 END AS run
  FROM claims c WHERE received_at < TIMESTAMP '2026-01-01'
),
loaded AS (
  SELECT s.* FROM seen s LEFT JOIN marks m ON m.k = s.run WHERE s.run = 1 OR s.last_updated > m.w
),
batches AS (SELECT run, dense_rank() OVER (ORDER BY run) AS batch_id FROM (SELECT DISTINCT run FROM loaded)),
numbered AS (
  SELECT CAST(b.batch_id AS BIGINT) AS batch_id, l.claim_id, l.policy_id, l.claim_amount, l.claim_date, l.claim_status,
         l.last_updated, l.received_at, l.loss_cause, l.claim_notes
  FROM loaded l JOIN batches b ON b.run = l.run
)
"""

RAW_CLAIMS_LOAD_SQL = f"""
WITH {_LOADED_SQL}
SELECT * FROM numbered WHERE batch_id = (SELECT max(batch_id) FROM numbered)
"""

CLAIMS_BATCH_APPEND_SQL = f"""
WITH {_LOADED_SQL}
SELECT * FROM numbered
"""

CLAIMS_BATCH_ASSIGN_SQL = f"""
WITH {_LOADED_SQL}
SELECT CAST((SELECT count(DISTINCT run) FROM loaded WHERE run <= 2) + 1 AS BIGINT) AS batch_id, c.*
FROM claims c
WHERE c.received_at < TIMESTAMP '2025-10-01'
  AND c.last_updated > (SELECT w FROM marks WHERE k = 3)
"""

RAW_LAYER_CHECKS_SQL = """
WITH rc AS (SELECT * FROM claims WHERE received_at < TIMESTAMP '2025-08-01'),
rp AS (SELECT * FROM policies WHERE extract_date = DATE '2025-07-31'),
f AS (
  SELECT 'raw_claims_claim_id_not_null' AS check_name, 'raw_claims' AS table_name, 'claim_id' AS column_name,
         (SELECT count(*) FROM rc WHERE claim_id IS NULL) AS failures
  UNION ALL SELECT 'raw_claims_claim_id_unique', 'raw_claims', 'claim_id',
         (SELECT count(*) FROM (SELECT claim_id FROM rc WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1))
  UNION ALL SELECT 'raw_claims_claim_status_in_set', 'raw_claims', 'claim_status',
         (SELECT count(*) FROM rc WHERE claim_status IS NULL OR claim_status NOT IN ('Approved', 'Pending', 'Rejected'))
  UNION ALL SELECT 'raw_policies_policy_id_not_null', 'raw_policies', 'policy_id',
         (SELECT count(*) FROM rp WHERE policy_id IS NULL)
  UNION ALL SELECT 'raw_policies_policy_id_unique', 'raw_policies', 'policy_id',
         (SELECT count(*) FROM (SELECT policy_id FROM rp WHERE policy_id IS NOT NULL GROUP BY policy_id HAVING count(*) > 1))
)
SELECT check_name, table_name, column_name, 'warn' AS severity,
       CASE WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status, CAST(failures AS BIGINT) AS failures
FROM f
"""
