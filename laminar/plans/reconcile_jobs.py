"""Reconciliation jobs over the raw and silver seed copies and the monthly policy extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laminar.functions.hashing import fingerprint
from laminar.operators.reconcile import (
    count_reconcile,
    fingerprint_columns,
    reconcile_pair,
    row_differences,
    table_profile,
    verdict_message,
)
from laminar.plans.pipeline import POLICY_BUSINESS_COLUMNS, CountMismatchError, count_mismatch_rows
from laminar.plans.warehouse import Warehouse
from laminar.schemas import struct
from laminar.sources.tables import read_declared, read_policies, table_path

# Declared types of the seed copies (the static files' capitalised column names).
CLAIM_SEED_SCHEMA = struct(
    "Claim_Id bigint, Policy_Id bigint, Claim_Amount decimal(18,2), Claim_Date date, Status string, last_updated timestamp_ntz"
)
POLICY_SEED_SCHEMA = struct(
    "Policy_Id bigint, Customer_Id bigint, Policy_Type string, Premium_Amount decimal(18,2), Start_Date date"
)
SEED_SCHEMAS = {
    "claims_recon_raw": CLAIM_SEED_SCHEMA,
    "claims_recon_sl": CLAIM_SEED_SCHEMA,
    "policies_recon_raw": POLICY_SEED_SCHEMA,
    "policies_recon_sl": POLICY_SEED_SCHEMA,
}
# Amount column totalled for each seed copy.
SEED_TOTALS = {
    "claims_recon_raw": "Claim_Amount",
    "claims_recon_sl": "Claim_Amount",
    "policies_recon_raw": "Premium_Amount",
    "policies_recon_sl": "Premium_Amount",
}
# Raw and silver copy pairs compared by the layer reconciliation.
SEED_PAIRS = (("claims_recon_raw", "claims_recon_sl"), ("policies_recon_raw", "policies_recon_sl"))
RECON_EXCLUDED = ("last_updated",)


def seed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_declared(spark, table_path(data_dir, name), SEED_SCHEMAS[name])


def count_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved-row counts of the silver seed copy against the raw copy; one row if they differ."""
    raw, sl = seed(spark, data_dir, "claims_recon_raw"), seed(spark, data_dir, "claims_recon_sl")
    approved = F.col("Status") == "Approved"
    return count_reconcile(raw, sl, "claims_recon_raw", "claims_recon_sl", approved, approved)


def count_reconcile_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw copy rows against the distinct claim ids of the silver copy (a custom query side)."""
    raw, sl = seed(spark, data_dir, "claims_recon_raw"), seed(spark, data_dir, "claims_recon_sl")
    distinct_ids = sl.select("Claim_Id").distinct()
    return count_reconcile(raw, distinct_ids, "claims_recon_raw", "claims_recon_sl")


def run_count_gate(wh: Warehouse, source: DataFrame, target: DataFrame, source_name: str, target_name: str) -> None:
    """Append a ``Failed`` row to the count-mismatch log and raise when the counts differ."""
    mismatch = count_reconcile(source, target, source_name, target_name)
    found = mismatch.collect()
    if found:
        wh.append(wh.name("audit", "record_count_mismatch"), count_mismatch_rows(mismatch))
        raise CountMismatchError(
            f"row counts of {source_name.upper()} and {target_name.upper()} differ: {found[0]['record_count_error_msg']}"
        )


def count_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate on the row counts of the two claims seed copies; returns the log rows written.

    On a mismatch the gate logs and raises; this job reports the log after the stop.
    """
    wh = Warehouse.create(spark)
    log = wh.name("audit", "record_count_mismatch")
    try:
        run_count_gate(wh, seed(spark, data_dir, "claims_recon_raw"), seed(spark, data_dir, "claims_recon_sl"),
                       "claims_recon_raw", "claims_recon_sl")
    except CountMismatchError:
        pass
    if wh.exists(log):
        return spark.table(log)
    return spark.createDataFrame(
        [],
        "source_tbl_name string, target_tbl_name string, failure_error string, status string, "
        "last_modified_user_name string, last_modified_time timestamp",
    )


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and order-free fingerprint of each seed copy, last_updated excluded."""
    parts = []
    for name in SEED_SCHEMAS:
        df = seed(spark, data_dir, name)
        profile = table_profile(df, fingerprint_columns(df, RECON_EXCLUDED))
        parts.append(profile.select(F.lit(name).alias("table_name"), "row_count", "fingerprint"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def control_total_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount totals of the raw and silver seed copies, per pair."""
    parts = []
    for first, second in SEED_PAIRS:
        a = seed(spark, data_dir, first).agg(F.sum(SEED_TOTALS[first]).cast("decimal(38,2)").alias("agg_1"))
        b = seed(spark, data_dir, second).agg(F.sum(SEED_TOTALS[second]).cast("decimal(38,2)").alias("agg_2"))
        parts.append(
            a.crossJoin(b).select(
                F.lit(first).alias("model_1"),
                F.lit(second).alias("model_2"),
                "agg_1",
                "agg_2",
                F.coalesce(F.col("agg_1") == F.col("agg_2"), F.lit(False)).alias("totals_match"),
            )
        )
    return parts[0].unionByName(parts[1])


COMPARISON_COLUMNS = (
    "model_1", "model_2", "hash_1", "hash_2", "hashes_match", "agg_1", "agg_2", "totals_match", "log_message",
)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and amount-total verdict per raw/silver seed pair, appended to the comparison log.

    The verdict rows carry the run time and a run id; a mismatch is logged, not raised.
    """
    run = spark.range(1).select(F.expr("uuid()").alias("id"), F.current_timestamp().alias("started")).first()
    parts = []
    for first, second in SEED_PAIRS:
        verdict = reconcile_pair(
            seed(spark, data_dir, first),
            seed(spark, data_dir, second),
            exclude=RECON_EXCLUDED,
            first_total=SEED_TOTALS[first],
            second_total=SEED_TOTALS[second],
        )
        parts.append(
            verdict.select(
                F.lit(first).alias("model_1"),
                F.lit(second).alias("model_2"),
                "hash_1", "hash_2", "hashes_match", "agg_1", "agg_2", "totals_match",
                verdict_message(F.col("hashes_match"), F.col("totals_match")).alias("log_message"),
            )
        )
    verdicts = parts[0].unionByName(parts[1])
    wh = Warehouse.create(spark)
    log = wh.name("audit", "comparison_log")
    stamped = verdicts.select(
        *COMPARISON_COLUMNS,
        F.current_timestamp().alias("compared_at"),
        F.lit(run["started"]).cast("timestamp").alias("run_started_at"),
        F.lit(run["id"]).alias("invocation_id"),
    )
    wh.append(log, stamped.orderBy(F.col("hashes_match").asc()))
    return spark.table(log).select(*COMPARISON_COLUMNS)


def extract_pair_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy extract against the previous one by fingerprint of the business columns and
    premium total, appended to the comparison log.

    All extracts are profiled in one aggregation grouped by extract date (a plain ``sum`` per
    group), and consecutive profiles are paired with a window over the handful of extract rows.
    """
    policies = read_policies(spark, data_dir)
    profiles = policies.groupBy("extract_date").agg(
        fingerprint([F.col(c) for c in POLICY_BUSINESS_COLUMNS]).alias("hash_2"),
        F.sum("premium_amount").cast("decimal(38,2)").alias("agg_2"),
    )
    order = Window.orderBy("extract_date")
    paired = profiles.select(
        F.lag("extract_date").over(order).alias("extract_1"),
        F.col("extract_date").alias("extract_2"),
        F.lag("hash_2").over(order).alias("hash_1"),
        "hash_2",
        F.lag("agg_2").over(order).alias("agg_1"),
        "agg_2",
    ).filter(F.col("extract_1").isNotNull())
    verdicts = paired.select(
        "extract_1",
        "extract_2",
        "hash_1",
        "hash_2",
        F.col("hash_1").eqNullSafe(F.col("hash_2")).alias("hashes_match"),
        "agg_1",
        "agg_2",
        F.coalesce(F.col("agg_1") == F.col("agg_2"), F.lit(False)).alias("totals_match"),
    )
    wh = Warehouse.create(spark)
    log = wh.name("audit", "extract_comparison_log")
    wh.append(log, verdicts.withColumn("compared_at", F.current_timestamp()))
    return spark.table(log).drop("compared_at")


RECON_ROW_COLUMNS = ("Claim_Id", "Policy_Id", "Claim_Amount", "Claim_Date", "Status")


def recon_row_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row contents of the claims seed copies whose copy counts differ (last_updated ignored)."""
    return row_differences(
        seed(spark, data_dir, "claims_recon_raw"),
        seed(spark, data_dir, "claims_recon_sl"),
        RECON_ROW_COLUMNS,
        "raw_count",
        "sl_count",
    )


def recon_seed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the four seed copies as typed tables (replacing earlier contents); counts and totals."""
    wh = Warehouse.create(spark)
    parts = []
    for name in SEED_SCHEMAS:
        table = wh.name("raw", name)
        wh.create_table(table, seed(spark, data_dir, name))
        stored = spark.table(table)
        parts.append(
            stored.agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.sum(SEED_TOTALS[name]).cast("decimal(38,2)").alias("amount_total"),
            ).select(F.lit(name).alias("table_name"), "row_count", "amount_total")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_distinct_key_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and estimated distinct claim ids (HyperLogLog++, 0.5% standard error) per claims copy."""
    parts = []
    for name in ("claims_recon_raw", "claims_recon_sl"):
        parts.append(
            seed(spark, data_dir, name).agg(
                F.count(F.lit(1)).cast("bigint").alias("row_count"),
                F.approx_count_distinct("Claim_Id", 0.005).cast("double").alias("approx_keys"),
            ).select(F.lit(name).alias("table_name"), "row_count", "approx_keys")
        )
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB dialect, over views named after the tables) stating what each job returns.


def _count_message_sql(a: str, b: str) -> str:
    return (
        f"'Source and target record counts are ' || array_to_string(list_sort(list_filter([{a}, {b}], lambda x: x > 0)), ' and ')"
    )


COUNT_RECONCILE_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM claims_recon_raw WHERE Status = 'Approved') AS source_count,
                  (SELECT count(*) FROM claims_recon_sl WHERE Status = 'Approved') AS target_count)
SELECT 'CLAIMS_RECON_RAW' AS source_table_name, 'CLAIMS_RECON_SL' AS target_table_name, source_count, target_count,
       {_count_message_sql('source_count', 'target_count')} AS record_count_error_msg
FROM c WHERE source_count <> target_count
"""

COUNT_RECONCILE_CUSTOM_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM claims_recon_raw) AS source_count,
                  (SELECT count(DISTINCT Claim_Id) FROM claims_recon_sl) AS target_count)
SELECT 'CLAIMS_RECON_RAW' AS source_table_name, 'CLAIMS_RECON_SL' AS target_table_name, source_count, target_count,
       {_count_message_sql('source_count', 'target_count')} AS record_count_error_msg
FROM c WHERE source_count <> target_count
"""


def _enc(column: str) -> str:
    return (
        f"CASE WHEN {column} IS NULL THEN 'N' "
        f"ELSE length(CAST({column} AS VARCHAR)) || ':' || CAST({column} AS VARCHAR) END"
    )


def _fingerprint_sql(columns: tuple[str, ...]) -> str:
    digest = "md5(" + " || ".join(_enc(c) for c in columns) + ")"
    return f"md5(CAST(sum(CAST(('0x' || substr({digest}, 1, 15)) AS BIGINT)::HUGEINT) AS VARCHAR))"


_CLAIM_SEED_HASHED = ("Claim_Id", "Policy_Id", "Claim_Amount", "Claim_Date", "Status")
_POLICY_SEED_HASHED = ("Policy_Id", "Customer_Id", "Policy_Type", "Premium_Amount", "Start_Date")

TABLE_FINGERPRINT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {_fingerprint_sql(cols)} AS fingerprint FROM {name}"
    for name, cols in (
        ("claims_recon_raw", _CLAIM_SEED_HASHED),
        ("claims_recon_sl", _CLAIM_SEED_HASHED),
        ("policies_recon_raw", _POLICY_SEED_HASHED),
        ("policies_recon_sl", _POLICY_SEED_HASHED),
    )
)

CONTROL_TOTAL_COMPARE_SQL = """
WITH t AS (
  SELECT 'claims_recon_raw' AS model_1, 'claims_recon_sl' AS model_2,
         (SELECT CAST(sum(Claim_Amount) AS DECIMAL(38,2)) FROM claims_recon_raw) AS agg_1,
         (SELECT CAST(sum(Claim_Amount) AS DECIMAL(38,2)) FROM claims_recon_sl) AS agg_2
  UNION ALL
  SELECT 'policies_recon_raw', 'policies_recon_sl',
         (SELECT CAST(sum(Premium_Amount) AS DECIMAL(38,2)) FROM policies_recon_raw),
         (SELECT CAST(sum(Premium_Amount) AS DECIMAL(38,2)) FROM policies_recon_sl)
)
SELECT model_1, model_2, agg_1, agg_2, coalesce(agg_1 = agg_2, false) AS totals_match FROM t
"""

LAYER_RECONCILIATION_SQL = f"""
WITH t AS (
  SELECT 'claims_recon_raw' AS model_1, 'claims_recon_sl' AS model_2,
         (SELECT {_fingerprint_sql(_CLAIM_SEED_HASHED)} FROM claims_recon_raw) AS hash_1,
         (SELECT {_fingerprint_sql(_CLAIM_SEED_HASHED)} FROM claims_recon_sl) AS hash_2,
         (SELECT CAST(sum(Claim_Amount) AS DECIMAL(38,2)) FROM claims_recon_raw) AS agg_1,
         (SELECT CAST(sum(Claim_Amount) AS DECIMAL(38,2)) FROM claims_recon_sl) AS agg_2
  UNION ALL
  SELECT 'policies_recon_raw', 'policies_recon_sl',
         (SELECT {_fingerprint_sql(_POLICY_SEED_HASHED)} FROM policies_recon_raw),
         (SELECT {_fingerprint_sql(_POLICY_SEED_HASHED)} FROM policies_recon_sl),
         (SELECT CAST(sum(Premium_Amount) AS DECIMAL(38,2)) FROM policies_recon_raw),
         (SELECT CAST(sum(Premium_Amount) AS DECIMAL(38,2)) FROM policies_recon_sl)
), v AS (
  SELECT *, hash_1 IS NOT DISTINCT FROM hash_2 AS hashes_match, coalesce(agg_1 = agg_2, false) AS totals_match FROM t
)
SELECT model_1, model_2, hash_1, hash_2, hashes_match, agg_1, agg_2, totals_match,
       CASE WHEN hashes_match THEN 'Fingerprints match' ELSE 'Fingerprints differ' END
       || CASE WHEN totals_match THEN '; totals match' ELSE '; totals differ' END AS log_message
FROM v
"""

EXTRACT_PAIR_RECONCILE_SQL = f"""
WITH p AS (
  SELECT extract_date, {_fingerprint_sql(POLICY_BUSINESS_COLUMNS)} AS h,
         CAST(sum(premium_amount) AS DECIMAL(38,2)) AS agg
  FROM policies GROUP BY extract_date
), l AS (
  SELECT lag(extract_date) OVER (ORDER BY extract_date) AS extract_1, extract_date AS extract_2,
         lag(h) OVER (ORDER BY extract_date) AS hash_1, h AS hash_2,
         lag(agg) OVER (ORDER BY extract_date) AS agg_1, agg AS agg_2
  FROM p
)
SELECT extract_1, extract_2, hash_1, hash_2, hash_1 IS NOT DISTINCT FROM hash_2 AS hashes_match, agg_1, agg_2,
       coalesce(agg_1 = agg_2, false) AS totals_match
FROM l WHERE extract_1 IS NOT NULL
"""

RECON_ROW_DIFFERENCES_SQL = """
WITH a AS (SELECT Claim_Id, Policy_Id, Claim_Amount, Claim_Date, Status, count(*) AS n
           FROM claims_recon_raw GROUP BY ALL),
b AS (SELECT Claim_Id, Policy_Id, Claim_Amount, Claim_Date, Status, count(*) AS n
      FROM claims_recon_sl GROUP BY ALL)
SELECT coalesce(a.Claim_Id, b.Claim_Id), coalesce(a.Policy_Id, b.Policy_Id), coalesce(a.Claim_Amount, b.Claim_Amount),
       coalesce(a.Claim_Date, b.Claim_Date), coalesce(a.Status, b.Status),
       coalesce(a.n, 0) AS raw_count, coalesce(b.n, 0) AS sl_count
FROM a FULL OUTER JOIN b
  ON a.Claim_Id IS NOT DISTINCT FROM b.Claim_Id AND a.Policy_Id IS NOT DISTINCT FROM b.Policy_Id
 AND a.Claim_Amount IS NOT DISTINCT FROM b.Claim_Amount AND a.Claim_Date IS NOT DISTINCT FROM b.Claim_Date
 AND a.Status IS NOT DISTINCT FROM b.Status
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""

RECON_SEED_REFRESH_SQL = """
SELECT 'claims_recon_raw' AS table_name, count(*) AS row_count, CAST(sum(Claim_Amount) AS DECIMAL(38,2)) AS amount_total FROM claims_recon_raw
UNION ALL SELECT 'claims_recon_sl', count(*), CAST(sum(Claim_Amount) AS DECIMAL(38,2)) FROM claims_recon_sl
UNION ALL SELECT 'policies_recon_raw', count(*), CAST(sum(Premium_Amount) AS DECIMAL(38,2)) FROM policies_recon_raw
UNION ALL SELECT 'policies_recon_sl', count(*), CAST(sum(Premium_Amount) AS DECIMAL(38,2)) FROM policies_recon_sl
"""
