"""Quarantine jobs: keys logged as failing for raw claims, and what excluding them removes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.functions.rules import CLAIM_STATUSES, exactly_one_of, month_start
from laminar.operators.latest import claims_latest_state
from laminar.operators.quarantine import exclude_quarantined, logged_keys
from laminar.plans.pipeline import RAW_CLAIMS_LOG_NAME
from laminar.sources.tables import read_claims, read_failed_rows


def quarantined_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return logged_keys(read_failed_rows(spark, data_dir), RAW_CLAIMS_LOG_NAME, "CLAIM_ID")


def quarantined_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claim keys ever logged for raw claims in the failed-row log."""
    return quarantined_keys(spark, data_dir)


def claims_quarantine_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows with a non-NULL key that was never logged as failing."""
    return exclude_quarantined(read_claims(spark, data_dir), quarantined_keys(spark, data_dir), "claim_id")


def quarantine_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of receipt: rows kept, dropped for a NULL key, and dropped as quarantined."""
    claims = read_claims(spark, data_dir)
    keys = quarantined_keys(spark, data_dir).withColumn("__quarantined", F.lit(True))
    marked = claims.select("claim_id", month_start(F.col("received_at")).alias("month")).join(
        keys, on="claim_id", how="left"
    )
    counts = marked.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("claim_id").isNull()).cast("bigint").alias("null_key_rows"),
        F.count_if(F.col("__quarantined")).cast("bigint").alias("quarantined_rows"),
    )
    kept = F.col("total_rows") - F.col("null_key_rows") - F.col("quarantined_rows")
    return counts.select(
        "month",
        "total_rows",
        "null_key_rows",
        "quarantined_rows",
        kept.cast("bigint").alias("kept_rows"),
        (kept / F.col("total_rows")).cast("double").alias("kept_share"),
    )


# Reference SQL (DuckDB dialect, over views named after the tables) stating what each job returns.

QUARANTINED_CLAIM_KEYS_SQL = """
SELECT DISTINCT TRY_CAST(json_extract_string(failure_data, '$.CLAIM_ID') AS BIGINT) AS claim_id
FROM failed_rows
WHERE lower(table_name) = 'core_db.ph_raw.raw_claims'
  AND TRY_CAST(json_extract_string(failure_data, '$.CLAIM_ID') AS BIGINT) IS NOT NULL
"""

CLAIMS_QUARANTINE_EXCLUDE_SQL = f"""
SELECT * FROM claims
WHERE claim_id IS NOT NULL AND claim_id NOT IN ({QUARANTINED_CLAIM_KEYS_SQL})
"""

QUARANTINE_IMPACT_BY_MONTH_SQL = f"""
WITH q AS ({QUARANTINED_CLAIM_KEYS_SQL}),
m AS (SELECT date_trunc('month', received_at)::DATE AS month, claim_id,
             claim_id IN (SELECT claim_id FROM q) AS quarantined FROM claims),
c AS (SELECT month, count(*) AS total_rows, count(*) FILTER (WHERE claim_id IS NULL) AS null_key_rows,
             count(*) FILTER (WHERE quarantined) AS quarantined_rows FROM m GROUP BY month)
SELECT month, total_rows, null_key_rows, quarantined_rows,
       total_rows - null_key_rows - quarantined_rows AS kept_rows,
       CAST(total_rows - null_key_rows - quarantined_rows AS DOUBLE) / total_rows AS kept_share
FROM c
"""


def quarantine_release_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined claims whose current version now passes the raw row checks, for manual release.

    A candidate is a claim key logged as failing for raw claims whose current row (the latest
    version, as in the claims' current state) has a status exactly Approved, Pending or
    Rejected. Each candidate carries its current row plus how often and since when it was logged.
    """
    log = read_failed_rows(spark, data_dir)
    data = F.try_parse_json(F.col("failure_data"))
    entries = log.filter(F.lower(F.col("table_name")) == RAW_CLAIMS_LOG_NAME).select(
        F.try_variant_get(data, "$.CLAIM_ID", "bigint").alias("claim_id"), "inserted_at"
    ).filter(F.col("claim_id").isNotNull())
    logged = entries.groupBy("claim_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("times_logged"), F.min("inserted_at").alias("first_logged_at")
    )
    current = claims_latest_state(read_claims(spark, data_dir), with_versions=False)
    passing = current.filter(exactly_one_of(F.col("claim_status"), CLAIM_STATUSES))
    return passing.join(logged, "claim_id").select(*current.columns, "times_logged", "first_logged_at")

QUARANTINE_RELEASE_CANDIDATES_SQL = """
WITH logged AS (
  SELECT TRY_CAST(json_extract_string(failure_data, '$.CLAIM_ID') AS BIGINT) AS claim_id, inserted_at FROM failed_rows
  WHERE lower(table_name) = 'core_db.ph_raw.raw_claims'
), keys AS (
  SELECT claim_id, count(*) AS times_logged, min(inserted_at) AS first_logged_at FROM logged
  WHERE claim_id IS NOT NULL GROUP BY claim_id
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT claim_id, policy_id, claim_amount, claim_date, claim_status, last_updated, received_at, loss_cause, claim_notes,
           row_number() OVER (PARTITION BY claim_id ORDER BY last_updated DESC, received_at DESC,
             claim_amount DESC NULLS LAST, claim_status DESC NULLS LAST, policy_id DESC NULLS LAST,
             claim_date DESC NULLS LAST, loss_cause DESC NULLS LAST, claim_notes DESC NULLS LAST) AS rn
    FROM claims WHERE claim_id IS NOT NULL AND last_updated IS NOT NULL) WHERE rn = 1
)
SELECT cur.*, keys.times_logged, keys.first_logged_at FROM cur JOIN keys USING (claim_id)
WHERE cur.claim_status IN ('Approved', 'Pending', 'Rejected')
"""
