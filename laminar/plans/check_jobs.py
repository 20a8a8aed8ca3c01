"""Data-quality jobs over the claim feed and the policy extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.functions.rules import ACCEPTED_POLICY_TYPES, CLAIM_STATUSES, outside_values
from laminar.operators.checks import (
    FOREIGN_KEY,
    IN_SET,
    NOT_NULL,
    UNIQUE,
    Check,
    check_verdicts,
    count_drift,
    null_rows,
    orphan_rows,
    repeated_key_rows,
    repeated_key_values,
    rows_outside,
    violations_of,
)
from laminar.plans.warehouse import Warehouse
from laminar.sources.tables import CLAIMS_SCHEMA, read_claims, read_declared, read_policies, read_table, table_path


def claim_id_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows with a NULL claim_id, once per copy."""
    return null_rows(read_claims(spark, data_dir), "claim_id")


def claim_id_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows whose non-NULL claim_id is on more than one row."""
    return repeated_key_rows(read_claims(spark, data_dir), "claim_id")


def claim_id_repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim_id on two or more rows, with its row count."""
    return repeated_key_values(read_claims(spark, data_dir), "claim_id", "n_rows")


def claim_status_outside_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows whose status is not exactly Approved, Pending or Rejected (NULL included)."""
    return rows_outside(read_claims(spark, data_dir), "claim_status", CLAIM_STATUSES, null_passes=False)


def policy_type_outside_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy rows of any extract whose non-NULL type is not Health, Life or Auto."""
    return rows_outside(read_policies(spark, data_dir), "policy_type", ACCEPTED_POLICY_TYPES, null_passes=True)


def claim_orphan_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows whose non-NULL policy_id is in no policy extract."""
    return orphan_rows(read_claims(spark, data_dir), "policy_id", read_policies(spark, data_dir), "policy_id")


def policy_key_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: rows, NULL keys, repeated keys, conflicting repeats, and warn/pass verdicts.

    One pass per (extract, key) with partial aggregation: a key conflicts when the smallest and
    greatest whole row of its group differ, which needs no distinct count.
    """
    policies = read_policies(spark, data_dir)
    row = F.struct(*[F.col(c) for c in policies.columns])
    per_key = policies.groupBy("extract_date", "policy_id").agg(
        F.count(F.lit(1)).alias("n"),
        (~F.min(row).eqNullSafe(F.max(row))).alias("conflict"),
    )
    keyed = F.col("policy_id").isNotNull()
    out = per_key.groupBy("extract_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(keyed & (F.col("n") > 1)).cast("bigint").alias("repeated_keys"),
        F.count_if(keyed & (F.col("n") > 1) & F.col("conflict")).cast("bigint").alias("conflicting_keys"),
    )
    def verdict(c: str) -> F.Column:
        return F.when(F.col(c) > 0, F.lit("warn")).otherwise(F.lit("pass"))

    return out.select(
        "extract_date",
        "rows",
        "null_keys",
        "repeated_keys",
        "conflicting_keys",
        verdict("null_keys").alias("not_null_status"),
        verdict("repeated_keys").alias("unique_status"),
    )


# Snapshot cutoffs compared by the drift check: the model snapshot and the compare snapshot.
DRIFT_MODEL_CUTOFF = dt.date(2026, 1, 1)
DRIFT_COMPARE_CUTOFF = dt.date(2025, 12, 1)


class ThresholdConfigError(ValueError):
    """The drift configuration has no active row, or more than one, for the model."""


def active_threshold(config: DataFrame, model: str) -> DataFrame:
    """The one active configuration row for ``model`` (source and flag compared exactly)."""
    return config.filter((F.col("source") == model) & (F.col("flag") == "Y"))


def configured_threshold(spark: SparkSession, data_dir: str, model: str) -> Column:
    """The model's drift threshold as a scalar; fails unless exactly one row is active."""
    config = active_threshold(read_table(spark, data_dir, "drift_thresholds"), model)
    found = config.select("threshold").limit(2).collect()
    if len(found) != 1:
        raise ThresholdConfigError(f"expected one active threshold for {model}, found {len(found)}")
    return config.select(F.col("threshold").cast("decimal(38,2)")).scalar()


def claims_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per claim status, drift of the December snapshot's count against November's where it
    reaches the configured threshold of ``sl_claims``."""
    claims = read_claims(spark, data_dir)
    received = F.col("received_at")
    model = claims.filter(received < F.lit(DRIFT_MODEL_CUTOFF).cast("timestamp_ntz"))
    compare = claims.filter(received < F.lit(DRIFT_COMPARE_CUTOFF).cast("timestamp_ntz"))
    threshold = configured_threshold(spark, data_dir, "sl_claims")
    return count_drift(model, compare, {s: (F.col("claim_status") == s,) * 2 for s in CLAIM_STATUSES}, threshold)


def claim_checks(policies: DataFrame) -> tuple[Check, ...]:
    """The claims check suite: key checks fail the load, status and parent checks warn."""
    return (
        Check("claim_id_not_null", NOT_NULL, "claim_id", "error"),
        Check("claim_id_unique", UNIQUE, "claim_id", "error"),
        Check("claim_status_in_set", IN_SET, "claim_status", "warn", CLAIM_STATUSES),
        Check("policy_id_foreign_key", FOREIGN_KEY, "policy_id", "warn", parent=(policies, "policy_id")),
    )


def claims_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the claims checks together, store each one's violations, and give verdicts."""
    claims = read_claims(spark, data_dir)
    checks = claim_checks(read_policies(spark, data_dir))
    wh = Warehouse.create(spark)
    stored = wh.name("audit", "claims_check_failures")
    wh.create_table(stored, violations_of(claims, checks))
    return check_verdicts(spark.table(stored), checks, "claims").select("check_name", "severity", "failures", "status")


def intake_reasons(claims: DataFrame) -> DataFrame:
    """Every row plus its first failed raw rule (NULL when accepted)."""
    repeated = repeated_key_values(claims, "claim_id", "__n").select("claim_id", F.lit(True).alias("__repeated"))
    flagged = claims.join(repeated, on="claim_id", how="left")
    reason = (
        F.when(F.col("claim_id").isNull(), F.lit("null_claim_id"))
        .when(F.col("__repeated"), F.lit("duplicate_claim_id"))
        .when(outside_values(F.col("claim_status"), CLAIM_STATUSES, null_passes=False), F.lit("bad_status"))
    )
    return flagged.select(*claims.columns, reason.alias("reject_reason"))


def claims_intake_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed with its declared schema, split it into accepted (raw) and rejected
    (quarantine) tables, and return all rows with their reject reason."""
    claims = read_declared(spark, table_path(data_dir, "claims"), CLAIMS_SCHEMA)
    marked = intake_reasons(claims)
    wh = Warehouse.create(spark)
    staged = wh.name("raw", "claims_intake")
    wh.create_table(staged, marked)
    marked = spark.table(staged)
    accepted, rejected = wh.name("raw", "raw_claims"), wh.name("audit", "claims_rejected")
    wh.create_table(accepted, marked.filter(F.col("reject_reason").isNull()))
    wh.create_table(rejected, marked.filter(F.col("reject_reason").isNotNull()))
    return spark.table(accepted).unionByName(spark.table(rejected)).select(*CLAIMS_SCHEMA.fieldNames(), "reject_reason")


# Reference SQL (DuckDB dialect, over views named after the tables) stating what each job returns.

CLAIM_ID_NULL_ROWS_SQL = "SELECT * FROM claims WHERE claim_id IS NULL"

CLAIM_ID_REPEAT_ROWS_SQL = """
SELECT * FROM claims
WHERE claim_id IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)
"""

CLAIM_ID_REPEATED_VALUES_SQL = """
SELECT claim_id, count(*) AS n_rows FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1
"""

CLAIM_STATUS_OUTSIDE_SET_SQL = """
SELECT * FROM claims WHERE claim_status IS NULL OR claim_status NOT IN ('Approved', 'Pending', 'Rejected')
"""

POLICY_TYPE_OUTSIDE_LIST_SQL = """
SELECT * FROM policies WHERE policy_type IS NOT NULL AND policy_type NOT IN ('Health', 'Life', 'Auto')
"""

CLAIM_ORPHAN_POLICIES_SQL = """
SELECT * FROM claims c
WHERE c.policy_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = c.policy_id)
"""

POLICY_KEY_VERDICTS_SQL = """
WITH per_key AS (
  SELECT extract_date, policy_id, count(*) AS n,
         count(DISTINCT row(customer_id, policy_type, start_date, end_date, premium_amount, created_at, updated_at))
           AS variants
  FROM policies
  GROUP BY extract_date, policy_id
), per_extract AS (
  SELECT extract_date,
         sum(n) AS rows,
         coalesce(sum(CASE WHEN policy_id IS NULL THEN n END), 0) AS null_keys,
         count(*) FILTER (WHERE policy_id IS NOT NULL AND n > 1) AS repeated_keys,
         count(*) FILTER (WHERE policy_id IS NOT NULL AND n > 1 AND variants > 1) AS conflicting_keys
  FROM per_key GROUP BY extract_date
)
SELECT extract_date, CAST(rows AS BIGINT) AS rows, CAST(null_keys AS BIGINT) AS null_keys,
       CAST(repeated_keys AS BIGINT) AS repeated_keys, CAST(conflicting_keys AS BIGINT) AS conflicting_keys,
       CASE WHEN null_keys > 0 THEN 'warn' ELSE 'pass' END AS not_null_status,
       CASE WHEN repeated_keys > 0 THEN 'warn' ELSE 'pass' END AS unique_status
FROM per_extract
"""

CLAIMS_COUNT_DRIFT_SQL = """
WITH segs(source_name) AS (VALUES ('Approved'), ('Pending'), ('Rejected')),
counts AS (
  SELECT s.source_name,
         (SELECT count(*) FROM claims WHERE received_at < TIMESTAMP '2026-01-01' AND claim_status = s.source_name) AS a,
         (SELECT count(*) FROM claims WHERE received_at < TIMESTAMP '2025-12-01' AND claim_status = s.source_name) AS b
  FROM segs s
), drift AS (
  SELECT source_name,
         CASE WHEN b = 0 THEN CAST(0 AS DECIMAL(38,2))
              ELSE CAST(sign(10000 * (a - b)) * ((abs(10000 * (a - b)) * 2 + b) // (2 * b)) AS DECIMAL(38,0)) / 100
         END AS d
  FROM counts
)
SELECT CAST(d AS DECIMAL(38,2)) AS threshold_per, source_name FROM drift
WHERE abs(d) >= (SELECT threshold FROM drift_thresholds WHERE source = 'sl_claims' AND flag = 'Y')
"""

CLAIMS_CHECK_SUITE_SQL = """
WITH f AS (
  SELECT 'claim_id_not_null' AS check_name, 'error' AS severity,
         (SELECT count(*) FROM claims WHERE claim_id IS NULL) AS failures
  UNION ALL
  SELECT 'claim_id_unique', 'error',
         (SELECT count(*) FROM (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL
                                GROUP BY claim_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'claim_status_in_set', 'warn',
         (SELECT count(*) FROM claims WHERE claim_status IS NULL OR claim_status NOT IN ('Approved', 'Pending', 'Rejected'))
  UNION ALL
  SELECT 'policy_id_foreign_key', 'warn',
         (SELECT count(*) FROM claims c WHERE c.policy_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = c.policy_id))
)
SELECT check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures > 0 AND severity = 'error' THEN 'fail' WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status
FROM f
"""

CLAIMS_INTAKE_SPLIT_SQL = """
WITH rep AS (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)
SELECT c.*,
       CASE WHEN c.claim_id IS NULL THEN 'null_claim_id'
            WHEN c.claim_id IN (SELECT claim_id FROM rep) THEN 'duplicate_claim_id'
            WHEN c.claim_status IS NULL OR c.claim_status NOT IN ('Approved', 'Pending', 'Rejected') THEN 'bad_status'
       END AS reject_reason
FROM claims c
"""
