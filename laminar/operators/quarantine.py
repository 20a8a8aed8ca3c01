"""Failure capture and quarantine.

Failed rows of tables with different schemas share one log: each row is stored as a VARIANT
object whose field names are the upper-cased column names. The quarantine step reads the
log back, takes the key field of every row logged for a table, and drops rows with those keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laminar.schemas import struct

FAILED_ROW_LOG_SCHEMA = struct(
    "table_name STRING, column_name STRING, error_des STRING, error_type STRING, "
    "failed_key BIGINT, failure_data VARIANT, inserted_at TIMESTAMP"
)

ERROR_SUMMARY_SCHEMA = struct(
    "audit_id BIGINT, error_des STRING, data_source STRING, process_type STRING, stage STRING, "
    "severity STRING, error_type STRING, error_detail STRING, insert_ts TIMESTAMP, extract_ts TIMESTAMP"
)

# Severity labels of the error summary, by check status.
SEVERITY_LABELS = {"fail": "High - failed", "warn": "Medium - Warning"}


def row_object(df: DataFrame) -> Column:
    """The whole row as a VARIANT object with upper-cased field names."""
    return F.to_variant_object(F.struct(*[F.col(f"`{c}`").alias(c.upper()) for c in df.columns]))


def failed_row_entries(
    violations: DataFrame,
    table_name: str,
    column_name: str,
    check_name: str,
    check_type: str,
    key_column: str,
    inserted_at: Column | None = None,
) -> DataFrame:
    """Failed-row log entries: one per violating row (repeated rows once per copy, NULL keys included)."""
    return violations.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column_name).alias("column_name"),
        F.lit(check_name).alias("error_des"),
        F.lit(check_type).alias("error_type"),
        F.col(key_column).cast("bigint").alias("failed_key"),
        row_object(violations).alias("failure_data"),
        (inserted_at if inserted_at is not None else F.current_timestamp()).alias("inserted_at"),
    )


def failure_summary(
    verdicts: DataFrame,
    audit_id: int = 0,
    process_type: str = "Validation",
    stage: str = "SL",
    written_at: Column | None = None,
) -> DataFrame:
    """One error-summary row per check that warned or failed; passing checks give none.

    ``verdicts`` holds ``check_name, check_type, table_name, status``. The detail sentence names
    the check type and the tested table.
    """
    ts = written_at if written_at is not None else F.current_timestamp()
    severity = F.when(F.col("status") == "fail", F.lit(SEVERITY_LABELS["fail"])).otherwise(
        F.lit(SEVERITY_LABELS["warn"])
    )
    error_type = F.coalesce(F.col("check_type"), F.lit("unknown_test"))
    source = F.coalesce(F.col("table_name"), F.lit("unknown_model"))
    return verdicts.filter(F.col("status").isin("warn", "fail")).select(
        F.lit(audit_id).cast("bigint").alias("audit_id"),
        F.col("check_name").alias("error_des"),
        source.alias("data_source"),
        F.lit(process_type).alias("process_type"),
        F.lit(stage).alias("stage"),
        severity.alias("severity"),
        error_type.alias("error_type"),
        F.concat(F.lit("Test `"), error_type, F.lit("` failed for model `"), source, F.lit("`")).alias("error_detail"),
        ts.alias("insert_ts"),
        ts.alias("extract_ts"),
    )


def logged_keys(log: DataFrame, table_name: str, key_field: str, key_type: str = "bigint") -> DataFrame:
    """Distinct keys logged for one table.

    A log row counts when its lower-cased ``table_name`` equals ``table_name`` lower-cased (no
    pattern matching, so ``_`` is literal and a trailing space makes it another table). The key
    is the ``key_field`` of ``failure_data`` (field names are case-sensitive), read as
    ``key_type`` from a JSON number or digit text; missing, NULL or unreadable keys are ignored.
    JSON-text logs are parsed; VARIANT logs are read as they are.
    """
    data = F.col("failure_data")
    if log.schema["failure_data"].dataType.simpleString() == "string":
        data = F.try_parse_json(data)
    key = F.try_variant_get(data, f"$.{key_field}", key_type)
    return (
        log.filter(F.lower(F.col("table_name")) == table_name.lower())
        .select(key.alias(key_field.lower()))
        .filter(F.col(key_field.lower()).isNotNull())
        .distinct()
    )


def exclude_quarantined(df: DataFrame, keys: DataFrame, key_column: str) -> DataFrame:
    """Rows whose key is non-NULL and not among ``keys`` (one column named ``key_column``).

    A plain anti join, not SQL ``NOT IN``: one NULL logged key does not reject the whole table,
    and the ever-growing log is shuffled rather than always broadcast.
    """
    kept = df.filter(F.col(key_column).isNotNull()).join(keys, on=key_column, how="left_anti")
    return kept.select(*df.columns)


def still_quarantined(logged: DataFrame, released: DataFrame | None, key: str) -> DataFrame:
    """``(key, entries)``: each logged key and its number of log entries, unless a release covers them all.

    ``released`` holds, for each release of a key, how many entries the log had of it then. Counting entries
    rather than comparing times makes the result independent of the writers' clocks. NULL keys are left out.
    """
    counted = logged.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("entries"))
    if released is None:
        return counted
    covered = released.groupBy(key).agg(F.max("entries").alias("__covered"))
    left = counted.join(covered, key, "left").filter(F.col("entries") > F.coalesce("__covered", F.lit(0)))
    return left.select(key, "entries")
