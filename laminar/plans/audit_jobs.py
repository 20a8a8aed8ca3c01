"""Run-audit jobs: opening and closing audit rows, and reports over the audit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.operators import audit as audit_ops
from laminar.plans.pipeline import SL_CLAIMS
from laminar.plans.warehouse import Warehouse
from laminar.sources.tables import read_table


def audit_table(spark: SparkSession, data_dir: str) -> tuple[Warehouse, str]:
    """A warehouse whose audit table starts as the given run history."""
    wh = Warehouse.create(spark)
    name = wh.name("audit", "run_audit")
    history = read_table(spark, data_dir, "run_audit").select(*audit_ops.AUDIT_SCHEMA.fieldNames())
    wh.create_table(name, history)
    return wh, name


def open_audit_row(spark: SparkSession, wh: Warehouse, name: str, model: audit_ops.AuditedModel) -> int:
    numbers = audit_ops.next_run_numbers(spark.table(name), model.data_source, model.increment).first()
    wh.append(name, audit_ops.opened_row(spark, numbers["id"], numbers["load_id"], model))
    return int(numbers["id"])


def audit_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open a silver claims run after the history; returns the appended row."""
    wh, name = audit_table(spark, data_dir)
    run_id = open_audit_row(spark, wh, name, SL_CLAIMS)
    return spark.table(name).filter(F.col("id") == run_id)


def audit_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open then close a silver claims run as Success; returns the whole audit table."""
    wh, name = audit_table(spark, data_dir)
    run_id = open_audit_row(spark, wh, name, SL_CLAIMS)
    wh.replace(name, audit_ops.close_run(spark.table(name), run_id, SL_CLAIMS, audit_ops.SUCCESS))
    return spark.table(name)


def stale_open_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs never closed (NULL status), with hours open at the history's latest start."""
    audit = read_table(spark, data_dir, "run_audit")
    reference = audit.select(F.max("start_ts")).scalar()
    hours = (F.unix_micros(reference) - F.unix_micros(F.col("start_ts"))) / F.lit(3_600_000_000.0)
    return audit.filter(F.col("status").isNull()).select(
        "id", "job_name", "data_source", "stage", "start_ts", "load_id", hours.cast("double").alias("open_hours")
    )


def audit_trail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and job: runs, successes, failures, open runs, latest successful load and start."""
    audit = read_table(spark, data_dir, "run_audit")
    status = F.lower(F.col("status"))
    return audit.groupBy("data_source", "job_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(status == "success").cast("bigint").alias("successes"),
        F.count_if(status == "failed").cast("bigint").alias("failures"),
        F.count_if(F.col("status").isNull()).cast("bigint").alias("open_runs"),
        F.max(F.when(status == "success", F.col("load_id"))).alias("last_success_load_id"),
        F.max("start_ts").alias("last_start"),
    )


# Reference SQL (DuckDB dialect, over views named after the tables) stating what each job returns.

STALE_OPEN_RUNS_SQL = """
SELECT id, job_name, data_source, stage, start_ts, load_id,
       (epoch_us((SELECT max(start_ts) FROM run_audit)) - epoch_us(start_ts)) / 3600000000.0 AS open_hours
FROM run_audit WHERE status IS NULL
"""

AUDIT_TRAIL_REPORT_SQL = """
SELECT data_source, job_name, count(*) AS runs,
       count(*) FILTER (WHERE lower(status) = 'success') AS successes,
       count(*) FILTER (WHERE lower(status) = 'failed') AS failures,
       count(*) FILTER (WHERE status IS NULL) AS open_runs,
       max(load_id) FILTER (WHERE lower(status) = 'success') AS last_success_load_id,
       max(start_ts) AS last_start
FROM run_audit GROUP BY data_source, job_name
"""
