"""Run audit rows: opening a model run and closing it.

The audit table holds one row per model run. Opening numbers the run after the greatest id
and derives its load number from the source's successful runs; closing sets the final
status, message and end time on the row that opening returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.schemas import struct

AUDIT_SCHEMA = struct(
    "id BIGINT, job_name STRING, data_source STRING, process_type STRING, stage STRING, "
    "start_ts TIMESTAMP, load_id BIGINT, insert_ts TIMESTAMP, integration_id STRING, "
    "status STRING, message STRING, end_ts TIMESTAMP"
)

# Labels of audited runs: the opening process type and the closing messages.
RUN_STARTED = "SL_LOAD_START"
RUN_COMPLETE = "SL_LOAD_COMPLETE"
SUCCESS = "Success"
FAILED = "Failed"


@dataclass(frozen=True)
class AuditedModel:
    """Who a run belongs to: model (job) name, data source and stage."""

    job_name: str
    data_source: str
    stage: str
    integration_id: str | None = "SAP"
    increment: bool = True


def next_run_numbers(audit: DataFrame, data_source: str, increment: bool = True) -> DataFrame:
    """One row ``(id, load_id)`` for a new run, from one aggregation over the audit table.

    ``id`` is the greatest id plus one (1 when empty). ``load_id`` is the greatest load id of
    the source's successful runs (status ``success`` in any case), plus one when ``increment``;
    0 when the source has no successful run.
    """
    success = (F.col("data_source") == data_source) & (F.lower(F.col("status")) == "success")
    last = F.max(F.when(success, F.col("load_id")))
    step = 1 if increment else 0
    return audit.agg(
        (F.coalesce(F.max("id"), F.lit(0)) + 1).cast("bigint").alias("id"),
        F.coalesce(last + step, F.lit(0)).cast("bigint").alias("load_id"),
    )


def opened_row(
    spark: SparkSession, run_id: int, load_id: int, model: AuditedModel, opened_at: Column | None = None
) -> DataFrame:
    """The open audit row (status, message and end time NULL) with the given numbers."""
    ts = opened_at if opened_at is not None else F.current_timestamp()
    return spark.range(1).select(
        F.lit(run_id).cast("bigint").alias("id"),
        F.lit(model.job_name).alias("job_name"),
        F.lit(model.data_source).alias("data_source"),
        F.lit(RUN_STARTED).alias("process_type"),
        F.lit(model.stage).alias("stage"),
        ts.alias("start_ts"),
        F.lit(load_id).cast("bigint").alias("load_id"),
        ts.alias("insert_ts"),
        F.lit(model.integration_id).cast("string").alias("integration_id"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("timestamp").alias("end_ts"),
    )


def open_run(audit: DataFrame, model: AuditedModel, opened_at: Column | None = None) -> DataFrame:
    """The audit row that opening a run of ``model`` adds, without writing it."""
    ts = opened_at if opened_at is not None else F.current_timestamp()
    numbers = next_run_numbers(audit, model.data_source, model.increment)
    return numbers.select(
        "id",
        F.lit(model.job_name).alias("job_name"),
        F.lit(model.data_source).alias("data_source"),
        F.lit(RUN_STARTED).alias("process_type"),
        F.lit(model.stage).alias("stage"),
        ts.alias("start_ts"),
        "load_id",
        ts.alias("insert_ts"),
        F.lit(model.integration_id).cast("string").alias("integration_id"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("message"),
        F.lit(None).cast("timestamp").alias("end_ts"),
    )


CLOSING_COLUMNS = ("id", "job_name", "stage", "status", "message", "end_ts")


def closing_rows(open_runs: DataFrame, status: str, message: str = RUN_COMPLETE) -> DataFrame:
    """What closing these open runs adds to a table of closings; the opened rows stay as they are."""
    return open_runs.select(
        "id", "job_name", "stage", F.lit(status).alias("status"), F.lit(message).alias("message"), F.current_timestamp().alias("end_ts")
    )


def close_run(
    audit: DataFrame,
    run_id: int,
    model: AuditedModel,
    status: str,
    message: str = RUN_COMPLETE,
    closed_at: Column | None = None,
) -> DataFrame:
    """The audit table with run ``run_id`` closed; no other row changes.

    The row is closed only when its job name and stage are the model's. A repeated id (two
    writers) stays repeated.
    """
    ts = closed_at if closed_at is not None else F.current_timestamp()
    hit = (F.col("id") == run_id) & (F.col("job_name") == model.job_name) & (F.col("stage") == model.stage)
    changes = {"status": F.lit(status), "message": F.lit(message), "end_ts": ts}
    return audit.select(
        *[F.when(hit, changes[c]).otherwise(F.col(c)).alias(c) if c in changes else F.col(c) for c in audit.columns]
    )
