"""Spark session defaults and the shared storage folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "laminar") -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE on, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; every written table lives below it.

    Jobs never fall back to a machine-local folder: if the session names no checkpoint
    folder, the caller has to set one (``spark.sparkContext.setCheckpointDir``).
    """
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        # SparkContext keeps a child folder of the configured root, unique to this application.
        return context_dir.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    raise RuntimeError(
        "No shared checkpoint folder is configured: set spark.checkpoint.dir "
        "or call spark.sparkContext.setCheckpointDir() before running a job that writes tables."
    )


def stored(df: DataFrame) -> DataFrame:
    """The rows of `df`, written once as a Parquet table in the shared folder and read from there.

    For results that are read more than once: nothing is computed again, also if executors are
    lost, and columns take less space than in a checkpoint.
    """
    path = f"{work_root(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
