"""Shared fixtures: one local Spark session, the test-data folders, and DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from laminar.session import build_session

TABLES = (
    "claims",
    "policies",
    "failed_rows",
    "claims_recon_raw",
    "claims_recon_sl",
    "policies_recon_raw",
    "policies_recon_sl",
    "drift_thresholds",
    "run_audit",
    "run_counts",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", shuffle_partitions=4, app_name="laminar-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not (session.sparkContext.getCheckpointDir() or session.conf.get("spark.checkpoint.dir", None)):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(folder, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral() else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a = Counter(tuple(_norm(v) for v in row) for row in actual)
    e = Counter(tuple(_norm(v) for v in row) for row in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; missing {list(missing.items())[:3]}, "
        f"extra {list(extra.items())[:3]}"
    )
