"""Streamed results (restarted after every delivery) against their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from laminar.streaming import jobs as q
from tests.conftest import data_dir, duckdb_rows, rows_of, same_rows
from tests.pipeline_simulation import SILVER_POLICY_HASH, connect

CASES = [
    (q.claims_stream_latest_state, q.CLAIMS_STREAM_LATEST_STATE_SQL),
    (q.claims_stream_quality_counts, q.CLAIMS_STREAM_QUALITY_COUNTS_SQL),
    (q.claims_stream_late_rows, q.CLAIMS_STREAM_LATE_ROWS_SQL),
    (q.claims_stream_dedup, q.CLAIMS_STREAM_DEDUP_SQL),
    (q.claims_stream_quarantine, q.CLAIMS_STREAM_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_reference_sql(spark, job, sql):
    folder = data_dir("sf0.001")
    same_rows(rows_of(job(spark, folder)), duckdb_rows(folder, sql))


def test_landing_keeps_every_row_once_in_arrival_order(spark):
    folder = data_dir("sf0.001")
    landed = q.claims_stream_landing(spark, folder)
    columns = [c for c in landed.columns if c != "batch_id"]
    same_rows(rows_of(landed.select(*columns)), duckdb_rows(folder, "SELECT * FROM claims"))
    bounds = duckdb_like_bounds(landed)
    for earlier, later in zip(bounds, bounds[1:]):
        assert earlier[2] <= later[1], "a later batch holds an earlier receipt"


def duckdb_like_bounds(landed):
    rows = landed.groupBy("batch_id").agg(F.min("received_at"), F.max("received_at")).orderBy("batch_id").collect()
    return [(r[0], r[1], r[2]) for r in rows]


def test_extract_changes_equal_a_sequential_replay(spark):
    folder = data_dir("sf0.001")
    con = connect(folder)
    cols = "policy_id, customer_id, policy_type, start_date, end_date, premium_amount"
    con.execute(f"CREATE TABLE silver AS SELECT {cols}, '' AS hash_val FROM policies LIMIT 0")
    con.execute(f"CREATE TABLE emitted AS SELECT extract_date, {cols}, '' AS hash_val FROM policies LIMIT 0")
    dates = [r[0] for r in con.execute("SELECT DISTINCT extract_date FROM policies ORDER BY 1").fetchall()]
    for d in dates:
        con.execute(
            f"CREATE OR REPLACE TABLE batch AS SELECT extract_date, {cols}, {SILVER_POLICY_HASH} AS hash_val "
            f"FROM policies WHERE extract_date = DATE '{d}' AND policy_id IS NOT NULL"
        )
        con.execute(
            "CREATE OR REPLACE TABLE new AS SELECT * FROM batch b WHERE NOT EXISTS "
            "(SELECT 1 FROM silver s WHERE s.policy_id = b.policy_id AND s.hash_val = b.hash_val)"
        )
        con.execute("INSERT INTO emitted SELECT * FROM new")
        con.execute(
            f"CREATE OR REPLACE TABLE silver AS SELECT * FROM silver WHERE policy_id NOT IN (SELECT policy_id FROM new) "
            f"UNION ALL SELECT {cols}, hash_val FROM new"
        )
    expected = [tuple(r) for r in con.execute("SELECT * FROM emitted").fetchall()]
    same_rows(rows_of(q.policy_extract_stream_changes(spark, folder)), expected)
