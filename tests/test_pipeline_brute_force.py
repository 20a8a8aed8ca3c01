"""The Spark pipeline's tables after six month-end runs equal a sequential DuckDB replay."""

from __future__ import annotations

import pytest

from laminar.plans import layered_jobs
from laminar.plans.reports import summary_by_policy_type
from tests.conftest import data_dir, rows_of, same_rows
from tests.pipeline_simulation import replay


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replayed(request, spark):
    folder = data_dir(request.param)
    load = layered_jobs.replayed_load(spark, folder)
    return spark, load, replay(folder)


@pytest.mark.parametrize("table", ["raw_claims", "raw_policies", "sl_claims", "sl_policies", "policy_summary"])
def test_tables_equal_the_sequential_replay(replayed, table):
    spark, load, con = replayed
    expected = [tuple(r) for r in con.execute(f"SELECT * FROM {table}").fetchall()]
    columns = [d[0] for d in con.execute(f"SELECT * FROM {table} LIMIT 0").description]
    actual = rows_of(spark.table(getattr(load, table)).select(*columns))
    same_rows(actual, expected)


def test_summary_by_policy_type(replayed):
    spark, load, con = replayed
    expected = con.execute(
        """
        WITH c AS (SELECT DISTINCT policy_type, claim_id, claim_amount, claim_status FROM policy_summary WHERE claim_id IS NOT NULL)
        SELECT s.policy_type, count(DISTINCT s.policy_id), count(DISTINCT CASE WHEN s.claim_id IS NOT NULL THEN s.policy_id END),
               count(DISTINCT s.claim_id),
               coalesce((SELECT sum(claim_amount) FROM c WHERE c.policy_type IS NOT DISTINCT FROM s.policy_type AND claim_status = 'Approved'), 0),
               coalesce((SELECT sum(claim_amount) FROM c WHERE c.policy_type IS NOT DISTINCT FROM s.policy_type AND claim_status = 'Pending'), 0),
               coalesce((SELECT sum(claim_amount) FROM c WHERE c.policy_type IS NOT DISTINCT FROM s.policy_type AND claim_status = 'Rejected'), 0)
        FROM policy_summary s GROUP BY s.policy_type
        """
    ).fetchall()
    same_rows(rows_of(summary_by_policy_type(spark.table(load.policy_summary))), [tuple(r) for r in expected])
