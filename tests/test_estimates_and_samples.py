"""Estimates stay within their stated errors and samples have exact sizes, checked against
exact computations on the small and odd tables."""

from __future__ import annotations

import math

import pytest

from laminar.plans import claim_reports, reconcile_jobs
from tests.conftest import data_dir, duckdb_rows, rows_of

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_claims_by_status(spark, folder):
    got = dict(rows_of(claim_reports.approx_distinct_claims_by_status(spark, data_dir(folder))))
    exact = dict(duckdb_rows(data_dir(folder), "SELECT claim_status, count(DISTINCT claim_id) FROM claims "
                                               "WHERE claim_id IS NOT NULL GROUP BY 1"))
    assert set(got) == set(exact)
    for status, n in exact.items():
        if n < 100:
            assert got[status] == n
        else:
            assert abs(got[status] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_review_sample_has_exact_stratum_sizes(spark, folder):
    sample = claim_reports.claims_review_sample(spark, data_dir(folder))
    current = claim_reports.claims_latest_state(spark, data_dir(folder)).drop("versions")
    sizes = dict(rows_of(current.groupBy("claim_status").count()))
    drawn = dict(rows_of(sample.groupBy("claim_status").count()))
    assert drawn == {s: math.ceil(n / 100) for s, n in sizes.items()}
    assert sample.select("claim_id").distinct().count() == sample.count()
    assert sample.drop("sample_seed").subtract(current).count() == 0
    again = claim_reports.claims_review_sample(spark, data_dir(folder))
    assert sorted(r.claim_id for r in again.collect()) == sorted(r.claim_id for r in sample.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_and_value_bounds(spark, folder):
    got = {r.claim_status: r for r in claim_reports.approx_claim_amount_quantiles(spark, data_dir(folder)).collect()}
    current = claim_reports.claims_latest_state(spark, data_dir(folder))
    for status, row in got.items():
        amounts = sorted(
            float(r.claim_amount) for r in current.filter(f"claim_status = '{status}' AND claim_amount IS NOT NULL").collect()
        )
        assert row.n == len(amounts)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            def exact(p):
                p = min(max(p, 0.0), 1.0)
                return amounts[max(math.ceil(p * len(amounts)) - 1, 0)]
            assert exact(q - 0.01) <= value <= exact(q + 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_claimed_policies(spark, folder):
    got = dict(rows_of(claim_reports.approx_top_claimed_policies(spark, data_dir(folder))))
    exact = duckdb_rows(data_dir(folder), "SELECT policy_id, count(*) AS n FROM claims WHERE policy_id IS NOT NULL "
                                          "GROUP BY 1 ORDER BY n DESC")
    total = sum(n for _, n in exact)
    counts = dict(exact)
    twentieth = exact[min(19, len(exact) - 1)][1]
    for pid, n in got.items():
        assert abs(n - counts[pid]) <= 0.001 * total
    for pid, n in exact:
        if n > twentieth + 0.002 * total:
            assert pid in got
    assert len(got) == min(20, len(exact))


@pytest.mark.parametrize("folder", FOLDERS)
def test_policies_with_claims_by_month(spark, folder):
    got = {r.month: (r.rows, r.approx_policies) for r in
           claim_reports.approx_policies_with_claims_by_month(spark, data_dir(folder)).collect()}
    exact = duckdb_rows(data_dir(folder), "SELECT date_trunc('month', received_at)::DATE, count(*), count(DISTINCT policy_id) "
                                          "FROM claims WHERE policy_id IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for month, rows, policies in exact:
        assert got[month][0] == rows
        assert abs(got[month][1] - policies) <= 0.05 * policies


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_key_reconcile(spark, folder):
    got = {r.table_name: r for r in reconcile_jobs.approx_distinct_key_reconcile(spark, data_dir(folder)).collect()}
    for table in ("claims_recon_raw", "claims_recon_sl"):
        rows, keys = duckdb_rows(data_dir(folder), f"SELECT count(*), count(DISTINCT Claim_Id) FROM {table}")[0]
        assert got[table].row_count == rows
        assert abs(got[table].approx_keys - keys) <= 0.02 * keys
