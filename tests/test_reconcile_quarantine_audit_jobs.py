"""Quarantine, reconciliation and audit-report jobs against their reference SQL."""

from __future__ import annotations

import pytest

from laminar.plans import audit_jobs, quarantine_jobs, reconcile_jobs
from tests.conftest import data_dir, duckdb_rows, rows_of, same_rows

CASES = [
    (quarantine_jobs.quarantined_claim_keys, quarantine_jobs.QUARANTINED_CLAIM_KEYS_SQL),
    (quarantine_jobs.claims_quarantine_exclude, quarantine_jobs.CLAIMS_QUARANTINE_EXCLUDE_SQL),
    (quarantine_jobs.quarantine_impact_by_month, quarantine_jobs.QUARANTINE_IMPACT_BY_MONTH_SQL),
    (quarantine_jobs.quarantine_release_candidates, quarantine_jobs.QUARANTINE_RELEASE_CANDIDATES_SQL),
    (reconcile_jobs.count_reconcile_job, reconcile_jobs.COUNT_RECONCILE_SQL),
    (reconcile_jobs.count_reconcile_custom, reconcile_jobs.COUNT_RECONCILE_CUSTOM_SQL),
    (reconcile_jobs.table_fingerprint, reconcile_jobs.TABLE_FINGERPRINT_SQL),
    (reconcile_jobs.control_total_compare, reconcile_jobs.CONTROL_TOTAL_COMPARE_SQL),
    (reconcile_jobs.layer_reconciliation, reconcile_jobs.LAYER_RECONCILIATION_SQL),
    (reconcile_jobs.extract_pair_reconcile, reconcile_jobs.EXTRACT_PAIR_RECONCILE_SQL),
    (reconcile_jobs.recon_row_differences, reconcile_jobs.RECON_ROW_DIFFERENCES_SQL),
    (reconcile_jobs.recon_seed_refresh, reconcile_jobs.RECON_SEED_REFRESH_SQL),
    (audit_jobs.stale_open_runs, audit_jobs.STALE_OPEN_RUNS_SQL),
    (audit_jobs.audit_trail_report, audit_jobs.AUDIT_TRAIL_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    same_rows(rows_of(job(spark, data_dir(folder))), duckdb_rows(data_dir(folder), sql))
