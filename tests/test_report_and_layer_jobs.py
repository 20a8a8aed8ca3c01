"""Claim reports and the raw landing replay against their reference SQL."""

from __future__ import annotations

import pytest

from laminar.plans import claim_reports, layered_jobs
from tests.conftest import data_dir, duckdb_rows, rows_of, same_rows

CASES = [
    (claim_reports.claims_latest_state, claim_reports.CLAIMS_LATEST_STATE_SQL),
    (claim_reports.claim_status_transitions, claim_reports.CLAIM_STATUS_TRANSITIONS_SQL),
    (claim_reports.claims_reopened, claim_reports.CLAIMS_REOPENED_SQL),
    (claim_reports.policy_loss_ratio, claim_reports.POLICY_LOSS_RATIO_SQL),
    (layered_jobs.raw_claims_load, layered_jobs.RAW_CLAIMS_LOAD_SQL),
    (layered_jobs.claims_batch_append, layered_jobs.CLAIMS_BATCH_APPEND_SQL),
    (layered_jobs.claims_batch_assign, layered_jobs.CLAIMS_BATCH_ASSIGN_SQL),
    (layered_jobs.raw_layer_checks, layered_jobs.RAW_LAYER_CHECKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    same_rows(rows_of(job(spark, data_dir(folder))), duckdb_rows(data_dir(folder), sql))
