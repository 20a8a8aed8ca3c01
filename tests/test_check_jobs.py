"""Check jobs against their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from laminar.plans import check_jobs as jobs
from tests.conftest import data_dir, duckdb_rows, rows_of, same_rows

CASES = [
    (jobs.claim_id_null_rows, jobs.CLAIM_ID_NULL_ROWS_SQL),
    (jobs.claim_id_repeat_rows, jobs.CLAIM_ID_REPEAT_ROWS_SQL),
    (jobs.claim_id_repeated_values, jobs.CLAIM_ID_REPEATED_VALUES_SQL),
    (jobs.claim_status_outside_set, jobs.CLAIM_STATUS_OUTSIDE_SET_SQL),
    (jobs.policy_type_outside_list, jobs.POLICY_TYPE_OUTSIDE_LIST_SQL),
    (jobs.claim_orphan_policies, jobs.CLAIM_ORPHAN_POLICIES_SQL),
    (jobs.policy_key_verdicts, jobs.POLICY_KEY_VERDICTS_SQL),
    (jobs.claims_count_drift, jobs.CLAIMS_COUNT_DRIFT_SQL),
    (jobs.claims_check_suite, jobs.CLAIMS_CHECK_SUITE_SQL),
    (jobs.claims_intake_split, jobs.CLAIMS_INTAKE_SPLIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    same_rows(rows_of(job(spark, data_dir(folder))), duckdb_rows(data_dir(folder), sql))
