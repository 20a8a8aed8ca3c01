"""Incremental-loading jobs against their reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from laminar.plans import incremental_jobs as jobs
from tests.conftest import data_dir, duckdb_rows, rows_of, same_rows

CASES = [
    (jobs.claims_watermark_delta, jobs.CLAIMS_WATERMARK_DELTA_SQL),
    (jobs.raw_batch_retention, jobs.RAW_BATCH_RETENTION_SQL),
    (jobs.silver_new_batches, jobs.SILVER_NEW_BATCHES_SQL),
    (jobs.policy_row_hash_plain, jobs.POLICY_ROW_HASH_PLAIN_SQL),
    (jobs.policy_row_hash_safe, jobs.POLICY_ROW_HASH_SAFE_SQL),
    (jobs.policy_change_detect, jobs.POLICY_CHANGE_DETECT_SQL),
    (jobs.claims_merge_upsert, jobs.CLAIMS_MERGE_UPSERT_SQL),
    (jobs.policies_merge_keep_columns, jobs.POLICIES_MERGE_KEEP_COLUMNS_SQL),
    (jobs.claims_merge_schema_sync, jobs.CLAIMS_MERGE_SCHEMA_SYNC_SQL),
    (jobs.late_claims_missed, jobs.LATE_CLAIMS_MISSED_SQL),
    (jobs.policy_change_history, jobs.POLICY_CHANGE_HISTORY_SQL),
    (jobs.policy_validity_history, jobs.POLICY_VALIDITY_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    same_rows(rows_of(job(spark, data_dir(folder))), duckdb_rows(data_dir(folder), sql))
