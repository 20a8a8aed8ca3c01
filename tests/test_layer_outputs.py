"""Outputs of the audit, failure-log, gate and whole-run jobs against independent computations."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from laminar.plans import audit_jobs, layered_jobs, reconcile_jobs
from tests.conftest import data_dir, duckdb_rows, rows_of, same_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_open_numbers_after_the_history(spark, folder):
    row = audit_jobs.audit_open(spark, data_dir(folder)).collect()
    assert len(row) == 1
    expected_id, expected_load = duckdb_rows(
        data_dir(folder),
        "SELECT coalesce(max(id), 0) + 1, "
        "(SELECT coalesce(max(load_id) + 1, 0) FROM run_audit WHERE data_source = 'Raw' AND lower(status) = 'success') "
        "FROM run_audit",
    )[0]
    r = row[0]
    assert (r.id, r.load_id) == (expected_id, expected_load)
    assert (r.job_name, r.data_source, r.stage, r.process_type, r.integration_id) == (
        "sl_claims", "Raw", "Silver", "SL_LOAD_START", "SAP")
    assert r.status is None and r.message is None and r.end_ts is None and r.start_ts == r.insert_ts


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_close_changes_only_the_opened_row(spark, folder):
    closed = audit_jobs.audit_close(spark, data_dir(folder))
    history = duckdb_rows(data_dir(folder), "SELECT * FROM run_audit")
    new_id = max(r[0] for r in history) + 1
    same_rows(rows_of(closed.filter(F.col("id") != new_id)), history)
    row = closed.filter(F.col("id") == new_id).collect()
    assert len(row) == 1 and row[0].status == "Success" and row[0].message == "SL_LOAD_COMPLETE"
    assert row[0].end_ts is not None


@pytest.mark.parametrize("folder", FOLDERS)
def test_failure_summary_rows(spark, folder):
    verdicts = duckdb_rows(data_dir(folder), layered_jobs.RAW_LAYER_CHECKS_SQL)
    kinds = {"not_null": "expect_column_values_to_not_be_null", "unique": "expect_column_values_to_be_unique",
             "in_set": "expect_column_values_to_be_in_set"}
    expected = []
    for check, table, _column, _severity, status, _failures in verdicts:
        if status in ("warn", "fail"):
            kind = next(v for k, v in kinds.items() if check.endswith(k))
            expected.append((0, check, table, "Validation", "SL", "Medium - Warning", kind,
                             f"Test `{kind}` failed for model `{table}`"))
    got = layered_jobs.failure_summary_log(spark, data_dir(folder)).drop("insert_ts", "extract_ts")
    same_rows(rows_of(got), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_failed_row_capture_logs_each_violating_row_once_per_check(spark, folder):
    log = layered_jobs.failed_row_capture(spark, data_dir(folder))
    got = log.select(
        "table_name", "column_name", "error_des", "error_type", "failed_key",
        F.variant_get("failure_data", "$.CLAIM_STATUS", "string").alias("status"),
        F.variant_get("failure_data", "$.POLICY_ID", "bigint").alias("policy_id"),
    )
    raw_claims = "(SELECT * FROM claims WHERE received_at < TIMESTAMP '2025-08-01')"
    raw_policies = "(SELECT * FROM policies WHERE extract_date = DATE '2025-07-31')"
    expected = duckdb_rows(
        data_dir(folder),
        f"""
        SELECT 'core_db.ph_raw.raw_claims', 'claim_id', 'raw_claims_claim_id_not_null', 'expect_column_values_to_not_be_null',
               claim_id, claim_status, policy_id FROM {raw_claims} WHERE claim_id IS NULL
        UNION ALL
        SELECT 'core_db.ph_raw.raw_claims', 'claim_id', 'raw_claims_claim_id_unique', 'expect_column_values_to_be_unique',
               claim_id, claim_status, policy_id FROM {raw_claims}
        WHERE claim_id IN (SELECT claim_id FROM {raw_claims} GROUP BY claim_id HAVING count(*) > 1)
        UNION ALL
        SELECT 'core_db.ph_raw.raw_claims', 'claim_status', 'raw_claims_claim_status_in_set', 'expect_column_values_to_be_in_set',
               claim_id, claim_status, policy_id FROM {raw_claims}
        WHERE claim_status IS NULL OR claim_status NOT IN ('Approved', 'Pending', 'Rejected')
        UNION ALL
        SELECT 'core_db.ph_raw.raw_policies', 'policy_id', 'raw_policies_policy_id_not_null', 'expect_column_values_to_not_be_null',
               policy_id, NULL, policy_id FROM {raw_policies} WHERE policy_id IS NULL
        UNION ALL
        SELECT 'core_db.ph_raw.raw_policies', 'policy_id', 'raw_policies_policy_id_unique', 'expect_column_values_to_be_unique',
               policy_id, NULL, policy_id FROM {raw_policies}
        WHERE policy_id IN (SELECT policy_id FROM {raw_policies} GROUP BY policy_id HAVING count(*) > 1)
        """,
    )
    same_rows(rows_of(got), expected)
    logged = log.filter("table_name LIKE '%policies'").select(F.col("failure_data").cast("string")).first()
    if logged is not None:
        assert set(json.loads(logged[0])) == {
            "POLICY_ID", "CUSTOMER_ID", "POLICY_TYPE", "START_DATE", "END_DATE", "PREMIUM_AMOUNT",
            "CREATED_AT", "UPDATED_AT", "HASH_VAL",
        }


def test_count_gate_logs_and_reports_a_mismatch(spark):
    folder = data_dir("odd")
    counts = duckdb_rows(folder, "SELECT (SELECT count(*) FROM claims_recon_raw), (SELECT count(*) FROM claims_recon_sl)")[0]
    rows = reconcile_jobs.count_gate(spark, folder).collect()
    if counts[0] == counts[1]:
        assert rows == []
    else:
        assert len(rows) == 1 and rows[0].status == "Failed"
        assert rows[0].source_tbl_name == "CLAIMS_RECON_RAW" and rows[0].target_tbl_name == "CLAIMS_RECON_SL"
        assert rows[0].failure_error.endswith(" and ".join(str(n) for n in sorted(c for c in counts if c > 0)))


def test_month_end_run_sizes(spark):
    from tests.pipeline_simulation import connect

    folder = data_dir("sf0.001")
    got = {r.model: (r.row_count, r.status) for r in layered_jobs.month_end_run(spark, folder).collect()}
    assert {status for _, status in got.values()} == {"Success"}
    con = connect(folder)
    raw_claims = con.execute("SELECT count(*) FROM claims WHERE received_at < TIMESTAMP '2025-08-01'").fetchone()[0]
    raw_policies = con.execute("SELECT count(*) FROM policies WHERE extract_date = DATE '2025-07-31'").fetchone()[0]
    assert got["raw_claims"][0] == raw_claims
    assert got["raw_policies"][0] == raw_policies == got["sl_policies"][0]


def test_publish_reports_the_stored_descriptions(spark):
    got = dict(rows_of(layered_jobs.policy_summary_publish(spark, data_dir("sf0.001"))))
    assert got == {
        "policy_summary": "Business summary view of policies and claims",
        "policy_id": "Joined from policy",
        "claim_id": "Joined from claims",
    }


def test_silver_checks_pass_and_full_refresh_matches_its_definition(spark):
    folder = data_dir("sf0.001")
    verdicts = {r.check_name: (r.status, r.failures) for r in layered_jobs.silver_claims_checks(spark, folder).collect()}
    assert verdicts == {"sl_claims_claim_id_not_null": ("pass", 0), "sl_claims_claim_id_unique": ("pass", 0)}
    expected = duckdb_rows(
        folder,
        """
        WITH raw AS (SELECT * FROM claims WHERE received_at < TIMESTAMP '2026-01-01'),
        logged AS (
          SELECT claim_id FROM raw WHERE claim_id IN (SELECT claim_id FROM raw GROUP BY claim_id HAVING count(*) > 1)
          UNION SELECT claim_id FROM raw WHERE claim_status IS NULL OR claim_status NOT IN ('Approved', 'Pending', 'Rejected')
          UNION SELECT TRY_CAST(json_extract_string(failure_data, '$.CLAIM_ID') AS BIGINT) FROM failed_rows
                WHERE lower(table_name) = 'core_db.ph_raw.raw_claims')
        SELECT 1::BIGINT, * FROM raw WHERE claim_id IS NOT NULL
          AND claim_id NOT IN (SELECT claim_id FROM logged WHERE claim_id IS NOT NULL)
        """,
    )
    same_rows(rows_of(layered_jobs.full_refresh_rebuild(spark, folder)), expected)
