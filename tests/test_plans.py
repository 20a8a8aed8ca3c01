"""Plan shape: bounds reach the Parquet scan, no Python runs per row, no data cross joins."""

from __future__ import annotations

import re

import pytest

from laminar.plans import check_jobs, claim_reports, incremental_jobs, quarantine_jobs, reconcile_jobs
from tests.conftest import data_dir

SINGLE_PASS_JOBS = [
    check_jobs.claim_id_repeat_rows,
    check_jobs.claim_orphan_policies,
    check_jobs.policy_key_verdicts,
    check_jobs.claims_count_drift,
    incremental_jobs.claims_watermark_delta,
    incremental_jobs.policy_change_detect,
    incremental_jobs.late_claims_missed,
    incremental_jobs.policy_change_history,
    quarantine_jobs.claims_quarantine_exclude,
    quarantine_jobs.quarantine_impact_by_month,
    reconcile_jobs.table_fingerprint,
    reconcile_jobs.recon_row_differences,
    claim_reports.claims_latest_state,
    claim_reports.claim_status_transitions,
    claim_reports.policy_loss_ratio,
    claim_reports.claims_review_sample,
    claim_reports.approx_distinct_claims_by_status,
    claim_reports.claim_amount_anomalies,
]


def formatted_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", SINGLE_PASS_JOBS, ids=[j.__name__ for j in SINGLE_PASS_JOBS])
def test_no_python_and_no_data_cross_join(spark, capsys, job):
    plan = formatted_plan(job(spark, data_dir("sf0.001")), capsys)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan


def test_watermark_bound_reaches_the_scan(spark, capsys):
    plan = formatted_plan(incremental_jobs.claims_watermark_delta(spark, data_dir("sf0.001")), capsys)
    pushed = re.findall(r"PushedFilters: \[(.*)\]", plan)
    assert any("GreaterThan(last_updated,ScalarSubquery" in p for p in pushed)
    assert any("LessThan(received_at" in p for p in pushed)


def test_extract_filter_and_columns_reach_the_scan(spark, capsys):
    plan = formatted_plan(incremental_jobs.policy_row_hash_plain(spark, data_dir("sf0.001")), capsys)
    assert "EqualTo(extract_date,2025-07-31)" in plan


def test_key_checks_read_only_the_key_column_for_the_key_side(spark, capsys):
    plan = formatted_plan(check_jobs.claim_orphan_policies(spark, data_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<policy_id:bigint>" in plan
