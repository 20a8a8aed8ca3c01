"""Quarantined claims that were put right return to silver, once, and can be quarantined again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from laminar.functions.rules import CLAIM_STATUSES
from laminar.plans import reserve_reports
from laminar.plans.layered_jobs import BATCHED_CLAIM_COLUMNS, new_load
from laminar.plans.pipeline import MONTH_END_CUTOFFS, RAW_CLAIMS_LOG_NAME
from tests.conftest import data_dir, duckdb_rows, rows_of, same_rows

CURRENT_SQL = """
SELECT * FROM claims WHERE claim_id IS NOT NULL AND last_updated IS NOT NULL AND received_at < TIMESTAMP '2026-01-01'
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY last_updated DESC, received_at DESC NULLS LAST,
    claim_amount DESC NULLS LAST, claim_status DESC NULLS LAST, policy_id DESC NULLS LAST, claim_date DESC NULLS LAST,
    loss_cause DESC NULLS LAST, claim_notes DESC NULLS LAST) = 1
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_settlement_curve_matches_reference_sql(spark, folder):
    expected = duckdb_rows(data_dir(folder), reserve_reports.CLAIMS_SETTLEMENT_CURVE_SQL)
    assert expected
    same_rows(rows_of(reserve_reports.claims_settlement_curve(spark, data_dir(folder))), expected)


def test_release_returns_valid_claims_once(spark, monkeypatch):
    load = new_load(spark, data_dir("sf0.001"))
    for cutoff in MONTH_END_CUTOFFS:
        load.run_claims(cutoff)

    def silver():
        return {r.claim_id: tuple(r) for r in spark.table(load.sl_claims).select(*BATCHED_CLAIM_COLUMNS).collect()}

    before = silver()
    log = spark.table(load.failed_log)
    logged = {r[0] for r in log.filter(F.lower("table_name") == RAW_CLAIMS_LOG_NAME).select("failed_key").collect()}
    batch = max(load._raw_batches()) + 1
    status = BATCHED_CLAIM_COLUMNS.index("claim_status") - 1
    current = {r[0]: (batch, *r) for r in duckdb_rows(data_dir("sf0.001"), CURRENT_SQL)}
    released = {k: r for k, r in current.items() if k in logged and r[status + 1] in CLAIM_STATUSES}
    assert released and len(released) < len(logged)

    # A release that fails after its rows are in silver is done again.
    append = load.wh.append

    def fail_to_record(name, *args, **kwargs):
        if name == load.released:
            raise OSError("made up for the test")
        append(name, *args, **kwargs)

    monkeypatch.setattr(load.wh, "append", fail_to_record)
    assert load.release_claims(MONTH_END_CUTOFFS[-1]) == "Failed"
    monkeypatch.undo()
    same_rows([r[1:] for r in silver().values()], [r[1:] for r in (before | released).values()])
    assert load.release_claims(MONTH_END_CUTOFFS[-1]) == "Success"
    after = silver()
    same_rows([r[1:] for r in after.values()], [r[1:] for r in (before | released).values()])
    assert {after[k][0] for k in released} == {batch + 1}

    raw_rows, log_rows = load.table_rows("raw_claims"), spark.table(load.failed_log).count()
    assert load.release_claims(MONTH_END_CUTOFFS[-1]) is None
    assert (load.table_rows("raw_claims"), silver()) == (raw_rows, after)
    assert log_rows == log.count()

    # A failure logged after the release quarantines its claim anew; the others stay free.
    again = min(released)
    entry = spark.table(load.failed_log).filter((F.col("failed_key") == again) & (F.lower("table_name") == RAW_CLAIMS_LOG_NAME)).limit(1)
    load.wh.append(load.failed_log, entry.checkpoint())
    held = {r.claim_id for r in load.quarantined_claims().collect()}
    assert again in held and not held & (set(released) - {again})
