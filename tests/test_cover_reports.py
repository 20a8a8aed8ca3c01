"""Cover, premium and development reports, and the loads that follow a month end."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from laminar.plans import cover_reports, layered_jobs
from laminar.plans.incremental_jobs import late_claims_missed
from laminar.plans.pipeline import MONTH_END_CUTOFFS
from laminar.sources.tables import BROKEN_RECORD, CLAIMS_SCHEMA, read_claims, read_csv_delivery
from tests.conftest import data_dir, duckdb_rows, rows_of, same_rows

CASES = [
    (cover_reports.claims_outside_cover, cover_reports.CLAIMS_OUTSIDE_COVER_SQL),
    (cover_reports.earned_premium_by_month, cover_reports.EARNED_PREMIUM_BY_MONTH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    same_rows(rows_of(job(spark, data_dir(folder))), duckdb_rows(data_dir(folder), sql))


def test_triangle_against_the_state_at_each_quarter(spark):
    folder = data_dir("odd")
    cells = {(r.loss_quarter, r.age): r for r in cover_reports.claims_development_triangle(spark, folder).collect()}
    assert len(cells) == 64 and sum(not r.projected for r in cells.values()) == 36
    quarters = cover_reports.QUARTERS
    for loss, age in [(0, 0), (0, 7), (3, 2), (7, 0), (5, 1)]:
        current = cover_reports._CURRENT_SQL.replace("last_updated IS NOT NULL", f"last_updated < TIMESTAMP '{quarters[loss + age + 1]}'")
        expected = duckdb_rows(folder, f"""
            SELECT coalesce(sum(claim_amount), 0) FROM ({current})
            WHERE claim_date >= DATE '{quarters[loss]}' AND claim_date < DATE '{quarters[loss + 1]}' AND claim_status IS DISTINCT FROM 'Rejected'
        """)[0][0]
        assert abs(cells[quarters[loss], age].incurred - float(expected)) < 1e-3
    known = [sum(cells[q, age].incurred for q in quarters[:3]) for age in (4, 5)]
    projected = cells[quarters[3], 5]
    assert projected.projected
    assert abs(projected.incurred - cells[quarters[3], 4].incurred * known[1] / known[0]) < 1e-3


def test_backfill_lands_missed_rows_once_and_never_undoes_newer_state(spark):
    folder = data_dir("odd")
    load = layered_jobs.new_load(spark, folder)
    for cutoff in MONTH_END_CUTOFFS:
        load.run_claims(cutoff)
    before = {r.claim_id: r for r in spark.table(load.sl_claims).collect()}
    missed = late_claims_missed(spark, folder).select(*CLAIMS_SCHEMA.fieldNames())
    assert load.backfill_claims(missed) == "Success"
    batch = spark.table(load.raw_claims).agg(F.max("batch_id")).first()[0]
    landed = spark.table(load.raw_claims).filter(F.col("batch_id") == batch).select(*missed.columns)
    same_rows(rows_of(landed), rows_of(missed))
    after = {r.claim_id: r for r in spark.table(load.sl_claims).collect()}
    assert set(before) <= set(after) and len(after) == spark.table(load.sl_claims).count()
    changed = [c for c in after if after[c] != before.get(c)]
    assert changed and all(after[c].batch_id == batch for c in changed)
    assert all((after[c].last_updated or dt.datetime.min) > (before[c].last_updated or dt.datetime.min) for c in changed if c in before)
    assert load.backfill_claims(missed) is None
    assert {r.claim_id: r for r in spark.table(load.sl_claims).collect()} == after


def test_load_drift_compares_batches_with_receipts(spark):
    folder = data_dir("sf0.001")
    loaded = {r.batch_id: r["count"] for r in layered_jobs.claims_batch_append(spark, folder).groupBy("batch_id").count().collect()}
    found = {r.source_name: float(r.threshold_per) for r in layered_jobs.claims_load_drift(spark, folder).collect()}
    claims, start = read_claims(spark, folder), dt.date(1900, 1, 1)
    for k, cutoff in enumerate(MONTH_END_CUTOFFS, start=1):
        received = claims.filter((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(cutoff))).count()
        drift = 100 * (loaded.get(k, 0) / received - 1)
        assert (str(k) in found) == (abs(round(drift, 2)) >= 2.5)
        assert abs(found.get(str(k), drift) - drift) <= 0.0051
        start = cutoff


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_delivery_keeps_every_value(spark, folder):
    loaded = layered_jobs.claims_csv_load(spark, data_dir(folder))
    same_rows(rows_of(loaded), rows_of(read_claims(spark, data_dir(folder))))


def test_csv_records_that_do_not_fit_are_set_aside(spark, tmp_path):
    header = ",".join(CLAIMS_SCHEMA.fieldNames())
    good = '1,2,3.50,2025-01-01,"","","",""'.replace('"","","",""', '"",2025-01-01T00:00:00.000001,2025-01-02T00:00:00.000000,,"a ""b"",\n "')
    (tmp_path / "part.csv").write_text(f"{header}\n{good}\nx1,2,3.50,2025-01-01,,,,,\n")
    rows = read_csv_delivery(spark, str(tmp_path), CLAIMS_SCHEMA).collect()
    assert [r[BROKEN_RECORD] is None for r in rows] == [True, False]
    assert (rows[0].claim_status, rows[0].loss_cause, rows[0].claim_notes) == ("", None, 'a "b",\n ')
    assert rows[0].last_updated == dt.datetime(2025, 1, 1, 0, 0, 0, 1)


def test_silver_policies_checks(spark):
    folder = data_dir("odd")
    verdicts = {r.check_name: (r.severity, r.status, r.failures) for r in layered_jobs.silver_policies_checks(spark, folder).collect()}
    silver = layered_jobs.silver_policies_load(spark, folder)
    repeated = silver.filter("policy_id IS NOT NULL").groupBy("policy_id").count().filter("count > 1").count()
    expected = {
        "sl_policies_policy_id_not_null": silver.filter("policy_id IS NULL").count(),
        "sl_policies_policy_id_unique": repeated,
        "sl_policies_policy_type_in_list": silver.filter("policy_type NOT IN ('Health', 'Life', 'Auto')").count(),
    }
    assert verdicts == {name: ("error", "fail" if n else "pass", n) for name, n in expected.items()}
