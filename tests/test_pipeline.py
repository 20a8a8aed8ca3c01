"""The layered load end to end: replays, failed merges, quarantine and restart.

Rows built in these tests are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from laminar.operators import audit as audit_ops
from laminar.plans import layered_jobs
from laminar.plans.pipeline import LayeredLoad, Sources
from laminar.plans.warehouse import Warehouse
from laminar.sources.tables import CLAIMS_SCHEMA, POLICIES_SCHEMA
from tests.conftest import data_dir, duckdb_rows, rows_of, same_rows


def policy(pid, premium, extract):
    return (pid, 10, "Auto", dt.date(2025, 1, 1), None, Decimal(premium), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), extract)


def claim(cid, status, updated, received):
    return (cid, 1, Decimal("100.00"), dt.date(2025, 1, 1), status, updated, received, None, None)


def test_latest_policy_row_wins_and_ambiguous_silver_merge_fails(spark):
    july, august, september = dt.date(2025, 7, 31), dt.date(2025, 8, 31), dt.date(2025, 9, 30)
    policies = spark.createDataFrame(
        [
            policy(1, "10", july), policy(1, "10", july), policy(2, "20", july), policy(None, "1", july),
            policy(1, "12", august)[:7] + (dt.datetime(2025, 1, 2), august), policy(1, "11", august),
            policy(3, "30", august), policy(3, "31", august), policy(None, "1", august),
            policy(3, "35", september), policy(2, "25", september), policy(None, "5", september),
        ],
        POLICIES_SCHEMA,
    )
    load = LayeredLoad(Warehouse.create(spark), Sources(spark.createDataFrame([], CLAIMS_SCHEMA), policies))

    def premiums(table):
        return sorted((r.policy_id or 0, int(r.premium_amount)) for r in spark.table(table).collect())

    assert load.run_policies(dt.date(2025, 8, 1)) == ("Success", "Success")
    assert load.run_policies(dt.date(2025, 9, 1)) == ("Success", "Success")
    assert premiums(load.raw_policies) == [(0, 1), (0, 1), (1, 12), (1, 12), (2, 20), (3, 30), (3, 31)]
    silver = premiums(load.sl_policies)
    assert silver == [(0, 1), (1, 12), (1, 12), (2, 20), (3, 30), (3, 31)]
    assert load.load_silver_policies() == "Success" and premiums(load.sl_policies) == silver
    assert load.run_policies(dt.date(2025, 10, 1)) == ("Success", "Success")
    assert premiums(load.sl_policies) == [(0, 1), (0, 5), (1, 12), (1, 12), (2, 25), (3, 35), (3, 35)]
    changed = spark.table(load.raw_policies).filter("policy_id = 2").withColumn("premium_amount", F.lit(1).cast("decimal(18,2)"))
    load.wh.append(load.raw_policies, changed.unionByName(changed.withColumn("policy_type", F.lit("Life"))))
    before = premiums(load.sl_policies)
    assert load.load_silver_policies() == "Failed" and premiums(load.sl_policies) == before


def small_load(spark):
    t = dt.datetime
    claims = spark.createDataFrame(
        [claim(1, "Approved", t(2025, 7, 1), t(2025, 7, 2)), claim(2, "Pending", t(2025, 8, 3), t(2025, 8, 4))], CLAIMS_SCHEMA
    )
    policies = spark.createDataFrame([policy(1, "10", dt.date(2025, 7, 31)), policy(1, "11", dt.date(2025, 8, 31))], POLICIES_SCHEMA)
    return LayeredLoad(Warehouse.create(spark), Sources(claims, policies))


def test_a_failed_count_gate_leaves_silver_and_logs_one_row(spark):
    load = small_load(spark)
    load.run_month_end(dt.date(2025, 8, 1))
    # A repeated silver key doubles the row that replaces it, so the counts cannot match.
    load.wh.append(load.sl_claims, spark.table(load.sl_claims).checkpoint(), bucket_by=["claim_id"])
    again = spark.table(load.raw_claims).withColumn("batch_id", F.lit(5).cast("bigint")).checkpoint()
    load.wh.append(load.raw_claims, again, partition_by=["batch_id"])
    before = rows_of(spark.table(load.sl_claims))
    assert load.load_silver_claims() == audit_ops.FAILED
    same_rows(rows_of(spark.table(load.sl_claims)), before)
    assert [r.status for r in spark.table(load.count_log).collect()] == ["Failed"]
    load.check_silver_claims()
    errors = spark.table(load.error_summary).filter("error_des = 'sl_claims_claim_id_unique'").collect()
    assert [r.severity for r in errors] == ["High - failed"]


def test_a_landed_batch_has_a_known_number(spark, monkeypatch):
    load = small_load(spark)
    load.land_raw_claims(dt.date(2025, 8, 1))
    append, plans = load.wh.append, []

    def noted(name, df, **layout):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        append(name, df, **layout)

    monkeypatch.setattr(load.wh, "append", noted)
    load.land_raw_claims(dt.date(2025, 9, 1), retain_previous=True)
    assert "[2 AS batch_id" in plans[0]
    assert sorted((r.batch_id, r.claim_id) for r in spark.table(load.raw_claims).collect()) == [(1, 1), (2, 2)]


def test_any_error_closes_its_run_and_the_other_models_go_on(spark, monkeypatch):
    load = small_load(spark)
    load.run_month_end(dt.date(2025, 8, 1))

    def broken():
        raise OSError("made up for the test")

    monkeypatch.setattr(load, "land_raw_claims", lambda cutoff: broken())
    monkeypatch.setattr(load, "_publish_policy_summary", broken)
    statuses = load.run_month_end(dt.date(2025, 9, 1))
    assert (statuses["sl_claims"], statuses["sl_policies"], statuses["policy_summary"]) == ("Failed", "Success", "Failed")
    audit = spark.table(load.run_audit).orderBy("id").collect()
    assert len(audit) == 6 and all(r.end_ts is not None for r in audit)
    assert sorted(r.status for r in audit) == ["Failed"] * 2 + ["Success"] * 4


def test_a_new_source_column_reaches_silver(spark):
    folder = data_dir("sf0.001")
    rows = layered_jobs.schema_change_replay(spark, folder)
    assert rows.filter("batch_id = 1 AND loss_cause IS NOT NULL").isEmpty()
    expected = spark.read.parquet(f"{folder}/claims.parquet").select("claim_id", "last_updated", "loss_cause").distinct()
    second = rows.filter("batch_id = 2")
    assert second.count() == second.join(expected, (second.claim_id == expected.claim_id) & (second.last_updated == expected.last_updated)
        & second.loss_cause.eqNullSafe(expected.loss_cause), "left_semi").count() > 0


def test_rows_failing_in_a_run_are_quarantined_in_that_run(spark):
    t = dt.datetime
    claims = spark.createDataFrame(
        [
            claim(1, "Approved", t(2025, 7, 1), t(2025, 7, 2)),
            claim(2, "Pending", t(2025, 7, 1), t(2025, 7, 2)),
            claim(2, "Approved", t(2025, 7, 5), t(2025, 7, 6)),
            claim(3, "approved", t(2025, 7, 1), t(2025, 7, 2)),
            claim(None, "Pending", t(2025, 7, 1), t(2025, 7, 2)),
            claim(4, "Pending", t(2025, 8, 3), t(2025, 8, 4)),
            claim(1, "Rejected", t(2025, 8, 5), t(2025, 8, 6)),
        ],
        CLAIMS_SCHEMA,
    )
    policies = spark.createDataFrame([], POLICIES_SCHEMA)
    load = LayeredLoad(Warehouse.create(spark), Sources(claims, policies))
    assert load.run_claims(dt.date(2025, 8, 1)) == audit_ops.SUCCESS
    assert sorted(r.claim_id for r in spark.table(load.sl_claims).collect()) == [1]
    assert load.run_claims(dt.date(2025, 9, 1)) == audit_ops.SUCCESS
    silver = {r.claim_id: (r.batch_id, r.claim_status) for r in spark.table(load.sl_claims).collect()}
    assert silver == {1: (2, "Rejected"), 4: (2, "Pending")}
    audit = spark.table(load.run_audit).filter("job_name = 'sl_claims'").collect()
    assert sorted((r.id, r.status, r.load_id) for r in audit) == [(1, "Success", 0), (2, "Success", 1)]


def test_restart_after_a_stop_equals_the_uninterrupted_load(spark):
    folder = data_dir("sf0.001")
    same_rows(rows_of(layered_jobs.restart_after_stop(spark, folder)), rows_of(layered_jobs.silver_claims_load(spark, folder)))


def test_monthly_replay_sizes(spark):
    folder = data_dir("sf0.001")
    replay = {(r.run, r.model): (r.status, r.row_count) for r in layered_jobs.monthly_replay(spark, folder).collect()}
    assert len(replay) == 30
    raw_claims = duckdb_rows(folder, f"SELECT count(*) FROM ({layered_jobs.RAW_CLAIMS_LOAD_SQL})")[0][0]
    assert replay[(6, "raw_claims")][1] == raw_claims
    assert all(replay[(k, "raw_claims")][0] == "Success" for k in range(1, 7))
    assert replay[(6, "sl_claims")][1] == layered_jobs.silver_claims_load(spark, folder).count()


def test_an_interrupted_rewrite_is_completed_on_the_next_read(spark):
    wh = Warehouse.create(spark)
    name = wh.name("silver", "t")
    wh.create_table(name, spark.range(3))
    # Stop after the old table is dropped but before the new copy is renamed into place.
    spark.range(5).write.saveAsTable(f"{name}__next")
    spark.sql(f"DROP TABLE {name}")
    assert wh.read(name).count() == 5
    assert not spark.catalog.tableExists(f"{name}__next")
    # A staging copy left beside the table means the swap never started: it is dropped.
    spark.range(7).write.saveAsTable(f"{name}__next")
    assert wh.read(name).count() == 5
    assert not spark.catalog.tableExists(f"{name}__next")


def test_layer_tables_carry_their_descriptions(spark):
    t = dt.datetime
    claims = spark.createDataFrame([claim(1, "Approved", t(2025, 7, 1), t(2025, 7, 2))], CLAIMS_SCHEMA)
    policies = spark.createDataFrame([policy(1, "10", dt.date(2025, 7, 31))], POLICIES_SCHEMA)
    load = LayeredLoad(Warehouse.create(spark), Sources(claims, policies))
    load.run_month_end(dt.date(2025, 8, 1))
    load.run_month_end(dt.date(2025, 9, 1))
    assert spark.catalog.getTable(load.sl_claims).description == "Current checked state of every claim that was never quarantined"
    docs = {c.name: c.description for c in spark.catalog.listColumns(load.raw_policies)}
    assert docs["policy_type"] == "Line of business as the source wrote it"
    assert spark.catalog.getTable(load.policy_summary).description == "Business summary view of policies and claims"


def test_seed_csv_round_trip(spark, tmp_path):
    from laminar.plans.reconcile_jobs import CLAIM_SEED_SCHEMA
    from laminar.sources.tables import read_seed_csv

    rows = [
        (1001, 101, Decimal("1000.00"), dt.date(2023, 6, 1), "Approved", dt.datetime(2024, 1, 1, 5, 6, 7)),
        (1002, 102, None, dt.date(2023, 6, 16), "Rejected ", dt.datetime(2024, 1, 2)),
    ]
    path = tmp_path / "claims_seed.csv"
    lines = ["Claim_Id,Policy_Id,Claim_Amount,Claim_Date,Status,last_updated"]
    for r in rows:
        lines.append(",".join("" if v is None else str(v) for v in r))
    path.write_text("\r\n".join(lines))
    typed = read_seed_csv(spark, str(path), CLAIM_SEED_SCHEMA)
    assert [tuple(r) for r in typed.collect()] == rows
    inferred = read_seed_csv(spark, str(path))
    assert inferred.columns == CLAIM_SEED_SCHEMA.fieldNames() and inferred.count() == 2


def test_reading_a_feed_whose_columns_do_not_fit_the_declared_schema_fails(spark, tmp_path):
    import pytest

    from laminar.sources.tables import SchemaMismatchError, read_declared

    bad = tmp_path / "claims.parquet"
    spark.createDataFrame([("x1", 1)], "claim_id string, policy_id bigint").write.parquet(str(bad))
    with pytest.raises(SchemaMismatchError, match="claim_id is string"):
        read_declared(spark, str(bad), CLAIMS_SCHEMA)
