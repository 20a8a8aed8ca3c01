"""Edge cases of the operators on small rows built here (all values are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from laminar.functions.hashing import fingerprint, with_row_hash
from laminar.operators import audit as audit_ops
from laminar.operators.checks import NOT_NULL, UNIQUE, Check, count_drift, violations_of
from laminar.operators.incremental import (
    drop_previous_batch,
    duplicate_matches,
    hash_change_detect,
    high_watermark_filter,
    merge_upsert,
    new_batch_filter,
    sync_to_schema,
)
from laminar.operators.quarantine import exclude_quarantined, failed_row_entries, failure_summary, logged_keys
from laminar.operators.reconcile import count_reconcile, reconcile_pair
from laminar.session import stored


def test_only_repeated_keys_are_kept_to_find_their_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")], "k int, v string")
    kept = []

    def keep(keys):
        kept.extend(tuple(r) for r in keys.collect())
        return keys

    found = violations_of(df, [Check("k_unique", UNIQUE, "k")], keep)
    assert kept == [(2,)]
    assert sorted(r.v for r in found.collect()) == ["b", "c"]


def test_null_checks_reach_the_files_statistics(spark):
    df = stored(spark.createDataFrame([(1, "a"), (None, "b"), (None, "b")], "k int, v string"))
    found = violations_of(df, [Check("k_not_null", NOT_NULL, "k")])
    assert "PushedFilters: [IsNull(k)]" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("k_not_null", None, "b")] * 2


def test_merge_conflicts_are_looked_up_without_aggregating_the_target(spark):
    target = spark.range(5).withColumnRenamed("id", "k").unionByName(spark.range(2).withColumnRenamed("id", "k"))
    source = spark.createDataFrame([(1,), (1,), (2,), (9,), (9,), (None,), (None,)], "k bigint")
    found = duplicate_matches(target, source, ["k"])
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 2  # the repeated keys, and the few that match


def test_plain_hash_collides_and_is_null_with_a_null_value(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("1", None)], "a string, b string")
    hashes = [r.hash_val for r in with_row_hash(df, "plain").collect()]
    assert hashes[0] == hashes[1]
    assert hashes[2] is None


def test_safe_hash_separates_values_and_is_never_null(spark):
    df = spark.createDataFrame([("1", "23"), ("12", "3"), ("1", None), (None, "1")], "a string, b string")
    hashes = [r.hash_val for r in with_row_hash(df, "safe").collect()]
    assert None not in hashes
    assert len(set(hashes)) == 4


def test_excluded_timestamp_does_not_change_the_hash(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1)), (1, dt.datetime(2025, 2, 1))], "policy_id bigint, Updated_At timestamp_ntz"
    )
    hashes = {r.hash_val for r in with_row_hash(df, "safe", exclude=("updated_at", "absent")).collect()}
    assert len(hashes) == 1


def test_same_snapshot_twice_has_no_changes(spark):
    df = with_row_hash(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k bigint, v string"))
    changed = hash_change_detect(df, df, ["k"])
    assert [r.k for r in changed.collect()] == [None]


@pytest.mark.parametrize(
    "batches,kept", [([1, 2, 3], [1, 3]), ([1, 3], [1, 3]), ([1], [1])], ids=["drop-2", "nothing", "single"]
)
def test_retention_drops_only_the_batch_below_the_newest(spark, batches, kept):
    df = spark.createDataFrame([(b,) for b in batches], "batch_id bigint")
    assert sorted(r.batch_id for r in drop_previous_batch(df).collect()) == kept


def test_watermark_keeps_only_rows_after_it(spark):
    mark = dt.datetime(2025, 1, 2)
    source = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1)), (2, mark), (3, dt.datetime(2025, 1, 3)), (4, None)],
        "id bigint, last_updated timestamp_ntz",
    )
    target = spark.createDataFrame([(9, mark), (8, None)], "id bigint, last_updated timestamp_ntz")
    assert [r.id for r in high_watermark_filter(source, target).collect()] == [3]
    assert sorted(r.id for r in high_watermark_filter(source, None).collect()) == [1, 2, 3, 4]
    empty = target.limit(0)
    assert sorted(r.id for r in high_watermark_filter(source, empty).collect()) == [1, 2, 3]


def test_new_batches_above_the_target(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,)], "batch_id bigint")
    target = spark.createDataFrame([(2,)], "batch_id bigint")
    assert [r.batch_id for r in new_batch_filter(rows, target).collect()] == [3]
    assert len(new_batch_filter(rows, target.limit(0)).collect()) == 3
    assert len(new_batch_filter(rows, None).collect()) == 3


def test_merge_updates_to_null_inserts_null_keys_and_keeps_the_rest(spark):
    target = spark.createDataFrame([(1, "a", "t1"), (2, "b", "t2")], "k bigint, v string, created string")
    source = spark.createDataFrame([(1, None, "s1"), (None, "n", "s0"), (3, "c", "s3")], "k bigint, v string, created string")
    assert duplicate_matches(target, source, ["k"]).isEmpty()
    merged = {(r.k, r.v, r.created) for r in merge_upsert(target, source, ["k"], keep_target_columns=["created"]).collect()}
    assert merged == {(1, None, "t1"), (2, "b", "t2"), (None, "n", "s0"), (3, "c", "s3")}


def test_two_source_rows_for_one_target_row_is_ambiguous(spark):
    target = spark.createDataFrame([(1, "a")], "k bigint, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (2, "w")], "k bigint, v string")
    assert [r.k for r in duplicate_matches(target, source, ["k"]).collect()] == [1]


def test_schema_sync_adds_nulls_and_drops_removed_columns(spark):
    target = spark.createDataFrame([(1, "old")], "k bigint, gone string")
    source = spark.createDataFrame([(2, "new")], "k bigint, added string")
    synced = sync_to_schema(target, source.schema)
    assert synced.columns == ["k", "added"]
    assert synced.collect()[0].added is None


def test_each_violating_row_is_logged_once_per_check(spark):
    rows = spark.createDataFrame([(1, "bad"), (2, "bad"), (3, "bad")], "claim_id bigint, claim_status string")
    entries = failed_row_entries(rows, "db.raw.claims", "claim_status", "in_set", "expect_column_values_to_be_in_set", "claim_id")
    assert entries.count() == 3
    keys = logged_keys(entries, "DB.RAW.CLAIMS", "CLAIM_ID")
    assert sorted(r.claim_id for r in keys.collect()) == [1, 2, 3]


def test_quarantine_ignores_null_logged_keys_and_drops_null_input_keys(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "claim_id bigint")
    log = spark.createDataFrame(
        [
            ("core_db.ph_raw.raw_claims", '{"CLAIM_ID": 1}'),
            ("core_db.ph_raw.raw_claims", '{"CLAIM_ID": null}'),
            ("core_db.ph_raw.rawXclaims", '{"CLAIM_ID": 2}'),
            ("core_db.ph_raw.raw_claims ", '{"CLAIM_ID": 2}'),
            ("core_db.ph_raw.raw_claims", '{"claim_id": 2}'),
        ],
        "table_name string, failure_data string",
    )
    keys = logged_keys(log, "core_db.ph_raw.raw_claims", "CLAIM_ID")
    assert [r.claim_id for r in exclude_quarantined(rows, keys, "claim_id").collect()] == [2]


@pytest.mark.parametrize(
    "counts,message",
    [((5, 5), None), ((0, 0), None), ((100, 20), "Source and target record counts are 20 and 100"),
     ((0, 7), "Source and target record counts are 7")],
)
def test_count_reconcile_message(spark, counts, message):
    def table(n):
        return spark.range(n)

    found = count_reconcile(table(counts[0]), table(counts[1]), "a", "b").collect()
    if message is None:
        assert found == []
    else:
        assert found[0].record_count_error_msg == message
        assert (found[0].source_count, found[0].target_count) == counts


def segments(*values):
    return {v: (F.col("s") == v, F.col("s") == v) for v in values}


def test_count_drift_reports_at_threshold_and_zero_for_empty_compare(spark):
    model = spark.createDataFrame([("A",)] * 110 + [("B",)] * 5, "s string")
    compare = spark.createDataFrame([("A",)] * 100, "s string")
    found = {r.source_name: r.threshold_per for r in count_drift(model, compare, segments("A", "B"), F.lit(0)).collect()}
    assert found == {"A": Decimal("10.00"), "B": Decimal("0.00")}
    above = count_drift(model, compare, segments("A", "B"), F.lit(10)).collect()
    assert [r.source_name for r in above] == ["A"]


def test_count_drift_rounds_in_decimals(spark):
    model = spark.createDataFrame([("A",)] * 19999, "s string")
    compare = spark.createDataFrame([("A",)] * 20000, "s string")
    found = count_drift(model, compare, segments("A"), F.lit(0)).collect()
    assert found[0].threshold_per == Decimal("-0.01")


def test_count_drift_rounds_once_and_counts_each_side_its_own_way(spark):
    model = spark.range(2_000_099_999)
    compare = spark.range(2_000_000_000).withColumnRenamed("id", "other")
    conditions = {"all": (F.col("id") >= 0, F.col("other").isNotNull()), "few": (F.col("id") < 7, F.col("other") > 1_999_999_989)}
    found = {r.source_name: r.threshold_per for r in count_drift(model, compare, conditions, F.lit(0)).collect()}
    assert found == {"all": Decimal("0.00"), "few": Decimal("-30.00")}


def test_fingerprint_ignores_order_but_not_repeats_or_shifts(spark):
    schema = "a string, b string"
    base = spark.createDataFrame([("x", "y"), ("z", None)], schema)

    def fp(df):
        return df.agg(fingerprint([F.col("a"), F.col("b")])).first()[0]

    assert fp(base) == fp(spark.createDataFrame([("z", None), ("x", "y")], schema).repartition(3))
    assert fp(base) != fp(base.unionByName(base.limit(1)))
    assert fp(base) != fp(spark.createDataFrame([("x", "y"), (None, "z")], schema))
    assert fp(base.limit(0)) is None


def test_pair_verdicts_for_empty_tables_and_equal_totals(spark):
    schema = "id bigint, amount decimal(18,2)"
    empty = spark.createDataFrame([], schema)
    v = reconcile_pair(empty, empty, first_total="amount", second_total="amount").first()
    assert v.hashes_match is True and v.hash_1 is None and v.totals_match is False
    a = spark.createDataFrame([(1, Decimal("5")), (2, Decimal("5"))], schema)
    b = spark.createDataFrame([(1, Decimal("4")), (2, Decimal("6"))], schema)
    v = reconcile_pair(a, b, first_total="amount", second_total="amount").first()
    assert v.hashes_match is False and v.totals_match is True


def test_failure_summary_has_one_row_per_warned_or_failed_check(spark):
    verdicts = spark.createDataFrame(
        [("c1", "not_null", "t", "pass"), ("c2", "unique", "t", "warn"), ("c3", "in_set", "t", "fail")],
        "check_name string, check_type string, table_name string, status string",
    )
    rows = {r.error_des: r for r in failure_summary(verdicts).collect()}
    assert set(rows) == {"c2", "c3"}
    assert rows["c2"].severity == "Medium - Warning" and rows["c3"].severity == "High - failed"
    assert rows["c3"].error_detail == "Test `in_set` failed for model `t`"


def test_audit_numbering(spark):
    empty = spark.createDataFrame([], audit_ops.AUDIT_SCHEMA)
    model = audit_ops.AuditedModel("sl_claims", "Raw", "Silver")
    first = audit_ops.next_run_numbers(empty, "Raw").first()
    assert (first.id, first.load_id) == (1, 0)
    history = spark.createDataFrame(
        [(1, "sl_claims", "Raw", "SL_LOAD_START", "Silver", None, 0, None, "SAP", "SUCCESS", "done", None)],
        audit_ops.AUDIT_SCHEMA,
    )
    assert audit_ops.next_run_numbers(history, "Raw", True).first().load_id == 1
    assert audit_ops.next_run_numbers(history, "Raw", False).first().load_id == 0
    opened = audit_ops.open_run(history, model).first()
    assert opened.id == 2 and opened.status is None
    closed = audit_ops.close_run(history.unionByName(audit_ops.open_run(history, model)), 2, model, "Success")
    statuses = {r.id: r.status for r in closed.collect()}
    assert statuses == {1: "SUCCESS", 2: "Success"}
