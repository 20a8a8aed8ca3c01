"""Stopped month-end runs against uninterrupted ones, and the erasure of departed customers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from laminar.operators.erasure import logged_id, with_match, without
from laminar.plans import erasure_jobs
from laminar.plans.layered_jobs import replayed_load, sources
from laminar.plans.pipeline import MODELS, MONTH_END_CUTOFFS, LayeredLoad, extract_date_for
from laminar.plans.resumable import month_end_resume, resumed_run
from laminar.plans.warehouse import Warehouse
from tests.conftest import data_dir

STEPS = (
    "land_raw_claims",
    "drop_previous_batch",
    "check_raw_claims",
    "merge_sl_claims",
    "close sl_claims",
    "check_sl_claims",
    "load_raw_policies",
    "check_raw_policies",
    "merge_sl_policies",
    "close sl_policies",
    "publish_policy_summary",
    "close policy_summary",
)


def contents(load):
    """All rows of the layers and of the failed-row log, but for the times of logging."""
    tables = {m: Counter(map(str, load.spark.table(getattr(load, m)).collect())) for m in MODELS}
    log = load.spark.table(load.failed_log).drop("inserted_at").withColumn("failure_data", F.to_json("failure_data"))
    return tables | {"failed_rows": Counter(map(str, log.collect()))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_run_stopped_before_and_after_every_step_ends_in_the_same_tables(spark, folder):
    given = sources(spark, data_dir(folder))
    whole = LayeredLoad(Warehouse.create(spark), given)
    torn = Warehouse.create(spark)
    stops = {*STEPS, *(f"note {s}" for s in STEPS)}
    for cutoff, points in ((MONTH_END_CUTOFFS[0], set()), (MONTH_END_CUTOFFS[1], stops)):
        whole.run_month_end(cutoff)
        resumed = resumed_run(torn, given, cutoff, points)
    assert contents(resumed) == contents(whole)
    runs = spark.table(resumed.run_audit).join(given.run_audit.select("id"), "id", "left_anti")
    assert runs.filter("status IS NULL").isEmpty()
    closed = Counter((r.job_name, r.status) for r in runs.collect())
    assert all(closed[model, "Success"] >= 2 and closed[model, "Failed"] >= 1 for model in ("sl_claims", "sl_policies", "policy_summary"))


def test_resumed_runs_report_the_counts_of_whole_ones(spark):
    found = {(r.run, r.table_name): r.row_count for r in month_end_resume(spark, data_dir("odd")).collect()}
    load = LayeredLoad(Warehouse.create(spark), sources(spark, data_dir("odd")))
    logged = load.wh.count(load.failed_log)
    for run, cutoff in enumerate(MONTH_END_CUTOFFS, start=1):
        load.run_month_end(cutoff)
        assert {m: found[run, m] for m in MODELS} == {m: load.table_rows(m) for m in MODELS}
        before, logged = logged, load.wh.count(load.failed_log)
        assert found[run, "failed_rows"] == logged - before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_no_trace_of_departed_customers_is_left(spark, folder):
    load = replayed_load(spark, data_dir(folder))
    before = {m: [r.asDict() for r in spark.table(getattr(load, m)).collect()] for m in MODELS}
    newest = load.sources.policies.filter(F.col("extract_date") == F.lit(extract_date_for(MONTH_END_CUTOFFS[-1])))
    present = {r.customer_id for r in newest.collect()}
    silver = before["sl_policies"]
    departed = {r["customer_id"] for r in silver} - present - {None}
    erased = {r["policy_id"] for r in silver} - {r["policy_id"] for r in silver if r["customer_id"] not in departed} - {None}
    assert departed and erased

    log = spark.table(load.failed_log).select(F.to_json("failure_data").alias("row")).collect()
    found = {e.table_name: e for e in erasure_jobs.erase_departed(load, newest)}
    for model in MODELS:
        key, gone = ("policy_id", erased) if "claims" in model else ("customer_id", departed)
        kept = [r for r in before[model] if r[key] not in gone]
        left = [r.asDict() for r in spark.table(getattr(load, model)).collect()]
        if model != "policy_summary":
            assert Counter(map(str, left)) == Counter(map(str, kept))
        assert all(r[key] not in gone for r in left)
        assert (found[model].rows_left, found[model].rows_removed) == (len(left), len(before[model]) - len(left))
    assert found["failed_rows"].rows_left == spark.table(load.failed_log).count() == len(log) - found["failed_rows"].rows_removed
    assert all(e.rows_removed == 0 for e in erasure_jobs.erase_departed(load, newest))


def test_rows_to_erase_are_told_from_the_others_in_one_scan(spark):
    """Logged rows made up for the test: ids as numbers and digits, unreadable, NULL, missing and repeated."""
    texts = ['{"POLICY_ID": 1}', '{"POLICY_ID": "1"}', '{"POLICY_ID": "1x"}', '{"POLICY_ID": null}', "{}", '{"POLICY_ID": 2}', '{"POLICY_ID": 1}']
    log = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("failure_data", F.try_parse_json("text"))
    keys = spark.createDataFrame([(1,), (3,)], "policy_id bigint")
    marked = with_match(log, keys, "gone", logged_id("POLICY_ID"))
    assert marked.columns == [*log.columns, "gone"]
    assert Counter((r.text, r.gone) for r in marked.collect()) == Counter((t, i in (0, 1, 6)) for i, t in enumerate(texts))
    assert Counter(r.text for r in without(log, keys, logged_id("POLICY_ID")).collect()) == Counter(texts[2:6])
