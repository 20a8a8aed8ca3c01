"""Streaming sinks replayed with the same micro-batch change nothing (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from laminar.plans.warehouse import Warehouse
from laminar.sources.tables import CLAIMS_SCHEMA
from laminar.streaming import claims_stream as cs


def batch(spark, rows):
    return spark.createDataFrame(rows, CLAIMS_SCHEMA)


def claim(cid, status, updated, received):
    return (cid, 7, Decimal("50.00"), dt.date(2025, 1, 1), status, updated, received, None, None)


T = dt.datetime


def test_landing_replayed_epoch_is_not_doubled(spark):
    sink = cs.ClaimsLanding(Warehouse.create(spark))
    first = batch(spark, [claim(1, "Pending", T(2025, 1, 1), T(2025, 1, 2)), claim(1, "Pending", T(2025, 1, 1), T(2025, 1, 2))])
    second = batch(spark, [claim(2, "Approved", T(2025, 2, 1), T(2025, 2, 2))])
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    assert sorted((r.batch_id, r.claim_id) for r in sink.result().collect()) == [(1, 1), (1, 1), (2, 2)]


def test_latest_state_keeps_the_greater_version_whatever_the_order(spark):
    sink = cs.LatestState(Warehouse.create(spark))
    newer = batch(spark, [claim(1, "Approved", T(2025, 1, 5), T(2025, 1, 6))])
    older = batch(spark, [claim(1, "Pending", T(2025, 1, 1), T(2025, 1, 9)), claim(None, "Pending", T(2025, 1, 1), T(2025, 1, 9))])
    sink(newer, 0)
    sink(older, 1)
    sink(older, 1)
    assert [(r.claim_id, r.claim_status) for r in sink.result().collect()] == [(1, "Approved")]


def test_first_arrivals_keep_the_earliest_copy_once(spark):
    sink = cs.FirstArrivals(Warehouse.create(spark))
    early = batch(spark, [claim(1, None, T(2025, 1, 1), T(2025, 1, 3)), claim(1, None, T(2025, 1, 1), T(2025, 1, 2))])
    late = batch(spark, [claim(1, None, T(2025, 1, 1), T(2025, 2, 1)), claim(2, "Pending", None, T(2025, 2, 1))])
    sink(early, 0)
    sink(late, 1)
    sink(late, 1)
    got = sorted((r.claim_id, r.received_at) for r in sink.result().collect())
    assert got == [(1, T(2025, 1, 2)), (2, T(2025, 2, 1))]


def test_first_arrivals_read_stored_versions_only_for_the_result(spark, monkeypatch, capsys):
    sink = cs.FirstArrivals(Warehouse.create(spark))
    empty = (None, None, None, None, "", None, T(2025, 1, 5), "", None)
    unknown = (None, None, None, None, None, None, T(2025, 1, 6), None, None)
    sink(batch(spark, [claim(1, "Pending", T(2025, 1, 1), T(2025, 1, 3)), empty, unknown, unknown]), 0)
    # Copies come again, one with an earlier time of receipt: what arrived first stays.
    monkeypatch.setattr(sink.wh, "read", lambda name: pytest.fail(f"a micro-batch reads {name}"))
    again = [claim(1, "Pending", T(2025, 1, 1), T(2025, 1, 2)), (*empty[:6], T(2025, 2, 1), *empty[7:]), (*unknown[:6], T(2025, 2, 1), *unknown[7:])]
    sink(batch(spark, [*again, claim(1, "pending", T(2025, 1, 1), T(2025, 2, 2))]), 1)
    sink(batch(spark, []), 2)
    result = sink.result()
    assert Counter(map(tuple, result.collect())) == Counter(
        [claim(1, "Pending", T(2025, 1, 1), T(2025, 1, 3)), empty, unknown, claim(1, "pending", T(2025, 1, 1), T(2025, 2, 2))]
    )
    capsys.readouterr()
    result.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_late_rows_are_split_once(spark):
    sink = cs.LateRowSplit(Warehouse.create(spark))
    rows = batch(spark, [
        claim(1, "Pending", T(2025, 1, 1), T(2025, 1, 4)),
        claim(2, "Pending", T(2025, 1, 1), T(2025, 1, 2)),
        claim(3, "Pending", None, T(2025, 1, 9)),
    ])
    sink(rows, 0)
    sink(rows, 0)
    assert [(r.claim_id, r.delay_hours) for r in sink.result().collect()] == [(1, 72.0)]
    assert sorted(r.claim_id for r in spark.table(sink.on_time).collect()) == [2, 3]


def test_days_and_delays_follow_the_source_clock(spark):
    """Late days count in full, and the session's time zone and summer time change nothing."""
    counts, late = cs.DailyCounts(Warehouse.create(spark)), cs.LateRowSplit(Warehouse.create(spark), late_after_hours=1)
    rows = [claim(1, "Pending", T(2025, 3, 8, 23), T(2025, 3, 9, 21, 0, 0, 1)), claim(2, "x", None, T(2025, 3, 21, 23, 59))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for epoch, arriving in enumerate([rows, [claim(None, "Pending", None, T(2025, 3, 2, 0, 30)), rows[1]]]):
            counts(batch(spark, arriving), epoch)
            late(batch(spark, arriving), epoch)
        counts(batch(spark, rows), 0)
        days = {r.day: (r.rows, r.null_claim_id, r.bad_status) for r in counts.result().collect()}
        delays = [r.delay_hours for r in late.result().collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    d = dt.date
    assert days == {d(2025, 3, 9): (1, 0, 0), d(2025, 3, 21): (2, 0, 2), d(2025, 3, 2): (1, 1, 0)}
    assert delays == [22 + 1 / 3.6e9]


def test_quarantine_logs_a_repeated_micro_batch_once(spark):
    sink = cs.StreamQuarantine(Warehouse.create(spark), None)
    first = batch(spark, [claim(1, "Approved", T(2025, 1, 1), T(2025, 1, 2)), claim(2, "Pending", T(2025, 1, 1), T(2025, 1, 2))])
    second = batch(spark, [claim(1, "approved", T(2025, 1, 3), T(2025, 1, 4)), claim(1, "Approved", T(2025, 1, 5), T(2025, 1, 6))])
    sink(first, 0)
    assert sorted(r.claim_id for r in sink.result().collect()) == [1, 2]
    sink(second, 1)
    sink(second, 1)
    assert [r.claim_id for r in sink.result().collect()] == [2]
    assert spark.table(sink.log).count() == 1
