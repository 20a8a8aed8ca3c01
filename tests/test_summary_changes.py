"""Changes of the gold summary against comparing whole summaries. Rows built here are made up for the test."""

from __future__ import annotations

import random
from collections import Counter


from laminar.operators.view_changes import net_changes, outer_join_begun, outer_join_changes
from laminar.plans.layered_jobs import sources
from laminar.plans.pipeline import MONTH_END_CUTOFFS, POLICY_SUMMARY_COLUMNS, LayeredLoad
from laminar.plans.summary_changes import policy_summary_changes
from laminar.plans.warehouse import Warehouse
from tests.conftest import data_dir


def view(left, right):
    matched = {k for k, _ in right if k is not None}
    rows = [(k, a, b) for k, a in left for j, b in right if k is not None and k == j]
    return Counter(rows + [(k, a, None) for k, a in left if k not in matched])


def test_changes_of_an_outer_join_equal_comparing_both_views(spark):
    rng = random.Random(8)
    for _ in range(6):
        keys = [None, 1, 2, 3, 4]
        before, after = (
            ([(rng.choice(keys), rng.choice("ab")) for _ in range(rng.randrange(6))], [(rng.choice(keys), rng.choice("xy")) for _ in range(rng.randrange(6))])
            for _ in range(2)
        )
        tables = [
            [spark.createDataFrame(rows, f"k int, {value} string") for rows, value in zip(state, ("a", "b"), strict=True)] for state in (before, after)
        ]
        changes = [net_changes(now.columns, was, now) for was, now in zip(*tables, strict=True)]
        found = outer_join_changes(*tables[1], *changes, "k").collect()
        expected = view(*after)
        expected.subtract(view(*before))
        assert {tuple(r)[:3]: r.copies for r in found} == {row: n for row, n in expected.items() if n}


def test_a_view_over_new_tables_is_counted_without_adding_up_its_rows(spark):
    left = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, "a")]
    right = [(1, "x"), (1, "x"), (1, None), (3, "y"), (None, "x")]
    tables = [spark.createDataFrame(rows, f"k int, {value} string") for rows, value in ((left, "a"), (right, "b"))]
    found = outer_join_begun(*[net_changes(t.columns, None, t) for t in tables], "k").collect()
    assert len(found) == 6
    assert {tuple(r)[:3]: r.copies for r in found} == view(left, right)


def test_applied_changes_give_the_summary_of_every_run(spark):
    for folder in ("sf0.001", "odd"):
        changes = policy_summary_changes(spark, data_dir(folder)).collect()
        load = LayeredLoad(Warehouse.create(spark), sources(spark, data_dir(folder)))
        copy: Counter = Counter()
        for run, cutoff in enumerate(MONTH_END_CUTOFFS, start=1):
            load.run_month_end(cutoff)
            for r in changes:
                if r.run == run:
                    copy[tuple(r)[3:]] += r.copies if r.change == "added" else -r.copies
            assert min(copy.values()) >= 0 and all(r.copies > 0 for r in changes)
            summary = spark.table(load.policy_summary).select(*POLICY_SUMMARY_COLUMNS)
            assert +copy == Counter(map(tuple, summary.collect()))
