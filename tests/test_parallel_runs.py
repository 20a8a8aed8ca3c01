"""Run numbers stay apart between writers that share nothing but the stored tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from laminar.plans.layered_jobs import audit_open_parallel
from laminar.plans.warehouse import Warehouse
from tests.conftest import data_dir, duckdb_rows


def test_reserved_numbers_have_no_gap_and_no_repeat(spark):
    wh = Warehouse.create(spark)
    with ThreadPoolExecutor(8) as pool:
        taken = list(pool.map(lambda _: wh.reserve_number("n", 5), range(60)))
    assert sorted(taken) == list(range(5, 65))
    assert wh.reserve_number("other", 5) == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_runs_opened_at_once_get_the_next_numbers(spark, folder):
    rows = audit_open_parallel(spark, data_dir(folder)).collect()
    ((last, load_id),) = duckdb_rows(
        data_dir(folder),
        "SELECT coalesce(max(id), 0), coalesce(max(load_id) FILTER (WHERE data_source = 'Raw' AND lower(status) = 'success') + 1, 0) FROM run_audit",
    )
    assert sorted(r.id for r in rows) == list(range(last + 1, last + 41))
    assert {(r.load_id, r.stage, r.status) for r in rows} == {(load_id, "Silver", None)}
