"""Reports over run counts and pending claims, against independent SQL."""

from __future__ import annotations

import pytest

from laminar.plans.reserve_reports import OUTSTANDING_CLAIMS_ROLLFORWARD_SQL, outstanding_claims_rollforward
from laminar.plans.run_history import RUN_COUNT_SHIFTS_SQL, count_shifts, drift_threshold_learning, learned_thresholds, run_count_shifts
from tests.conftest import data_dir, duckdb_rows, rows_of, same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_count_shifts(spark, folder):
    same_rows(rows_of(run_count_shifts(spark, data_dir(folder))), duckdb_rows(data_dir(folder), RUN_COUNT_SHIFTS_SQL))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_outstanding_claims_rollforward(spark, folder):
    rows = rows_of(outstanding_claims_rollforward(spark, data_dir(folder)))
    same_rows(rows, duckdb_rows(data_dir(folder), OUTSTANDING_CLAIMS_ROLLFORWARD_SQL))
    rows.sort()
    assert len(rows) == 24 and all(after[1] == before[-1] for before, after in zip(rows, rows[1:]))


def test_a_lasting_change_is_a_shift_and_a_bad_run_is_none(spark):
    """Counts made up for the test: one bad run, then a new level from the fiftieth run on."""
    counts = [100 + i % 7 for i in range(50)] + [150 + i % 7 for i in range(50)]
    counts[30] = 0
    runs = spark.createDataFrame([("m", i, n) for i, n in enumerate(counts)], "model string, counted_at int, loaded_rows bigint")
    assert [(r.shifted_at, r.score) for r in count_shifts(runs).collect()] == [(50, 784)]
    assert count_shifts(runs.limit(0)).count() == 0


def test_every_model_gets_a_threshold_that_normal_runs_stay_below(spark):
    """Counts made up for the test: up to 1% of the rows are rejected, one run loads nothing and one all rows twice."""
    runs = [("m", i, 1000, 1000 - i % 11) for i in range(60)] + [("m", 60, 1000, 0), ("m", 61, 1000, 2000), ("m", 62, 0, 0), ("m", 63, None, 5)]
    runs += [("exact", i, 70, 70) for i in range(5)]
    found = learned_thresholds(spark.createDataFrame(runs, "model string, counted_at int, source_rows bigint, loaded_rows bigint")).collect()
    threshold = {r.model: float(r.learned_threshold) for r in found}
    assert threshold["exact"] == 0.01 and 1 < threshold["m"] < 3
    models = [r.model for r in drift_threshold_learning(spark, data_dir("sf0.001")).collect()]
    assert sorted(models) == ["policy_summary", "raw_claims", "raw_policies", "sl_claims", "sl_policies"]
