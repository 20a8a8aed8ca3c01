"""Month-end runs with a journal of finished steps, so that a stopped run goes on where it stopped."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.operators import audit as audit_ops
from laminar.plans.layered_jobs import sources
from laminar.plans.pipeline import MODELS, MONTH_END_CUTOFFS, POLICY_SUMMARY, SL_CLAIMS, SL_POLICIES, LayeredLoad, Sources
from laminar.plans.warehouse import Warehouse


class StoppedRunError(BaseException):
    """The process is stopped. Not an ``Exception``, so that no model reports it as its own failure."""


class ResumableLoad(LayeredLoad):
    """A layered load whose month-end runs can be stopped anywhere and repeated.

    Each finished step is noted in a table under the run's cutoff. A repeated run passes over the noted
    steps and closes as ``Failed`` what the stopped process left open. The step that was under way runs
    again: every step leaves the same tables when it is repeated, whether or not it had taken effect.
    """

    def __init__(self, warehouse: Warehouse, sources: Sources, reaching: Callable[[str], None] = lambda point: None):
        """`reaching` is told each point of a run before it is passed; it may raise :class:`StoppedRunError`."""
        self.journal = warehouse.name("audit", "finished_steps")
        self.reaching = reaching
        self.done: set[str] = set()
        super().__init__(warehouse, sources)

    def run_month_end(self, cutoff: dt.date) -> dict[str, str]:
        self.cutoff = cutoff
        journal = self.wh.read(self.journal)
        entries = [] if journal is None else journal.filter(F.col("cutoff") == F.lit(cutoff)).collect()
        self.done = {e.step for e in entries}
        # Entries of a run that is repeated tell when it began, in the clock of the log tables.
        began = [e.noted_at for e in entries if e.step == "begin"]
        if began:
            for model in (SL_CLAIMS, SL_POLICIES, POLICY_SUMMARY):
                left_open = audit_ops.closing_rows(self.abandoned_runs(model), audit_ops.FAILED).checkpoint()
                if not left_open.isEmpty():
                    self.wh.append_beside_others(self.closed_runs, left_open)
        else:
            self._note("begin")
            began = [self.spark.table(self.journal).filter((F.col("cutoff") == F.lit(cutoff)) & (F.col("step") == "begin")).first()["noted_at"]]
        self.began = began[0]
        return super().run_month_end(cutoff)

    def _note(self, step: str) -> None:
        self.reaching(f"note {step}")
        entry = self.spark.range(1).select(
            F.lit(self.cutoff).alias("cutoff"), F.lit(step).alias("step"), F.current_timestamp().alias("noted_at")
        )
        self.wh.append(self.journal, entry)
        self.done.add(step)

    def finished(self, step: str) -> bool:
        return step in self.done

    def step(self, name: str, action: Callable[[], object]) -> None:
        if self.finished(name):
            return
        self.reaching(name)
        action()
        self._note(name)

    def audited(self, model: audit_ops.AuditedModel, load: Callable[[], None], run_id: int | None = None) -> str:
        """A model that the stopped run had closed as a success is not opened again; a failed one has another try."""
        step = f"close {model.job_name}"
        if self.finished(step):
            return audit_ops.SUCCESS
        status = super().audited(model, load, run_id)
        if status == audit_ops.SUCCESS:
            self._note(step)
        return status

    def close_audit(self, model: audit_ops.AuditedModel, run_id: int, status: str) -> None:
        self.reaching(f"close {model.job_name}")
        super().close_audit(model, run_id, status)

    def load_raw_policies(self, extract_date: dt.date) -> str:
        """The table tells which extract it holds last; rows without a key would otherwise be inserted twice."""
        if self.wh.mark_of(self.raw_policies) == str(extract_date):
            return audit_ops.SUCCESS
        return super().load_raw_policies(extract_date)

    def log(self, table: str, entries: DataFrame, of_table: Column, written_at: str) -> None:
        """Entries that this run has logged for the checked table already are not logged again."""
        held = self.wh.read(table)
        if held is None or held.filter(of_table & (F.col(written_at) >= F.lit(self.began))).isEmpty():
            super().log(table, entries, of_table, written_at)


# Where each of the six runs is stopped once.
STOPS = {
    2: "drop_previous_batch",
    3: "merge_sl_claims",
    4: "close sl_claims",
    5: "close sl_policies",
    6: "publish_policy_summary",
}


def resumed_run(warehouse: Warehouse, given: Sources, cutoff: dt.date, stops: set[str]) -> ResumableLoad:
    """Run a month end that stops once at each of the points in `stops`, each time resumed by a new load."""
    stops = set(stops)

    def stop_once(point: str) -> None:
        if point in stops:
            stops.remove(point)
            raise StoppedRunError(point)

    while True:
        load = ResumableLoad(warehouse, given, stop_once)
        try:
            load.run_month_end(cutoff)
            return load
        except StoppedRunError:
            continue


def month_end_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per table after each of six month-end runs, five of which stop at different steps and are resumed."""
    warehouse, given = Warehouse.create(spark), sources(spark, data_dir)
    rows = []
    logged = given.failed_rows.count()
    for run, cutoff in enumerate(MONTH_END_CUTOFFS, start=1):
        load = resumed_run(warehouse, given, cutoff, {STOPS[run]} if run in STOPS else set())
        rows.extend((run, model, load.table_rows(model)) for model in MODELS)
        before, logged = logged, warehouse.count(load.failed_log)
        rows.append((run, "failed_rows", logged - before))
    return spark.createDataFrame(rows, "run bigint, table_name string, row_count bigint")
