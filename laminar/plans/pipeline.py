"""The layered insurance load: raw, silver and gold, with checks, quarantine, gate and audit.

One :class:`LayeredLoad` drives the tables of one :class:`~laminar.plans.warehouse.Warehouse`
through month-end runs. Each step is a small number of Spark jobs; only scalars (batch ids,
run ids, verdict counts) come back to the driver.

Order of one month-end run::

    raw claims   watermark selection -> next batch -> append -> drop previous batch
    raw policies row hash -> merge on policy_id (fails on ambiguous matches)
    raw checks   not null / unique / status set -> stored violations -> failure logs
    sl_claims    audit open -> new batches -> quarantine -> merge -> count gate -> audit close
    sl_policies  audit open -> business hash -> changed rows -> merge -> audit close
    gold         audit open -> policy_summary view -> audit close

Checks and failure capture run before the silver claims load, so rows that fail in this run
are already quarantined when silver reads the log.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from laminar.functions.hashing import with_row_hash
from laminar.functions.rules import CLAIM_STATUSES
from laminar.operators import audit as audit_ops
from laminar.operators.checks import ACCEPTED_VALUES, CHECK_COLUMN, IN_SET, NOT_NULL, UNIQUE, Check, check_verdicts, violations_of
from laminar.operators.incremental import (
    MergeConflictError,
    assign_batch_id,
    duplicate_matches,
    hash_change_detect,
    high_watermark_filter,
    merge_upsert,
    next_batch_id,
    replace_and_insert,
    sync_to_schema,
)
from laminar.operators.latest import claims_latest_state, latest_rows
from laminar.operators.quarantine import (
    FAILED_ROW_LOG_SCHEMA,
    exclude_quarantined,
    failed_row_entries,
    failure_summary,
    still_quarantined,
)
from laminar.operators.reconcile import count_reconcile
from laminar.plans.warehouse import Warehouse
from laminar.session import stored

LOGGER = logging.getLogger(__name__)

# Month-end cutoffs of the replayed runs: run k sees claims received before the k-th cutoff
# and the policy extract dated the day before it.
MONTH_END_CUTOFFS = (
    dt.date(2025, 8, 1),
    dt.date(2025, 9, 1),
    dt.date(2025, 10, 1),
    dt.date(2025, 11, 1),
    dt.date(2025, 12, 1),
    dt.date(2026, 1, 1),
)

# Names the raw tables are logged under in the failed-row log.
RAW_CLAIMS_LOG_NAME = "core_db.ph_raw.raw_claims"
RAW_POLICIES_LOG_NAME = "core_db.ph_raw.raw_policies"
SL_CLAIMS_LOG_NAME = "core_db.ph_sl.sl_claims"
SL_POLICIES_LOG_NAME = "core_db.ph_sl.sl_policies"

POLICY_BUSINESS_COLUMNS = ("policy_id", "customer_id", "policy_type", "start_date", "end_date", "premium_amount")

SL_CLAIMS = audit_ops.AuditedModel("sl_claims", "Raw", "Silver")
SL_POLICIES = audit_ops.AuditedModel("sl_policies", "Raw", "Silver")
POLICY_SUMMARY = audit_ops.AuditedModel("policy_summary", "sl", "Gold")

# Checks of the raw layer; all warn, none stops the load.
RAW_CLAIM_CHECKS = (
    Check("raw_claims_claim_id_not_null", NOT_NULL, "claim_id", "warn"),
    Check("raw_claims_claim_id_unique", UNIQUE, "claim_id", "warn"),
    Check("raw_claims_claim_status_in_set", IN_SET, "claim_status", "warn", CLAIM_STATUSES),
)
RAW_POLICY_CHECKS = (
    Check("raw_policies_policy_id_not_null", NOT_NULL, "policy_id", "warn"),
    Check("raw_policies_policy_id_unique", UNIQUE, "policy_id", "warn"),
)

# Descriptions stored in the catalog with each layer's tables and the gold view.
TABLE_DOCS = {
    "raw_claims": (
        "Newest batch of claim versions as received, numbered by load",
        {
            "claim_id": "Claim; repeats once per version, NULL where the source had none",
            "policy_id": "Policy the claim is made on",
            "claim_status": "Status text as the source wrote it, unchecked",
        },
    ),
    "raw_policies": (
        "Policies from all monthly extracts, each key with its latest row",
        {"policy_id": "Policy; may repeat or be NULL as in the extracts", "policy_type": "Line of business as the source wrote it"},
    ),
    "sl_claims": (
        "Current checked state of every claim that was never quarantined",
        {"claim_id": "Claim; one row each", "policy_id": "Policy the claim is made on"},
    ),
    "sl_policies": ("Business columns of the policies, changed rows merged", {"policy_id": "Policy"}),
}
POLICY_SUMMARY_DESCRIPTION = "Business summary view of policies and claims"
POLICY_SUMMARY_COLUMN_DESCRIPTIONS = {"policy_id": "Joined from policy", "claim_id": "Joined from claims"}
POLICY_SUMMARY_COLUMNS = (*POLICY_BUSINESS_COLUMNS, "claim_id", "claim_date", "claim_amount", "claim_status")

# Checks of the silver layer; a failure is logged as an error.
SILVER_CLAIM_CHECKS = (
    Check("sl_claims_claim_id_not_null", NOT_NULL, "claim_id", "error"),
    Check("sl_claims_claim_id_unique", UNIQUE, "claim_id", "error"),
)
SILVER_POLICY_CHECKS = (
    Check("sl_policies_policy_id_not_null", NOT_NULL, "policy_id", "error"),
    Check("sl_policies_policy_id_unique", UNIQUE, "policy_id", "error"),
    Check("sl_policies_policy_type_in_list", ACCEPTED_VALUES, "policy_type", "error", ("Health", "Life", "Auto")),
)

MODELS = ("raw_claims", "raw_policies", "sl_claims", "sl_policies", "policy_summary")


class CountMismatchError(RuntimeError):
    """The count gate found a row-count mismatch; the run stops after logging it."""


def extract_date_for(cutoff: dt.date) -> dt.date:
    return cutoff - dt.timedelta(days=1)


@dataclass
class Sources:
    """The pipeline's inputs: the claim feed, the policy extracts and the histories it continues."""

    claims: DataFrame
    policies: DataFrame
    failed_rows: DataFrame | None = None
    run_audit: DataFrame | None = None


def start_failed_row_log(wh: Warehouse, name: str, history: DataFrame | None) -> None:
    """Create the failed-row log from earlier entries (rows as JSON text), unless it exists."""
    if wh.exists(name):
        return
    if history is None:
        wh.create_table(name, wh.spark.createDataFrame([], FAILED_ROW_LOG_SCHEMA))
        return
    data = F.try_parse_json("failure_data")
    of_policies = F.lower("table_name").contains("policies")
    key = F.when(of_policies, F.try_variant_get(data, "$.POLICY_ID", "bigint")).otherwise(
        F.try_variant_get(data, "$.CLAIM_ID", "bigint")
    )
    entries = history.withColumns({"failed_key": key, "failure_data": data})
    wh.create_table(name, entries.select(*FAILED_ROW_LOG_SCHEMA.fieldNames()))


class LayeredLoad:
    """Month-end runs of the layered load over one warehouse."""

    def __init__(self, warehouse: Warehouse, sources: Sources):
        self.wh = warehouse
        self.spark: SparkSession = warehouse.spark
        self.sources = sources
        self.raw_claims = warehouse.name("raw", "raw_claims")
        self.raw_policies = warehouse.name("raw", "raw_policies")
        self.sl_claims = warehouse.name("silver", "sl_claims")
        self.sl_policies = warehouse.name("silver", "sl_policies")
        self.policy_summary = warehouse.name("gold", "policy_summary")
        self.failed_log = warehouse.name("audit", "failed_rows")
        self.error_summary = warehouse.name("audit", "error_summary")
        self.count_log = warehouse.name("audit", "record_count_mismatch")
        self.backfilled = warehouse.name("audit", "backfilled_claims")
        self.merged_backfills = warehouse.name("audit", "merged_backfills")
        self.released = warehouse.name("audit", "released_claims")
        self.run_audit = warehouse.name("audit", "run_audit")
        self.opened_runs = warehouse.name("audit", "opened_runs")
        self.closed_runs = warehouse.name("audit", "closed_runs")
        self._init_logs()

    # ------------------------------------------------------------------ logs and audit
    def _init_logs(self) -> None:
        start_failed_row_log(self.wh, self.failed_log, self.sources.failed_rows)
        if not self.wh.exists(self.opened_runs):
            history = self.sources.run_audit
            if history is None:
                history = self.spark.createDataFrame([], audit_ops.AUDIT_SCHEMA)
            history = history.select(*audit_ops.AUDIT_SCHEMA.fieldNames())
            delivered = history.withColumn("writing", F.lit(0).cast("bigint"))
            self.wh.create_table(self.closed_runs, delivered.select(*audit_ops.CLOSING_COLUMNS, "writing").limit(0), partition_by=["writing"])
            self.wh.create_table(self.opened_runs, delivered, partition_by=["writing"])
            columns = [f"coalesce(o.{c}, c.{c}) AS {c}" if c in ("status", "message", "end_ts") else f"o.{c}" for c in history.columns]
            self.wh.publish_view(
                self.run_audit,
                f"SELECT {', '.join(columns)} FROM {self.opened_runs} o LEFT JOIN {self.closed_runs} c "
                "ON o.id = c.id AND o.job_name = c.job_name AND o.stage = c.stage AND o.status IS NULL",
                history.columns,
                "Audited runs: opened rows with what closed them",
                {},
            )

    def open_audit(self, model: audit_ops.AuditedModel) -> int:
        """Append an open audit row; its number is given to no other run, whichever driver opens it."""
        numbers = audit_ops.next_run_numbers(self.spark.table(self.run_audit), model.data_source, model.increment).first()
        run_id = self.wh.reserve_number("runs", numbers["id"])
        self.wh.append_beside_others(self.opened_runs, audit_ops.opened_row(self.spark, run_id, numbers["load_id"], model))
        return run_id

    def close_audit(self, model: audit_ops.AuditedModel, run_id: int, status: str) -> None:
        """Append what closes a run; no stored row is rewritten."""
        run = self.spark.range(1).select(
            F.lit(run_id).cast("bigint").alias("id"), F.lit(model.job_name).alias("job_name"), F.lit(model.stage).alias("stage")
        )
        self.wh.append_beside_others(self.closed_runs, audit_ops.closing_rows(run, status))

    def audited(self, model: audit_ops.AuditedModel, load: Callable[[], None], run_id: int | None = None) -> str:
        """Run one model's load between the opening and closing of its audit row; returns its status.

        Any error closes the row as ``Failed`` and is logged, so that the other models go on. Where
        the process itself is stopped, the row stays open until the load is resumed. ``run_id`` names
        a run that is open already.
        """
        run_id = self.open_audit(model) if run_id is None else run_id
        status = self.guarded(model.job_name, load)
        self.close_audit(model, run_id, status)
        return status

    def guarded(self, name: str, action: Callable[[], object]) -> str:
        """Run one model's action; an error is logged and told by the status, so that others go on."""
        try:
            action()
            return audit_ops.SUCCESS
        except Exception:
            LOGGER.exception("%s failed", name)
            return audit_ops.FAILED

    def step(self, name: str, action: Callable[[], object]) -> None:
        """Run one named step of a month-end run; loads that can be resumed skip finished ones."""
        action()

    def finished(self, step: str) -> bool:
        """Whether an earlier try of the current run has finished a step."""
        return False

    def abandoned_runs(self, model: audit_ops.AuditedModel) -> DataFrame:
        """Runs of this model that were opened here and never closed."""
        rows = self.spark.table(self.run_audit).filter(
            (F.col("job_name") == model.job_name)
            & (F.col("stage") == model.stage)
            & F.col("status").isNull()
            & F.col("id").isNotNull()
        )
        if self.sources.run_audit is not None:
            rows = rows.join(self.sources.run_audit.select("id"), on="id", how="left_anti")
        return rows

    # ------------------------------------------------------------------ raw layer
    def land_raw_claims(self, cutoff: dt.date, retain_previous: bool = False) -> None:
        """Land the claims seen by ``cutoff`` past the raw watermark as the next batch.

        The watermark is a scalar subquery on the raw table, fixed when the append runs. The batch number
        is looked up before: Spark sorts rows by a partition that it does not know yet, and writes those of
        a known one as they come. Unless ``retain_previous``, the batch one below the newest is then dropped.
        """
        seen = self.sources.claims.filter(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
        target = self.wh.read(self.raw_claims)
        rows = high_watermark_filter(seen, target, "last_updated")
        number = self.spark.range(1).select(next_batch_id(target)).first()[0]
        self.wh.append(self.raw_claims, assign_batch_id(rows, number), partition_by=["batch_id"])
        if not retain_previous:
            self.wh.drop_previous_batch(self.raw_claims)
        self.document("raw_claims")

    def load_raw_policies(self, extract_date: dt.date) -> str:
        """Hash the extract's rows and merge them on policy_id.

        Of several rows of one key, the latest updated one replaces what the table holds.
        """
        extract = self.sources.policies.filter(F.col("extract_date") == F.lit(extract_date)).drop("extract_date")
        source = with_row_hash(extract, "safe")
        target = self.wh.read(self.raw_policies)
        merged = source
        if target is not None:
            source = stored(source)  # matched, picked from and inserted: read and hashed once
            winners = latest_rows(source.filter(F.col("policy_id").isNotNull()), "policy_id", ("updated_at", "hash_val"))
            merged = replace_and_insert(target, source, winners, "policy_id")
        self.wh.replace(self.raw_policies, merged, mark=str(extract_date))
        self.document("raw_policies")
        return audit_ops.SUCCESS

    # ------------------------------------------------------------------ checks and failure logs
    def check_table(self, table: str, checks: Sequence[Check], short_name: str, log_name: str, key: str) -> DataFrame:
        """Run checks on a stored table, store their violations, and append both failure logs.

        The violations are written once, as the table's failure table tagged by check; the
        failed-row log and the summary are filled from it. A passing check has no violations, so
        capturing every violation logs exactly the warned and failed checks.
        """
        return self.check_rows(self.spark.table(table), checks, short_name, log_name, key)

    def check_rows(self, rows: DataFrame, checks: Sequence[Check], short_name: str, log_name: str, key: str) -> DataFrame:
        """:meth:`check_table` for some rows of a table, such as one batch."""
        stored_name = self.wh.name("audit", f"{short_name}_check_failures")
        self.wh.create_table(stored_name, violations_of(rows, checks, keep=stored))
        found = self.spark.table(stored_name)
        verdicts = check_verdicts(found, checks, short_name)
        entries = None
        for check in checks:
            broken = found.filter(F.col(CHECK_COLUMN) == check.name).drop(CHECK_COLUMN)
            part = failed_row_entries(broken, log_name, check.column, check.name, check.kind, key)
            entries = part if entries is None else entries.unionByName(part)
        together(
            lambda: self.log(self.failed_log, entries, (F.col("table_name") == log_name), "inserted_at"),
            lambda: self.log(self.error_summary, failure_summary(verdicts), F.col("data_source") == short_name, "insert_ts"),
        )
        return verdicts

    def log(self, table: str, entries: DataFrame, of_table: Column, written_at: str) -> None:
        """Append a checked table's entries to a log. `of_table` and the time column tell them from others."""
        self.wh.append(table, entries)

    def check_raw_claims(self) -> DataFrame:
        return self.check_table(self.raw_claims, RAW_CLAIM_CHECKS, "raw_claims", RAW_CLAIMS_LOG_NAME, "claim_id")

    def check_raw_policies(self) -> DataFrame:
        return self.check_table(self.raw_policies, RAW_POLICY_CHECKS, "raw_policies", RAW_POLICIES_LOG_NAME, "policy_id")

    def check_silver_claims(self) -> DataFrame:
        return self.check_table(self.sl_claims, SILVER_CLAIM_CHECKS, "sl_claims", SL_CLAIMS_LOG_NAME, "claim_id")

    def check_silver_policies(self) -> DataFrame:
        return self.check_table(self.sl_policies, SILVER_POLICY_CHECKS, "sl_policies", SL_POLICIES_LOG_NAME, "policy_id")

    # ------------------------------------------------------------------ silver layer
    def quarantined_claims(self) -> DataFrame:
        """``(claim_id, entries)``: quarantined claims and how often the log names them for raw claims.

        Only the log's key column is read, not the logged rows. A claim that was released is quarantined
        again once the log has more entries of it than it had then.
        """
        log = self.spark.table(self.failed_log).filter(F.lower("table_name") == RAW_CLAIMS_LOG_NAME)
        return still_quarantined(log.select(F.col("failed_key").alias("claim_id")), self.wh.read(self.released), "claim_id")

    def load_silver_claims(self, run_id: int | None = None) -> str:
        """Merge new, unquarantined raw batches into silver claims, if their rows arrive in full.

        Opens and closes its own audit row unless ``run_id`` names one already open.
        """
        return self.audited(SL_CLAIMS, self._merge_silver_claims, run_id)

    def backfill_claims(self, missed: DataFrame) -> str | None:
        """Land claims rows that the watermark missed as one more batch, and carry them into silver.

        Rows that an earlier backfill has landed are left out, copy by copy. Checks, logging and
        quarantine treat the batch alone. It replaces a silver row only with a later one. Returns
        the status of the silver load, or None if there was nothing to load.

        What a batch holds is noted before it is landed, and that silver has it only afterwards. A backfill
        that failed or stopped in between is thus found by its number and finished first.
        """
        noted = self.wh.read(self.backfilled)
        new = missed if noted is None else missed.exceptAll(noted.select(*missed.columns))
        new = new.checkpoint()
        status = None
        for batch in self._open_backfills():
            status = self._backfill(batch)
        if new.isEmpty():
            return status
        batch = max([0, *self._raw_batches(), *self._backfill_batches(self.backfilled)]) + 1
        self.wh.append(self.backfilled, assign_batch_id(new, F.lit(batch)), partition_by=["batch_id"])
        return self._backfill(batch)

    def _raw_batches(self) -> list[int]:
        return self.wh.partition_values(self.raw_claims, "batch_id") if self.wh.exists(self.raw_claims) else []

    def _backfill_batches(self, table: str) -> list[int]:
        return self.wh.partition_values(table, "batch_id") if self.wh.exists(table) else []

    def _open_backfills(self) -> list[int]:
        return sorted(set(self._backfill_batches(self.backfilled)) - set(self._backfill_batches(self.merged_backfills)))

    def _backfill(self, batch: int) -> str:
        """Carry one noted batch into raw claims, unless it is there, and into silver."""

        def load() -> None:
            rows = self.spark.table(self.backfilled).filter(F.col("batch_id") == batch)
            if batch not in self._raw_batches():
                self.wh.append(self.raw_claims, rows, partition_by=["batch_id"])
            arrived = self.spark.table(self.raw_claims).filter(F.col("batch_id") == batch)
            self.check_rows(arrived, RAW_CLAIM_CHECKS, "raw_claims", RAW_CLAIMS_LOG_NAME, "claim_id")
            self._merge_silver_claims(backfill=batch)
            merged = self.spark.range(1).select(F.current_timestamp().alias("merged_at"), F.lit(batch).cast("bigint").alias("batch_id"))
            self.wh.append(self.merged_backfills, merged, partition_by=["batch_id"])

        return self.audited(SL_CLAIMS, load)

    def release_claims(self, cutoff: dt.date) -> str | None:
        """Return quarantined claims to silver whose current state, as received by `cutoff`, has a valid status.

        Their current rows are landed as one more raw batch and replace what silver holds of them. Returns
        the status of the silver load, or None if there was nothing to release. The release is recorded
        last: until then the claims stay quarantined, so one that failed or stopped is done again by the
        next call, with the same rows in silver. Failures logged meanwhile are newer than the release.
        """
        seen = self.sources.claims.filter(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
        valid = claims_latest_state(seen, with_versions=False).filter(F.col("claim_status").isin(*CLAIM_STATUSES))
        ready = stored(valid.join(self.quarantined_claims(), "claim_id"))
        if ready.isEmpty():
            return None

        def load() -> None:
            batch = max([0, *self._raw_batches(), *self._backfill_batches(self.backfilled)]) + 1
            self.wh.append(self.raw_claims, assign_batch_id(ready.drop("entries"), batch), partition_by=["batch_id"])
            self._merge_silver_claims(backfill=batch, released=True)
            self.wh.append(self.released, ready.select("claim_id", "entries"))

        return self.audited(SL_CLAIMS, load)

    def _merge_silver_claims(self, backfill: int | None = None, released: bool = False) -> None:
        """Write the merged table, compare its count with the loaded rows, and only then put it in place.

        Silver takes the columns that raw has now; a new one is NULL on rows loaded earlier. Takes all
        batches above silver's greatest, or only the one that `backfill` names, and of that one only
        rows later than silver's row of their claim. A batch of `released` claims is taken whole, although
        they are still quarantined. Both counts are taken while the rows are written.
        """
        silver = self.wh.read(self.sl_claims)
        raw = self.spark.table(self.raw_claims)
        loaded = F.lit(True)
        if backfill is not None:
            loaded = F.col("batch_id") == backfill
        elif silver is not None:
            bound = int(silver.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0])
            if max(self._raw_batches(), default=0) <= bound:
                return
            loaded = F.col("batch_id") > bound
        # Checked, merged and counted: computed once into the shared folder.
        source = raw.filter(loaded)
        if not released:
            source = exclude_quarantined(source, self.quarantined_claims().select("claim_id"), "claim_id")
        if backfill is not None and not released and silver is not None:
            held = silver.select("claim_id", F.col("last_updated").alias("__held"))
            same = (F.col("__held") >= F.col("last_updated")) | F.col("last_updated").isNull()
            source = source.join(held.withColumnRenamed("claim_id", "__id"), (F.col("claim_id") == F.col("__id")) & same, "left_anti")
        offered, arrived = Observation(), Observation()
        source = stored(source.observe(offered, F.count(F.lit(1)).alias("n")))
        merged = source
        if silver is not None:
            if not duplicate_matches(silver, source, ["claim_id"]).isEmpty():
                raise MergeConflictError("several new rows match one silver claim")
            merged = merge_upsert(sync_to_schema(silver, source.schema), source, ["claim_id"])
        merged = merged.observe(arrived, F.count(F.when(loaded, 1)).alias("n"))

        def gate(written: DataFrame) -> None:
            # A task that runs twice is counted twice, so rows are only counted anew where the numbers differ.
            if offered.get["n"] != arrived.get["n"]:
                self.count_gate(source, written.filter(loaded), "raw_claims", "sl_claims")
            before = None if silver is None else silver.join(source.select("claim_id"), "claim_id", "left_semi")
            self.silver_changing("sl_claims", before, source)

        self.wh.replace(self.sl_claims, merged, bucket_by=["claim_id"], co_partitioned=silver is not None, verify=gate)
        self.document("sl_claims")

    def silver_changing(self, model: str, before: DataFrame | None, after: DataFrame) -> None:
        """Called before a merge result takes a silver table's place, with the rows that it replaces and their new state."""

    def count_gate(self, source: DataFrame, target: DataFrame, source_name: str, target_name: str) -> None:
        """Log a ``Failed`` row and raise when the two row counts differ; a match logs nothing."""
        mismatch = count_reconcile(source, target, source_name, target_name)
        found = mismatch.collect()
        if not found:
            return
        self.wh.append(self.count_log, count_mismatch_rows(mismatch))
        raise CountMismatchError(
            f"row counts of {source_name} and {target_name} differ: {found[0]['record_count_error_msg']}"
        )

    def load_silver_policies(self) -> str:
        """Merge new and changed policies into the silver policies, by key and business hash."""
        return self.audited(SL_POLICIES, self._merge_silver_policies)

    def _merge_silver_policies(self) -> None:
        source = with_row_hash(self.spark.table(self.raw_policies).select(*POLICY_BUSINESS_COLUMNS), "safe")
        silver = self.wh.read(self.sl_policies)
        if silver is None:
            self.wh.replace(self.sl_policies, source, verify=lambda _: self.silver_changing("sl_policies", None, source))
        else:
            # The hash covers the key, so equal hashes mean equal keys, NULL keys included.
            # Checked and merged: computed once into the shared folder.
            changed = stored(hash_change_detect(source, silver, []))
            winners = changed.filter(F.col("policy_id").isNotNull()).distinct()
            if not duplicate_matches(silver, winners, ["policy_id"]).isEmpty():
                raise MergeConflictError("several differing rows match one silver policy")
            held = silver.select("policy_id").distinct()
            known = winners.join(held, "policy_id", "left_semi")
            touched = silver.join(winners.select("policy_id").distinct(), "policy_id", "left_semi").select(*silver.columns)
            self.wh.replace(
                self.sl_policies,
                replace_and_insert(silver, changed, known, "policy_id"),
                verify=lambda _: self.silver_changing("sl_policies", touched, replace_and_insert(touched, changed, known, "policy_id")),
            )
        self.document("sl_policies")

    # ------------------------------------------------------------------ gold layer
    def publish_policy_summary(self) -> str:
        """(Re)create the gold view with its descriptions, between audit open and close."""
        return self.audited(POLICY_SUMMARY, self._publish_policy_summary)

    def _publish_policy_summary(self) -> None:
        """The view joins policies to their claims and adds the policies without any.

        Written as one outer join, a policy with very many claims would land in one task: adaptive
        execution splits its claims only in an inner join.
        """
        policy = ", ".join(f"p.{c}" for c in POLICY_BUSINESS_COLUMNS)
        self.wh.publish_view(
            self.policy_summary,
            f"SELECT {policy}, c.claim_id, c.claim_date, c.claim_amount, c.claim_status "
            f"FROM {self.sl_policies} p JOIN {self.sl_claims} c ON p.policy_id = c.policy_id "
            f"UNION ALL SELECT {policy}, NULL, NULL, NULL, NULL FROM {self.sl_policies} p "
            f"LEFT ANTI JOIN (SELECT DISTINCT policy_id FROM {self.sl_claims}) c ON p.policy_id = c.policy_id",
            POLICY_SUMMARY_COLUMNS,
            POLICY_SUMMARY_DESCRIPTION,
            POLICY_SUMMARY_COLUMN_DESCRIPTIONS,
        )

    # ------------------------------------------------------------------ whole runs
    def run_claims(self, cutoff: dt.date) -> str:
        """One run of the silver claims load: audit open, raw landing, checks, silver, close."""

        def load() -> None:
            self.land_raw_claims(cutoff)
            self.check_raw_claims()
            self._merge_silver_claims()

        return self.audited(SL_CLAIMS, load)

    def run_policies(self, cutoff: dt.date) -> tuple[str, str]:
        raw_status = self.load_raw_policies(extract_date_for(cutoff))
        return raw_status, self.load_silver_policies()

    def run_month_end(self, cutoff: dt.date) -> dict[str, str]:
        """All layers at one cutoff; a failed model leaves its table unchanged and the run goes on.

        The claims chain (raw landing, checks, silver) and the policies chain (raw merge, checks,
        silver) are independent until gold, so they run as concurrent Spark jobs from two
        driver threads; writers of a shared table (logs, audit) are serialised.
        """
        landed = {"status": audit_ops.SUCCESS if self.finished("drop_previous_batch") else audit_ops.FAILED}

        def load_claims() -> None:
            self.step("land_raw_claims", lambda: self.land_raw_claims(cutoff, retain_previous=True))
            self.step("drop_previous_batch", lambda: self.wh.drop_previous_batch(self.raw_claims))
            landed["status"] = audit_ops.SUCCESS
            self.step("check_raw_claims", self.check_raw_claims)
            self.step("merge_sl_claims", self._merge_silver_claims)

        def claims_chain() -> str:
            status = self.audited(SL_CLAIMS, load_claims)
            self.guarded("check_sl_claims", lambda: self.step("check_sl_claims", self.check_silver_claims))
            return status

        def policies_chain() -> tuple[str, str]:
            merge = lambda: self.step("load_raw_policies", lambda: self.load_raw_policies(extract_date_for(cutoff)))
            raw_status = self.guarded("raw_policies", merge)
            self.guarded("check_raw_policies", lambda: self.step("check_raw_policies", self.check_raw_policies))
            return raw_status, self.audited(SL_POLICIES, lambda: self.step("merge_sl_policies", self._merge_silver_policies))

        sl_claims, (raw_policies, sl_policies) = together(claims_chain, policies_chain)
        gold = self.audited(POLICY_SUMMARY, lambda: self.step("publish_policy_summary", self._publish_policy_summary))
        return {
            "raw_claims": landed["status"],
            "raw_policies": raw_policies,
            "sl_claims": sl_claims,
            "sl_policies": sl_policies,
            "policy_summary": gold,
        }

    def resume_claims(self) -> bool:
        """Finish a silver claims load interrupted after its raw landing.

        A raw batch above silver's greatest means the silver step of that run never happened
        (retention keeps only the newest raw batch, so it must be loaded before the next
        landing). Runs left open by this load are closed as ``Failed``; the pending batch is
        then checked, captured and merged under a new audit row. Returns whether work was pending.
        """
        self.wh.append_beside_others(self.closed_runs, audit_ops.closing_rows(self.abandoned_runs(SL_CLAIMS), audit_ops.FAILED).checkpoint())
        if not self.wh.exists(self.raw_claims):
            return False
        raw_batches = self.wh.partition_values(self.raw_claims, "batch_id")
        silver = self.wh.read(self.sl_claims)
        silver_max = 0 if silver is None else (silver.agg(F.max("batch_id")).first()[0] or 0)
        if not raw_batches or max(raw_batches) <= silver_max:
            return False
        self.check_raw_claims()
        self.load_silver_claims()
        return True

    def full_refresh_claims(self, cutoff: dt.date) -> str:
        """Drop raw and silver claims and rebuild them in one first run at ``cutoff``."""
        self.wh.drop(self.raw_claims)
        self.wh.drop(self.sl_claims)
        return self.run_claims(cutoff)

    def document(self, model: str) -> None:
        """Store the model's table and column descriptions (a rewrite replaces the catalog entry)."""
        description, columns = TABLE_DOCS[model]
        self.wh.describe(getattr(self, model), description, columns)

    def table_rows(self, model: str) -> int:
        return self.wh.count(getattr(self, model))


def together(*steps: Callable[[], object]) -> list[object]:
    """Run independent steps as concurrent Spark jobs; re-raises the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def count_mismatch_rows(mismatch: DataFrame) -> DataFrame:
    """Count-mismatch log rows for a reconciliation mismatch: status ``Failed``, user and time."""
    return mismatch.select(
        F.col("source_table_name").alias("source_tbl_name"),
        F.col("target_table_name").alias("target_tbl_name"),
        F.col("record_count_error_msg").alias("failure_error"),
        F.lit(audit_ops.FAILED).alias("status"),
        F.expr("current_user()").alias("last_modified_user_name"),
        F.current_timestamp().alias("last_modified_time"),
    )


def replay(load: LayeredLoad, cutoffs: Iterable[dt.date] = MONTH_END_CUTOFFS) -> list[dict[str, str]]:
    return [load.run_month_end(c) for c in cutoffs]
