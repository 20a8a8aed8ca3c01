"""Structured Streaming jobs over the claim feed.

The feed is a folder where Parquet files of claims arrive in received_at order; it is read
with the declared claims schema, and each run takes all files that have arrived since the last
one as one micro-batch. Every sink is a ``foreachBatch`` writer into warehouse tables and every query
keeps its progress in a checkpoint folder, so a stopped query restarts where it left off.

``foreachBatch`` may run a micro-batch again after a failure, so each writer is idempotent:
appends go to the partition of the micro-batch's epoch and overwrite it, and state tables are
merged with a rule (the greatest version wins) that gives the same result when repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laminar.functions.hashing import safe_row_hash
from laminar.functions.rules import CLAIM_STATUSES, outside_values
from laminar.operators.checks import IN_SET
from laminar.operators.latest import CLAIM_VERSION_ORDER, claims_latest_state
from laminar.operators.quarantine import failed_row_entries
from laminar.plans.pipeline import RAW_CLAIMS_LOG_NAME, start_failed_row_log
from laminar.plans.warehouse import Warehouse
from laminar.sources.tables import CLAIMS_SCHEMA

CLAIM_COLUMNS = tuple(CLAIMS_SCHEMA.fieldNames())


def claims_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The claim feed as a stream of the files arriving in ``landing_dir``."""
    return spark.readStream.schema(CLAIMS_SCHEMA).parquet(landing_dir)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Process everything that has arrived as one micro-batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def write_epoch(wh: Warehouse, table: str, rows: DataFrame, epoch: int, bucket_by: tuple[str, ...] = ()) -> None:
    """Write a micro-batch's rows as partition ``epoch`` of ``table``, replacing an earlier attempt.

    ``INSERT OVERWRITE ... PARTITION (epoch = n)`` replaces that one partition and nothing else.
    With ``bucket_by`` the table is bucketed on those columns across all its partitions, and the
    rows are hash-partitioned on them first so that each bucket gets one file per micro-batch.
    """
    if not wh.exists(table):
        empty = rows.withColumn("epoch", F.lit(epoch).cast("bigint")).limit(0)
        wh.append(table, empty, partition_by=["epoch"], bucket_by=bucket_by)
    if bucket_by:
        rows = rows.repartition(wh.buckets, *bucket_by)
    columns = [c for c in wh.spark.table(table).columns if c != "epoch"]
    session = rows.sparkSession
    view = f"epoch_rows_{uuid.uuid4().hex[:12]}"
    rows.select(*columns).createOrReplaceTempView(view)
    try:
        session.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (epoch = {int(epoch)}) SELECT * FROM {view}")
    finally:
        session.catalog.dropTempView(view)


# ---------------------------------------------------------------- landing


class ClaimsLanding:
    """Append every arriving row once to the raw table, with batch_id = micro-batch epoch + 1."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.table = wh.name("raw", "raw_claims_stream")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        write_epoch(self.wh, self.table, batch, epoch)

    def result(self) -> DataFrame:
        landed = self.wh.spark.table(self.table)
        return landed.select((F.col("epoch") + 1).alias("batch_id"), *CLAIM_COLUMNS)


# ---------------------------------------------------------------- current state


def newer_versions(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Current state after ``arriving`` rows: per claim the greater version by the claim order.

    The micro-batch is first reduced to one row per claim; it is then full-outer joined with the
    state table on claim_id. The state table is bucketed on claim_id, so only the micro-batch is
    shuffled and the result keeps the table's bucket layout.
    """
    latest = claims_latest_state(arriving, with_versions=False)
    if current is None:
        return latest
    order = [c for c in CLAIM_VERSION_ORDER]

    def version(alias: str) -> F.Column:
        return F.struct(*[F.col(f"{alias}.{c}") for c in order])

    joined = current.select(*CLAIM_COLUMNS).alias("s").join(
        latest.alias("n"), F.col("s.claim_id") == F.col("n.claim_id"), "full_outer"
    )
    take_new = F.col("s.claim_id").isNull() | (F.col("n.claim_id").isNotNull() & (version("n") > version("s")))
    return joined.select(
        *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in CLAIM_COLUMNS]
    )


class LatestState:
    """Keep one row per claim: a row replaces the stored one only if it is a greater version.

    Taking the greater version is idempotent, so a repeated micro-batch changes nothing.
    """

    def __init__(self, wh: Warehouse, name: str = "claims_current"):
        self.wh = wh
        self.table = wh.name("silver", name)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        current = self.wh.read(self.table)
        if current is None:
            self.wh.create_table(self.table, newer_versions(None, batch), bucket_by=["claim_id"])
        else:
            self.wh.replace(self.table, newer_versions(current, batch), bucket_by=["claim_id"], co_partitioned=True)

    def result(self) -> DataFrame:
        return self.wh.spark.table(self.table).select(*CLAIM_COLUMNS)


# ---------------------------------------------------------------- quality counts


class DailyCounts:
    """Count check violations per day of receipt.

    Each micro-batch stores its own counts per day, and reading sums them up. So a day is counted in
    full however late its last rows arrive, and a repeated micro-batch replaces its earlier counts.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.table = wh.name("audit", "claims_daily_quality")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        bad_status = outside_values(F.col("claim_status"), CLAIM_STATUSES, null_passes=False)
        counts = batch.groupBy(F.to_date("received_at").alias("day")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("claim_id").isNull()).alias("null_claim_id"),
            F.count_if(bad_status).alias("bad_status"),
            F.count_if(F.col("last_updated").isNull()).alias("null_last_updated"),
        )
        write_epoch(self.wh, self.table, counts, epoch)

    def result(self) -> DataFrame:
        names = ("rows", "null_claim_id", "bad_status", "null_last_updated")
        return self.wh.spark.table(self.table).groupBy("day").agg(*[F.sum(n).alias(n) for n in names])


# ---------------------------------------------------------------- late rows

# Delay after last_updated beyond which an arriving row is late.
LATE_AFTER_HOURS = 48


def delay_hours() -> F.Column:
    """Hours from last_updated to received_at, by the clock of the source system.

    Both are times without a zone; their difference is an interval, so that no change to or from
    summer time in the session's zone gets into it.
    """
    delay = F.col("received_at") - F.col("last_updated")
    days, hours, minutes, seconds = (F.extract(F.lit(part), delay) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    micros = ((days.cast("bigint") * 24 + hours) * 60 + minutes) * 60_000_000 + (seconds * 1_000_000).cast("bigint")
    return micros / F.lit(3_600_000_000.0)


class LateRowSplit:
    """Send rows arriving more than the allowed delay after last_updated to a late-row table;
    the others go on to the raw table."""

    def __init__(self, wh: Warehouse, late_after_hours: float = LATE_AFTER_HOURS):
        self.wh = wh
        self.limit = late_after_hours
        self.late = wh.name("audit", "claims_late_rows")
        self.on_time = wh.name("raw", "raw_claims_on_time")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        marked = batch.withColumn("delay_hours", delay_hours().cast("double"))
        is_late = F.col("last_updated").isNotNull() & (F.col("delay_hours") > self.limit)
        write_epoch(self.wh, self.late, marked.filter(is_late), epoch)
        write_epoch(self.wh, self.on_time, marked.filter(~F.coalesce(is_late, F.lit(False))).drop("delay_hours"), epoch)

    def result(self) -> DataFrame:
        return self.wh.spark.table(self.late).select(*CLAIM_COLUMNS, "delay_hours")


# ---------------------------------------------------------------- resent copies

VERSION_COLUMNS = tuple(c for c in CLAIM_COLUMNS if c != "received_at")


class FirstArrivals:
    """Keep the first arrival of each distinct claim version (all columns but received_at).

    Each micro-batch stores its own versions, copies collapsed to their earliest received_at, and reading
    takes each version from the first micro-batch that has it. So a micro-batch costs no more when much
    is stored already. The versions are bucketed on a NULL-safe hash of their columns, so reading
    compares them column by column, NULLs equal, without a shuffle.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.table = wh.name("silver", "claims_versions")

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        first = batch.groupBy(*VERSION_COLUMNS).agg(F.min("received_at").alias("received_at"))
        keyed = first.withColumn("version_hash", safe_row_hash([F.col(c) for c in VERSION_COLUMNS]))
        write_epoch(self.wh, self.table, keyed, epoch, bucket_by=("version_hash",))

    def result(self) -> DataFrame:
        earliest = F.min(F.struct("epoch", "received_at")).alias("earliest")
        versions = self.wh.spark.table(self.table).groupBy("version_hash", *VERSION_COLUMNS).agg(earliest)
        return versions.withColumn("received_at", F.col("earliest.received_at")).select(*CLAIM_COLUMNS)


# ---------------------------------------------------------------- quarantine into silver


class StreamQuarantine:
    """Stream claims into silver, excluding quarantined keys.

    A key is quarantined when the failed-row log (history included) names it for raw claims,
    or when any streamed row of it fails the status check; such rows go to the same log as they
    arrive, with the micro-batch they came in. Silver is a view: the current state of every claim
    minus quarantined keys. So a claim leaves silver as soon as it becomes quarantined, a corrected
    later row does not bring it back, and no table is rewritten for it.
    """

    CHECK = "claims_stream_claim_status_in_set"

    def __init__(self, wh: Warehouse, history: DataFrame | None):
        self.wh = wh
        self.state = LatestState(wh, "claims_current_all")
        self.log = wh.name("audit", "failed_rows")
        self.silver = wh.name("silver", "sl_claims_stream")
        start_failed_row_log(wh, self.log, history)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        log = self.wh.spark.table(self.log)
        if "epoch" not in log.columns or log.filter((F.col("epoch") == epoch) & (F.col("error_des") == self.CHECK)).isEmpty():
            failing = batch.filter(outside_values(F.col("claim_status"), CLAIM_STATUSES, null_passes=False))
            entries = failed_row_entries(failing, RAW_CLAIMS_LOG_NAME, "claim_status", self.CHECK, IN_SET, "claim_id")
            self.wh.append(self.log, entries.withColumn("epoch", F.lit(epoch).cast("bigint")))
        self.state(batch, epoch)
        self.wh.publish_view(
            self.silver,
            f"SELECT {', '.join(f's.{c}' for c in CLAIM_COLUMNS)} FROM {self.state.table} s LEFT ANTI JOIN "
            f"(SELECT DISTINCT failed_key FROM {self.log} WHERE lower(table_name) = '{RAW_CLAIMS_LOG_NAME}') q "
            "ON s.claim_id = q.failed_key",
            CLAIM_COLUMNS,
            "Current state of the streamed claims that are not quarantined",
            {},
        )

    def result(self) -> DataFrame:
        return self.wh.spark.table(self.silver).select(*CLAIM_COLUMNS)
