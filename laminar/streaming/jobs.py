"""Streaming jobs over the given tables, delivered the way a feed would deliver them.

The claims arrive one month of receipt at a time and the policies one extract at a time. Each
delivery is written into a landing folder by Spark's ordinary parallel writer; the stream is then
started, takes everything that has arrived as one micro-batch, and stops. So every delivery is also
a restart from the job's own progress record.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.plans.warehouse import Warehouse
from laminar.session import work_root
from laminar.sources.tables import read_claims, read_failed_rows, read_policies
from laminar.streaming import claims_stream as cs
from laminar.streaming import policy_stream as ps


def claims_by_month(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """The claims of each month of receipt in turn; only the list of months reaches the driver."""
    claims = read_claims(spark, data_dir)
    months = claims.select(F.trunc("received_at", "month").alias("month")).distinct().orderBy("month").collect()
    for (month,) in months:
        start = F.lit(month).cast("timestamp_ntz")
        end = F.add_months(F.lit(month), 1).cast("timestamp_ntz")
        yield claims.filter((F.col("received_at") >= start) & (F.col("received_at") < end))


def policies_by_extract(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    policies = read_policies(spark, data_dir)
    for (date,) in policies.select("extract_date").distinct().orderBy("extract_date").collect():
        yield policies.filter(F.col("extract_date") == F.lit(date))


def stream_deliveries(
    deliveries: Iterator[DataFrame],
    feed: Callable[[SparkSession, str], DataFrame],
    sink: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Land each delivery and run the stream on what has arrived; returns the sink's result."""
    spark = sink.wh.spark
    folder = f"{work_root(spark)}/stream-{uuid.uuid4().hex}"
    for delivery in deliveries:
        delivery.write.mode("append").parquet(f"{folder}/landing")
        cs.run_available(feed(spark, f"{folder}/landing"), sink, f"{folder}/progress")
    return sink.result()


def claims_stream_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claims row landed once, numbered by micro-batch."""
    return stream_deliveries(claims_by_month(spark, data_dir), cs.claims_feed, cs.ClaimsLanding(Warehouse.create(spark)))


def claims_stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every claim, kept up to date as claims arrive."""
    return stream_deliveries(claims_by_month(spark, data_dir), cs.claims_feed, cs.LatestState(Warehouse.create(spark)))


def claims_stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows that arrived more than two days after their last update."""
    return stream_deliveries(claims_by_month(spark, data_dir), cs.claims_feed, cs.LateRowSplit(Warehouse.create(spark)))


def claims_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first arrival of each distinct claim version."""
    return stream_deliveries(claims_by_month(spark, data_dir), cs.claims_feed, cs.FirstArrivals(Warehouse.create(spark)))


def claims_stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every claim that neither the log's history nor the stream quarantines."""
    sink = cs.StreamQuarantine(Warehouse.create(spark), read_failed_rows(spark, data_dir))
    return stream_deliveries(claims_by_month(spark, data_dir), cs.claims_feed, sink)


def claims_stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and check violations per day of receipt."""
    return stream_deliveries(claims_by_month(spark, data_dir), cs.claims_feed, cs.DailyCounts(Warehouse.create(spark)))


def policy_extract_stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New or changed policies of each arriving extract."""
    return stream_deliveries(policies_by_extract(spark, data_dir), ps.extract_feed, ps.ExtractChanges(Warehouse.create(spark)))


# Reference SQL (DuckDB dialect, over views named after the tables) for the streamed results.

_LATEST = """
SELECT claim_id, policy_id, claim_amount, claim_date, claim_status, last_updated, received_at, loss_cause, claim_notes
FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY last_updated DESC, received_at DESC,
             claim_amount DESC NULLS LAST, claim_status DESC NULLS LAST, policy_id DESC NULLS LAST,
             claim_date DESC NULLS LAST, loss_cause DESC NULLS LAST, claim_notes DESC NULLS LAST) AS rn
      FROM claims WHERE claim_id IS NOT NULL AND last_updated IS NOT NULL)
WHERE rn = 1
"""

CLAIMS_STREAM_LATEST_STATE_SQL = _LATEST

CLAIMS_STREAM_QUALITY_COUNTS_SQL = """
SELECT CAST(received_at AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE claim_id IS NULL) AS null_claim_id,
       count(*) FILTER (WHERE claim_status IS NULL OR claim_status NOT IN ('Approved', 'Pending', 'Rejected')) AS bad_status,
       count(*) FILTER (WHERE last_updated IS NULL) AS null_last_updated
FROM claims GROUP BY 1
"""

CLAIMS_STREAM_LATE_ROWS_SQL = """
SELECT *, (epoch_us(received_at) - epoch_us(last_updated)) / 3600000000.0 AS delay_hours
FROM claims
WHERE last_updated IS NOT NULL AND (epoch_us(received_at) - epoch_us(last_updated)) > 48 * 3600000000
"""

CLAIMS_STREAM_DEDUP_SQL = """
SELECT claim_id, policy_id, claim_amount, claim_date, claim_status, last_updated, min(received_at) AS received_at,
       loss_cause, claim_notes
FROM claims
GROUP BY claim_id, policy_id, claim_amount, claim_date, claim_status, last_updated, loss_cause, claim_notes
"""

CLAIMS_STREAM_QUARANTINE_SQL = f"""
WITH q AS (
  SELECT TRY_CAST(json_extract_string(failure_data, '$.CLAIM_ID') AS BIGINT) AS claim_id FROM failed_rows
  WHERE lower(table_name) = 'core_db.ph_raw.raw_claims'
  UNION
  SELECT claim_id FROM claims WHERE claim_status IS NULL OR claim_status NOT IN ('Approved', 'Pending', 'Rejected')
)
SELECT * FROM ({_LATEST}) WHERE claim_id NOT IN (SELECT claim_id FROM q WHERE claim_id IS NOT NULL)
"""
