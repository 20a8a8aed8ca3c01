"""The monthly reserve report: how the amount of pending claims moves from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laminar.operators.latest import CLAIM_VERSION_ORDER
from laminar.sources.tables import read_claims

FIRST_MONTH, LAST_MONTH = dt.date(2024, 1, 1), dt.date(2025, 12, 1)
PENDING = "Pending"
MOVEMENTS = ("reported", "reopened", "restated", "approved", "rejected", "closed_otherwise")


def monthly_states(claims: DataFrame) -> DataFrame:
    """``(claim_id, month, status, amount)``: the last state of each claim in every month that changed it.

    A state holds until the claim's next row, so months without a change need none. The pick is a partially
    aggregated maximum.
    """
    rows = claims.filter(F.col("claim_id").isNotNull() & F.col("last_updated").isNotNull())
    month = F.trunc("last_updated", "month").alias("month")
    last = rows.groupBy("claim_id", month).agg(F.max(F.struct(*CLAIM_VERSION_ORDER)).alias("last"))
    return last.select(
        "claim_id", "month", F.col("last.claim_status").alias("status"), F.coalesce("last.claim_amount", F.lit(0)).alias("amount")
    )


def pending_movements(states: DataFrame) -> DataFrame:
    """Per month, what came to and left the amount of pending claims, by cause."""
    by_claim = Window.partitionBy("claim_id").orderBy("month")
    moved = states.withColumns(
        {
            "was_known": F.lag("month").over(by_claim).isNotNull(),
            "old_status": F.lag("status").over(by_claim),
            "old": F.lag("amount").over(by_claim),
            "pending": F.col("status").eqNullSafe(PENDING),
        }
    ).withColumn("was_pending", F.col("old_status").eqNullSafe(PENDING))
    now, then, known = F.col("pending"), F.col("was_pending"), F.col("was_known")
    left = then & ~now
    closed = F.coalesce(F.col("status").isin("Approved", "Rejected"), F.lit(False))
    causes: dict[str, tuple[Column, Column]] = {
        "reported": (now & ~known, F.col("amount")),
        "reopened": (now & known & ~then, F.col("amount")),
        "restated": (now & then, F.col("amount") - F.col("old")),
        "approved": (left & F.col("status").eqNullSafe("Approved"), F.col("old")),
        "rejected": (left & F.col("status").eqNullSafe("Rejected"), F.col("old")),
        "closed_otherwise": (left & ~closed, F.col("old")),
    }
    return moved.groupBy("month").agg(*[F.sum(F.when(fits, amount)).alias(cause) for cause, (fits, amount) in causes.items()])


def outstanding_claims_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount of pending claims at the start and end of each month of 2024 and 2025, and what moved it."""
    movements = pending_movements(monthly_states(read_claims(spark, data_dir)))
    months = spark.range(1).select(F.explode(F.sequence(F.lit(FIRST_MONTH), F.lit(LAST_MONTH), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    whole = months.join(movements, "month", "full_outer").withColumns({m: F.coalesce(m, F.lit(0)).cast("decimal(38,2)") for m in MOVEMENTS})
    gained = F.col("reported") + F.col("reopened") + F.col("restated") - F.col("approved") - F.col("rejected") - F.col("closed_otherwise")
    # One row a month: the running total is small.
    closing = whole.withColumn("closing", F.sum(gained).over(Window.orderBy("month")).cast("decimal(38,2)"))
    opening = (F.col("closing") - gained).cast("decimal(38,2)").alias("opening")
    return closing.filter(F.col("month").between(F.lit(FIRST_MONTH), F.lit(LAST_MONTH))).select("month", opening, *MOVEMENTS, "closing")


def claims_settlement_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarter of report, the estimated share of claims still open after each number of days.

    A claim counts from its first row to its first approval or rejection. One that has neither by the end of
    2025 counts as open for the days until then and no longer, so young claims do not pass for slow ones (the
    Kaplan-Meier estimate). Claims are reduced to counts per quarter and duration before the windows.
    """
    end = F.add_months(F.lit(LAST_MONTH), 1)
    rows = read_claims(spark, data_dir).filter(F.col("claim_id").isNotNull() & (F.col("last_updated") < end.cast("timestamp_ntz")))
    day = F.to_date("last_updated")
    settled_on = F.min(F.when(F.col("claim_status").isin("Approved", "Rejected"), day))
    claims = rows.groupBy("claim_id").agg(F.min(day).alias("reported"), settled_on.alias("settled_on"))
    last_day = F.date_sub(end, 1)
    counts = claims.groupBy(
        F.to_date(F.date_trunc("quarter", "reported")).alias("quarter"),
        F.date_diff(F.coalesce("settled_on", last_day), "reported").cast("bigint").alias("days"),
    ).agg(F.count(F.lit(1)).alias("claims"), F.count("settled_on").alias("settled"))
    at_least = Window.partitionBy("quarter").orderBy(F.desc("days"))
    up_to = Window.partitionBy("quarter").orderBy("days")
    settling = counts.withColumn("at_risk", F.sum("claims").over(at_least)).filter("settled > 0")
    everyone = F.col("settled") == F.col("at_risk")  # the logarithm of a share of 0 does not exist
    kept = F.when(~everyone, F.log1p(-F.col("settled") / F.col("at_risk")))
    open_share = F.when(everyone, 0.0).otherwise(F.exp(F.sum(kept).over(up_to)))
    return settling.select("quarter", "days", "at_risk", "settled", open_share.alias("open_share"))


# Reference SQL (DuckDB dialect, over views named after the tables) stating what the job returns: it takes
# every claim's state at every month's end and compares neighbouring months.
OUTSTANDING_CLAIMS_ROLLFORWARD_SQL = """
WITH months AS (SELECT unnest(generate_series(DATE '2023-12-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month),
v AS (
  SELECT m.month, c.claim_id, c.claim_status, coalesce(c.claim_amount, 0) AS amount,
         row_number() OVER (PARTITION BY m.month, c.claim_id ORDER BY last_updated DESC, received_at DESC, claim_amount DESC NULLS LAST,
           claim_status DESC NULLS LAST) AS rn
  FROM months m JOIN claims c ON c.last_updated < m.month + INTERVAL 1 MONTH
  WHERE c.claim_id IS NOT NULL
),
s AS (SELECT month, claim_id, claim_status, coalesce(claim_status = 'Pending', false) AS pending, amount FROM v WHERE rn = 1),
b AS (
  SELECT n.month, n.claim_status, n.pending, n.amount, o.claim_id IS NOT NULL AS known, coalesce(o.pending, false) AS was, coalesce(o.amount, 0) AS old
  FROM s n LEFT JOIN s o ON o.claim_id = n.claim_id AND o.month = n.month - INTERVAL 1 MONTH
)
SELECT m.month,
  CAST(coalesce(sum(old) FILTER (WHERE was), 0) AS DECIMAL(38,2)) AS opening,
  CAST(coalesce(sum(amount) FILTER (WHERE pending AND NOT known), 0) AS DECIMAL(38,2)) AS reported,
  CAST(coalesce(sum(amount) FILTER (WHERE pending AND known AND NOT was), 0) AS DECIMAL(38,2)) AS reopened,
  CAST(coalesce(sum(amount - old) FILTER (WHERE pending AND was), 0) AS DECIMAL(38,2)) AS restated,
  CAST(coalesce(sum(old) FILTER (WHERE was AND claim_status = 'Approved'), 0) AS DECIMAL(38,2)) AS approved,
  CAST(coalesce(sum(old) FILTER (WHERE was AND claim_status = 'Rejected'), 0) AS DECIMAL(38,2)) AS rejected,
  CAST(coalesce(sum(old) FILTER (WHERE was AND NOT pending AND coalesce(claim_status NOT IN ('Approved', 'Rejected'), true)), 0) AS DECIMAL(38,2)) AS closed_otherwise,
  CAST(coalesce(sum(amount) FILTER (WHERE pending), 0) AS DECIMAL(38,2)) AS closing
FROM months m LEFT JOIN b ON b.month = m.month WHERE m.month >= DATE '2024-01-01' GROUP BY m.month
"""

CLAIMS_SETTLEMENT_CURVE_SQL = """
WITH per_claim AS (
    SELECT min(last_updated)::DATE AS reported,
           (min(last_updated) FILTER (WHERE claim_status IN ('Approved', 'Rejected')))::DATE AS settled_on
    FROM claims WHERE claim_id IS NOT NULL AND last_updated < TIMESTAMP '2026-01-01'
    GROUP BY claim_id
), timed AS (
    SELECT date_trunc('quarter', reported)::DATE AS quarter, settled_on,
           date_diff('day', reported, coalesce(settled_on, DATE '2025-12-31')) AS days
    FROM per_claim
), settling AS (
    SELECT quarter, days, count(*) AS settled FROM timed WHERE settled_on IS NOT NULL GROUP BY ALL
), risked AS (
    SELECT s.quarter, s.days, count(*) AS at_risk, any_value(s.settled) AS settled
    FROM settling s JOIN timed t ON t.quarter = s.quarter AND t.days >= s.days GROUP BY s.quarter, s.days
)
SELECT quarter, days, at_risk, settled,
       product(1 - settled / at_risk) OVER (PARTITION BY quarter ORDER BY days) AS open_share
FROM risked
"""
