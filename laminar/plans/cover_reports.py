"""Reports that set claims against the cover and premium of their policies, and against time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laminar.operators.latest import CLAIM_VERSION_ORDER, latest_rows
from laminar.operators.latest import claims_latest_state as latest_state
from laminar.sources.tables import read_claims, read_policies


def claims_outside_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims whose date of loss lies on no day that their policy covers, and by how many days.

    A policy's periods are its rows in the latest extract that holds it, so policies that are gone
    from later extracts count too. An open end covers all later days; a missing start, or an end
    before the start, covers none.
    """
    policies = read_policies(spark, data_dir).filter("policy_id IS NOT NULL")
    newest = policies.groupBy("policy_id").agg(F.max("extract_date").alias("extract_date"))
    periods = policies.join(newest, ["policy_id", "extract_date"]).select("policy_id", "start_date", "end_date").distinct()
    claims = latest_state(read_claims(spark, data_dir), with_versions=False).filter("claim_date IS NOT NULL")
    gap = F.when(
        F.col("start_date").isNotNull() & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))),
        F.greatest(
            F.datediff("start_date", "claim_date"), F.coalesce(F.datediff("claim_date", "end_date"), F.lit(0)), F.lit(0)
        ),
    )
    columns = ["claim_id", "policy_id", "claim_date", "claim_amount", "claim_status"]
    return (
        claims.join(periods, "policy_id")
        .groupBy(*columns)
        .agg(F.min(gap).cast("bigint").alias("days_outside"))
        .filter("days_outside IS NULL OR days_outside > 0")
    )


FIRST_MONTH, LAST_MONTH = dt.date(2024, 1, 1), dt.date(2025, 12, 1)


def earned_premium_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium earned and claims approved per month and policy type, from January 2024 to December 2025.

    Every covered day earns a 365th of the yearly premium. Approved claims count in the month of
    the loss. Premium days and claims are summed up together, in one grouping.
    """
    order = ("extract_date", "updated_at", "premium_amount", "policy_type", "start_date", "end_date")
    policies = read_policies(spark, data_dir).filter("policy_id IS NOT NULL").select("policy_id", *order)
    records = latest_rows(policies, "policy_id", order)
    end_of_time = F.last_day(F.lit(LAST_MONTH))
    covered = records.filter("start_date IS NOT NULL").select(
        "policy_type",
        "premium_amount",
        F.greatest("start_date", F.lit(FIRST_MONTH)).alias("first_day"),
        F.least("end_date", end_of_time).alias("last_day"),
    ).filter("first_day <= last_day")
    months = covered.withColumn("month", F.explode(F.sequence(F.trunc("first_day", "month"), "last_day", F.expr("INTERVAL 1 MONTH"))))
    days = F.datediff(F.least("last_day", F.last_day("month")), F.greatest("first_day", "month")) + 1
    earned = months.select(
        "month",
        "policy_type",
        (F.coalesce("premium_amount", F.lit(0)) * days).cast("decimal(28,2)").alias("premium_days"),
        F.lit(None).cast("decimal(18,2)").alias("amount"),
    )
    approved = (
        latest_state(read_claims(spark, data_dir), with_versions=False)
        .filter(F.col("claim_status") == "Approved")
        .join(records.select("policy_id", "policy_type"), "policy_id")
        .select(
            F.trunc("claim_date", "month").alias("month"),
            "policy_type",
            F.lit(None).cast("decimal(28,2)").alias("premium_days"),
            F.col("claim_amount").alias("amount"),
        )
        .filter(F.col("month").between(F.lit(FIRST_MONTH), F.lit(LAST_MONTH)))
    )
    sums = earned.unionByName(approved).groupBy("month", "policy_type").agg(
        (F.coalesce(F.sum("premium_days"), F.lit(0)).cast("double") / 365).alias("earned_premium"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("approved_amount"),
    )
    ratio = F.when(F.col("earned_premium") != 0, F.col("approved_amount").cast("double") / F.col("earned_premium"))
    return sums.withColumn("loss_ratio", ratio)


QUARTERS = tuple(dt.date(2024 + q // 4, 3 * (q % 4) + 1, 1) for q in range(9))


def claims_development_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed amount per loss quarter and age in quarters, with the ages still to come projected.

    One grouping by claim finds its state at the end of every quarter. The 36 known sums are then
    carried on: each age grows by the factor that the quarters known at that age have shown.
    """
    state = F.struct(*[F.col(c) for c in CLAIM_VERSION_ORDER])
    claims = read_claims(spark, data_dir).filter("claim_id IS NOT NULL AND last_updated IS NOT NULL")
    ends = QUARTERS[1:]
    states = claims.groupBy("claim_id").agg(
        *[F.max(F.when(F.col("last_updated") < F.lit(end).cast("timestamp_ntz"), state)).alias(f"q{i}") for i, end in enumerate(ends)]
    )
    valued = states.select(F.posexplode(F.array(*[f"q{i}" for i in range(len(ends))])).alias("valued", "state")).filter(
        "state IS NOT NULL AND NOT (state.claim_status <=> 'Rejected')"
    )
    sums = valued.groupBy("valued", F.trunc("state.claim_date", "quarter").alias("quarter")).agg(F.sum("state.claim_amount").alias("amount"))
    known = {(r.quarter, r.valued): float(r.amount or 0) for r in sums.filter(F.col("quarter").isin(*QUARTERS[:-1])).collect()}

    count = len(ends)
    incurred = {(q, age): known.get((QUARTERS[q], q + age), 0.0) for q in range(count) for age in range(count - q)}
    rows = []
    for age in range(count):
        before = sum(incurred[q, age - 1] for q in range(count - age)) if age else 0.0
        factor = sum(incurred[q, age] for q in range(count - age)) / before if before else 1.0
        for q in range(count):
            projected = q + age >= count
            if projected:
                incurred[q, age] = incurred[q, age - 1] * factor
            rows.append((QUARTERS[q], age, projected, incurred[q, age]))
    return spark.createDataFrame(rows, "loss_quarter date, age bigint, projected boolean, incurred double")


# Reference SQL (DuckDB dialect, over views named after the tables) stating what each report returns.

_CURRENT_SQL = """
SELECT * FROM claims WHERE claim_id IS NOT NULL AND last_updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY last_updated DESC, received_at DESC,
  claim_amount DESC NULLS LAST, claim_status DESC NULLS LAST, policy_id DESC NULLS LAST,
  claim_date DESC NULLS LAST, loss_cause DESC NULLS LAST, claim_notes DESC NULLS LAST) = 1
"""

CLAIMS_OUTSIDE_COVER_SQL = f"""
WITH c AS ({_CURRENT_SQL}),
p AS (SELECT * FROM policies WHERE policy_id IS NOT NULL QUALIFY extract_date = max(extract_date) OVER (PARTITION BY policy_id)),
g AS (
  SELECT c.claim_id, c.policy_id, c.claim_date, c.claim_amount, c.claim_status,
         CASE WHEN p.start_date IS NULL OR p.end_date < p.start_date THEN NULL
              WHEN c.claim_date < p.start_date THEN p.start_date - c.claim_date
              WHEN c.claim_date > p.end_date THEN c.claim_date - p.end_date ELSE 0 END AS gap
  FROM c JOIN p ON c.policy_id = p.policy_id WHERE c.claim_date IS NOT NULL
)
SELECT claim_id, policy_id, claim_date, claim_amount, claim_status, CAST(min(gap) AS BIGINT) AS days_outside
FROM g GROUP BY ALL HAVING min(gap) IS NULL OR min(gap) > 0
"""

EARNED_PREMIUM_BY_MONTH_SQL = f"""
WITH c AS ({_CURRENT_SQL}),
p AS (
  SELECT * FROM policies WHERE policy_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY extract_date DESC, updated_at DESC, premium_amount DESC NULLS LAST,
    policy_type DESC NULLS LAST, start_date DESC NULLS LAST, end_date DESC NULLS LAST) = 1
),
days AS (SELECT CAST(d AS DATE) AS day FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 DAY) t(d)),
e AS (
  SELECT date_trunc('month', day) AS month, policy_type, sum(coalesce(premium_amount, 0)) AS earned, 0 AS approved
  FROM p JOIN days ON day >= start_date AND (end_date IS NULL OR day <= end_date) GROUP BY ALL
  UNION ALL
  SELECT date_trunc('month', claim_date), policy_type, 0, coalesce(sum(claim_amount), 0)
  FROM c JOIN p ON c.policy_id = p.policy_id
  WHERE claim_status = 'Approved' AND claim_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' GROUP BY ALL
)
SELECT CAST(month AS DATE) AS month, policy_type, CAST(sum(earned) AS DOUBLE) / 365 AS earned_premium,
       CAST(sum(approved) AS DECIMAL(38,2)) AS approved_amount,
       CASE WHEN sum(earned) <> 0 THEN CAST(sum(approved) AS DOUBLE) / (CAST(sum(earned) AS DOUBLE) / 365) END AS loss_ratio
FROM e GROUP BY ALL
"""
