"""Reports over the claim feed: current state, status moves, loss ratios, estimates, review
samples, amount anomalies, near-duplicate losses and learned drift thresholds."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laminar.functions.rules import CLAIM_STATUSES, month_start
from laminar.operators.components import connected_components
from laminar.operators.estimates import approx_distinct_by_group, approx_quantiles, top_counts
from laminar.operators.latest import claims_latest_state as latest_state
from laminar.operators.latest import latest_rows, status_transitions
from laminar.operators.sampling import stratified_sample
from laminar.plans.check_jobs import active_threshold
from laminar.plans.incremental_jobs import extract, unique_keyed
from laminar.plans.pipeline import MONTH_END_CUTOFFS
from laminar.sources.tables import read_claims, read_policies, read_table


def claims_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim's most recently updated row, with its number of distinct change times."""
    return latest_state(read_claims(spark, data_dir), with_versions=True)


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How claims move between statuses from one version to the next."""
    return status_transitions(read_claims(spark, data_dir))


LATEST_EXTRACT = dt.date(2025, 12, 31)


def policy_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uniquely keyed policy of the December extract: approved current claims against premium."""
    policies = unique_keyed(extract(read_policies(spark, data_dir), LATEST_EXTRACT), "policy_id")
    approved = latest_state(read_claims(spark, data_dir), with_versions=False).filter(
        F.col("claim_status") == "Approved"
    )
    per_policy = approved.groupBy("policy_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("approved_claims"),
        F.sum("claim_amount").cast("decimal(38,2)").alias("approved_amount"),
    )
    joined = policies.select("policy_id", "policy_type", "premium_amount").join(per_policy, "policy_id", "left")
    amount = F.coalesce(F.col("approved_amount"), F.lit(0).cast("decimal(38,2)"))
    premium = F.col("premium_amount")
    ratio = F.when(premium.isNull() | (premium == 0), F.lit(None)).otherwise(amount.cast("double") / premium.cast("double"))
    return joined.select(
        "policy_id",
        "policy_type",
        "premium_amount",
        F.coalesce(F.col("approved_claims"), F.lit(0).cast("bigint")).alias("approved_claims"),
        amount.alias("approved_amount"),
        ratio.cast("double").alias("loss_ratio"),
    )


def approx_distinct_claims_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claims per stored status, within 0.4% (one standard error); exact up to 65,536 claims."""
    return approx_distinct_by_group(read_claims(spark, data_dir), "claim_status", "claim_id", "distinct_claims")


def approx_claim_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current amounts per valid status."""
    current = latest_state(read_claims(spark, data_dir), with_versions=False).filter(
        F.col("claim_amount").isNotNull() & F.col("claim_status").isin(list(CLAIM_STATUSES))
    )
    return approx_quantiles(current, "claim_status", "claim_amount", (0.5, 0.9, 0.99), 10_000, ("p50", "p90", "p99"))


def approx_top_claimed_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty policies with the most claim rows, with their counts."""
    return top_counts(read_claims(spark, data_dir), "policy_id", 20, "claim_rows")


def approx_policies_with_claims_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of receipt: claim rows and estimated distinct policies (HyperLogLog++, 1% error)."""
    claims = read_claims(spark, data_dir).filter(F.col("policy_id").isNotNull())
    return claims.groupBy(month_start(F.col("received_at")).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("policy_id", 0.01).cast("double").alias("approx_policies"),
    )


REVIEW_SEED = 20250101
REVIEW_FRACTION = 0.01


def claims_review_sample(spark: SparkSession, data_dir: str, seed: int = REVIEW_SEED) -> DataFrame:
    """A repeatable 1% sample of current claims per stored status (at least one per status)."""
    current = latest_state(read_claims(spark, data_dir), with_versions=False)
    sample = stratified_sample(current, "claim_status", "claim_id", REVIEW_FRACTION, seed)
    return sample.withColumn("sample_seed", F.lit(seed).cast("bigint"))


# Robust z-score above which a claim amount is unusual for its policy type and cause.
ANOMALY_Z = 3.5
# A group's own median and spread count as much as those of the wider group with this many claims.
ANOMALY_PRIOR_CLAIMS = 20
# Scale that makes the median absolute deviation comparable to a standard deviation.
MAD_SCALE = 0.6745


def current_policy_types(policies: DataFrame) -> DataFrame:
    """Each policy's type from its latest extract row."""
    latest = latest_rows(
        policies.select("policy_id", "extract_date", "updated_at", "policy_type"),
        "policy_id",
        ("extract_date", "updated_at", "policy_type"),
    )
    return latest.filter(F.col("policy_id").isNotNull()).select("policy_id", "policy_type")


def _log_amount_stats(amounts: DataFrame, keys: list[str], level: str) -> DataFrame:
    """Per group of ``keys`` (NULL is a value): claim count, median and median deviation of ``__log``."""
    centre = amounts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"n_{level}"), F.percentile_approx("__log", 0.5, 10_000).alias(f"median_{level}")
    )
    deviation = F.abs(F.col("__log") - F.col(f"median_{level}"))
    spread = (
        _null_safe_join(amounts, centre, keys)
        .groupBy(*keys)
        .agg(F.percentile_approx(deviation, 0.5, 10_000).alias(f"mad_{level}"))
    )
    return _null_safe_join(centre, spread, keys)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, NULL equal to NULL, keeping the left side's key columns."""
    other = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__r_{k}"))
    return left.join(other, same, how).drop(*[f"__r_{k}" for k in keys])


def amount_anomalies(claims: DataFrame, policy_types: DataFrame) -> DataFrame:
    """Current claims whose amount is unusual for their (policy type, loss cause) group.

    Amounts are compared on a log scale by their distance from the group's median over its median
    absolute deviation (MAD): ``|0.6745 * (log(amount) - median) / MAD| > 3.5`` is unusual. Every
    claim is scored, however small its group: a group's median and MAD are blended with those of
    its policy type, and these with those of all claims, each weighing ``n / (n + 20)`` for a group
    of n claims. Zero or negative amounts are flagged as such.
    """
    current = claims.join(policy_types, "policy_id", "left")
    levels = {"all": [], "type": ["policy_type"], "group": ["policy_type", "loss_cause"]}
    amounts = current.filter(F.col("claim_amount") > 0).select(
        "policy_type", "loss_cause", F.log(F.col("claim_amount").cast("double")).alias("__log")
    )
    scored = current
    median, mad = F.lit(0.0), F.lit(0.0)
    for level, keys in levels.items():
        scored = _null_safe_join(scored, _log_amount_stats(amounts, keys, level), keys, "left")
        n = F.coalesce(F.col(f"n_{level}"), F.lit(0))
        weight = F.lit(1.0) if level == "all" else n / (n + ANOMALY_PRIOR_CLAIMS)
        median = weight * F.coalesce(f"median_{level}", F.lit(0.0)) + (1 - weight) * median
        mad = weight * F.coalesce(f"mad_{level}", F.lit(0.0)) + (1 - weight) * mad
    scored = scored.withColumn("__median", median).withColumn("__mad", mad)
    z = F.when(
        (F.col("claim_amount") > 0) & (F.col("__mad") > 0),
        F.lit(MAD_SCALE) * (F.log(F.col("claim_amount").cast("double")) - F.col("__median")) / F.col("__mad"),
    )
    reason = (
        F.when(F.col("claim_amount") <= 0, F.lit("non_positive_amount"))
        .when(z > ANOMALY_Z, F.lit("unusually_high"))
        .when(z < -ANOMALY_Z, F.lit("unusually_low"))
    )
    return scored.select(
        "claim_id",
        "policy_id",
        "policy_type",
        "loss_cause",
        "claim_amount",
        F.coalesce("n_group", F.lit(0)).cast("bigint").alias("group_claims"),
        F.exp("__median").cast("double").alias("typical_amount"),
        z.cast("double").alias("robust_z"),
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())


def claim_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claims with amounts unusual for their policy type and loss cause."""
    claims = latest_state(read_claims(spark, data_dir), with_versions=False).filter(F.col("claim_amount").isNotNull())
    return amount_anomalies(claims, current_policy_types(read_policies(spark, data_dir)))


# Two claims of one policy may describe one loss when their loss dates are at most this many
# days apart, their amounts differ by at most this share, and their notes share at least this
# share of words (or both have none).
NEAR_DAYS = 3
NEAR_AMOUNT_SHARE = 0.05
NEAR_NOTE_OVERLAP = 0.5

def note_words(notes: Column) -> Column:
    """Distinct lower-cased words of a note; an empty array for NULL or blank notes."""
    words = F.filter(F.split(F.lower(F.coalesce(notes, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    return F.array_distinct(words)


def _amounts_close(a: Column, b: Column) -> Column:
    return F.coalesce(F.abs(a - b) <= F.lit(NEAR_AMOUNT_SHARE) * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def _links_with_equal_notes(rows: DataFrame) -> DataFrame:
    """Links among claims of one policy with the same note words, mostly none.

    For each pair of dates up to three days apart, claims are ordered by amount, and each is
    linked to its nearest neighbours on the other date if they are close enough. That connects
    the same claims as comparing all pairs: between two close amounts there are only closer ones.
    """
    links = None
    for days in range(NEAR_DAYS + 1):
        # A claim takes part as the earlier side of its own date and as the later side of an earlier one.
        earlier = rows.withColumns({"__anchor": F.col("claim_date"), "__later": F.lit(False)})
        sides = earlier
        if days:
            later = rows.withColumns({"__anchor": F.date_sub("claim_date", days), "__later": F.lit(True)})
            sides = earlier.unionByName(later)
        order = Window.partitionBy("policy_id", "__notes", "__anchor").orderBy("claim_amount", "claim_id", "__later")
        claim = F.struct("claim_id", "claim_amount")
        spans = (order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing))
        if days:
            sides = sides.withColumns({"__e": F.when(~F.col("__later"), claim), "__l": F.when(F.col("__later"), claim)})
            below = F.when(F.col("__later"), F.last("__e", True).over(spans[0])).otherwise(F.last("__l", True).over(spans[0]))
            # The first one above, found as the last one below in falling order.
            falling = Window.partitionBy("policy_id", "__notes", "__anchor").orderBy(
                F.desc("claim_amount"), F.desc("claim_id"), F.desc("__later")
            ).rowsBetween(Window.unboundedPreceding, -1)
            above = F.when(F.col("__later"), F.last("__e", True).over(falling)).otherwise(F.last("__l", True).over(falling))
            near = sides.withColumns({"__below": below, "__above": above}).select(
                "claim_id", "claim_amount", F.explode(F.array("__below", "__above")).alias("__near")
            )
        else:
            near = sides.select("claim_id", "claim_amount", F.lag(claim).over(order).alias("__near"))
        found = near.filter(_amounts_close(F.col("claim_amount"), F.col("__near.claim_amount"))).select(
            F.col("claim_id").alias("src"), F.col("__near.claim_id").alias("dst")
        )
        links = found if links is None else links.unionByName(found)
    return links


def _links_with_differing_notes(rows: DataFrame) -> DataFrame:
    """Links among claims of one policy whose notes differ but share at least half of their words.

    Such notes always share one of the first ``n - ceil(n / 2) + 1`` of their n words in any fixed
    order. Claims meet on the policy, such a word, and neighbouring cells of date and amount.
    """
    day = F.datediff("claim_date", F.lit(dt.date(1970, 1, 1)))
    band = F.floor(F.log(F.abs("claim_amount").cast("double")) / -math.log(1 - NEAR_AMOUNT_SHARE))
    n = F.size("__words")
    by_hash = F.array_sort(F.transform("__words", lambda w: F.xxhash64(w)))
    # Narrow rows: the notes themselves are fetched for the claims that meet.
    keyed = rows.filter((n > 0) & F.col("claim_amount").isNotNull()).select(
        "claim_id",
        "policy_id",
        "claim_date",
        "claim_amount",
        F.xxhash64("__notes").alias("__notes"),
        F.floor(day / NEAR_DAYS).alias("__cell"),
        F.coalesce(band, F.lit(0)).alias("__band"),
        F.explode(F.slice(by_hash, 1, n - F.ceil(n * NEAR_NOTE_OVERLAP).cast("int") + 1)).alias("__word"),
    )
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    probes = (
        keyed.withColumn("__dc", F.explode(around))
        .withColumn("__db", F.explode(around))
        .withColumns({"__cell": F.col("__cell") + F.col("__dc"), "__band": F.col("__band") + F.col("__db")})
    )
    a, b = keyed.alias("a"), probes.alias("b")
    meet = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("policy_id", "__word", "__cell", "__band")]
    close = (
        (F.col("a.claim_id") < F.col("b.claim_id"))
        & (F.col("a.__notes") != F.col("b.__notes"))
        & (F.abs(F.datediff("a.claim_date", "b.claim_date")) <= NEAR_DAYS)
        & _amounts_close(F.col("a.claim_amount"), F.col("b.claim_amount"))
    )
    # Exploded rows are far more than Spark expects of them: merged, so that no side is broadcast.
    met = a.join(b.hint("merge"), meet).filter(close).select(F.col("a.claim_id").alias("src"), F.col("b.claim_id").alias("dst")).distinct()
    notes = rows.select("claim_id", "__words")
    both = met.join(notes.toDF("src", "a").hint("merge"), "src").join(notes.toDF("dst", "b").hint("merge"), "dst")
    return both.filter(F.size(F.array_intersect("a", "b")) >= NEAR_NOTE_OVERLAP * F.size(F.array_union("a", "b"))).select("src", "dst")


def near_duplicate_groups(claims: DataFrame) -> DataFrame:
    """Groups of distinct claims of one policy that likely describe the same loss.

    Two claims are linked when their loss dates are at most three days apart, their amounts
    differ by at most 5%, and their notes share at least half of their words or are both empty. A
    group holds all claims that links connect, so it is the same as after comparing all pairs.
    Dates, and amounts where notes differ, spread a policy with very many claims over many tasks.
    Only groups of two or more claims are returned, with ``group_id`` the smallest claim id.
    """
    rows = claims.filter(
        F.col("claim_id").isNotNull() & F.col("policy_id").isNotNull() & F.col("claim_date").isNotNull()
    ).select("claim_id", "policy_id", "claim_date", "claim_amount", F.array_sort(note_words(F.col("claim_notes"))).alias("__words"))
    rows = rows.withColumn("__notes", F.array_join("__words", " ")).checkpoint()
    links = _links_with_equal_notes(rows.drop("__words")).unionByName(_links_with_differing_notes(rows))
    members = connected_components(links).select(F.col("node").alias("claim_id"), F.col("component").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return (
        members.join(sizes, "group_id")
        .join(rows.select("claim_id", "policy_id", "claim_date", "claim_amount"), "claim_id")
        .select("group_id", "claim_id", "policy_id", "claim_date", "claim_amount", "group_size")
    )


def near_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct current claims that likely describe the same loss."""
    current = latest_state(read_claims(spark, data_dir), with_versions=False)
    return near_duplicate_groups(current)


# Number of standard deviations above the mean absolute drift that a learned threshold allows.
DRIFT_SIGMAS = 3


def drift_history(claims: DataFrame, cutoffs: tuple[dt.date, ...]) -> DataFrame:
    """Per month-end snapshot pair and status, the drift of the later count against the earlier.

    Snapshot k holds the claims received before cutoff k; all counts come from one aggregation.
    """
    received = F.col("received_at")
    counts = claims.agg(
        *[
            F.count_if((received < F.lit(c).cast("timestamp_ntz")) & (F.col("claim_status") == s)).alias(f"c{k}_{j}")
            for k, c in enumerate(cutoffs)
            for j, s in enumerate(CLAIM_STATUSES)
        ]
    )
    rows = []
    for k in range(1, len(cutoffs)):
        for j, s in enumerate(CLAIM_STATUSES):
            a, b = F.col(f"c{k}_{j}").cast("decimal(38,0)"), F.col(f"c{k - 1}_{j}").cast("decimal(38,0)")
            drift = F.when(b == 0, F.lit(0)).otherwise(F.round((a - b) * 100 / b, 2)).cast("decimal(38,2)")
            rows.append(F.struct(F.lit(cutoffs[k]).alias("snapshot"), F.lit(s).alias("segment"), drift.alias("drift")))
    return counts.select(F.inline(F.array(*rows)))


def claims_snapshot_drift_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """A drift threshold for silver claims learned from month-end counts per status, beside the configured one.

    The learned threshold is mean(|drift|) + 3 standard deviations over every status segment
    and consecutive snapshot pair, rounded up to 2 places; successful runs come from the audit.
    """
    history = drift_history(read_claims(spark, data_dir), MONTH_END_CUTOFFS)
    learned = history.agg(
        F.count(F.lit(1)).cast("bigint").alias("periods"),
        F.avg(F.abs("drift")).cast("double").alias("mean_abs_drift"),
        F.max(F.abs("drift")).cast("double").alias("max_abs_drift"),
        F.coalesce(F.stddev_samp(F.abs("drift")), F.lit(0.0)).alias("__sd"),
    ).select(
        F.lit("sl_claims").alias("model"),
        "periods",
        "mean_abs_drift",
        "max_abs_drift",
        (F.ceil((F.col("mean_abs_drift") + DRIFT_SIGMAS * F.col("__sd")) * 100) / 100).cast("decimal(38,2)").alias(
            "learned_threshold"
        ),
    )
    config = active_threshold(read_table(spark, data_dir, "drift_thresholds"), "sl_claims").agg(
        F.count(F.lit(1)).alias("__active"), F.max("threshold").alias("__threshold")
    )
    configured = F.when(F.col("__active") == 1, F.col("__threshold")).cast("decimal(38,2)")
    runs = read_table(spark, data_dir, "run_audit").filter(
        (F.col("job_name") == "sl_claims") & (F.lower(F.col("status")) == "success")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("successful_runs"))
    return learned.crossJoin(config).crossJoin(runs).select(
        "model", "periods", "mean_abs_drift", "max_abs_drift", "learned_threshold",
        configured.alias("configured_threshold"), "successful_runs",
    )


# Reference SQL (DuckDB dialect, over views named after the tables) stating what each job returns.

_LATEST_ORDER = (
    "last_updated DESC, received_at DESC, claim_amount DESC NULLS LAST, claim_status DESC NULLS LAST, "
    "policy_id DESC NULLS LAST, claim_date DESC NULLS LAST, loss_cause DESC NULLS LAST, claim_notes DESC NULLS LAST"
)

CLAIMS_LATEST_STATE_SQL = f"""
WITH v AS (SELECT * FROM claims WHERE claim_id IS NOT NULL AND last_updated IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY {_LATEST_ORDER}) AS rn,
             count(DISTINCT last_updated) OVER (PARTITION BY claim_id) AS versions
      FROM v)
SELECT claim_id, policy_id, claim_amount, claim_date, claim_status, last_updated, received_at, loss_cause, claim_notes,
       versions
FROM r WHERE rn = 1
"""

CLAIM_STATUS_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM claims WHERE claim_id IS NOT NULL AND last_updated IS NOT NULL),
p AS (SELECT claim_id,
             lag(claim_status) OVER w AS from_status, claim_status AS to_status, row_number() OVER w AS n
      FROM v
      WINDOW w AS (PARTITION BY claim_id ORDER BY last_updated, received_at, claim_status NULLS FIRST,
                   claim_amount NULLS FIRST))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT claim_id) AS claims
FROM p WHERE n > 1 GROUP BY from_status, to_status
"""

POLICY_LOSS_RATIO_SQL = f"""
WITH p0 AS (SELECT * FROM policies WHERE extract_date = DATE '2025-12-31' AND policy_id IS NOT NULL),
p AS (SELECT * FROM p0 WHERE policy_id IN (SELECT policy_id FROM p0 GROUP BY policy_id HAVING count(*) = 1)),
cur AS ({CLAIMS_LATEST_STATE_SQL}),
a AS (SELECT policy_id, count(*) AS n, sum(claim_amount) AS amount FROM cur WHERE claim_status = 'Approved'
      GROUP BY policy_id)
SELECT p.policy_id, p.policy_type, p.premium_amount, coalesce(a.n, 0) AS approved_claims,
       CAST(coalesce(a.amount, 0) AS DECIMAL(38,2)) AS approved_amount,
       CASE WHEN p.premium_amount IS NULL OR p.premium_amount = 0 THEN NULL
            ELSE CAST(coalesce(a.amount, 0) AS DOUBLE) / CAST(p.premium_amount AS DOUBLE) END AS loss_ratio
FROM p LEFT JOIN a ON a.policy_id = p.policy_id
"""


def reopened_claims(claims: DataFrame) -> DataFrame:
    """Versions that move a claim from a decision (Approved or Rejected) back to Pending.

    Versions are ordered as in the status transitions; each reopening gives one row with the
    claim's key and policy, the decided status it left, and the reopening version's times.
    """
    rows = claims.filter(F.col("claim_id").isNotNull() & F.col("last_updated").isNotNull()).repartition("claim_id").distinct()
    w = Window.partitionBy("claim_id").orderBy(
        F.col("last_updated").asc(), F.col("received_at").asc(),
        F.col("claim_status").asc_nulls_first(), F.col("claim_amount").asc_nulls_first(),
    )
    moves = rows.select(
        "claim_id", "policy_id", F.lag("claim_status").over(w).alias("from_status"),
        F.col("claim_status").alias("to_status"), F.col("last_updated").alias("reopened_at"), "received_at",
    )
    return moves.filter(F.col("from_status").isin("Approved", "Rejected") & (F.col("to_status") == "Pending"))


def claims_reopened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose status returns to Pending after a decision, one row per reopening."""
    return reopened_claims(read_claims(spark, data_dir))


CLAIMS_REOPENED_SQL = """
WITH v AS (SELECT DISTINCT * FROM claims WHERE claim_id IS NOT NULL AND last_updated IS NOT NULL),
m AS (SELECT claim_id, policy_id, lag(claim_status) OVER w AS from_status, claim_status AS to_status,
             last_updated AS reopened_at, received_at
      FROM v WINDOW w AS (PARTITION BY claim_id ORDER BY last_updated, received_at, claim_status NULLS FIRST,
                          claim_amount NULLS FIRST))
SELECT * FROM m WHERE from_status IN ('Approved', 'Rejected') AND to_status = 'Pending'
"""
