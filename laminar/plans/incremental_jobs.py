"""Incremental-loading jobs over the claim feed and the policy extracts: watermark selection,
batch retention, change detection, keyed merges and the loads' blind spots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laminar.functions.hashing import with_row_hash
from laminar.operators.incremental import (
    WATERMARK_FLOOR,
    duplicate_matches,
    hash_change_detect,
    high_watermark_filter,
    MergeConflictError,
    merge_upsert,
    sync_to_schema,
)
from laminar.operators.quarantine import exclude_quarantined
from laminar.plans.pipeline import MONTH_END_CUTOFFS, POLICY_BUSINESS_COLUMNS
from laminar.plans.quarantine_jobs import quarantined_keys
from laminar.plans.warehouse import Warehouse
from laminar.sources.tables import read_claims, read_policies


def received_before(claims: DataFrame, cutoff: dt.date) -> DataFrame:
    return claims.filter(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))


def received_between(claims: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    ts = F.col("received_at")
    return claims.filter((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))


def claims_watermark_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the November snapshot strictly past the October snapshot's last_updated watermark."""
    claims = read_claims(spark, data_dir)
    target = received_before(claims, dt.date(2025, 10, 1))
    source = received_before(claims, dt.date(2025, 11, 1))
    return high_watermark_filter(source, target, "last_updated")


def monthly_batch_id(ts: F.Column) -> F.Column:
    """Batch number of a receipt month: January 2024 is 1, and each month adds one."""
    return ((F.year(ts) - 2024) * 12 + F.month(ts)).cast("bigint")


def batched_by_month(claims: DataFrame) -> DataFrame:
    return claims.select(monthly_batch_id(F.col("received_at")).alias("batch_id"), *claims.columns)


def raw_batch_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """A month-batched claims table stored partitioned by batch, with the batch one below the newest dropped."""
    batched = batched_by_month(read_claims(spark, data_dir))
    wh = Warehouse.create(spark)
    name = wh.name("raw", "raw_claims")
    wh.create_table(name, batched, partition_by=["batch_id"])
    wh.drop_previous_batch(name)
    return spark.table(name).select(*batched.columns)


SILVER_GREATEST_BATCH = 20


def silver_new_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month batches above silver's greatest (20), without NULL or quarantined claim keys."""
    batched = batched_by_month(read_claims(spark, data_dir))
    pending = batched.filter(F.col("batch_id") > SILVER_GREATEST_BATCH)
    return exclude_quarantined(pending, quarantined_keys(spark, data_dir), "claim_id")


FIRST_EXTRACT = dt.date(2025, 7, 31)
SECOND_EXTRACT = dt.date(2025, 8, 31)


def extract(policies: DataFrame, extract_date: dt.date) -> DataFrame:
    return policies.filter(F.col("extract_date") == F.lit(extract_date)).drop("extract_date")


def policy_row_hash_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The July extract with the plain row hash (NULL when any value is NULL)."""
    return with_row_hash(extract(read_policies(spark, data_dir), FIRST_EXTRACT), "plain")


def policy_row_hash_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy row with the NULL-safe hash, record timestamps excluded."""
    policies = read_policies(spark, data_dir).drop("extract_date")
    return with_row_hash(policies, "safe", exclude=("created_at", "updated_at"))


def business_rows(policies: DataFrame) -> DataFrame:
    """The six business columns plus their NULL-safe hash, as silver stores policies."""
    return with_row_hash(policies.select(*POLICY_BUSINESS_COLUMNS), "safe")


def policy_change_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """August policies that are new or changed against July, by key and business hash."""
    policies = read_policies(spark, data_dir)
    source = business_rows(extract(policies, SECOND_EXTRACT))
    target = business_rows(extract(policies, FIRST_EXTRACT))
    changed = hash_change_detect(source, target, ["policy_id"])
    known = target.select("policy_id").filter(F.col("policy_id").isNotNull()).distinct().withColumn("__known", F.lit(True))
    kind = F.when(F.col("__known"), F.lit("changed")).otherwise(F.lit("new"))
    return changed.join(known, on="policy_id", how="left").select(*source.columns, kind.alias("change_kind"))


def unique_keyed(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL key occurs exactly once."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).filter((F.col("__n") == 1) & F.col(key).isNotNull())
    return df.join(counts.select(key), on=key, how="left_semi")


def checked_merge(target: DataFrame, source: DataFrame, keys: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    if not duplicate_matches(target, source, keys).isEmpty():
        raise MergeConflictError(f"several source rows match one target row on {keys}")
    return merge_upsert(target, source, keys, keep)


def claims_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """October's uniquely keyed claims upserted into the earlier uniquely keyed claims."""
    claims = read_claims(spark, data_dir)
    target = unique_keyed(received_before(claims, dt.date(2025, 10, 1)), "claim_id")
    source = unique_keyed(received_between(claims, dt.date(2025, 10, 1), dt.date(2025, 11, 1)), "claim_id")
    return checked_merge(target, source, ["claim_id"])


def policies_merge_keep_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The August extract upserted into July's, keeping the target's key and created_at on update."""
    policies = read_policies(spark, data_dir)
    target = unique_keyed(extract(policies, FIRST_EXTRACT), "policy_id")
    source = unique_keyed(extract(policies, SECOND_EXTRACT), "policy_id")
    return checked_merge(target, source, ["policy_id"], keep=("policy_id", "created_at"))


def claims_merge_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """March claims (which lost claim_notes) merged into earlier claims (which lack loss_cause),
    after projecting the target onto the source schema."""
    claims = read_claims(spark, data_dir)
    target = unique_keyed(received_before(claims, dt.date(2025, 3, 1)), "claim_id").drop("loss_cause")
    source = unique_keyed(received_between(claims, dt.date(2025, 3, 1), dt.date(2025, 4, 1)), "claim_id").drop(
        "claim_notes"
    )
    return checked_merge(sync_to_schema(target, source.schema), source, ["claim_id"])


def run_watermarks(claims: DataFrame, cutoffs: tuple[dt.date, ...] = MONTH_END_CUTOFFS) -> DataFrame:
    """One row: the watermark each month-end run compares against, ``w1`` .. ``wN``.

    Run 1 loads everything it sees and every later run loads everything above the greatest
    last_updated loaded so far, so the raw table's watermark before run k is the greatest
    non-NULL last_updated of all rows received before cutoff k-1 (1900-01-01 if none). All
    of them come from one aggregation over the feed.
    """
    floor = F.lit(WATERMARK_FLOOR.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    marks = [F.lit(None).cast("timestamp_ntz").alias("w1")]
    for k in range(2, len(cutoffs) + 1):
        seen = F.col("received_at") < F.lit(cutoffs[k - 2]).cast("timestamp_ntz")
        marks.append(F.coalesce(F.max(F.when(seen, F.col("last_updated"))), floor).alias(f"w{k}"))
    return claims.agg(*marks)


def late_claims_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims rows no month-end watermark load picks up, with the run that missed each and why.

    A row is first seen by the run whose cutoff follows its receipt. Run 1 misses nothing;
    a later run misses a row whose last_updated is NULL, below its watermark (late) or equal
    to it (tied).
    """
    claims = read_claims(spark, data_dir)
    cutoffs = MONTH_END_CUTOFFS
    seen = received_before(claims, cutoffs[-1])
    received = F.col("received_at")
    run = F.lit(len(cutoffs))
    for k in range(len(cutoffs) - 1, 0, -1):
        run = F.when(received < F.lit(cutoffs[k - 1]).cast("timestamp_ntz"), F.lit(k)).otherwise(run)
    marks = run_watermarks(claims, cutoffs)
    with_run = seen.withColumn("missed_run", run.cast("bigint")).crossJoin(F.broadcast(marks))
    mark = F.lit(None).cast("timestamp_ntz")
    for k in range(2, len(cutoffs) + 1):
        mark = F.when(F.col("missed_run") == k, F.col(f"w{k}")).otherwise(mark)
    lu = F.col("last_updated")
    reason = (
        F.when(lu.isNull(), F.lit("null_timestamp")).when(lu < mark, F.lit("late")).when(lu == mark, F.lit("at_watermark"))
    )
    return (
        with_run.withColumn("reason", reason)
        .filter((F.col("missed_run") > 1) & F.col("reason").isNotNull())
        .select(*claims.columns, "missed_run", "reason")
    )


def policy_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract after the first: policies new, changed, unchanged and gone against the previous extract.

    A key's state in an extract is the set of business hashes of its rows. Two sets are equal
    when they have the same size and every hash of one is in the other, which one join on
    (policy_id, hash) between consecutive extracts decides without collecting any set.
    """
    policies = read_policies(spark, data_dir).filter(F.col("policy_id").isNotNull())
    hashed = with_row_hash(policies.select("extract_date", *POLICY_BUSINESS_COLUMNS), "safe", exclude=("extract_date",))
    states = hashed.select("extract_date", "policy_id", "hash_val").distinct()
    dates = states.select("extract_date").distinct()
    order = Window.orderBy("extract_date")
    steps = dates.select(F.col("extract_date"), F.lag("extract_date").over(order).alias("previous_date"))
    sizes = states.groupBy("extract_date", "policy_id").agg(F.count(F.lit(1)).alias("n"))
    previous = states.select(F.col("extract_date").alias("from_date"), "policy_id", "hash_val")
    current = states.join(steps, on="extract_date").select("extract_date", "previous_date", "policy_id", "hash_val")
    common = (
        current.join(
            previous,
            (current["previous_date"] == previous["from_date"])
            & (current["policy_id"] == previous["policy_id"])
            & (current["hash_val"] == previous["hash_val"]),
            "inner",
        )
        .groupBy(current["extract_date"], current["policy_id"])
        .agg(F.count(F.lit(1)).alias("common"))
    )
    now = sizes.join(steps, on="extract_date").filter(F.col("previous_date").isNotNull())
    before = sizes.select(F.col("extract_date").alias("previous_date"), "policy_id", F.col("n").alias("n_before"))
    both = now.join(before, on=["previous_date", "policy_id"], how="left").join(
        common, on=["extract_date", "policy_id"], how="left"
    )
    state = (
        F.when(F.col("n_before").isNull(), F.lit("new"))
        .when((F.col("n") == F.col("n_before")) & (F.coalesce(F.col("common"), F.lit(0)) == F.col("n")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    present = both.groupBy("extract_date").agg(
        F.count_if(state == "new").cast("bigint").alias("new_policies"),
        F.count_if(state == "changed").cast("bigint").alias("changed_policies"),
        F.count_if(state == "unchanged").cast("bigint").alias("unchanged_policies"),
    )
    later = steps.filter(F.col("previous_date").isNotNull())
    gone = (
        sizes.select(F.col("extract_date").alias("previous_date"), "policy_id")
        .join(later, on="previous_date")
        .join(sizes.select("extract_date", "policy_id"), on=["extract_date", "policy_id"], how="left_anti")
        .groupBy("extract_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("gone_policies"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        later.select("extract_date")
        .join(present, on="extract_date", how="left")
        .join(gone, on="extract_date", how="left")
        .select(
            "extract_date",
            F.coalesce("new_policies", zero).alias("new_policies"),
            F.coalesce("changed_policies", zero).alias("changed_policies"),
            F.coalesce("unchanged_policies", zero).alias("unchanged_policies"),
            F.coalesce("gone_policies", zero).alias("gone_policies"),
        )
    )


def policy_validity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of policy versions across the monthly extracts (slowly changing history).

    A version is a policy row's business content (six columns, identified by their NULL-safe
    hash). It is valid from the first extract of a run of consecutive extracts that contain it
    to the first extract after that run (``valid_to``, exclusive), or open (NULL) when the
    latest extract still contains it. A version that disappears and returns gets one row per
    run. Rows without a policy_id are left out. Runs are found per (policy, version) with the
    gaps-and-islands rule: extract number minus rank is constant along a run.
    """
    policies = read_policies(spark, data_dir).filter(F.col("policy_id").isNotNull())
    rows = with_row_hash(policies.select("extract_date", *POLICY_BUSINESS_COLUMNS), "safe", exclude=("extract_date",))
    dates = rows.select("extract_date").distinct()
    numbered = dates.select("extract_date", F.dense_rank().over(Window.orderBy("extract_date")).alias("__n"))
    present = rows.distinct().join(numbered, "extract_date")
    along = Window.partitionBy("policy_id", "hash_val").orderBy("__n")
    islands = present.withColumn("__island", F.col("__n") - F.row_number().over(along))
    runs = islands.groupBy("policy_id", "hash_val", "__island").agg(
        F.min("extract_date").alias("valid_from"),
        F.max("__n").alias("__last"),
        *[F.first(c).alias(c) for c in POLICY_BUSINESS_COLUMNS if c != "policy_id"],
    )
    after = numbered.select((F.col("__n") - 1).alias("__last"), F.col("extract_date").alias("valid_to"))
    return runs.join(after, "__last", "left").select(*POLICY_BUSINESS_COLUMNS, "hash_val", "valid_from", "valid_to")


# Reference SQL (DuckDB dialect, over views named after the tables) stating what each job returns.

CLAIMS_WATERMARK_DELTA_SQL = """
SELECT * FROM claims
WHERE received_at < TIMESTAMP '2025-11-01'
  AND last_updated > (SELECT coalesce(max(last_updated), TIMESTAMP '1900-01-01')
                      FROM claims WHERE received_at < TIMESTAMP '2025-10-01')
"""

RAW_BATCH_RETENTION_SQL = """
WITH b AS (SELECT CAST((year(received_at) - 2024) * 12 + month(received_at) AS BIGINT) AS batch_id, * FROM claims)
SELECT * FROM b WHERE batch_id IS DISTINCT FROM (SELECT max(batch_id) - 1 FROM b)
"""

QUARANTINED_KEYS_SQL = """
SELECT DISTINCT TRY_CAST(json_extract_string(failure_data, '$.CLAIM_ID') AS BIGINT) AS claim_id
FROM failed_rows
WHERE lower(table_name) = 'core_db.ph_raw.raw_claims'
  AND TRY_CAST(json_extract_string(failure_data, '$.CLAIM_ID') AS BIGINT) IS NOT NULL
"""

SILVER_NEW_BATCHES_SQL = f"""
WITH b AS (SELECT CAST((year(received_at) - 2024) * 12 + month(received_at) AS BIGINT) AS batch_id, * FROM claims),
q AS ({QUARANTINED_KEYS_SQL})
SELECT * FROM b WHERE batch_id > 20 AND claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM q)
"""

POLICY_ROW_HASH_PLAIN_SQL = """
SELECT policy_id, customer_id, policy_type, start_date, end_date, premium_amount, created_at, updated_at,
       md5(CAST(policy_id AS VARCHAR) || CAST(customer_id AS VARCHAR) || policy_type || CAST(start_date AS VARCHAR)
           || CAST(end_date AS VARCHAR) || CAST(premium_amount AS VARCHAR) || CAST(created_at AS VARCHAR)
           || CAST(updated_at AS VARCHAR)) AS hash_val
FROM policies WHERE extract_date = DATE '2025-07-31'
"""


def _enc(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN 'N' ELSE length(CAST({expr} AS VARCHAR)) || ':' || CAST({expr} AS VARCHAR) END"


def _safe_hash_sql(columns: tuple[str, ...]) -> str:
    return "md5(" + " || ".join(_enc(c) for c in columns) + ")"


POLICY_ROW_HASH_SAFE_SQL = f"""
SELECT policy_id, customer_id, policy_type, start_date, end_date, premium_amount, created_at, updated_at,
       {_safe_hash_sql(POLICY_BUSINESS_COLUMNS)} AS hash_val
FROM policies
"""

_BUSINESS = ", ".join(POLICY_BUSINESS_COLUMNS)

POLICY_CHANGE_DETECT_SQL = f"""
WITH s AS (SELECT {_BUSINESS}, {_safe_hash_sql(POLICY_BUSINESS_COLUMNS)} AS hash_val
           FROM policies WHERE extract_date = DATE '2025-08-31'),
t AS (SELECT {_BUSINESS}, {_safe_hash_sql(POLICY_BUSINESS_COLUMNS)} AS hash_val
      FROM policies WHERE extract_date = DATE '2025-07-31')
SELECT s.*, CASE WHEN EXISTS (SELECT 1 FROM t WHERE t.policy_id = s.policy_id) THEN 'changed' ELSE 'new' END AS change_kind
FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.policy_id = s.policy_id AND t.hash_val = s.hash_val)
"""

CLAIMS_MERGE_UPSERT_SQL = """
WITH t0 AS (SELECT * FROM claims WHERE received_at < TIMESTAMP '2025-10-01'),
t AS (SELECT * FROM t0 WHERE claim_id IN (SELECT claim_id FROM t0 GROUP BY claim_id HAVING count(*) = 1)),
s0 AS (SELECT * FROM claims WHERE received_at >= TIMESTAMP '2025-10-01' AND received_at < TIMESTAMP '2025-11-01'),
s AS (SELECT * FROM s0 WHERE claim_id IN (SELECT claim_id FROM s0 GROUP BY claim_id HAVING count(*) = 1))
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE claim_id NOT IN (SELECT claim_id FROM s)
"""

POLICIES_MERGE_KEEP_COLUMNS_SQL = """
WITH t0 AS (SELECT * EXCLUDE (extract_date) FROM policies WHERE extract_date = DATE '2025-07-31'),
t AS (SELECT * FROM t0 WHERE policy_id IN (SELECT policy_id FROM t0 GROUP BY policy_id HAVING count(*) = 1)),
s0 AS (SELECT * EXCLUDE (extract_date) FROM policies WHERE extract_date = DATE '2025-08-31'),
s AS (SELECT * FROM s0 WHERE policy_id IN (SELECT policy_id FROM s0 GROUP BY policy_id HAVING count(*) = 1))
SELECT t.policy_id, s.customer_id, s.policy_type, s.start_date, s.end_date, s.premium_amount, t.created_at, s.updated_at
FROM t JOIN s ON t.policy_id = s.policy_id
UNION ALL
SELECT * FROM t WHERE policy_id NOT IN (SELECT policy_id FROM s)
UNION ALL
SELECT * FROM s WHERE policy_id NOT IN (SELECT policy_id FROM t)
"""

CLAIMS_MERGE_SCHEMA_SYNC_SQL = """
WITH t0 AS (SELECT * FROM claims WHERE received_at < TIMESTAMP '2025-03-01'),
t AS (SELECT claim_id, policy_id, claim_amount, claim_date, claim_status, last_updated, received_at,
             CAST(NULL AS VARCHAR) AS loss_cause
      FROM t0 WHERE claim_id IN (SELECT claim_id FROM t0 GROUP BY claim_id HAVING count(*) = 1)),
s0 AS (SELECT * FROM claims WHERE received_at >= TIMESTAMP '2025-03-01' AND received_at < TIMESTAMP '2025-04-01'),
s AS (SELECT claim_id, policy_id, claim_amount, claim_date, claim_status, last_updated, received_at, loss_cause
      FROM s0 WHERE claim_id IN (SELECT claim_id FROM s0 GROUP BY claim_id HAVING count(*) = 1))
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE claim_id NOT IN (SELECT claim_id FROM s)
"""

# Watermark of run k (2..6): greatest last_updated received before cutoff k-1; run of a row:
# the first cutoff after its receipt.
_RUNS_SQL = """
marks AS (
  SELECT 2 AS k, coalesce(max(last_updated) FILTER (WHERE received_at < TIMESTAMP '2025-08-01'), TIMESTAMP '1900-01-01') AS w FROM claims
  UNION ALL SELECT 3, coalesce(max(last_updated) FILTER (WHERE received_at < TIMESTAMP '2025-09-01'), TIMESTAMP '1900-01-01') FROM claims
  UNION ALL SELECT 4, coalesce(max(last_updated) FILTER (WHERE received_at < TIMESTAMP '2025-10-01'), TIMESTAMP '1900-01-01') FROM claims
  UNION ALL SELECT 5, coalesce(max(last_updated) FILTER (WHERE received_at < TIMESTAMP '2025-11-01'), TIMESTAMP '1900-01-01') FROM claims
  UNION ALL SELECT 6, coalesce(max(last_updated) FILTER (WHERE received_at < TIMESTAMP '2025-12-01'), TIMESTAMP '1900-01-01') FROM claims
),
seen AS (
  SELECT c.*, CASE WHEN received_at < TIMESTAMP '2025-08-01' THEN 1
                   WHEN received_at < TIMESTAMP '2025-09-01' THEN 2
                   WHEN received_at < TIMESTAMP '2025-10-01' THEN 3
                   WHEN received_at < TIMESTAMP '2025-11-01' THEN 4
                   WHEN received_at < TIMESTAMP '2025-12-01' THEN 5 ELSE 6 END AS run
  FROM claims c WHERE received_at < TIMESTAMP '2026-01-01'
),
judged AS (SELECT s.*, m.w FROM seen s LEFT JOIN marks m ON m.k = s.run)
"""

LATE_CLAIMS_MISSED_SQL = f"""
WITH {_RUNS_SQL}
SELECT claim_id, policy_id, claim_amount, claim_date, claim_status, last_updated, received_at, loss_cause, claim_notes,
       CAST(run AS BIGINT) AS missed_run,
       CASE WHEN last_updated IS NULL THEN 'null_timestamp' WHEN last_updated < w THEN 'late' ELSE 'at_watermark' END
         AS reason
FROM judged WHERE run > 1 AND (last_updated IS NULL OR last_updated <= w)
"""

POLICY_CHANGE_HISTORY_SQL = f"""
WITH h AS (SELECT DISTINCT extract_date, policy_id, {_safe_hash_sql(POLICY_BUSINESS_COLUMNS)} AS hash_val
           FROM policies WHERE policy_id IS NOT NULL),
d AS (SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS prev FROM (SELECT DISTINCT extract_date FROM h)),
sets AS (SELECT extract_date, policy_id, list_sort(list(hash_val)) AS hs FROM h GROUP BY extract_date, policy_id),
cur AS (SELECT d.extract_date, s.policy_id, s.hs, p.hs AS prev_hs
        FROM d JOIN sets s ON s.extract_date = d.extract_date
        LEFT JOIN sets p ON p.extract_date = d.prev AND p.policy_id = s.policy_id
        WHERE d.prev IS NOT NULL),
gone AS (SELECT d.extract_date, count(*) AS n FROM d JOIN sets p ON p.extract_date = d.prev
         WHERE NOT EXISTS (SELECT 1 FROM sets s WHERE s.extract_date = d.extract_date AND s.policy_id = p.policy_id)
         GROUP BY d.extract_date)
SELECT d.extract_date,
       CAST(count(*) FILTER (WHERE c.policy_id IS NOT NULL AND c.prev_hs IS NULL) AS BIGINT) AS new_policies,
       CAST(count(*) FILTER (WHERE c.prev_hs IS NOT NULL AND c.prev_hs <> c.hs) AS BIGINT) AS changed_policies,
       CAST(count(*) FILTER (WHERE c.prev_hs IS NOT NULL AND c.prev_hs = c.hs) AS BIGINT) AS unchanged_policies,
       CAST(coalesce(max(g.n), 0) AS BIGINT) AS gone_policies
FROM d LEFT JOIN cur c ON c.extract_date = d.extract_date LEFT JOIN gone g ON g.extract_date = d.extract_date
WHERE d.prev IS NOT NULL
GROUP BY d.extract_date
"""

POLICY_VALIDITY_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT extract_date, {_BUSINESS}, {_safe_hash_sql(POLICY_BUSINESS_COLUMNS)} AS hash_val
           FROM policies WHERE policy_id IS NOT NULL),
d AS (SELECT extract_date, dense_rank() OVER (ORDER BY extract_date) AS n FROM (SELECT DISTINCT extract_date FROM r)),
p AS (SELECT r.*, d.n, d.n - row_number() OVER (PARTITION BY policy_id, hash_val ORDER BY d.n) AS island
      FROM r JOIN d USING (extract_date)),
runs AS (SELECT {_BUSINESS}, hash_val, min(extract_date) AS valid_from, max(n) AS last_n
         FROM p GROUP BY {_BUSINESS}, hash_val, island)
SELECT {", ".join("runs." + c for c in POLICY_BUSINESS_COLUMNS)}, runs.hash_val, runs.valid_from, d.extract_date AS valid_to
FROM runs LEFT JOIN d ON d.n = runs.last_n + 1
"""
