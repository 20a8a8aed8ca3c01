"""Reports on the row counts that earlier model runs have left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laminar.sources.tables import read_table

# Runs compared on each side of a possible shift: four weeks, so that weekends weigh equally.
RUNS_EACH_SIDE = 28
# Least surplus among the 784 pairs of an earlier and a later run; a change of level for good
# reaches it, single bad runs and weekly dips do not.
LEAST_SCORE = 600


# A normal run stays within this many robust standard deviations of the median drift.
DEVIATIONS = 3
# Standard deviation of normally distributed values whose median absolute deviation is one.
MAD_SCALE = 1.4826


def distinct_runs(run_counts: DataFrame) -> DataFrame:
    """Runs with a count of loaded rows, exact copies once, with the model's name in lower case."""
    return run_counts.distinct().filter(F.col("loaded_rows").isNotNull()).withColumn("model", F.lower("model"))


def _median(values: Column) -> Column:
    ordered, half = F.sort_array(values), RUNS_EACH_SIDE // 2
    return ((ordered[half - 1] + ordered[half]) / 2).cast("double")


def count_shifts(runs: DataFrame) -> DataFrame:
    """``(model, shifted_at, before, after, score)``: runs from which on a model loads another number of rows.

    The counts just before a run are compared with those from it on, pair by pair, so that only the order
    of the counts matters and no single run can make a shift. Of neighbouring runs, the one with the
    highest score is the shift, the first of equal ones. Models are independent; each is one window.
    """
    in_order = Window.partitionBy("model").orderBy("counted_at", "loaded_rows")
    sides = runs.select(
        "model",
        "counted_at",
        "loaded_rows",
        F.collect_list("loaded_rows").over(in_order.rowsBetween(-RUNS_EACH_SIDE, -1)).alias("earlier"),
        F.collect_list("loaded_rows").over(in_order.rowsBetween(0, RUNS_EACH_SIDE - 1)).alias("later"),
    )
    surplus = lambda n: F.aggregate("earlier", F.lit(0).cast("bigint"), lambda total, e: total + F.signum(n - e).cast("bigint"))
    score = F.abs(F.aggregate("later", F.lit(0).cast("bigint"), lambda total, n: total + surplus(n)))
    whole = (F.size("earlier") == RUNS_EACH_SIDE) & (F.size("later") == RUNS_EACH_SIDE)
    scored = sides.withColumn("score", F.when(whole, score))
    near = RUNS_EACH_SIDE - 1
    peaks = scored.withColumns(
        {
            "__before": F.max("score").over(in_order.rowsBetween(-near, -1)),
            "__after": F.max("score").over(in_order.rowsBetween(1, near)),
        }
    ).filter((F.col("score") >= LEAST_SCORE) & (F.coalesce("__before", F.lit(-1)) < F.col("score")) & (F.coalesce("__after", F.lit(-1)) <= F.col("score")))
    return peaks.select("model", F.col("counted_at").alias("shifted_at"), _median(F.col("earlier")).alias("before"), _median(F.col("later")).alias("after"), "score")


def run_count_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each model's number of loaded rows changed level for good."""
    return count_shifts(distinct_runs(read_table(spark, data_dir, "run_counts")))


def learned_thresholds(runs: DataFrame) -> DataFrame:
    """Per model, the drift between offered and loaded rows, in percent, from which a run is unusual.

    Learned from the runs since the model's row count last changed level for good. Median and median
    deviation carry it, so runs that loaded nothing or everything twice do not raise it. A drift that
    reaches the threshold is reported, so that of a model that always loads every row is 0.01, not 0.
    Runs that were offered nothing, or an unknown number of rows, tell nothing; a model with only such
    runs has no row.
    """
    since = count_shifts(runs).groupBy("model").agg(F.max("shifted_at").alias("since"))
    drift = F.abs(F.col("loaded_rows") - F.col("source_rows")) * 100 / F.col("source_rows")
    known = (
        runs.filter("source_rows > 0")
        .join(since, "model", "left")
        .filter("since IS NULL OR counted_at >= since")
        .select("model", "counted_at", drift.cast("double").alias("drift"))
    )
    middle = known.groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"), F.min("counted_at").alias("since"), F.median("drift").alias("median_drift"), F.max("drift").alias("max_drift")
    )
    spread = known.join(middle.select("model", "median_drift"), "model").groupBy("model").agg(F.median(F.abs(F.col("drift") - F.col("median_drift"))).alias("__mad"))
    threshold = F.ceil((F.col("median_drift") + DEVIATIONS * MAD_SCALE * F.col("__mad")) * 100) / 100
    return middle.join(spread, "model").select(
        "model", "runs", "since", "median_drift", "max_drift", F.greatest(threshold, F.lit(0.01)).cast("decimal(38,2)").alias("learned_threshold")
    )


def drift_threshold_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """A drift threshold for every model with a history of run counts, beside the configured one.

    The configured threshold is NULL unless exactly one active row names the model.
    """
    learned = learned_thresholds(distinct_runs(read_table(spark, data_dir, "run_counts")))
    active = read_table(spark, data_dir, "drift_thresholds").filter("flag = 'Y'")
    configured = active.groupBy(F.col("source").alias("model")).agg(
        F.when(F.count(F.lit(1)) == 1, F.max("threshold")).cast("decimal(38,2)").alias("configured_threshold")
    )
    return learned.join(configured, "model", "left")


# Reference SQL (DuckDB dialect, over views named after the tables) stating what the job returns.
RUN_COUNT_SHIFTS_SQL = """
WITH r AS (
  SELECT lower(model) AS model, counted_at, loaded_rows,
         row_number() OVER (PARTITION BY lower(model) ORDER BY counted_at, loaded_rows) AS n
  FROM (SELECT DISTINCT * FROM run_counts) WHERE loaded_rows IS NOT NULL
),
s AS (
  SELECT x.model, x.n, x.counted_at, abs(sum(sign(b.loaded_rows - a.loaded_rows))) AS score,
         median(a.loaded_rows) AS before, median(b.loaded_rows) AS after
  FROM r x JOIN r a ON a.model = x.model AND a.n BETWEEN x.n - 28 AND x.n - 1
           JOIN r b ON b.model = x.model AND b.n BETWEEN x.n AND x.n + 27
  GROUP BY ALL HAVING count(*) = 784
)
SELECT model, counted_at AS shifted_at, CAST(before AS DOUBLE) AS before, CAST(after AS DOUBLE) AS after, CAST(score AS BIGINT) AS score
FROM s WHERE score >= 600
  AND NOT EXISTS (SELECT 1 FROM s o WHERE o.model = s.model AND o.n BETWEEN s.n - 27 AND s.n - 1 AND o.score >= s.score)
  AND NOT EXISTS (SELECT 1 FROM s o WHERE o.model = s.model AND o.n BETWEEN s.n + 1 AND s.n + 27 AND o.score > s.score)
"""
