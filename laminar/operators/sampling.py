"""Exact-size, repeatable stratified sampling without sorting whole strata.

Each row gets a pseudo-random 64-bit rank from ``xxhash64(seed, key)``. A stratum of ``n`` rows
keeps its ``k = ceil(n * fraction)`` smallest ranks. Instead of ranking a whole stratum in one
task (a hot stratum could hold a third of the data), ranks are cut into 2**16 ordered buckets:
bucket counts come from a partial aggregation, a running sum over that small count table finds
the bucket where ``k`` falls, every row below it is taken, and only the rows of that single
bucket are ranked to take the remainder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_BUCKET_BITS = 16


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    condition = None
    for c in columns:
        part = left[c].eqNullSafe(right[c])
        condition = part if condition is None else condition & part
    return condition


def stratified_sample(
    df: DataFrame, strata: str, key: str, fraction: float, seed: int, bucket_bits: int = RANK_BUCKET_BITS
) -> DataFrame:
    """Exactly ``ceil(n * fraction)`` rows of each stratum of ``n`` rows (NULL is a stratum).

    Every row of a stratum is equally likely for a fixed-size sample, and the same seed gives
    the same rows. ``key`` must identify rows (ties in the 64-bit rank are broken by it).
    """
    rank = F.xxhash64(F.lit(seed), F.col(key))
    ranked = df.withColumn("__rank", rank).withColumn("__bucket", F.shiftright(F.col("__rank"), 64 - bucket_bits))
    counts = ranked.groupBy(strata, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(strata).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(strata)
    cut = (
        counts.withColumn("__through", F.sum("__n").over(running))
        .withColumn("__total", F.sum("__n").over(whole))
        .withColumn("__k", F.ceil(F.col("__total") * F.lit(fraction)))
        .withColumn("__before", F.col("__through") - F.col("__n"))
        .filter(F.col("__before") < F.col("__k"))
        .groupBy(strata)
        .agg(
            F.max(
                F.struct(
                    F.col("__bucket").alias("b"),
                    (F.col("__through") <= F.col("__k")).alias("all"),
                    (F.col("__k") - F.col("__before")).alias("need"),
                )
            ).alias("__cut")
        )
        .select(F.col(strata).alias("__s"), F.col("__cut.b").alias("__b"), F.col("__cut.all").alias("__all"),
                F.col("__cut.need").alias("__need"))
    )
    # One row per stratum: the bucket where the sample size is reached. Rows below it are taken
    # whole; only the rows of that one bucket are ranked.
    joined = ranked.join(cut, ranked[strata].eqNullSafe(cut["__s"]), "inner").filter(F.col("__bucket") <= F.col("__b"))
    take_whole = (F.col("__bucket") < F.col("__b")) | F.col("__all")
    whole_buckets = joined.filter(take_whole)
    in_boundary = Window.partitionBy("__s").orderBy("__rank", key)
    boundary = (
        joined.filter(~take_whole)
        .withColumn("__pos", F.row_number().over(in_boundary))
        .filter(F.col("__pos") <= F.col("__need"))
    )
    return whole_buckets.select(*df.columns).unionByName(boundary.select(*df.columns))
