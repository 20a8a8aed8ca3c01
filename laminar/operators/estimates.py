"""Estimates with stated error bounds: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by_group(df: DataFrame, group: str, column: str, name: str = "distinct", log_entries: int = 16) -> DataFrame:
    """Per group (NULL is a group), the number of distinct non-NULL ``column`` values.

    One pass with a Theta sketch per group. A sketch keeps up to ``2**log_entries`` hashes: groups
    with fewer values come out exact, larger ones with a relative standard error of
    ``2**(-log_entries / 2)``, 0.4% by default.
    """
    sketch = F.theta_sketch_agg(column, log_entries)
    counts = df.filter(F.col(column).isNotNull()).groupBy(group).agg(sketch.alias("__sketch"))
    return counts.select(group, F.theta_sketch_estimate("__sketch").cast("double").alias(name))


def approx_quantiles(
    df: DataFrame, group: str, column: str, quantiles: Sequence[float], accuracy: int = 10_000, names: Sequence[str] = ()
) -> DataFrame:
    """Per group: exact row count ``n`` and approximate quantiles of ``column`` as doubles.

    ``percentile_approx`` keeps a mergeable summary per partition; with ``accuracy`` 10,000 a
    returned value's rank is within n/10,000 of the requested one.
    """
    labels = list(names) or [f"p{int(q * 100)}" for q in quantiles]
    summary = df.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(F.col(column), list(quantiles), accuracy).alias("__q"),
    )
    return summary.select(group, "n", *[F.col("__q")[i].cast("double").alias(label) for i, label in enumerate(labels)])


def top_counts(df: DataFrame, key: str, limit: int, name: str = "count") -> DataFrame:
    """The ``limit`` keys with the most rows, with their counts.

    Counts are exact: a partially aggregated ``count`` per key is no more expensive than a
    sketch here, and ``orderBy(...).limit`` runs as a per-partition top-k, not a full sort.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(key).asc()).limit(limit)
