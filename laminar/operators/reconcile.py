"""Reconciliation of table pairs: row counts, control totals and order-free fingerprints.

Every comparison reads each table once: its count, total and fingerprint come from one
aggregation, computed partially per partition, and the two one-row results are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laminar.functions.hashing import fingerprint, hash_columns

COUNT_MESSAGE_PREFIX = "Source and target record counts are "


def count_message(source_count: Column, target_count: Column) -> Column:
    """The mismatch sentence: the positive counts in ascending order joined by ' and '."""
    positive = F.filter(F.array(source_count, target_count), lambda n: n > 0)
    return F.concat(F.lit(COUNT_MESSAGE_PREFIX), F.array_join(F.sort_array(positive).cast("array<string>"), " and "))


def count_reconcile(
    source: DataFrame,
    target: DataFrame,
    source_name: str,
    target_name: str,
    source_filter: Column | None = None,
    target_filter: Column | None = None,
    source_multiplier: int = 1,
    target_multiplier: int = 1,
) -> DataFrame:
    """One row describing a row-count mismatch between two (optionally filtered) tables; none if equal.

    Each side's count is scaled by its multiplier. ``source`` is the side the counts are
    checked against (the compare model) and ``target`` the checked model. Either side can be
    any DataFrame (a custom query); pass no filter or multiplier for such a side.
    """
    def counted(df: DataFrame, condition: Column | None, multiplier: int, alias: str) -> DataFrame:
        rows = df if condition is None else df.filter(condition)
        return rows.agg((F.count(F.lit(1)) * multiplier).cast("bigint").alias(alias))

    both = counted(source, source_filter, source_multiplier, "source_count").crossJoin(
        counted(target, target_filter, target_multiplier, "target_count")
    )
    return both.filter(F.col("source_count") != F.col("target_count")).select(
        F.lit(source_name.upper()).alias("source_table_name"),
        F.lit(target_name.upper()).alias("target_table_name"),
        "source_count",
        "target_count",
        count_message(F.col("source_count"), F.col("target_count")).alias("record_count_error_msg"),
    )


def table_profile(
    df: DataFrame,
    columns: Sequence[str],
    total_column: str | None = None,
) -> DataFrame:
    """One row: ``row_count``, ``fingerprint`` over ``columns`` and ``total`` of ``total_column``.

    The total is a DECIMAL(38,2) sum ignoring NULLs (NULL when no value is present), or NULL
    when no column is requested.
    """
    total = (
        F.sum(F.col(total_column)).cast("decimal(38,2)")
        if total_column is not None
        else F.lit(None).cast("decimal(38,2)")
    )
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        fingerprint([F.col(f"`{c}`") for c in columns]).alias("fingerprint"),
        total.alias("total"),
    )


def fingerprint_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Columns to fingerprint: the table's own, in order, minus ``exclude`` ignoring case."""
    return hash_columns(df, exclude)


def compare_profiles(first: DataFrame, second: DataFrame) -> DataFrame:
    """Join two one-row profiles into a verdict.

    Fingerprints match when equal or both NULL (two empty tables); totals match only when both
    are present and equal, and the verdict is NULL when no total was requested.
    """
    a = first.select(*[F.col(c).alias(f"{c}_1") for c in first.columns])
    b = second.select(*[F.col(c).alias(f"{c}_2") for c in second.columns])
    both = a.crossJoin(b)
    hashes_match = F.col("fingerprint_1").eqNullSafe(F.col("fingerprint_2"))
    totals_match = F.coalesce(F.col("total_1") == F.col("total_2"), F.lit(False))
    return both.select(
        F.col("fingerprint_1").alias("hash_1"),
        F.col("fingerprint_2").alias("hash_2"),
        hashes_match.alias("hashes_match"),
        F.col("total_1").alias("agg_1"),
        F.col("total_2").alias("agg_2"),
        totals_match.alias("totals_match"),
        F.col("row_count_1"),
        F.col("row_count_2"),
    )


def reconcile_pair(
    first: DataFrame,
    second: DataFrame,
    exclude: Iterable[str] = (),
    first_total: str | None = None,
    second_total: str | None = None,
) -> DataFrame:
    """Fingerprint and control-total verdict of two tables.

    The hashed columns are the first table's columns minus ``exclude`` and are used on both
    sides, so a column the second table lacks makes the comparison fail to resolve.
    """
    columns = fingerprint_columns(first, exclude)
    return compare_profiles(
        table_profile(first, columns, first_total),
        table_profile(second, columns, second_total),
    )


def verdict_message(hashes_match: Column, totals_match: Column) -> Column:
    return F.concat(
        F.when(hashes_match, F.lit("Fingerprints match")).otherwise(F.lit("Fingerprints differ")),
        F.when(totals_match, F.lit("; totals match")).otherwise(F.lit("; totals differ")),
    )


def row_differences(
    first: DataFrame, second: DataFrame, columns: Sequence[str], first_name: str, second_name: str
) -> DataFrame:
    """Row contents whose copy counts differ between two tables (NULLs equal NULLs).

    Both sides are counted per content with a partial aggregation and combined by one more
    aggregation over their union, which treats NULLs as equal group keys and needs no join.
    """
    a = first.select(*columns, F.lit(1).alias("__a"), F.lit(0).alias("__b"))
    b = second.select(*columns, F.lit(0).alias("__a"), F.lit(1).alias("__b"))
    counts = a.unionByName(b).groupBy(*columns).agg(
        F.sum("__a").cast("bigint").alias(first_name), F.sum("__b").cast("bigint").alias(second_name)
    )
    return counts.filter(F.col(first_name) != F.col(second_name))
