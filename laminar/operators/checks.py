"""Data-quality checks. Each check returns its violations; an empty result means it passes.

Row checks (NULL key, value outside a set) are plain filters and can be fused into one
aggregation. Key checks (repeated key, missing parent) need a shuffle on the key; they use a
partial aggregation or a join, never a per-key collection, so one hot key stays cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laminar.functions.rules import outside_values

# Check kinds, named as the stored check types are.
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
IN_SET = "expect_column_values_to_be_in_set"
ACCEPTED_VALUES = "accepted_values"
FOREIGN_KEY = "foreign_key"


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, once per copy."""
    return df.filter(F.col(column).isNull())


def repeated_key_values(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """One row per non-NULL value found on two or more rows, with its row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .filter(F.col(count_name) > 1)
    )


def repeated_key_rows(df: DataFrame, column: str, keep: Callable[[DataFrame], DataFrame] = lambda keys: keys) -> DataFrame:
    """Every row whose non-NULL ``column`` value is shared with another row.

    The repeated values are found by a partially aggregated count and joined back with a
    semi join; adaptive execution broadcasts them when they turn out small and splits a
    skewed key otherwise. ``keep`` may store the repeated values before they are joined: Spark then knows
    how few they are, and neither shuffles nor sorts the whole table to find their rows.
    """
    repeated = keep(repeated_key_values(df, column).select(column))
    return df.join(repeated, on=column, how="left_semi").select(*df.columns)


def rows_outside(df: DataFrame, column: str, values: Sequence[str], null_passes: bool) -> DataFrame:
    """Rows whose value is not one of ``values`` (exact text); NULL fails unless ``null_passes``."""
    return df.filter(outside_values(F.col(column), values, null_passes))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent value; a NULL reference passes."""
    parents = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(parents, on=column, how="left_anti").select(*child.columns)


@dataclass(frozen=True)
class Check:
    """One declared check on one column of one table.

    ``kind`` is one of the module's check kinds; ``values`` is the allowed list for set checks
    and ``parent`` the referenced (DataFrame, column) for foreign keys. ``severity`` is
    ``error`` or ``warn``.
    """

    name: str
    kind: str
    column: str
    severity: str = "error"
    values: tuple[str, ...] = ()
    parent: tuple[DataFrame, str] | None = field(default=None, compare=False, hash=False)

    def row_condition(self) -> Column | None:
        """What makes a single row a violation, for checks that look at one row at a time."""
        if self.kind == NOT_NULL:
            return F.col(self.column).isNull()
        if self.kind in (IN_SET, ACCEPTED_VALUES):
            return outside_values(F.col(self.column), self.values, self.kind == ACCEPTED_VALUES)
        return None

    def violations(self, df: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda keys: keys) -> DataFrame:
        if self.kind == NOT_NULL:
            return null_rows(df, self.column)
        if self.kind == UNIQUE:
            return repeated_key_rows(df, self.column, keep)
        if self.kind == IN_SET:
            return rows_outside(df, self.column, self.values, null_passes=False)
        if self.kind == ACCEPTED_VALUES:
            return rows_outside(df, self.column, self.values, null_passes=True)
        if self.kind == FOREIGN_KEY:
            if self.parent is None:
                raise ValueError(f"check {self.name} needs a parent table")
            parent_df, parent_column = self.parent
            return orphan_rows(df, self.column, parent_df, parent_column)
        raise ValueError(f"unknown check kind {self.kind!r}")


def verdict_status(severity: Column, failures: Column) -> Column:
    """``fail`` for an error check with failures, ``warn`` for a warn check with failures, else ``pass``."""
    return (
        F.when((failures > 0) & (severity == "error"), F.lit("fail"))
        .when(failures > 0, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )


CHECK_COLUMN = "check_name"


def violations_of(df: DataFrame, checks: Sequence[Check], keep: Callable[[DataFrame], DataFrame] = lambda keys: keys) -> DataFrame:
    """Every check's violations in one DataFrame: the violating rows, tagged with ``check_name``.

    Storing this once per table replaces one failure table per check; a row that breaks two
    checks appears once for each. All checks of single rows share one scan, filtered first, so that files
    whose statistics rule out violations are not read. For ``keep`` see :func:`repeated_key_rows`.
    """
    by_row = [(check, check.row_condition()) for check in checks if check.row_condition() is not None]
    parts = [
        check.violations(df, keep).select(F.lit(check.name).alias(CHECK_COLUMN), *df.columns)
        for check in checks
        if check.row_condition() is None
    ]
    if by_row:
        broken = F.array_compact(F.array(*[F.when(found, F.lit(check.name)) for check, found in by_row]))
        any_broken = reduce(or_, [found for _, found in by_row])
        parts.append(df.filter(any_broken).select(F.explode(broken).alias(CHECK_COLUMN), *df.columns))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_verdicts(violations: DataFrame, checks: Sequence[Check], table_name: str) -> DataFrame:
    """One verdict row per check from the tagged violations of :func:`violations_of` (usually stored).

    All failure counts come from one aggregation: rows per check, or distinct repeated values
    for a unique check. No data row reaches the driver.
    """
    counts = []
    for i, check in enumerate(checks):
        mine = F.col(CHECK_COLUMN) == check.name
        if check.kind == UNIQUE:
            counts.append(F.count_distinct(F.when(mine, F.col(check.column))).alias(f"f{i}"))
        else:
            counts.append(F.count_if(mine).alias(f"f{i}"))
    totals = violations.agg(*counts)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(check.name).alias("check_name"),
                    F.lit(check.kind).alias("check_type"),
                    F.lit(table_name).alias("table_name"),
                    F.lit(check.column).alias("column_name"),
                    F.lit(check.severity).alias("severity"),
                    F.col(f"f{i}").cast("bigint").alias("failures"),
                )
                for i, check in enumerate(checks)
            ]
        )
    )
    return totals.select(rows).select(
        "check_name",
        "check_type",
        "table_name",
        "column_name",
        "severity",
        verdict_status(F.col("severity"), F.col("failures")).alias("status"),
        "failures",
    )


def count_drift(
    model: DataFrame,
    compare: DataFrame,
    segments: dict[str, tuple[Column, Column]],
    threshold: Column,
) -> DataFrame:
    """Per segment, the row-count drift of ``model`` against ``compare``, where it reaches the threshold.

    ``segments`` names each segment and gives one condition per side, so the sides may be counted
    by different columns and comparisons. Drift is ``100 * (a / b - 1)``, rounded once, half away
    from zero, to 2 places, or 0 when the compare count ``b`` is 0. Segments may overlap, so each
    is counted with ``count_if`` in one aggregation per side rather than a ``groupBy``. Returns
    ``(threshold_per, source_name)`` for segments with ``|drift| >= threshold`` (``threshold`` is a
    scalar Column, e.g. a scalar subquery).
    """

    def counts(df: DataFrame, side: int) -> DataFrame:
        return df.agg(*[F.count_if(pair[side]).alias(f"{'ab'[side]}{i}") for i, pair in enumerate(segments.values())])

    both = counts(model, 0).crossJoin(counts(compare, 1))
    rows = [
        F.struct(F.lit(name).alias("source_name"), F.col(f"a{i}").alias("a"), F.col(f"b{i}").alias("b"))
        for i, name in enumerate(segments)
    ]
    # Whole hundredths of a percent: (20000 |a - b| + b) div 2b rounds half up, without a division before it.
    gap = F.expr("sign(a - b) * ((20000BD * abs(a - b) + b) div (2BD * b))").cast("decimal(38,0)")
    drift = F.when(F.col("b") == 0, F.lit(0)).otherwise(gap / 100).cast("decimal(38,2)")
    return (
        both.select(F.inline(F.array(*rows)))
        .select(drift.alias("threshold_per"), "source_name")
        .filter(F.abs(F.col("threshold_per")) >= threshold)
    )
