"""Incremental loading: watermarks, batch numbers, change detection and keyed merges.

A target of ``None`` means the table does not exist yet (a first run); an empty DataFrame
means it exists with no rows. The two are treated differently, as a first run loads
everything while a later run against an empty table uses the floor values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Decimal digits that the whole-number types can fill.
WHOLE_NUMBER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}

WATERMARK_FLOOR = dt.datetime(1900, 1, 1)


def _floor_literal(column_type: str, floor: dt.datetime) -> Column:
    return F.lit(floor.strftime("%Y-%m-%d %H:%M:%S")).cast(column_type)


def watermark(target: DataFrame, column: str = "last_updated", floor: dt.datetime = WATERMARK_FLOOR) -> Column:
    """Scalar subquery: the target's greatest non-NULL ``column``, or ``floor`` when there is none."""
    column_type = target.schema[column].dataType.simpleString()
    return target.select(F.coalesce(F.max(column), _floor_literal(column_type, floor))).scalar()


def high_watermark_filter(
    source: DataFrame,
    target: DataFrame | None,
    column: str = "last_updated",
    floor: dt.datetime = WATERMARK_FLOOR,
) -> DataFrame:
    """Rows strictly newer than the target's watermark; every row when there is no target.

    Rows equal to the watermark, older ones (late arrivals) and rows with a NULL ``column`` are
    not selected. The bound is a scalar subquery, so it stays in the plan and reaches the
    Parquet scan as a pushed filter.
    """
    if target is None:
        return source
    return source.filter(F.col(column) > watermark(target, column, floor))


def next_batch_id(target: DataFrame | None, column: str = "batch_id") -> Column:
    """Scalar: the target's greatest batch id plus one; 1 for an empty or missing target."""
    if target is None:
        return F.lit(1).cast("bigint")
    return target.select((F.coalesce(F.max(column), F.lit(0)) + 1).cast("bigint")).scalar()


def assign_batch_id(rows: DataFrame, batch_id: Column | int, column: str = "batch_id") -> DataFrame:
    """Prepend a batch id column to every row."""
    value = batch_id if isinstance(batch_id, Column) else F.lit(batch_id)
    return rows.select(value.cast("bigint").alias(column), *[F.col(c) for c in rows.columns])


def new_batch_filter(rows: DataFrame, target: DataFrame | None, column: str = "batch_id") -> DataFrame:
    """Batches above the target's greatest (0 for an empty target); all rows on a first run."""
    if target is None:
        return rows
    bound = target.select(F.coalesce(F.max(column), F.lit(0))).scalar()
    return rows.filter(F.col(column) > bound)


def drop_previous_batch(rows: DataFrame, column: str = "batch_id") -> DataFrame:
    """All rows except those of the batch numbered one below the newest.

    Only that one number is removed: older batches stay, and if no row carries it nothing goes.
    ``plans.warehouse.Warehouse.drop_previous_batch`` does the same on a stored table by
    dropping one partition.
    """
    newest = rows.select(F.max(column)).scalar()
    return rows.filter(~F.col(column).eqNullSafe(newest - 1))


def hash_change_detect(
    source: DataFrame, target: DataFrame | None, keys: Sequence[str], hash_column: str = "hash_val"
) -> DataFrame:
    """Source rows with no target row of the same key and hash: new and changed rows.

    A NULL key never matches, so such rows are always selected.
    """
    if target is None:
        return source
    seen = target.select(*keys, hash_column).distinct()
    return source.join(seen, on=[*keys, hash_column], how="left_anti").select(*source.columns)


def sync_to_schema(target: DataFrame, schema: StructType) -> DataFrame:
    """Project a table onto another schema: new columns as typed NULLs, dropped ones removed,
    changed types cast; names are matched ignoring case."""
    present = {c.lower(): c for c in target.columns}
    out = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        value = F.col(name).cast(field.dataType) if name is not None else F.lit(None).cast(field.dataType)
        out.append(value.alias(field.name))
    return target.select(*out)


def common_type(held: DataType, given: DataType) -> DataType:
    """The narrowest type that keeps every value of both, for a column that changes its type.

    Whole numbers take the wider type and decimals the digits of both; a whole number and a decimal
    become a decimal. Dates become timestamps beside timestamps. Everything else becomes text: a number
    beside text, for example, or a whole number beside a floating one, which could not hold all its digits.
    Types without a plain text, such as arrays, cannot change.
    """
    if held == given:
        return held
    both = (held, given)
    if all(isinstance(t, IntegralType) for t in both):
        return max(both, key=lambda t: WHOLE_NUMBER_DIGITS[type(t)])
    if all(isinstance(t, IntegralType | DecimalType) for t in both):
        digits = [t if isinstance(t, DecimalType) else DecimalType(WHOLE_NUMBER_DIGITS[type(t)], 0) for t in both]
        scale = max(t.scale for t in digits)
        precision = max(t.precision - t.scale for t in digits) + scale
        if precision <= 38:
            return DecimalType(precision, scale)
    if {type(t) for t in both} == {FloatType, DoubleType}:
        return DoubleType()
    for time in (TimestampNTZType, TimestampType):
        if {type(t) for t in both} == {DateType, time}:
            return time()
    if not all(isinstance(t, AtomicType) for t in both):
        raise TypeError(f"no type holds both {held.simpleString()} and {given.simpleString()}")
    return StringType()


def duplicate_matches(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys for which two or more source rows would update the same target row.

    The source's repeated keys are counted first, with a partial aggregation, and only those are
    looked up in the target: usually there are none or few, so the target is not aggregated.
    """
    repeated = source.groupBy(*keys).count().filter(F.col("count") > 1)
    return target.select(*keys).join(repeated, on=list(keys)).distinct()


class MergeConflictError(RuntimeError):
    """More than one source row matches one target row, so the merge is ambiguous."""


def merge_upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    keep_target_columns: Iterable[str] = (),
) -> DataFrame:
    """Keyed upsert with SQL MERGE rules, returned as the table's next contents.

    A target row whose key equals a source row's is replaced by that row, except that
    ``keep_target_columns`` keep their target value (they are still set on insert). Source
    rows without a match, NULL keys included, are inserted as they are; target rows without a
    match stay. Nothing is deleted and no history is kept. The caller checks
    :func:`duplicate_matches` first: with several source rows per target row the result would
    repeat that row.

    Both sides carry a presence marker so that an update to NULL is kept (a ``coalesce`` of the
    two sides would lose it). The result has the target's column order.
    """
    if target is None:
        return source
    keep = {c.lower() for c in keep_target_columns}
    t = target.withColumn("__in_target", F.lit(True)).alias("t")
    s = source.withColumn("__in_source", F.lit(True)).alias("s")
    condition = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, on=condition, how="full_outer")
    in_target = F.col("t.__in_target").isNotNull()
    in_source = F.col("s.__in_source").isNotNull()
    source_names = {c.lower(): c for c in source.columns}
    out = []
    for name in target.columns:
        target_value = F.col(f"t.`{name}`")
        source_name = source_names.get(name.lower())
        if source_name is None:
            value = F.when(in_target, target_value)
        elif name.lower() in keep:
            value = F.when(in_target, target_value).otherwise(F.col(f"s.`{source_name}`"))
        else:
            value = F.when(in_source, F.col(f"s.`{source_name}`")).otherwise(target_value)
        out.append(value.alias(name))
    return joined.select(*out)


def replace_and_insert(target: DataFrame, source: DataFrame, winners: DataFrame, key: str) -> DataFrame:
    """Keyed upsert that keeps repeated rows, returned as the table's next contents.

    Every target row whose key ``winners`` has, one row per key, is replaced by that row. Source
    rows with a NULL key or a key new to the target are inserted, once per copy. All other target
    rows stay. Rows with NULL keys take no part in the joins, however many there are.
    """
    columns = target.columns
    keyed = F.col(key).isNotNull()
    held = target.filter(keyed).select(key).distinct()
    new = source.filter(keyed).join(held, key, "left_anti")
    hit = winners.select(key, F.struct(*columns).alias("__winner"))
    kept = target.filter(keyed).select(key, F.struct(*columns).alias("__row")).join(hit, key, "left")
    replaced = kept.select(F.coalesce("__winner", "__row").alias("__row")).select("__row.*")
    loose = target.filter(~keyed).unionByName(source.filter(~keyed).select(*columns))
    return replaced.unionByName(new.select(*columns)).unionByName(loose)
