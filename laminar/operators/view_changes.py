"""Upkeep of a view over two tables: which of its rows appear or vanish when the tables change.

The view joins every row of a left table to its matches in a right one; left rows without a match
appear once, with the right columns NULL. Changes of a table are rows with a whole number of
``copies``: positive where the table has gained some, negative where it has lost some.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "copies"


def net_changes(columns: Sequence[str], before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Distinct row contents whose number of copies differs between two sets of rows, with the difference.

    NULL equals NULL. The sets need only hold the rows that a change may have touched.
    """
    both = after.select(*columns, F.lit(1).cast("bigint").alias(COPIES))
    if before is not None:
        both = both.unionByName(before.select(*columns, F.lit(-1).cast("bigint").alias(COPIES)))
    return summed(both)


def summed(changes: DataFrame) -> DataFrame:
    """Changes with equal row contents added up; those that cancel out are left out."""
    columns = [c for c in changes.columns if c != COPIES]
    return changes.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)).filter(F.col(COPIES) != 0)


def outer_join_begun(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """How the view has changed if both tables were empty before, given all their rows as changes.

    Distinct rows of the tables make distinct rows of the view, so nothing is added up after the join.
    As an inner join and a rest, a key with very many rows can be split among tasks.
    """
    right_columns = [c for c in right.columns if c not in (key, COPIES)]
    columns = [*[c for c in left.columns if c != COPIES], *right_columns, COPIES]
    matched = left.withColumnRenamed(COPIES, "__left").join(right.withColumnRenamed(COPIES, "__right"), key)
    none = {c: F.lit(None).cast(right.schema[c].dataType) for c in right_columns}
    alone = left.join(right.select(key).distinct(), key, "left_anti").withColumns(none)
    return matched.withColumn(COPIES, F.col("__left") * F.col("__right")).select(*columns).unionByName(alone.select(*columns))


def outer_join_changes(left: DataFrame, right: DataFrame, left_changes: DataFrame, right_changes: DataFrame, key: str) -> DataFrame:
    """How the view over `left` and `right` has changed, given the tables as they are now and their changes.

    The tables hold the view's columns alone; they share only `key`. No unchanged match is read
    twice or compared: a changed left row meets its matches, a changed right row its left rows. For
    left rows without matches, only keys that occur in the changes are looked at. A key with very many
    right rows costs no more than its changed ones, unless a left row of it has changed.
    """
    right_columns = [c for c in right.columns if c != key]
    changed, moved = left_changes.withColumnRenamed(COPIES, "__left"), right_changes.withColumnRenamed(COPIES, "__right")
    # With D for changes and tables as they are now: D(L join R) = DL join R + L join DR - DL join DR.
    parts = [
        changed.join(right, key).withColumnRenamed("__left", COPIES),
        left.join(moved, key).withColumnRenamed("__right", COPIES),
        changed.join(moved, key).withColumn(COPIES, -F.col("__left") * F.col("__right")),
    ]
    keys = left_changes.select(key).unionByName(right_changes.select(key)).filter(F.col(key).isNotNull()).distinct()
    matches = right.join(keys, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("__now"))
    gained = right_changes.groupBy(key).agg(F.sum(COPIES).alias("__gained"))
    now = F.coalesce("__now", F.lit(0))
    alone = (
        keys.join(matches, key, "left")
        .join(gained, key, "left")
        .select(key, (now == 0).alias("__alone"), (now - F.coalesce("__gained", F.lit(0)) == 0).alias("__was_alone"))
    )
    turned = alone.filter(F.col("__alone") != F.col("__was_alone"))
    parts.append(left.join(turned, key).withColumn(COPIES, F.when(F.col("__alone"), 1).otherwise(-1).cast("bigint")))
    # A left row with a NULL key never has matches.
    unmatched = changed.join(alone, key, "left").filter(F.coalesce("__was_alone", F.lit(True)))
    parts.append(unmatched.withColumnRenamed("__left", COPIES))
    none = {c: F.lit(None).cast(right.schema[c].dataType) for c in right_columns}
    columns = [*left.columns, *right_columns, COPIES]
    whole = parts[0].select(*columns)
    for part in parts[1:3]:
        whole = whole.unionByName(part.select(*columns))
    for part in parts[3:]:
        whole = whole.unionByName(part.withColumns(none).select(*columns))
    return summed(whole)
