"""Row hashes and order-free table fingerprints, all as built-in Spark expressions.

Two row-hash forms exist:

* ``plain``: MD5 of the values' texts concatenated in column order with no separator. Any
  NULL makes the hash NULL, and values that shift across a column boundary collide
  (``('1', '23')`` and ``('12', '3')``). It is kept because stored hashes use it.
* ``safe``: each value is written as ``<character count>:<text>`` and NULL as ``N`` before
  concatenation, so the hash is never NULL and boundaries cannot shift.

Value texts are Spark's casts to string: integers as digits, decimals with their scale
(``1.50``), dates ``YYYY-MM-DD`` and timestamps ``YYYY-MM-DD HH:MM:SS`` followed by ``.`` and
the fraction without trailing zeros when it is not zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARK = "N"


def value_text(c: Column) -> Column:
    return c.cast("string")


def encoded_value(c: Column) -> Column:
    """``<length>:<text>`` for a value, ``N`` for NULL.

    Written without a condition, as Spark would make the text twice inside one.
    """
    text = value_text(c)
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit(NULL_MARK))


def safe_row_hash(columns: Sequence[Column]) -> Column:
    return F.md5(F.concat(*[encoded_value(c) for c in columns]))


def plain_row_hash(columns: Sequence[Column]) -> Column:
    return F.md5(F.concat(*[value_text(c) for c in columns]))


def hash_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """The DataFrame's columns in order, minus ``exclude`` (matched ignoring case; absent names ignored)."""
    dropped = {name.lower() for name in exclude}
    return [name for name in df.columns if name.lower() not in dropped]


def with_row_hash(
    df: DataFrame, mode: str = "safe", exclude: Iterable[str] = (), name: str = "hash_val"
) -> DataFrame:
    """Append a row hash over the DataFrame's columns (minus ``exclude``) as the last column."""
    columns = [F.col(c) for c in hash_columns(df, exclude)]
    if mode == "safe":
        digest = safe_row_hash(columns)
    elif mode == "plain":
        digest = plain_row_hash(columns)
    else:
        raise ValueError(f"unknown hash mode {mode!r}; use 'safe' or 'plain'")
    return df.withColumn(name, digest)


def hash_prefix_value(digest: Column) -> Column:
    """The integer written by the first 15 hex digits (60 bits) of an MD5 digest, as DECIMAL(38,0)."""
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(38,0)")


def fingerprint(columns: Sequence[Column]) -> Column:
    """Aggregate: MD5 of the decimal text of the sum of the rows' 60-bit safe-hash prefixes.

    The sum makes it independent of row order and partitioning while every repeated row still
    counts; DECIMAL(38,0) holds the sum of 2**66 rows without overflow. An empty input gives NULL.
    The aggregate is a plain ``sum``, so it is computed partially on every partition before the
    single-row merge.
    """
    return F.md5(F.sum(hash_prefix_value(safe_row_hash(columns))).cast("string"))
