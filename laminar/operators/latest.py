"""Current state of keyed, versioned rows and the moves between versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order that decides a claim's current row: newest change first, then the tie breakers,
# each greatest first with NULL lowest.
CLAIM_VERSION_ORDER = (
    "last_updated",
    "received_at",
    "claim_amount",
    "claim_status",
    "policy_id",
    "claim_date",
    "loss_cause",
    "claim_notes",
)


def latest_rows(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    versions_of: str | None = None,
    versions_name: str = "versions",
) -> DataFrame:
    """One row per key: the row whose ``order`` values are greatest (compared left to right, NULL lowest).

    The pick is a ``max`` over a struct of the ordering columns followed by the rest, which Spark
    computes with a partial aggregation: each partition keeps one candidate per key before the
    shuffle, so a key with many versions (or one hot key) costs little. Exact repeats collapse to
    one row. With ``versions_of``, the number of distinct values of that column per key is
    added; it is counted by a first aggregation on (key, value), also partial.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    columns = [c for c in df.columns if c != key]
    if versions_of is None:
        best = df.groupBy(key).agg(F.max(ordered).alias("__best"))
        return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in columns]).select(*df.columns)
    per_value = df.groupBy(key, versions_of).agg(F.max(ordered).alias("__best"))
    best = per_value.groupBy(key).agg(
        F.max("__best").alias("__best"), F.count(F.lit(1)).cast("bigint").alias(versions_name)
    )
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in columns], versions_name).select(
        *df.columns, versions_name
    )


def claims_latest_state(claims: DataFrame, with_versions: bool = True) -> DataFrame:
    """Each claim's current row: greatest last_updated, then the claim tie breakers.

    Rows without a claim id or change time are not versions and are left out.
    """
    rows = claims.filter(F.col("claim_id").isNotNull() & F.col("last_updated").isNotNull())
    return latest_rows(
        rows, "claim_id", CLAIM_VERSION_ORDER, versions_of="last_updated" if with_versions else None
    )


def status_transitions(
    claims: DataFrame,
    key: str = "claim_id",
    status: str = "claim_status",
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Counts of consecutive version pairs ``(from_status, to_status)`` per pair of values.

    Versions are distinct rows with a key and a change time, ordered per key by last_updated,
    received_at, then status and amount (NULL first). Exact repeats are one version. Returns
    ``transitions`` (pairs) and ``claims`` (distinct keys with that pair).
    """
    # One shuffle on the key serves both steps: rows hashed by key are already clustered for
    # removing exact repeats and for the per-key window.
    rows = claims.filter(F.col(key).isNotNull() & F.col("last_updated").isNotNull()).repartition(key).distinct()
    sort = order or [
        F.col("last_updated").asc(),
        F.col("received_at").asc(),
        F.col(status).asc_nulls_first(),
        F.col("claim_amount").asc_nulls_first(),
    ]
    w = Window.partitionBy(key).orderBy(*sort)
    pairs = rows.select(
        key,
        F.lag(status).over(w).alias("from_status"),
        F.col(status).alias("to_status"),
        F.row_number().over(w).alias("__n"),
    ).filter(F.col("__n") > 1)
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions"),
        F.count_distinct(key).cast("bigint").alias("claims"),
    )
