"""Near duplicates among embeddings by products of 8-bit tiles.

Vectors of one label are dealt out to tiles, and every pair of tiles is multiplied in 8-bit
precision. Each vector's rounding error bounds how far a product can be off; only pairs that may
reach the threshold are computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laminar.operators.components import connected_components

# Vectors in a tile, on average. A task holds two tiles, whatever the size of a label.
TILE = 1024
SIMILARITY = 0.93


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values of unit vectors, the scale of each vector and the length of its rounding error."""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / scale).astype(np.int8)
    return small, scale[:, 0], np.linalg.norm(unit - small * scale, axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors with a product of at least `least`.

    With x = x' + e, where x' is the rounded vector: |xy - x'y'| <= |e_y| + |e_x| (1 + |e_y|).
    Products of 8-bit values are whole numbers, exact in single precision up to 1,040 dimensions
    and in double precision beyond.
    """
    exact = np.float32 if left.shape[1] <= 1040 else np.float64
    (a, scale_a, error_a), (b, scale_b, error_b) = quantise(left), quantise(right)
    found_a, found_b = [], []
    for start in range(0, len(a), 256):
        rows = slice(start, start + 256)
        rough = (a[rows].astype(exact) @ b.T.astype(exact)) * scale_a[rows, None] * scale_b[None, :]
        off = error_b[None, :] + error_a[rows, None] * (1 + error_b[None, :]) + 1e-6
        i, j = np.nonzero(rough + off >= least)
        true = np.einsum("ij,ij->i", left[rows][i], right[j])
        found_a.append(i[true >= least] + start)
        found_b.append(j[true >= least])
    return np.concatenate(found_a), np.concatenate(found_b)


def _least_connected(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row, the least id it is connected with through the pairs (a, b)."""
    least = ids.copy()
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        if np.array_equal(before, least):
            return least


def _compare(least: float):
    schema = pa.schema([("first_id", pa.int64()), ("links", pa.int64()), ("near_id", pa.int64())])

    def compare(tiles: pa.Table) -> pa.Table:
        table = tiles.combine_chunks()
        vectors = np.asarray(table["embedding"].combine_chunks().flatten(), dtype=np.float64).reshape(table.num_rows, -1)
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        ids, copies = table["first_id"].to_numpy(), table["copies"].to_numpy()
        tile, low, high = table["tile"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
        rows, columns = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        if not len(rows) or not len(columns):
            return schema.empty_table()
        a, b = close_pairs(unit[rows], unit[columns], least)
        a, b = rows[a], columns[b]
        if low == high:
            a, b = a[a < b], b[a < b]
        links = np.bincount(a, weights=copies[b], minlength=len(ids)) + np.bincount(b, weights=copies[a], minlength=len(ids))
        near = _least_connected(ids, a, b)
        some = links > 0
        return pa.table([ids[some], links[some].astype(np.int64), near[some]], schema=schema)

    return compare


def link_embeddings(vectors: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of `vectors`.

    Two vectors link if they have the same label, the same number of components and a cosine of at
    least `least`. `n_links` counts a vector's direct links, `component_id` is the least vec_id
    reachable by links, and the vector that has it is kept. Vectors with a NULL label, NULL or
    empty, all zero, or holding a NULL or non-finite component link with nothing. vec_id identifies
    a row; rows that repeat one count as copies of each other. Other columns are not read.

    Equal vectors are compared once and counted as often as they occur, so a very common vector
    costs no more than a rare one. Tasks return a count and one connection per vector, never pairs.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = (
        rows.filter("usable")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    sized = distinct.withColumn("dims", F.size("embedding"))
    tiles = sized.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))
    dealt = sized.join(tiles, ["label", "dims"]).withColumn("tile", F.pmod(F.xxhash64("first_id"), F.col("tiles")))
    pairs = (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1)))
        .withColumn("low", F.least("tile", "other"))
        .withColumn("high", F.greatest("tile", "other"))
        .select("label", "dims", "low", "high", "tile", "first_id", "copies", "embedding")
    )
    found = (
        pairs.groupBy("label", "dims", "low", "high")
        .applyInArrow(_compare(least), "first_id bigint, links bigint, near_id bigint")
        .checkpoint()
    )
    components = connected_components(found.select(F.col("first_id").alias("src"), F.col("near_id").alias("dst")))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    known = (
        distinct.join(links, "first_id", "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    linked = rows.filter("usable").join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~F.col("usable")).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
