"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laminar.operators.skew import dealt_anew
from laminar.session import stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one centre, and no centre hangs on another node."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
    )
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).filter("hangs + holds > 1 AND hangs > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links, component being its least node.

    `links` has the whole-number columns ``src`` and ``dst``; direction, repeats and self-links do
    not matter, links with a NULL end are ignored. Alternating star contraction: each round hangs a node's
    greater neighbours, then its smaller ones, on the least neighbour, until only stars around
    the least nodes are left. The number of rounds grows with the logarithm of the longest path;
    links that are such stars already take none.
    A node with very many links is never gathered in one task: its least neighbour is a
    partially aggregated minimum, and the joins on it can be split. They are merge joins, as Spark
    cannot tell beforehand how many links a search will have found. Each round is stored in the shared
    folder, so lost executors repeat one round at most.
    """
    edges = stored(links.filter("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _least_neighbour(both).select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
        large = edges.join(dealt_anew(least, "b").hint("merge"), "b").select("a", F.col("m").alias("b"))
        small = _least_neighbour(large)
        # The least neighbour's own row hangs the node itself.
        hung = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        edges = stored(large.join(dealt_anew(small, "a").hint("merge"), "a").select(hung.alias("a"), F.col("m").alias("b")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
