"""Mixing sources to target weights by systematic sampling.

Every document has an expected number of copies, the target of its source over the source's
size. Within a source these expectations are summed up in order of document size, one random
offset is added, and a document is taken once for each whole number its sum passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words are runs of characters other than space and the control characters 0x09-0x0D.
WORD = r"[^\x20\x09-\x0D]+"

# No document is taken more often than this, so no source's target exceeds so many times its size.
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_copies: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)``: how many words the mix takes from each source.

    Sources in code-point order, NULL last, get the weights in turn and share the total size by
    them. A share stops at `most_copies` times the source's size; what is left over is shared
    again by weight until none is above. In closed form: sources fill up in order of size over
    weight, and a source is full if it would be when all before it are.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source, never one per document, meets in these windows.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighed = by_source.withColumn("weight", weight)
    limit = most_copies * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    left_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = left / left_weight
    # Once a source stays below its limit, all later ones share at the same level.
    shared = weighed.withColumn("level", F.when(level * F.col("weight") < limit, level)).withColumn(
        "level", F.first("level", ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, 0))
    )
    return shared.select(
        "source", "source_size", F.coalesce(F.col("level") * F.col("weight"), limit.cast("double")).alias("target")
    )


def mix_copies(docs: DataFrame, weights: tuple[float, ...], seed: int = 0, most_copies: int = MOST_COPIES) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)``: how often the mix takes each document.

    Rows that share a doc_id (NULL included) are one document: its size is the sum of theirs and
    its source the least. A NULL source is a source of its own; texts that are NULL or without
    words have size 0 and are sampled like others. A source without words has target 0 and gives
    no copies. Reruns with one seed agree.

    Documents are ranked by one sort over (source, size, id), cut into ranges wherever the rows
    need it, so a source with a third of all rows is spread over many tasks; only row counts per
    range and source are summed up in one place. Ordering by size keeps the words taken within
    about one document of the target.
    """
    sizes = (
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .groupBy("doc_id")
        .agg(F.min("source").alias("source"), F.sum("size").alias("size"))
        .checkpoint()
    )
    # monotonically_increasing_id is the range's number in the upper bits, the row's in the lower 33.
    placed = (
        sizes.orderBy("source", "size", F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn("range", F.shiftright("place", 33))
        .checkpoint()
    )
    ranges = placed.groupBy("source", "range").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("skipped", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    targets = source_targets(sizes, weights, most_copies).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    known = ranges.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select("r.*", "source_size", "target", "rate")
    ranked = placed.alias("p").join(known.alias("k"), F.expr("p.source <=> k.source AND p.range = k.range"))
    rank = F.col("skipped") + F.col("place") - F.col("first")
    offset = F.pmod(F.xxhash64("p.source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    passed = F.floor((rank + 1) * F.col("rate") + offset) - F.floor(rank * F.col("rate") + offset)
    return ranked.select(
        "doc_id", "p.source", "size", "source_size", "target", F.least(passed, F.lit(most_copies)).cast("bigint").alias("copies")
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...], seed: int = 0, most_copies: int = MOST_COPIES) -> DataFrame:
    """The rows of `docs`, each repeated as often as the mix takes its document, with all columns."""
    taken = mix_copies(docs, weights, seed, most_copies).filter("copies > 0").select(F.col("doc_id").alias("id"), "copies")
    # Positional names, so that columns of any name pass through the join unharmed.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return (
        plain.join(taken, F.col(f"c{docs.columns.index('doc_id')}").eqNullSafe(F.col("id")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(*plain.columns)
        .toDF(*docs.columns)
    )
