"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The search follows the idea of partition enumeration. Sets of about equal size (a band) share one
way to divide the domain of shingles into parts, by hash. What a set holds in one part is a
signature. Two sets whose difference is small enough agree in whole parts, so they share a
signature. Small sets have few parts, so their domain is divided again and again by other hashes.

1. Every document gets a class (the hash of its set, equal for copies), signatures and a sketch.
2. Classes that share a signature are compared, by their sketches, with the least class that has
   it (their centre). Where a centre is far below the threshold for one of them, all classes around
   it are compared with each other too, as two of them can be similar without being similar to it.
   Classes connected by sketches that allow the threshold are a family.
3. The sets of a family are compared exactly, in tiles, so that a large family is spread over many
   tasks. Sets that links connect already are not compared again, so a large group of near copies
   costs about as much for each member as a small one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laminar.llm.tokens import HASH_BITS, mix, shingles, slices
from laminar.operators.components import connected_components
from laminar.operators.skew import dealt_anew
from laminar.session import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# Signatures per set and band. A pair exactly at the threshold shares each with a chance of at
# least 0.17, so it is missed with a chance below 2e-8, and a closer pair more rarely still.
SIGNATURES = 96
# Shingles that a part holds on average in the largest sets of its band.
PART_SHINGLES = 6
# A part with fewer shingles says too little (one line in common is enough); sets below 16
# shingles have no fuller parts to offer.
LEAST_IN_PART, LEAST_IN_SMALL_PART, SMALL_BAND = 3, 2, 4

# Cells of a sketch, and the estimated similarity below which two sets are taken to be unlike: more
# than five standard errors below the threshold.
SKETCH = 64
LEAST_ESTIMATE = 0.45

# Sets in a tile, on average.
TILE = 512


def parts_of_band(band: np.ndarray) -> np.ndarray:
    """Number of parts that the domain is divided into for sets of 2**band to 2**(band+1) shingles."""
    return np.maximum(2, 2 ** (band + 1) // PART_SHINGLES)


def _band_signatures(values: np.ndarray, owner: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets in the given bands, and the set each belongs to."""
    parts = parts_of_band(band)
    divisions = -(-SIGNATURES // parts)
    width = int(np.max(np.minimum(parts, SIGNATURES) * divisions, initial=0))
    sums = np.zeros(len(band) * width, dtype=np.uint64)
    counts = np.zeros(len(band) * width, dtype=np.int64)
    for division in range(int(divisions.max(initial=0))):
        live = divisions[owner] > division
        values, owner = values[live], owner[live]
        scrambled = mix(values + np.uint64(division << HASH_BITS))
        part = (scrambled % parts[owner].astype(np.uint64)).astype(np.int64)
        used = part < SIGNATURES
        at = owner[used] * width + division * np.minimum(parts, SIGNATURES)[owner[used]] + part[used]
        np.add.at(sums, at, mix(scrambled[used]))
        counts += np.bincount(at, minlength=len(counts))
    enough = np.where(band < SMALL_BAND, LEAST_IN_SMALL_PART, LEAST_IN_PART)
    kept = np.flatnonzero(counts >= np.repeat(enough, width))
    place = (band[kept // width] * 4096 + kept % width).astype(np.uint64)
    return mix(sums[kept] + mix(place)), kept // width


def signatures(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All signatures of some shingle sets, and the set each belongs to, in order of set.

    A set has those of its own band; if a set of the next band could still be similar, also those
    of that one.
    """
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    band = np.floor(np.log2(np.maximum(size, 1))).astype(np.int64)
    own, own_set = _band_signatures(values, owner, band)
    reaching = 100 * size >= SIMILARITY_PERCENT * 2 ** (band + 1)
    number = np.cumsum(reaching) - 1
    up = reaching[owner]
    above, above_set = _band_signatures(values[up], number[owner[up]], band[reaching] + 1)
    both, sets = np.concatenate([own, above]), np.concatenate([own_set, np.flatnonzero(reaching)[above_set]])
    order = np.argsort(sets, kind="stable")
    return both[order], sets[order]


def sketches(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One byte per set and cell: of the least hash among the set's shingles in that cell, 0 if none."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    scrambled = mix(values ^ np.uint64(0x5BD1E995))
    least = np.full(n * SKETCH, np.iinfo(np.uint64).max, dtype=np.uint64)
    np.minimum.at(least, owner * SKETCH + (scrambled % np.uint64(SKETCH)).astype(np.int64), scrambled)
    byte = (mix(least) % np.uint64(255)).astype(np.uint8) + np.uint8(1)
    return np.where(least == np.iinfo(np.uint64).max, np.uint8(0), byte).reshape(n, SKETCH)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            values, bounds = shingles(part.column(1), SHINGLE_WORDS)
            size = np.diff(bounds)
            some = np.flatnonzero(size)
            sums = np.zeros(len(size), dtype=np.uint64)
            if len(some):
                sums[some] = np.add.reduceat(mix(values), bounds[:-1][some])
            class_id = mix(sums + size.astype(np.uint64)).view(np.int64)
            found, sets = signatures(values, bounds)
            ends = np.searchsorted(sets, np.arange(len(size) + 1)).astype(np.int32)
            sketch = sketches(values, bounds)
            yield pa.record_batch(
                [
                    part.column(0),
                    pa.array(size, pa.int64()),
                    pa.array(class_id, pa.int64(), mask=size == 0),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64))),
                    pa.array([row.tobytes() for row in sketch], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "class", "signatures", "sketch"],
            )


def _plausible(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sketches, along the last axis, allow the similarity asked for."""
    empty = np.sum((a | b) == 0, axis=-1)
    same = np.sum(a == b, axis=-1) - empty
    return same >= LEAST_ESTIMATE * (SKETCH - empty)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links with the sketch of `dst`, and whether the sketches of both ends are plausible."""
    for batch in batches:
        a, b = (
            np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint8).reshape(-1, SKETCH) for i in (2, 3)
        )
        yield pa.record_batch(
            [batch.column(0), batch.column(1), batch.column(3), pa.array(_plausible(a, b))],
            names=["src", "dst", "sketch", "plausible"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            values, bounds = shingles(part.column(part.schema.get_field_index("text")), SHINGLE_WORDS)
            packed = [values[start:end].tobytes() for start, end in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.record_batch(
                [part.column("class"), part.column("family"), pa.array(packed, pa.binary())], names=["class", "family", "items"]
            )


def similar_pairs(items: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (one of `left`, one of `right`) of similar sets, by the sets' numbers.

    Common shingles are counted by products of 0/1 matrices, some thousand shingles at a time.
    """
    size = np.array([len(x) for x in items])
    owner = np.repeat(np.arange(len(items)), size)
    _, column, often = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    shared = often[column] > 1
    owner, column = owner[shared], (np.cumsum(often > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        present = np.zeros((len(items), 4096), dtype=np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        common += present[left] @ present[right].T
    union = size[left][:, None] + size[right][None, :] - common
    a, b = np.nonzero(100 * common >= SIMILARITY_PERCENT * union)
    return left[a], right[b]


def plausible_pairs(items: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (one of `left`, one of `right`) of plausible sketches, by the sketches' numbers."""
    rows = np.stack(items)
    # Some rows at a time, as each pair takes a byte per cell.
    found = [_plausible(rows[left[i : i + 64], None], rows[None, right]) for i in range(0, len(left), 64)]
    a, b = np.nonzero(np.concatenate([np.zeros((0, len(right)), dtype=bool), *found]))
    return left[a], right[b]


def _least_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the least one that the links between `a` and `b` lead to."""
    least = np.arange(n)
    while True:
        before = least.copy()
        lower = np.minimum(least[a], least[b])
        np.minimum.at(least, a, lower)
        np.minimum.at(least, b, lower)
        least = least[least]
        if np.array_equal(before, least):
            return least


class Comparison(NamedTuple):
    """A way to compare members of a family: what their items are made of, and which pairs link."""

    kind: type
    pairs: Callable

    def read(self, items: pa.ChunkedArray) -> list[np.ndarray]:
        return [np.frombuffer(x, dtype=self.kind) for x in items.to_pylist()]

    def within_tile(self, table: pa.Table) -> pa.Table:
        """Each member with its `part`: the least one that links within the tile lead to.

        Members of families with more tiles keep their items for later; of each such tile, the member that
        stands for the largest part `leads`.
        """
        table = table.combine_chunks().sort_by([("family", "ascending"), ("class", "ascending")])
        family, ids, items = table["family"].to_numpy(), table["class"].to_numpy(), self.read(table["items"])
        starts = np.flatnonzero(np.concatenate([[True], family[1:] != family[:-1]]))
        part, leads = np.arange(len(ids)), np.zeros(len(ids), dtype=bool)
        for start, end in zip(starts, [*starts[1:], len(family)], strict=True):
            rows = np.arange(end - start)
            part[start:end] = start + _least_reached(end - start, *self.pairs(items[start:end], rows, rows))
            leads[start + np.bincount(part[start:end] - start).argmax()] = True
        again = table["tiles"].to_numpy() > 1
        kept = pa.array(table["items"].to_pylist(), pa.binary(), mask=~again)
        columns = [table["tiles"], table["family"], table["class"], pa.array(ids[part]), pa.array(leads & again), kept]
        return pa.table(columns, names=["tiles", "family", "class", "part", "leads", "items"])

    def across_tiles(self, table: pa.Table) -> pa.Table:
        """Links that join the parts of which members on the left and on the right are similar, one a part at most."""
        part, left = table["part"].to_numpy(), table["on_left"].to_numpy(zero_copy_only=False)
        a, b = self.pairs(self.read(table["items"]), np.flatnonzero(left), np.flatnonzero(~left))
        names, number = np.unique(part, return_inverse=True)
        least = _least_reached(len(names), number[a], number[b])
        return pa.table([names, names[least]], names=["src", "dst"]).filter(pa.array(least < np.arange(len(names))))


BY_SETS, BY_SKETCHES = Comparison(np.uint64, similar_pairs), Comparison(np.uint8, plausible_pairs)


def _tiles(members: DataFrame) -> DataFrame:
    return members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles"))


def _dealt(key: str, among: str) -> Column:
    return F.pmod(F.xxhash64(key), F.greatest(F.col(among), F.lit(1)))


def _met(left: DataFrame, right: DataFrame, compare: Comparison) -> DataFrame:
    """Links between parts, from comparing all `left` members of a family with all `right` ones.

    Both have the columns family, class, part and items. Each side is dealt out in tiles, and every two
    tiles meet in a group of their own.
    """
    sizes = _tiles(left).withColumnRenamed("tiles", "lefts").join(_tiles(right).withColumnRenamed("tiles", "rights"), "family")
    sides = []
    for members, on_left, own, other in ((left, True, "lefts", "rights"), (right, False, "rights", "lefts")):
        spread = members.join(sizes, "family").withColumn("own", _dealt("class", own))
        spread = spread.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)))
        low, high = ("own", "other") if on_left else ("other", "own")
        sides.append(spread.select("family", F.col(low).alias("low"), F.col(high).alias("high"), F.lit(on_left).alias("on_left"), "part", "items"))
    return sides[0].unionByName(sides[1]).groupBy("family", "low", "high").applyInArrow(lambda group: compare.across_tiles(group), "src bigint, dst bigint")


def _parted(sets: DataFrame, members: DataFrame, compare: Comparison) -> DataFrame:
    """Members with the `part` of their family that they are known to be linked with, named by its least member.

    Members are compared within tiles of several hundred, small families together. In larger families, what
    stands for the largest part of each tile is compared with its like in the same way, which joins the
    tiles of one large group of near copies. `tiles` is the number of tiles of the family.
    """
    groups = members.agg(F.ceil(F.count(F.lit(1)) / TILE).alias("groups"))
    inside = stored(
        sets.join(_tiles(members), "family")
        .crossJoin(F.broadcast(groups))
        .withColumn("tile", _dealt("class", "tiles"))
        .withColumn("group", F.when(F.col("tiles") > 1, F.col("family")).otherwise(_dealt("family", "groups")))
        .select("tiles", "group", "tile", "family", "class", "items")
        .groupBy("tiles", "group", "tile")
        .applyInArrow(lambda group: compare.within_tile(group), "tiles bigint, family bigint, class bigint, part bigint, leads boolean, items binary")
    )
    leaders = inside.filter("leads").select("family", "class", "items")
    if leaders.isEmpty():
        return inside
    joined = _parted(leaders, leaders, compare).select("family", F.col("class").alias("part"), F.col("part").alias("whole"))
    return stored(inside.join(joined, ["family", "part"], "left").withColumn("part", F.coalesce("whole", "part")).drop("whole"))


def _links(sets: DataFrame, members: DataFrame, compare: Comparison) -> DataFrame:
    """``(src, dst)`` links that connect the similar members of each family, about one for each member.

    `sets` has the columns family, class and items; `members` a row with the family of each. In families of
    several tiles, members outside the largest part are compared with all others.
    """
    parts = _parted(sets, members, compare)
    links = parts.filter("class <> part").select(F.col("class").alias("src"), F.col("part").alias("dst"))
    large = parts.filter("tiles > 1").select("family", "class", "part", "items")
    if large.isEmpty():
        return links
    counted = large.groupBy("family", "part").agg(F.count(F.lit(1)).alias("n"))
    main = counted.groupBy("family").agg(F.max(F.struct("n", "part")).alias("main")).select("family", F.col("main.part").alias("main"))
    loose = large.join(main, "family").filter("part <> main").drop("main")
    return links.unionByName(_met(loose, large, compare))


def _families(profiles: DataFrame) -> DataFrame:
    """``(node, component)``: the family of each class that may be similar to another."""
    held = profiles.select(F.explode("signatures").alias("signature"), "class")
    least = (
        held.groupBy("signature")
        .agg(F.min("class").alias("src"), F.max("class").alias("most"))
        .filter("src < most")
        .select("signature", "src")
    )
    # Exploded rows are far more than Spark expects of them: merged, so that no side is broadcast.
    links = held.join(dealt_anew(least, "signature").hint("merge"), "signature").filter("class <> src").select("src", F.col("class").alias("dst")).distinct()
    sketch = profiles.filter("class IS NOT NULL").groupBy("class").agg(F.first("sketch").alias("sketch"))
    compared = (
        links.join(sketch.select(F.col("class").alias("src"), F.col("sketch").alias("a")).hint("merge"), "src")
        .join(sketch.select(F.col("class").alias("dst"), F.col("sketch").alias("b")).hint("merge"), "dst")
        .select("src", "dst", "a", "b")
    )
    judged = stored(compared.mapInArrow(_judged, "src bigint, dst bigint, sketch binary, plausible boolean"))
    torn = judged.groupBy("src").agg(F.every("plausible").alias("whole"), F.count(F.lit(1)).alias("n")).filter("NOT whole AND n > 1")
    around = judged.join(dealt_anew(torn.select("src"), "src").hint("merge"), "src").select(
        F.col("src").alias("family"), F.col("dst").alias("class"), F.col("sketch").alias("items")
    )
    among = _links(around, around, BY_SKETCHES)
    return connected_components(judged.filter("plausible").select("src", "dst").unionByName(among))


def _similar_classes(docs: DataFrame, families: DataFrame, first: DataFrame) -> DataFrame:
    """``(node, component)`` over classes, linked where their sets are similar."""
    members = first.join(families.withColumnRenamed("node", "class"), "class").select(
        "doc_id", "class", F.col("component").alias("family")
    )
    sets = (
        docs.select("doc_id", "text")
        .join(members, "doc_id")
        .mapInArrow(_sets, "class bigint, family bigint, items binary")
        .dropDuplicates(["class"])
    )
    return connected_components(_links(sets, members, BY_SETS))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of `docs`.

    A document's set holds its distinct shingles of five lower-cased words; a text of fewer words
    is one shingle. Two documents link if their sets have a Jaccard similarity of at least 0.75;
    `component_id` is the least doc_id reachable by links, itself included. Documents without
    words, NULL texts among them, have an empty set and link with nothing. Rows that repeat a
    doc_id count as copies of the document, whose text is taken from one of them; other columns
    are not read.

    Copies of a text form one class and are compared once, so a text copied very often costs no
    more than a rare one. Classes are told apart by 64-bit hashes.
    """
    profiles = (
        docs.select("doc_id", "text")
        .mapInArrow(
            _profile, "doc_id bigint, n_shingles bigint, class bigint, signatures array<bigint>, sketch binary"
        )
        .checkpoint()
    )
    first = stored(profiles.filter("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("doc_id")))
    similar = _similar_classes(docs, _families(profiles), first)
    named = first.join(similar.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class")
    )
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_class = named.join(least, "component").select("class", "component_id")
    return profiles.join(by_class, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
