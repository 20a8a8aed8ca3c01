"""Ranked lexical search over a grid of terms and documents.

The grid has a row per term, a column per document, and in each cell what the term adds to the
document's score. It is kept as K2-treaps, one per range of documents: a quadtree without its empty
cells, in which every cell holds the greatest value below it. A search follows the rows of all of an
item's terms down the tree at once. The sum of their cells bounds the score of any document in the
range, so the most promising ranges are halved first, and those that cannot reach the best documents
found so far are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laminar.llm.tokens import hash_runs, lower_ascii, runs, slices, text_bytes
from laminar.session import stored

# Terms are runs of letters, digits and characters beyond ASCII.
_BREAKS = np.ones(256, dtype=bool)
for _low, _high in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _BREAKS[_low : _high + 1] = False

# Terms of the items that are searched for in one pass over the documents; more items take more passes.
TERMS_AT_ONCE = 1 << 17
# Cells of the grid in one treap.
CELLS = 1 << 21
# Ranges that are halved at once.
WIDTH = 256
# Tasks whose results are compared before those of all tasks are.
TASKS_TOGETHER = 1000


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts in order, A-Z lower-cased, and each text's bounds among them."""
    raw, bounds = text_bytes(texts)
    raw = lower_ascii(raw)
    starts, ends = runs(raw, bounds, _BREAKS[raw])
    return hash_runs(raw, starts, ends), np.searchsorted(starts, bounds)


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers, each moved to twice its place."""
    x = x.astype(np.uint64)
    for shift, kept in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(kept)
    return x


# Per set of present quarters and quarter asked for: its place among the present ones, or -1.
_PLACE = np.array([[bin(present & ((1 << q) - 1)).count("1") if present >> q & 1 else -1 for q in range(4)] for present in range(16)])


@dataclass
class Treap:
    """A K2-treap; cell 0 stands for all empty ones, the last cell is the whole grid."""

    bits: int
    greatest: np.ndarray
    present: np.ndarray
    below: np.ndarray
    row_greatest: np.ndarray

    @classmethod
    def build(cls, row: np.ndarray, column: np.ndarray, value: np.ndarray, rows: int) -> Treap:
        bits = int(max(rows - 1, column.max(initial=0), 1)).bit_length()
        code = _spread(row) << np.uint64(1) | _spread(column)
        order = np.argsort(code, kind="stable")
        code, top = code[order], value[order]
        greatest, present, below = [np.zeros(1, dtype=np.int64), top], [np.zeros(len(top) + 1, dtype=np.uint8)], [np.zeros(len(top) + 1, dtype=np.int64)]
        offset = 1
        for _ in range(bits):
            quarter = np.left_shift(np.uint8(1), (code & np.uint64(3)).astype(np.uint8))
            code = code >> np.uint64(2)
            starts = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])) if len(code) else np.zeros(0, dtype=np.int64)
            present.append(np.bitwise_or.reduceat(quarter, starts) if len(starts) else quarter)
            below.append(offset + starts)
            offset += len(top)
            top, code = (np.maximum.reduceat(top, starts) if len(starts) else top), code[starts]
            greatest.append(top)
        row_greatest = np.zeros(rows, dtype=np.int64)
        np.maximum.at(row_greatest, row, value)
        return cls(bits, np.concatenate(greatest), np.concatenate(present), np.concatenate(below), row_greatest)

    def search(self, rows: np.ndarray, ids: np.ndarray, found: np.ndarray, most: int) -> np.ndarray:
        """The `most` best of the (score, id) pairs in `found` and the documents of this treap.

        `ids` holds the documents' ids in ascending order. Equal scores go by ascending id.
        """
        rows = rows[self.row_greatest[rows] > 0]
        if not len(rows):
            return found
        limit = self.row_greatest[rows]
        level, first = np.array([self.bits]), np.array([0])
        cells = np.full((1, len(rows)), len(self.greatest) - 1)
        bound = np.minimum(self.greatest[cells], limit).sum(axis=1)
        while len(bound):
            order = np.lexsort((first, -bound)) if len(bound) > WIDTH else np.arange(len(bound))
            now, later = order[:WIDTH], order[WIDTH:]
            down = level[now] - 1
            term_half = (rows[None, :] >> down[:, None]) & 1
            place = self.present[cells[now]]
            start = self.below[cells[now]]
            halves = []
            for half in (0, 1):
                step = _PLACE[place, 2 * term_half + half]
                halves.append(np.where(step >= 0, start + step, 0))
            opened = np.concatenate(halves)
            opened_first = np.concatenate([first[now], first[now] + (1 << down)])
            opened_level = np.concatenate([down, down])
            opened_bound = np.minimum(self.greatest[opened], limit).sum(axis=1)
            leaf = (opened_level == 0) & (opened_bound > 0)
            if leaf.any():
                found = best(np.concatenate([found, np.column_stack([opened_bound[leaf], ids[opened_first[leaf]]])]), most)
            inner = opened_level > 0
            level = np.concatenate([level[later], opened_level[inner]])
            first = np.concatenate([first[later], opened_first[inner]])
            cells = np.concatenate([cells[later], opened[inner]])
            bound = np.concatenate([bound[later], opened_bound[inner]])
            alive = bound > 0
            if len(found) == most:
                score, doc_id = found[-1]
                alive &= (bound > score) | ((bound == score) & (ids[np.minimum(first, len(ids) - 1)] < doc_id))
            level, first, cells, bound = level[alive], first[alive], cells[alive], bound[alive]
        return found


def best(found: np.ndarray, most: int) -> np.ndarray:
    """The best `most` of (score, id) pairs, greatest score first, equal ones by ascending id."""
    return found[np.lexsort((found[:, 1], -found[:, 0]))[:most]]


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, bounds = terms(batch.column(1))
        own = [np.unique(hashes[start:end]).view(np.int64) for start, end in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.record_batch([batch.column(0), pa.array(own, pa.list_(pa.int64()))], names=["item_id", "terms"])


def _passes(items: DataFrame) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The items with their terms, some at a time; no more than that is on the driver at once."""
    rows, size = [], 0
    for item_id, found in items.select("item_id", "text").mapInArrow(_item_terms, "item_id bigint, terms array<bigint>").toLocalIterator():
        if rows and size + len(found) > TERMS_AT_ONCE:
            yield rows
            rows, size = [], 0
        rows.append((item_id, np.array(found, dtype=np.int64).view(np.uint64)))
        size += len(found)
    if rows:
        yield rows


def _occurrences(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``(doc_id, n, term, times)``: a text's length in terms, and how often it holds each known one."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = terms(part.column(1))
                owner = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                cell, times = np.unique(owner[hit] * len(known) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(cell, np.arange(part.num_rows + 1) * len(known)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (cell % len(known), times)]
                yield pa.record_batch([part.column(0), pa.array(np.diff(bounds)), *lists], names=["doc_id", "n", "term", "times"])

    texts = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    return texts.mapInArrow(count, "doc_id bigint, n bigint, term array<int>, times array<int>")


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts of bounded numbers of cells; a document is never cut."""
    ends = np.cumsum(batch.column(2).value_lengths().to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + CELLS, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _ranked(found: DataFrame, most: int, *group: str) -> DataFrame:
    """The best `most` rows of each group, with their rank."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _search(items: list[tuple[int, np.ndarray]], docs: DataFrame, most: int) -> DataFrame:
    spark = docs.sparkSession
    known = np.unique(np.concatenate([found for _, found in items]))
    if not len(known):
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    held = stored(_occurrences(docs, known))
    n_docs, n_terms = held.filter("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(known), dtype=np.int64)
    for term, count in held.select(F.explode("term").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders])
    # Terms of one item, and among them terms of like weight, are neighbours: their cells bound each other well.
    owner = np.zeros(len(known), dtype=np.int64)
    for number, (_, found) in reversed(list(enumerate(items))):
        owner[np.searchsorted(known, found)] = number
    row_of = np.empty(len(known), dtype=np.int64)
    row_of[np.lexsort((weight, owner))] = np.arange(len(known))
    rows = [row_of[np.searchsorted(known, found)] for _, found in items]
    shared = spark.sparkContext.broadcast((weight, row_of, rows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, row_of, rows = shared.value
        found = [np.zeros((0, 2), dtype=np.int64) for _ in rows]
        for batch in batches:
            for part in _pieces(batch.filter(pc.greater(batch.column(1), 0))):
                part = part.take(pc.sort_indices(part.column(0)))
                ids, n = part.column(0).to_numpy(), part.column(1).to_numpy()
                column = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy(zero_copy_only=False))
                term, times = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                length = 50 + (50 * n * n_docs) // n_terms
                value = weight[term] * ((1_000_000_000 * times) // (1000 * times + 20 * length[column]))
                treap = Treap.build(row_of[term], column, value, len(weight))
                found = [treap.search(own, ids, so_far, most) for own, so_far in zip(rows, found, strict=True)]
        number = np.repeat(np.arange(len(rows)), [len(x) for x in found])
        score, doc_id = np.concatenate(found).T
        yield pa.record_batch([pa.array(number), pa.array(doc_id), pa.array(score)], names=["item", "doc_id", "score"])

    hits = held.mapInArrow(search, "item bigint, doc_id bigint, score bigint")
    together = hits.withColumn("tasks", (F.spark_partition_id() / TASKS_TOGETHER).cast("int"))
    ids = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(items)], "item bigint, item_id bigint")
    ranked = _ranked(_ranked(together, most, "item", "tasks").drop("rank"), most, "item")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(items: DataFrame, docs: DataFrame, most: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the `most` best documents for each row of `items`.

    A document's score sums, over the terms that it shares with the item's text, the term's weight
    (the rarer, the greater) times a share that grows with its count and shrinks with the length of the
    document. Equal scores are ranked by ascending doc_id; documents that share no term with the
    item are not returned. All numbers are whole, so reruns agree to the last digit.

    NULL and empty texts have no terms: such items get no rows, and such documents are in none.
    Documents without a doc_id are left out. Of a repeated item or document, every row counts.
    Other columns are not read. Terms are told apart by 64-bit hashes.
    """
    found = [_search(some, docs, most) for some in _passes(items)]
    result = found[0] if found else docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for more in found[1:]:
        result = result.unionByName(more)
    return result
