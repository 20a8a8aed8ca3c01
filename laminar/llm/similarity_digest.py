"""Fingerprints of texts that stay alike when a text is edited, built from its improbable features.

Every window of a few bytes has an entropy. How often each entropy occurs among all windows of the
corpus tells how improbable a window is. The most improbable window of each neighbourhood is a feature
of the text. Features are put into a chain of small Bloom filters, in the order of the text. Two
texts are as alike as their filters have more bits in common than chance would give.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laminar.llm.tokens import mix, slices, text_bytes

# Bytes in a window, and neighbouring windows of which the most improbable is a feature.
WINDOW = 8
NEIGHBOURS = 16
# A window with more pairs of equal bytes says too little (its entropy is below two bits); it is only
# taken where a neighbourhood has no other.
DULL_PAIRS = 4
PAIRS = WINDOW * (WINDOW - 1) // 2
# Bits of a filter, features in it, and bits that a feature sets.
FILTER_BITS = 2048
FEATURES = 160
HASHES = 5


def equal_pairs(raw: np.ndarray) -> np.ndarray:
    """How many pairs of equal bytes each window holds: the fewer, the higher its (collision) entropy."""
    after, before = np.zeros(len(raw), dtype=np.uint8), np.zeros(len(raw), dtype=np.uint8)
    for step in range(1, WINDOW):
        same = (raw[step:] == raw[:-step]).view(np.uint8)
        after[:-step] += same
        before[step:] += same
    # From one window to the next, the pairs of the byte that leaves go and those of the new one come.
    change = before[WINDOW:].astype(np.int32) - after[: len(raw) - WINDOW]
    first = sum(int(np.sum(raw[step:WINDOW] == raw[: WINDOW - step])) for step in range(1, WINDOW))
    return first + np.concatenate([[0], np.cumsum(change)])


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, each followed by zeros, and the first and last window of each text.

    A text shorter than a window is one window; an empty one has none (its last is before its first).
    """
    padded = pc.binary_join_element_wise(texts.cast(pa.large_binary()), pa.scalar(b"\0" * (WINDOW + NEIGHBOURS), pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    raw, bounds = text_bytes(padded.view(pa.large_string()))
    size = np.diff(bounds) - WINDOW - NEIGHBOURS
    return raw, bounds[:-1], bounds[:-1] + np.where(size > 0, np.maximum(size - WINDOW, 0), -1)


def _inside(length: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether each position lies between a first and its last one, both included."""
    edges = np.zeros(length + 1, dtype=np.int8)
    np.add.at(edges, first, 1)
    np.add.at(edges, last + 1, -1)
    return np.cumsum(edges[:-1], dtype=np.int8) > 0


def count_windows(texts: pa.Array) -> np.ndarray:
    """Number of windows of the texts for each number of equal pairs."""
    raw, first, last = _windows(texts)
    pairs = equal_pairs(raw)
    return np.bincount(pairs[_inside(len(pairs), first, last)], minlength=PAIRS + 1)


def improbability(counts: np.ndarray) -> np.ndarray:
    """Rank of each number of equal pairs, from the most improbable (0) on; dull ones come last."""
    order = np.lexsort((np.arange(PAIRS + 1), counts, np.arange(PAIRS + 1) > DULL_PAIRS))
    rank = np.empty(PAIRS + 1, dtype=np.uint64)
    rank[order] = np.arange(PAIRS + 1)
    return rank


def digests(texts: pa.Array, rank: np.ndarray) -> list[np.ndarray]:
    """The chain of filters of each text, a row of bytes per filter; none for an empty text."""
    raw, first, last = _windows(texts)
    pairs = equal_pairs(raw)
    inside = _inside(len(pairs), first, last)
    place = np.arange(len(pairs), dtype=np.uint64)
    least = np.where(inside, rank[pairs] << np.uint64(40) | place, np.iinfo(np.uint64).max)
    width = 1
    while width < NEIGHBOURS:
        least[:-width] = np.minimum(least[:-width], least[width:])
        width *= 2
    # Neighbourhoods lie within one text; one of fewer windows has a single neighbourhood.
    some = last >= first
    starts = _inside(len(pairs), first[some], np.maximum(last[some] - NEIGHBOURS + 1, first[some]))
    chosen = np.zeros(len(pairs), dtype=bool)
    chosen[(least[starts] & np.uint64((1 << 40) - 1)).astype(np.int64)] = True
    at = np.flatnonzero(chosen)
    owner = np.searchsorted(first, at, side="right") - 1
    feature = mix(np.lib.stride_tricks.sliding_window_view(raw, WINDOW)[at].view(np.uint64)[:, 0])
    _, new = np.unique(mix(feature + mix(owner.astype(np.uint64))), return_index=True)
    new.sort()
    feature, owner = feature[new], owner[new]
    begin = np.searchsorted(owner, np.arange(len(texts) + 1))
    filters = -(-np.diff(begin) // FEATURES)
    offset = np.concatenate([[0], np.cumsum(filters)])
    number = offset[owner] + (np.arange(len(owner)) - begin[owner]) // FEATURES
    bits = np.zeros((offset[-1], FILTER_BITS), dtype=bool)
    for k in range(HASHES):
        bits[number, (feature >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
    packed = np.packbits(bits, axis=1)
    return [packed[start:end] for start, end in zip(offset[:-1], offset[1:], strict=True)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two chains of filters are, from 0 to 1.

    Each filter of the shorter chain is compared with all of the other one; the best match counts, by
    the number of bits. Bits that two filters share by chance are taken off. Two empty chains are equal.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    x, y = a.view(np.uint64), b.view(np.uint64)
    size, other = np.bitwise_count(x).sum(axis=1, dtype=np.int64), np.bitwise_count(y).sum(axis=1, dtype=np.int64)
    best = np.zeros(len(x))
    for i, bits in enumerate(x):  # one filter at a time, as chains of long texts are long
        common = np.bitwise_count(y & bits).sum(axis=1, dtype=np.int64)
        chance = size[i] * other / FILTER_BITS
        best[i] = ((common - chance) / (np.minimum(size[i], other) - chance)).max()
    return float(np.clip(np.average(best, weights=size), 0, 1))


def fit_improbability(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy, by how rare it is among the windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PAIRS + 1, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                counts += count_windows(part.column(0).fill_null(""))
        yield pa.record_batch([pa.array(np.arange(PAIRS + 1)), pa.array(counts)], names=["pairs", "n"])

    counts = np.zeros(PAIRS + 1, dtype=np.int64)
    for pairs, n in docs.select("text").mapInArrow(count, "pairs bigint, n bigint").groupBy("pairs").agg(F.sum("n")).collect():
        counts[pairs] = n
    return improbability(counts)


def _written(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


def read_fingerprint(fingerprint: str) -> np.ndarray:
    """The chain of filters that a fingerprint stands for, to be passed to :func:`likeness`."""
    return np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint8).reshape(-1, FILTER_BITS // 8)


def fingerprint_documents(docs: DataFrame, rank: np.ndarray) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of `docs`; NULL and empty texts have an empty fingerprint."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                chains = digests(part.column(1).fill_null(""), rank)
                yield pa.record_batch([part.column(0), pa.array(map(_written, chains), pa.string())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id bigint, fingerprint string")


def _in_order(docs: DataFrame) -> DataFrame:
    """``(part, closing, doc_id, text)``: texts by descending doc_id in parts, each in one task.

    Behind the last document of a part, a closing row repeats the one that follows it: the first of
    the next part, or after the last part that of the first. Only ids go to the driver, one per part.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", "text", F.col("doc_id").cast("double").alias("place"))
    cuts = set(rows.approxQuantile("place", [i / parts for i in range(1, parts)], 1 / (4 * parts)))
    splits = [-float("inf"), *sorted(cuts or {0.0}), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="place", outputCol="part").transform(rows)
    heads = sorted(dealt.groupBy("part").agg(F.max("doc_id")).collect())
    closing = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    closes = docs.sparkSession.createDataFrame(closing, "head bigint, closes double")
    own = F.struct("part", F.lit(False).alias("closing"))
    other = F.struct(F.col("closes").alias("part"), F.lit(True).alias("closing"))
    return (
        dealt.join(F.broadcast(closes), F.col("doc_id") == F.col("head"), "left")
        .select("doc_id", "text", F.explode(F.array(own, other)).alias("place"))
        .select("place.*", "doc_id", "text")
        .filter("part IS NOT NULL")
        .repartition("part")
        .sortWithinPartitions("part", "closing", F.desc("doc_id"), "text")
    )


def fingerprint_edits(docs: DataFrame, rank: np.ndarray) -> DataFrame:
    """How well fingerprints hold when texts are edited, for every row of `docs`.

    Documents are ordered by descending doc_id, the first following the last. A text is edited by
    putting the beginning of the next text in the place of its second half. Returns doc_id, n_chars (of
    the text), edited (the text), fingerprint, edited_fingerprint, and the likeness of the fingerprint to the
    edited text's (near_edited) and to the next text's (near_next).

    NULL texts count as empty; an empty text is like an empty one only. Rows that repeat a doc_id
    follow each other, by their texts. Rows without a doc_id have no place in the order and are left
    out. Other columns are not read.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_chain = None, None  # the last row so far, which still waits for the next one
        for batch in batches:
            for part in slices(batch):
                texts = part.column(3).fill_null("")
                chains = digests(texts, rank)
                rows = list(zip(part.column(1).to_pylist(), part.column(2).to_pylist(), texts.to_pylist(), strict=True))
                if last is not None:
                    rows, chains = [last, *rows], [last_chain, *chains]
                last, last_chain = rows[-1], chains[-1]
                at = [i for i, (closing, _, _) in enumerate(rows[:-1]) if not closing]
                edited = [_edited(rows[i][2], rows[i + 1][2]) for i in at]
                edited_chains = digests(pa.array(edited, pa.string()), rank)
                yield pa.record_batch(
                    [
                        pa.array([rows[i][1] for i in at], pa.int64()),
                        pa.array([len(rows[i][2]) for i in at], pa.int64()),
                        pa.array(edited, pa.string()),
                        pa.array([_written(chains[i]) for i in at], pa.string()),
                        pa.array([_written(chain) for chain in edited_chains], pa.string()),
                        pa.array([likeness(chains[i], chain) for i, chain in zip(at, edited_chains, strict=True)], pa.float64()),
                        pa.array([likeness(chains[i], chains[i + 1]) for i in at], pa.float64()),
                    ],
                    names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    return _in_order(docs).mapInArrow(
        compare,
        "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]
