"""Removal of passages that an earlier document already holds, by winnowing over line hashes.

Copies of a passage are wrapped differently, so a line here is LEAST_WORDS words in a row, wherever
it begins. Of the lines that begin at WINDOW neighbouring words, the one with the least hash is a
fingerprint: two texts that share LEAST_WORDS + WINDOW - 1 words in a row have one in common.

1. Fingerprints are joined with their first occurrence. Those of a later document mark lines to delete;
   next to each other they form runs without gaps, as a window is shorter than a line.
2. Where such a run begins or ends, the first occurrence tells the words around it, and the run is
   extended word by word as far as both texts agree.
3. Whole runs are cut out, together with lines that stand further up in the same text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from laminar.llm.tokens import SEPARATORS, hash_runs, lower_ascii, mix, runs, slices, text_bytes
from laminar.operators.skew import dealt_anew
from laminar.session import stored

# Shorter repeats stay: greetings, headings and single stock phrases.
LEAST_WORDS = 25
# A run of matched lines goes on in both texts for fewer words than this before the next fingerprint.
WINDOW = 24

DOC, TEXT_ID = "__doc", "__text_id"


class Words:
    """The words of some texts: their hashes, where they begin, and which text each belongs to."""

    def __init__(self, texts: pa.Array):
        self.raw, self.bounds = text_bytes(texts)
        self.starts, ends = runs(self.raw, self.bounds, SEPARATORS[self.raw])
        self.hashes = hash_runs(lower_ascii(self.raw), self.starts, ends)
        self.limits = np.searchsorted(self.starts, self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.limits))

    def lines(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for the line of `size` words that begins at each word (0 if there are fewer), and the words left from there."""
        left = self.limits[self.owner + 1] - np.arange(len(self.owner))
        full = np.flatnonzero(left >= size)
        value = np.zeros(len(left), dtype=np.uint64)
        value[full] = np.maximum(hash_runs(self.hashes, full, full + size), np.uint64(1))
        return value, left

    def first_like(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For the lines at `at`, where the same text has the first equal one among them."""
        key = mix(value[at] + mix(self.owner[at].astype(np.uint64)))
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[True], key[order][1:] != key[order][:-1]])[: len(at)]
        first = np.empty_like(at)
        first[order] = at[order][np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        return first


def _least_of_windows(value: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Whether each value is the least of a window around it; `whole` tells where windows may start."""
    least, width = value.copy(), 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    most, width = np.where(whole, least, np.uint64(0)), 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        most[step:] = np.maximum(most[step:], most[:-step])
        width += step
    return most == value


def fingerprints(texts: pa.Array, size: int) -> pa.RecordBatch:
    """``(row, position, fingerprint)``: winnowed lines of `size` words, by their first word.

    A text's first line is always among them, so that copies of short texts are found. Of equal lines
    in a text, the first is given.
    """
    words = Words(texts)
    value, left = words.lines(size)
    chosen = _least_of_windows(value, left >= size + WINDOW - 1)
    chosen[words.limits[:-1][np.diff(words.limits) > 0]] = True
    at = np.flatnonzero(chosen & (value > 0))
    at = at[words.first_like(value, at) == at]
    owner = words.owner[at]
    return pa.record_batch(
        [pa.array(owner), pa.array((at - words.limits[owner]).astype(np.int32)), pa.array(value[at].view(np.int64))],
        names=["row", "position", "fingerprint"],
    )


def _surroundings(size: int, text_at: int, asked_at: int):
    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``(fingerprint, before, after)``: hashes of the words before each line asked for, nearest first, and after it."""
        for batch in batches:
            for part in slices(batch, batch.schema.names[text_at]):
                words, asked = Words(part.column(text_at)), part.column(asked_at)
                row = asked.value_parent_indices().to_numpy()
                place, line = asked.flatten().flatten()
                before, after = [], []
                for start, low, high in zip(words.limits[row] + place.to_numpy(), words.limits[row], words.limits[row + 1], strict=True):
                    before.append(words.hashes[max(low, start - WINDOW) : start][::-1].tobytes())
                    after.append(words.hashes[start + size : min(high, start + size + WINDOW)].tobytes())
                yield pa.record_batch(
                    [line, pa.array(before, pa.binary()), pa.array(after, pa.binary())], names=["fingerprint", "before", "after"]
                )

    return tell


def _agreeing(own: np.ndarray, other: bytes | None) -> int:
    """How many words two texts share from here on."""
    theirs = np.frombuffer(other or b"", dtype=np.uint64)
    n = min(len(own), len(theirs))
    return int(np.argmin(np.append(own[:n] == theirs[:n], False)))


def _repeated(words: Words, size: int, found: pa.ListArray) -> np.ndarray:
    """Which words belong to a line found earlier, here or in another document, or to what extends it."""
    value, _ = words.lines(size)
    n = len(value)
    full = np.flatnonzero(value)
    again = full[full - words.first_like(value, full) >= size]
    marks = np.bincount(again, minlength=n + 1) - np.bincount(again + size, minlength=n + 1)
    row = found.value_parent_indices().to_numpy()
    place, before, after = found.flatten().flatten()
    starts = words.limits[row] + place.to_numpy()
    ends = starts + size
    for i in np.flatnonzero(before.is_valid()):
        starts[i] -= _agreeing(words.hashes[words.limits[row[i]] : starts[i]][::-1], before[int(i)].as_py())
    for i in np.flatnonzero(after.is_valid()):
        ends[i] += _agreeing(words.hashes[ends[i] : words.limits[row[i] + 1]], after[int(i)].as_py())
    marks += np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(marks[:n]) > 0


def _delete(size: int, text_at: int, found_at: int):
    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch.schema.names[text_at]):
                texts = part.column(text_at)
                words = Words(texts)
                gone = _repeated(words, size, part.column(found_at))
                removed = np.bincount(words.owner[gone], minlength=len(texts))
                columns = part.columns[:found_at]
                if gone.any():
                    rest = texts.to_pylist()
                    for i in np.flatnonzero(removed):
                        rest[i] = _without(words, int(i), gone)
                    columns[text_at] = pa.array(rest, texts.type)
                yield pa.record_batch([*columns, pa.array(removed)], names=[*part.schema.names[:found_at], "removed"])

    return delete


def _without(words: Words, text: int, gone: np.ndarray) -> str:
    """A text without the words marked as gone and the white space behind them."""
    low, high = words.limits[text], words.limits[text + 1]
    at, end = words.bounds[text], words.bounds[text + 1]
    starts = np.append(words.starts[low:high], end)
    kept = []
    for start, stop in np.flatnonzero(np.diff(np.concatenate([[0], gone[low:high], [0]]))).reshape(-1, 2):
        kept.append(words.raw[at : starts[start]].tobytes())
        at = starts[stop]
    return b"".join([*kept, words.raw[at:end].tobytes()]).decode()


def _occurrences(texts: DataFrame, size: int) -> DataFrame:
    """``(doc, text_id, position, fingerprint, first)`` of the fingerprints that several documents have.

    `first` is the least document with it. It is a partially aggregated minimum, and the join with it can
    be split, so documents with a very common line are never gathered.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = fingerprints(part.column(2), size)
                yield pa.record_batch(
                    [part.column(0).take(found.column(0)), part.column(1).take(found.column(0)), *found.columns[1:]],
                    names=[DOC, TEXT_ID, "position", "fingerprint"],
                )

    found = stored(texts.mapInArrow(find, f"{DOC} bigint, {TEXT_ID} bigint, position int, fingerprint bigint"))
    shared = found.groupBy("fingerprint").agg(F.min(DOC).alias("first"), F.max(DOC).alias("last")).filter("first < last").drop("last")
    return stored(found.join(dealt_anew(shared, "fingerprint"), "fingerprint"))


def delete_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of `docs` with repeated passages cut out of `text`, and a last column removed_words.

    A passage is repeated if it stands in a document of smaller doc_id, or further up in the same text.
    Its first occurrence always stays. From `least_words` + WINDOW - 1 words on, 48 by default, all repeated
    passages go; of shorter ones, those of fewer than `least_words` words stay, and others may go. Within one
    text, all of `least_words` words go. Only repeated words are deleted. Where several earlier documents
    share a line but go on differently, the first of them decides how far a run is extended, so that up to
    WINDOW - 1 words may stay at its end.

    Case and white space do not matter; lines are told apart by 64-bit hashes. Rows that share a doc_id do
    not count as earlier than each other; each is judged by its own text. Rows with a NULL doc_id, NULL
    texts and texts without words stay as they are. All other columns are passed on, whatever their names.
    """
    # Positional names, so that columns of any name pass through the joins unharmed.
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    key, text_at = f"c{docs.columns.index('doc_id')}", docs.columns.index("text")
    text_id = F.xxhash64(f"c{text_at}")
    known = plain.filter(F.col(key).isNotNull()).withColumns({DOC: F.col(key).cast("bigint"), TEXT_ID: text_id})
    shared = _occurrences(known.select(DOC, TEXT_ID, F.col(f"c{text_at}").alias("text")), least_words)

    in_text = Window.partitionBy(DOC, TEXT_ID).orderBy("position")
    apart = lambda other: F.coalesce(F.abs(F.col("position") - other) > least_words, F.lit(True))
    later = shared.filter(F.col(DOC) > F.col("first")).withColumns(
        {"opens": apart(F.lag("position").over(in_text)), "closes": apart(F.lead("position").over(in_text))}
    )
    ends = later.filter("opens OR closes")
    place = F.min(F.struct(TEXT_ID, "position")).alias("place")
    asked = (
        shared.filter(F.col(DOC) == F.col("first"))
        .join(dealt_anew(ends.select("fingerprint").distinct(), "fingerprint").hint("merge"), "fingerprint")
        .groupBy("fingerprint", DOC)
        .agg(place)
        .groupBy(DOC, F.col(f"place.{TEXT_ID}").alias(TEXT_ID))
        .agg(F.collect_list(F.struct("place.position", "fingerprint")).alias("asked"))
    )
    # Both joins take all columns of the documents, so that Spark shuffles the texts once and reads them twice.
    told = known.join(asked.hint("merge"), [DOC, TEXT_ID]).select(*known.columns, "asked")
    around = told.mapInArrow(
        _surroundings(least_words, text_at, len(known.columns)), "fingerprint bigint, before binary, after binary"
    )
    extended = ends.join(dealt_anew(around, "fingerprint").hint("merge"), "fingerprint").select(
        DOC, TEXT_ID, "position", F.when(F.col("opens"), F.col("before")).alias("before"), F.when(F.col("closes"), F.col("after")).alias("after")
    )
    nothing = F.lit(None).cast("binary")
    inner = later.filter("NOT (opens OR closes)").select(DOC, TEXT_ID, "position", nothing.alias("before"), nothing.alias("after"))
    found = extended.unionByName(inner).groupBy(DOC, TEXT_ID).agg(F.collect_list(F.struct("position", "before", "after")).alias("found"))

    joined = known.join(found.hint("merge"), [DOC, TEXT_ID], "left").select(*known.columns, "found")
    schema = StructType([*known.schema.fields, StructField("removed", LongType())])
    cut = joined.mapInArrow(_delete(least_words, text_at, len(known.columns)), schema).drop(DOC, TEXT_ID)
    untold = plain.filter(F.col(key).isNull()).withColumn("removed", F.lit(0).cast("bigint"))
    return cut.unionByName(untold).toDF(*docs.columns, "removed_words")
