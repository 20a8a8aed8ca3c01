"""Alignment of two tokenizers' tokens, and how often each pair of their tokens ends together.

Both tokenizers cut the same bytes, so their tokens can be aligned by the places where they end. Tokens
of the two that end together are linked. The counts of all linked pairs are kept in one dense vector:
a minimal perfect hash gives each distinct pair its place. Every task counts its documents in a
vector of its own, and the vectors are summed in a tree. A second pass aligns the documents again and looks
the counts of their links up.

Of two tokens that end together, the shorter one is the end of the longer one. So there are at most
as many distinct pairs as the vocabularies have bytes, however large the corpus is: the vectors are
small enough for every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laminar.llm.byte_bpe import SPLIT_PATTERN
from laminar.llm.tokens import mix, slices, text_bytes
from laminar.session import stored

# Places of a count vector that are sent and summed together, and vectors summed by one task.
PIECE = 1 << 16
# How a token's number is stored; both vocabularies have to fit.
NUMBER = np.dtype(np.uint16)
FAN_IN = 32


@dataclass(frozen=True)
class Vocabularies:
    """A byte-level vocabulary (tokens by rank) and a sentence-piece model, as their files hold them."""

    tokens: tuple[bytes, ...]
    model: bytes

    @classmethod
    def read(cls, ranks: dict[bytes, int], model_path: str) -> Vocabularies:
        with open(model_path, "rb") as file:
            return cls(tuple(sorted(ranks, key=ranks.__getitem__)), file.read())


class Tokenizers:
    """Both tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, vocabularies: Vocabularies):
        tokens = vocabularies.tokens
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.model)
        self.piece_bytes = [self._bytes(i) for i in range(self.pieces.get_piece_size())]
        self.sizes = np.array([len(t) for t in tokens]), np.array([len(t) for t in self.piece_bytes])
        if max(map(len, self.sizes)) > np.iinfo(NUMBER).max + 1:
            raise ValueError(f"a vocabulary has more than {np.iinfo(NUMBER).max + 1} tokens")

    def _bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Tokens of each text, after a space, by both; none if the pieces do not give its bytes again."""
        both = []
        for text, pieces in zip(texts, self.pieces.encode([t or "" for t in texts], num_threads=1), strict=True):
            spaced = " " + (text or "")
            whole = text and b"".join([self.piece_bytes[i] for i in pieces]) == spaced.encode()
            both.append((self.bpe.encode_ordinary(spaced), pieces) if whole else ([], []))
        return both


@lru_cache(maxsize=2)
def _tokenizers(vocabularies: Vocabularies) -> Tokenizers:
    return Tokenizers(vocabularies)


@dataclass
class PairHash:
    """A minimal perfect hash: gives n known keys the places 0 to n-1.

    On each level, keys are hashed to twice as many slots. Those alone in a slot are placed; the
    others go to the next level. A key's place is the number of used slots before its own.
    """

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, keys: np.ndarray) -> PairHash:
        levels, before = [], 0
        while len(keys):
            slot = cls._slot(keys, len(levels), 2 * len(keys))
            used = np.bincount(slot, minlength=2 * len(keys)) == 1
            levels.append((used, before + np.cumsum(used) - used))
            before += int(used.sum())
            keys = keys[~used[slot]]
        return cls(levels)

    @staticmethod
    def _slot(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        return (mix(keys.astype(np.uint64) + np.uint64((level + 1) << 48)) % np.uint64(slots)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; one that was not known gets any place or -1."""
        out, open_ = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (used, place) in enumerate(self.levels):
            slot = self._slot(keys[open_], level, len(used))
            hit = used[slot]
            out[open_[hit]] = place[slot[hit]]
            open_ = open_[~hit]
        return out


@dataclass
class Links:
    """Tokens of some documents, one after the other, and the numbers of those that end together."""

    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    at_a: np.ndarray
    at_b: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, part: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]) -> Links:
        (a, a_bounds), (b, b_bounds) = (text_bytes(part.column(i).cast(pa.large_binary()).view(pa.large_string())) for i in (1, 2))
        a, b, bounds = a.view(NUMBER), b.view(NUMBER), (a_bounds // NUMBER.itemsize, b_bounds // NUMBER.itemsize)
        # Both cut the same bytes in every document, so ends can be compared across the whole batch.
        end_a, end_b = np.cumsum(sizes[0][a]), np.cumsum(sizes[1][b])
        near = np.searchsorted(end_b, end_a)
        at_a = np.flatnonzero(end_b[near] == end_a) if len(b) else near
        at_b = near[at_a]
        return cls(a, b, *bounds, at_a, at_b, a[at_a].astype(np.int64) * len(sizes[1]) + b[at_b])

    def groups(self, written: np.ndarray) -> list[str]:
        """Per document its tokens' numbers in groups that end together: ``a1,a2|b1;a3|b2,b3``.

        `written` holds each number followed by each of the four things that can follow it.
        """
        after_a, after_b = np.zeros(len(self.a), dtype=np.int64), np.zeros(len(self.b), dtype=np.int64)
        after_a[self.at_a], after_b[self.at_b] = 1, 2
        after_b[self.b_bounds[1:][np.diff(self.b_bounds) > 0] - 1] = 3
        # A token follows those before it and, of the other tokenizer's, those of earlier groups (of its own too, for `b`).
        group_a = np.searchsorted(self.at_a, np.arange(len(self.a)))
        group_b = np.searchsorted(self.at_b, np.arange(len(self.b)))
        texts = np.empty(len(self.a) + len(self.b), dtype=object)
        texts[np.arange(len(self.a)) + np.concatenate([[0], self.at_b + 1])[group_a]] = written[after_a, self.a]
        texts[np.arange(len(self.b)) + self.at_a[group_b] + 1] = written[after_b, self.b]
        bounds = self.a_bounds + self.b_bounds
        return ["".join(texts[start:end]) for start, end in zip(bounds[:-1], bounds[1:], strict=True)]


def _add(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x, dtype=np.int64) for x in table["counts"].to_pylist())
    return pa.table({"piece": table["piece"][:1], "node": table["node"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _count_pairs(held: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> tuple[PairHash, np.ndarray, np.ndarray]:
    """The hash of all distinct linked pairs, the pair at each place, and its number of links."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _pieces(batch):
                yield pa.record_batch([pa.array(np.unique(Links.of(part, sizes).pairs))], names=["pair"])

    found = held.mapInArrow(distinct, "pair bigint").distinct().toArrow()["pair"].to_numpy()
    places = PairHash.build(found)
    pairs = np.empty_like(found)
    pairs[places.places(found)] = found
    shared = held.sparkSession.sparkContext.broadcast(places)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(pairs), dtype=np.int64)
        for batch in batches:
            for part in _pieces(batch):
                at = shared.value.places(Links.of(part, sizes).pairs)
                counts += np.bincount(at, minlength=len(counts))
        for piece, start in enumerate(range(0, len(counts), PIECE)):
            yield pa.record_batch([pa.array([piece]), pa.array([counts[start : start + PIECE].tobytes()])], names=["piece", "counts"])

    form = "piece bigint, node int, counts binary"
    vectors = held.mapInArrow(count, "piece bigint, counts binary").select("piece", F.spark_partition_id().alias("node"), "counts")
    nodes = held.rdd.getNumPartitions()
    while nodes > 1:
        nodes = -(-nodes // FAN_IN)
        vectors = vectors.withColumn("node", (F.col("node") / FAN_IN).cast("int")).groupBy("piece", "node").applyInArrow(_add, form)
    summed = sorted(vectors.select("piece", "counts").collect())
    return places, pairs, np.concatenate([np.zeros(0, dtype=np.int64), *(np.frombuffer(c, dtype=np.int64) for _, c in summed)])


def align_tokens(docs: DataFrame, vocabularies: Vocabularies) -> DataFrame:
    """Tokens of each text by two tokenizers, aligned; one row for every row of `docs`.

    Returns doc_id; the numbers of tokens n_a and n_b, of groups that end together (n_groups) and of
    links (n_links); how many links are of the pair that their second token is linked in most often
    in all documents (n_best, ties included); the sum of the counts of all links' pairs (count_sum); and
    the tokens' numbers by group (groups).

    NULL and empty texts, and texts whose bytes the pieces do not give back, have no tokens, zeros and
    empty groups. Repeated rows count as often as they stand there. Other columns are not read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabularies)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(shared.value)
        for batch in batches:
            for part in slices(batch):
                both = zip(*tokenizers.encode(part.column(1).to_pylist()), strict=True)
                packed = [pa.array([np.array(x, dtype=NUMBER).tobytes() for x in found], pa.binary()) for found in both]
                yield pa.record_batch([part.column(0), *packed], names=["doc_id", "a", "b"])

    held = stored(docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, a binary, b binary"))
    sizes = Tokenizers(vocabularies).sizes
    places, pairs, counts = _count_pairs(held, sizes)
    most = np.zeros(len(sizes[1]), dtype=np.int64)
    np.maximum.at(most, pairs % len(most), counts)
    found = spark.sparkContext.broadcast((places, pairs, counts, most))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, pairs, counts, most = found.value
        written = np.array([[f"{i}{after}" for i in range(max(map(len, sizes)))] for after in (",", "|", ";", "")], dtype=object)
        for batch in batches:
            for part in _pieces(batch):
                links = Links.of(part, sizes)
                at = places.places(links.pairs)
                if not np.array_equal(pairs[at], links.pairs):
                    raise RuntimeError("a pair of tokens was not counted: the documents changed between the passes")
                owner = np.searchsorted(links.a_bounds, links.at_a, side="right") - 1
                n = np.bincount(owner, minlength=part.num_rows)
                best = np.bincount(owner[counts[at] == most[links.b[links.at_b]]], minlength=part.num_rows)
                total = np.zeros(part.num_rows, dtype=np.int64)
                np.add.at(total, owner, counts[at])
                numbers = [np.diff(links.a_bounds), np.diff(links.b_bounds), n, n, best, total]
                yield pa.record_batch([part.column(0), *map(pa.array, numbers), pa.array(links.groups(written), pa.string())], names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return held.mapInArrow(look_up, ", ".join(f"{c} {'string' if c == 'groups' else 'bigint'}" for c in names))


def _pieces(batch: pa.RecordBatch, most_tokens: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """A batch in parts of bounded numbers of tokens; a document is never cut."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False) // NUMBER.itemsize)
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most_tokens, side="right")))
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()
