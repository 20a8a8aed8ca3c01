"""Byte-level BPE encoding and decoding of whole texts by a tree reduction.

A text's halves are encoded on their own and joined. Halves do not see where the other begins, so
each encoded part keeps the characters at its edges, up to the first and from the last place
where a break between tokens is certain, as plain text. Joining two parts encodes only the text
that meets between them; if no certain break lies in it, it stays text and grows with the next
join. Joining is associative, so the result does not depend on how the text was halved.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from laminar.llm.tokens import slices

# How texts are split before byte pairs are merged; a merge never crosses a split.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space between two characters that are not white space: the split pattern always breaks
# before it, whatever stands further left or right.
_CERTAIN_BREAK = re.compile(r"(?<=\S) (?=\S)")

# Characters in a leaf of the tree, at most.
LEAF_CHARS = 512


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a vocabulary file of base64 tokens and decimal ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass
class Part:
    """An encoded stretch of text: unsettled text at both ends and settled tokens between.

    Without any certain break the whole stretch is in `head`, and `ids` is None.
    """

    head: str
    ids: list[int] | None = None
    tail: str = ""


@dataclass
class TreeEncoder:
    """Encodes and decodes texts with one set of ranks."""

    ranks: dict[bytes, int]
    leaf_chars: int = LEAF_CHARS
    _encoding: tiktoken.Encoding = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={}
        )

    def _settle(self, text: str) -> Part:
        """Encode what lies between the first and the last certain break of a text."""
        first = _CERTAIN_BREAK.search(text)
        if first is None:
            return Part(text)
        last = text.rfind(" ", 0, len(text) - 1)
        while not _CERTAIN_BREAK.match(text, last):
            last = text.rfind(" ", 0, last)
        return Part(text[: first.start()], self._encoding.encode_ordinary(text[first.start() : last]), text[last:])

    def join(self, left: Part, right: Part) -> Part:
        """The part for the text of `left` followed by that of `right`."""
        if left.ids is None and right.ids is None:
            return self._settle(left.head + right.head)
        if left.ids is None:
            edge = self._settle(left.head + right.head)
            if edge.ids is None:
                return Part(edge.head, right.ids, right.tail)
            return Part(edge.head, edge.ids + self._encoding.encode_ordinary(edge.tail) + right.ids, right.tail)
        edge = left.tail + right.head
        if right.ids is None:
            settled = self._settle(edge)
            if settled.ids is None:
                return Part(left.head, left.ids, edge)
            left.ids += self._encoding.encode_ordinary(settled.head) + settled.ids
            return Part(left.head, left.ids, settled.tail)
        left.ids += self._encoding.encode_ordinary(edge)
        left.ids += right.ids
        return Part(left.head, left.ids, right.tail)

    def _part(self, text: str) -> Part:
        if len(text) <= self.leaf_chars:
            return self._settle(text)
        middle = len(text) // 2
        return self.join(self._part(text[:middle]), self._part(text[middle:]))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, the same as encoding it in one piece."""
        part = self._part(text)
        head, tail = self._encoding.encode_ordinary(part.head), self._encoding.encode_ordinary(part.tail)
        return head + (part.ids or []) + tail

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of token ids; decoding is concatenation, so halves need no joining rule."""
        if len(ids) <= self.leaf_chars:
            return self._encoding.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _encoder(packed: tuple[bytes, ...], leaf_chars: int) -> TreeEncoder:
    """One encoder per Python worker; `packed` holds the tokens in order of rank."""
    return TreeEncoder({token: rank for rank, token in enumerate(packed)}, leaf_chars)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``(doc_id, ids array<int>, decoded binary)``: every text encoded, and its ids decoded again.

    Rows keep their order and number: a repeated row is encoded again, a NULL text counts as
    empty and gives no ids, a NULL doc_id stays NULL. Columns other than doc_id and text are not
    read. Every text is worked on in one piece of a task, whatever its length.
    """
    tokens = tuple(sorted(ranks, key=ranks.__getitem__))
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, leaf_chars)
        for batch in batches:
            for part in slices(batch):
                ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                decoded = [encoder.decode(x) for x in ids]
                yield pa.record_batch(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.binary())],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, ids array<int>, decoded binary")
