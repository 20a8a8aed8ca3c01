"""Words and word shingles of Arrow string columns, hashed in bulk with NumPy.

Texts are handled as one UTF-8 buffer per Arrow batch: a word is a run of bytes other than space
and the control characters 0x09-0x0D, A-Z count as a-z where asked. A word's hash is a
position-weighted byte sum modulo 2**64, scrambled afterwards, so whole batches are hashed
without a Python loop over words or texts.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1

SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return _LOWER[raw]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and each text's bounds in it (NULL is empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first, last = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    return raw[first:last], offsets - first


_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def runs(raw: np.ndarray, bounds: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not breaks and never cross a text's bound."""
    inside = ~breaks
    if not len(raw):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    starts = inside.copy()
    starts[1:] &= breaks[:-1]
    cuts = bounds[1:-1][bounds[1:-1] < len(raw)]
    starts[cuts] |= inside[cuts]
    first = np.flatnonzero(starts)
    ends = inside.copy()
    ends[:-1] &= breaks[1:]
    before = cuts[cuts > 0] - 1
    ends[before] |= inside[before]
    return first, np.flatnonzero(ends) + 1


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per run of values; equal runs have equal hashes wherever they stand.

    A run's hash is its stretch of one running sum over all values, each times a power of the hash
    base, brought back to the run's own start and scrambled with its length.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    size = 1 << (len(values) - 1).bit_length()
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: len(values)], out=total[1:])
    own = (total[ends] - total[starts]) * _powers(_INVERSE, size)[starts]
    return mix(own + mix((ends - starts).astype(np.uint64)))


def words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and each text's bounds among them."""
    raw, bounds = text_bytes(texts)
    if lower:
        raw = lower_ascii(raw)
    starts, ends = runs(raw, bounds, SEPARATORS[raw])
    return hash_runs(raw, starts, ends), np.searchsorted(starts, bounds)


# A text's shingles are sorted together with all others of its batch: the text's number takes the
# upper bits of a sort key, the shingle's hash the rest. With 50 bits, two different shingles of a
# text of 20,000 words meet with a probability below one in a million.
HASH_BITS = 50
TEXTS_AT_ONCE = 1 << (64 - HASH_BITS)


def shingles(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word-shingle hashes per text, sorted within each text, and each text's bounds.

    A text with fewer words than `size` has its whole word sequence as one shingle; a text
    without words has none. At most `TEXTS_AT_ONCE` texts can be passed at once.
    """
    hashes, bounds = words(texts)
    n = np.diff(bounds)
    value = np.zeros(len(hashes), dtype=np.uint64)
    full = max(len(hashes) - size + 1, 0)
    for i in range(size):
        value[:full] = value[:full] * np.uint64(_BASE) + hashes[i : i + full]
    owner = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    keep = np.ones(len(hashes), dtype=bool)
    for i in range(1, size):  # shingles never cross a text's end
        last = bounds[1:][n >= i] - i
        keep[last] = False
    for t in np.flatnonzero((n > 0) & (n < size)):
        value[bounds[t]] = np.uint64(0)
        for x in hashes[bounds[t] : bounds[t + 1]]:
            value[bounds[t]] = mix(np.array([value[bounds[t]] ^ x]))[0]
        keep[bounds[t]] = True
    keys = np.sort((owner[keep] << np.uint64(HASH_BITS)) | (mix(value[keep]) >> np.uint64(64 - HASH_BITS)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    ends = np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(len(n) + 1, dtype=np.uint64))
    return keys & np.uint64((1 << HASH_BITS) - 1), ends


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 1 << 19, most_rows: int = 4096):
    """Cut a batch so that each part holds few enough rows and bytes of text to work on at once.

    A single text longer than `most_bytes` is a part of its own; no text is cut.
    """
    _, bounds = text_bytes(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1
        end = max(start + 1, min(end, start + most_rows, batch.num_rows))
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()  # else buffers of earlier batches stay with the worker
