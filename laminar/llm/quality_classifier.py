"""Text quality by a linear support-vector classifier on naive-Bayes-scaled n-gram indicators.

An n-gram counts as present or absent. Its indicator is scaled by the logarithm of how much more
often it occurs in good than in bad documents, and a hinge-loss classifier is fitted on the
scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from laminar.llm.labelled import SAMPLE_DOCUMENTS, labelled_sample, platt, sigmoid
from laminar.llm.tokens import SEPARATORS, hash_runs, lower_ascii, mix, runs, slices, text_bytes

# N-grams of word forms are told apart by this many hashed cells, and the words themselves by the next ones.
FORM_CELLS = 1 << 14
WORD_CELLS = 1 << 13
CELLS = FORM_CELLS + WORD_CELLS

# Margins are computed for this many texts at a time.
TEXTS_AT_ONCE = 512

_KIND = np.full(256, 3, dtype=np.uint64)  # other characters count one by one, see below
_KIND[ord("a") : ord("z") + 1] = 0
_KIND[0x80:] = 0
_KIND[ord("A") : ord("Z") + 1] = 1
_KIND[ord("0") : ord("9") + 1] = 2
_OTHER = _KIND == 3
_KIND[_OTHER] = np.flatnonzero(_OTHER)


def ngram_indicators(texts: pa.Array) -> np.ndarray:
    """For each text, which hashed n-grams occur in it (a boolean matrix of texts by cells).

    The n-grams are the words themselves, with A-Z lower-cased, and runs of one to three word forms. A
    word's form is made of its first and last character's kinds (lower-case, capital, digit, or the
    character itself), whether its second character is a capital, its length up to eight bytes, and
    whether the word before is the same.
    """
    raw, bounds = text_bytes(texts)
    seen = np.zeros((len(texts), CELLS), dtype=bool)
    starts, ends = runs(raw, bounds, SEPARATORS[raw])
    if not len(starts):
        return seen
    hashes = hash_runs(raw, starts, ends)
    owner = np.searchsorted(bounds, starts, side="right") - 1
    words = hash_runs(lower_ascii(raw), starts, ends)
    seen[owner, FORM_CELLS + (words % np.uint64(WORD_CELLS)).astype(np.int64)] = True
    same = np.zeros(len(starts), dtype=np.uint64)
    same[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    second = _KIND[raw[np.minimum(starts + 1, ends - 1)]]
    form = (_KIND[raw[starts]] << np.uint64(20)) | (_KIND[raw[ends - 1]] << np.uint64(12)) | (second == 1).astype(np.uint64)
    form |= (np.minimum(ends - starts, 8).astype(np.uint64) << np.uint64(4)) | (same << np.uint64(1))
    gram = np.zeros(len(form), dtype=np.uint64)
    for n in range(1, 4):
        if len(form) < n:
            break
        gram = mix(gram[: len(form) - n + 1] * np.uint64(31) + form[n - 1 :] + np.uint64(n))
        whole = owner[: len(gram)] == owner[n - 1 :]
        seen[owner[: len(gram)][whole], (gram[whole] % np.uint64(FORM_CELLS)).astype(np.int64)] = True
    return seen


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cells: int, cost: float = 1.0, rounds: int = 30
) -> np.ndarray:
    """Weights of a linear classifier with hinge loss; each row is (cells, values).

    Every step solves the dual problem exactly for one row; rows are visited in a fixed random
    order each round until no step changes anything that matters.
    """
    weights, alpha = np.zeros(cells), np.zeros(len(rows))
    norms = [float(v @ v) for _, v in rows]
    order = np.random.default_rng(7)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            at, values = rows[i]
            if norms[i] == 0:
                continue
            new = min(max(alpha[i] + (1 - signs[i] * (weights[at] @ values)) / norms[i], 0.0), cost)
            if new != alpha[i]:
                weights[at] += (new - alpha[i]) * signs[i] * values
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-4 * cost:
            break
    return weights


@dataclass
class QualityModel:
    """Log-count ratio and weight per hashed n-gram, and the curve from margins to probabilities."""

    ratio: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: list[int]) -> QualityModel:
        """Fit on texts labelled 1 (good) or 0; with one class only, every text gets one score."""
        good = np.array(labels, dtype=bool)
        if good.all() or not good.any():
            offset = (4.0 if good.all() else -4.0) if len(good) else 0.0
            return cls(np.zeros(CELLS), np.zeros(CELLS), np.array([0.0, offset]))
        seen = ngram_indicators(texts)
        ratio = np.log((seen[good].sum(axis=0) + 1) / (good.sum() + 2)) - np.log(
            (seen[~good].sum(axis=0) + 1) / ((~good).sum() + 2)
        )

        def weights_of(chosen: np.ndarray) -> np.ndarray:
            rows = []
            for i in chosen:
                at = np.flatnonzero(seen[i])
                values = ratio[at]
                rows.append((at, values / max(np.linalg.norm(values), 1e-12)))
            return dual_coordinate_descent(rows, np.where(good[chosen], 1.0, -1.0), CELLS)

        everyone = np.arange(len(good))
        margins = np.zeros(len(good))
        for fold in range(2):  # margins for the curve come from rows that were left out
            out = everyone % 2 == fold
            margins[out] = _margins(seen[out], ratio, weights_of(everyone[~out]))
        return cls(ratio, weights_of(everyone), platt(margins, good))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is of good quality."""
        margins = _margins(ngram_indicators(texts), self.ratio, self.weights)
        return sigmoid(margins * self.curve[0] + self.curve[1])


def _margins(seen: np.ndarray, ratio: np.ndarray, weights: np.ndarray) -> np.ndarray:
    factors = np.column_stack([ratio * weights, ratio**2]).astype(np.float32)
    sums = np.zeros((len(seen), 2), dtype=np.float32)
    for start in range(0, len(seen), TEXTS_AT_ONCE):
        part = slice(start, start + TEXTS_AT_ONCE)
        sums[part] = seen[part].astype(np.float32) @ factors
    return sums[:, 0] / np.maximum(np.sqrt(sums[:, 1]), 1e-6)


def fit_quality_model(docs: DataFrame, labels: DataFrame, usable: Column, most: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit on up to `most` labelled documents that `usable` admits."""
    texts, good = labelled_sample(docs, labels.selectExpr("doc_id", "quality AS label"), usable, most)
    return QualityModel.fit(texts, good)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of `docs`: the probability of good quality, 0 to 1.

    Only the text counts. NULL and empty texts have no n-grams and get the score of a margin of
    zero; repeated rows get equal scores; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_rows=TEXTS_AT_ONCE):
                yield pa.record_batch(
                    [part.column(0), pa.array(shared.value.score(part.column(1)), pa.float64())],
                    names=["doc_id", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
