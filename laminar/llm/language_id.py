"""Language identification with error-correcting output codes.

Each language has a codeword of bits, and one linear classifier over letter trigrams predicts
each bit. A text gets the language whose codeword loses least against the predicted bits, each
bit weighted by how reliable its classifier was on rows left out while fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from laminar.llm.labelled import SAMPLE_DOCUMENTS, labelled_sample
from laminar.llm.tokens import slices, text_bytes

UNDETERMINED = "und"

# Trigrams are counted in this many hashed cells.
CELLS = 4096

# Letters a-z and all bytes of longer UTF-8 characters have codes of their own; everything else
# separates words and shares code 0.
_CODES = np.zeros(256, dtype=np.uint32)
_CODES[ord("a") : ord("z") + 1] = np.arange(1, 27)
_CODES[0x80:] = np.arange(27, 27 + 128)

# A text is flagged as ambiguous if its second-best language is at least this share as likely.
AMBIGUOUS_SHARE = 0.5


def trigram_features(texts: pa.Array) -> np.ndarray:
    """Square roots of the hashed letter-trigram shares of each text; rows have length 1 or 0."""
    raw, bounds = text_bytes(pc.utf8_lower(texts))
    counts = np.zeros((len(texts), CELLS), dtype=np.float32)
    if len(raw) < 3:
        return counts
    codes = _CODES[raw]
    cells = ((codes[:-2] * 24_593 + codes[1:-1]) * 24_593 + codes[2:]) * np.uint32(2_654_435_761) >> np.uint32(20)
    for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if end - start >= 3:
            own = cells[start : end - 2][codes[start + 1 : end - 1] > 0]
            counts[i] = np.bincount(own, minlength=CELLS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def codewords(languages: int) -> np.ndarray:
    """One row of +1/-1 bits per language, rows as far apart as possible.

    Up to six languages get every way to divide them in two; more languages get the best of some
    fixed random codes of ten bits per doubling of their number.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        splits = np.arange(1, 2 ** (languages - 1))
        return np.where((splits[None, :] >> np.arange(languages)[:, None]) & 1, 1.0, -1.0)
    bits = int(np.ceil(10 * np.log2(languages)))
    drawn = (np.random.default_rng(seed).choice([-1.0, 1.0], (languages, bits)) for seed in range(64))
    return max(drawn, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(languages)))


@dataclass
class OutputCodeModel:
    """Fitted bit classifiers, their weights and the codewords they aim at."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    sharpness: float = 1.0

    @classmethod
    def fit(cls, texts: pa.Array, languages: list[str], ridge: float = 0.05) -> OutputCodeModel:
        """Fit one regularised least-squares classifier per bit; ties and order do not matter."""
        known = sorted(set(languages))
        code = codewords(len(known))
        if len(known) < 2:
            return cls(known, code, np.zeros((CELLS, 1)), np.ones(1))
        x = trigram_features(texts).astype(np.float64)
        label = np.array([known.index(name) for name in languages])
        bits = code[label]
        inverse = np.linalg.inv(x @ x.T + ridge * np.eye(len(x)))
        dual = inverse @ bits
        left_out = bits - dual / np.diag(inverse)[:, None]
        reliability = np.clip(2 * np.mean(left_out * bits > 0, axis=0) - 1, 1e-3, 1)
        model = cls(known, code, x.T @ dual, reliability / reliability.sum())

        def fit_of(sharpness: float) -> float:
            model.sharpness = sharpness
            return float(np.log(model.chances(left_out)[np.arange(len(label)), label] + 1e-12).sum())

        model.sharpness = max((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=fit_of)
        return model

    def chances(self, bits: np.ndarray) -> np.ndarray:
        """Probability of each language from predicted bits, by weighted loss to its codeword."""
        loss = np.logaddexp(0, -2 * bits[:, None, :] * self.code[None, :, :]) @ self.reliability
        odds = np.exp(-self.sharpness * (loss - loss.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its probability and whether it is ambiguous, for each text."""
        letters = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
        if not self.languages or not len(texts):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        chances = self.chances(trigram_features(texts) @ self.weights)
        best = chances.argmax(axis=1)
        top = np.sort(chances, axis=1)[:, ::-1]
        unsure = top[:, 1] >= AMBIGUOUS_SHARE * top[:, 0] if top.shape[1] > 1 else np.zeros(len(top), dtype=bool)
        names = [self.languages[k] if has else UNDETERMINED for k, has in zip(best, letters, strict=True)]
        return names, np.where(letters, top[:, 0], 0.0), unsure & letters


def fit_language_model(docs: DataFrame, usable: Column, most: int = SAMPLE_DOCUMENTS) -> OutputCodeModel:
    """Fit on up to `most` documents that have a lang and that `usable` admits."""
    texts, languages = labelled_sample(docs, docs.selectExpr("doc_id", "lang AS label"), usable, most)
    return OutputCodeModel.fit(texts, languages)


def identify_languages(docs: DataFrame, model: OutputCodeModel) -> DataFrame:
    """``(doc_id, lang_pred, score, ambiguous)`` for every row of `docs`, from its text alone.

    Texts that are NULL or hold no letter, and all texts if the model knows no language, get
    `und` with score 0. Repeated rows get equal results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_rows=512):
                names, score, unsure = shared.value.predict(part.column(1))
                yield pa.record_batch(
                    [part.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(unsure)],
                    names=["doc_id", "lang_pred", "score", "ambiguous"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, ambiguous boolean"
    )


def keep_identified(docs: DataFrame, model: OutputCodeModel, least_score: float) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose text has a language with enough certainty.

    Texts that get `und` or a score below `least_score` are dropped. Rows are filtered where they
    are read, without a join.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = docs.columns.index("text")
    positional = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, f"c{text_at}", most_rows=512):
                names, score, _ = shared.value.predict(part.column(text_at))
                yield part.filter(pa.array((np.array(names) != UNDETERMINED) & (score >= least_score)))

    return positional.mapInArrow(keep, positional.schema).toDF(*docs.columns)
