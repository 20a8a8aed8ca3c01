"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Only whole documents are labelled, so words are labelled first: a word counts as toxic where it
stands in a toxic document and it or its beginning occurs there far more often than chance
allows. The field is then fitted on windows of such labelled words. Its forward-backward
marginals give each word's probability, the offending spans and the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from laminar.llm.labelled import SAMPLE_DOCUMENTS, labelled_sample, platt, sigmoid
from laminar.llm.tokens import hash_runs, lower_ascii, mix, runs, slices, text_bytes

# A word's forms, itself and its first bytes, have one weight each per hashed cell. Beginnings
# catch words that are only seen with other endings.
CELLS = 1 << 18
BEGINNINGS = (4, 5, 6)
# Words on either side of a labelled one that the field is fitted on.
CONTEXT = 10
# A word belongs to a span if its marginal probability reaches this.
SPAN_CHANCE = 0.5

_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[ord("a") : ord("z") + 1] = False
_NOT_LETTER[0x80:] = False


@dataclass
class Words:
    """All words of some texts: hashed forms, byte positions, text number, whether one comes first."""

    forms: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        raw, bounds = text_bytes(texts)
        raw = lower_ascii(raw)
        starts, ends = runs(raw, bounds, _NOT_LETTER[raw])
        owner = np.searchsorted(bounds, starts, side="right") - 1
        first = np.ones(len(starts), dtype=bool)
        first[1:] = owner[1:] != owner[:-1]
        forms = np.empty((1 + len(BEGINNINGS), len(starts)), dtype=np.uint64)
        forms[0] = hash_runs(raw, starts, ends)
        for i, length in enumerate(BEGINNINGS, 1):
            packed = np.full(len(starts), i, dtype=np.uint64)
            for k in range(length):
                at = starts + k
                packed = (packed << np.uint64(8)) | np.where(at < ends, raw[np.minimum(at, len(raw) - 1)], 0).astype(np.uint64)
            forms[i] = mix(packed)
        return cls(forms, starts, ends, owner, first)

    def cells(self) -> np.ndarray:
        """Weight cells of all forms of each word."""
        return (self.forms % np.uint64(CELLS)).astype(np.int64)


def _pass(unary: np.ndarray, first: np.ndarray, enter: float, leave: float, stay: float) -> np.ndarray:
    """Log-odds of each word being toxic given the words up to it.

    Every word's value follows from the one before. Influence fades quickly along the chain, so
    all words are updated at once, again and again, until those that still change are settled.
    """
    odds = unary.copy()
    active = np.flatnonzero(~first)
    while len(active):
        before = np.clip(odds[active - 1], -40, 40)
        new = unary[active] + np.logaddexp(enter, stay + before) - np.logaddexp(0.0, leave + before)
        moved = np.abs(new - odds[active]) > 1e-6
        odds[active[moved]] = new[moved]
        active = active[moved] + 1
        active = active[active < len(odds)]
        active = active[~first[active]]
    return odds


def _both_passes(unary: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds; each includes the word's own evidence."""
    enter, leave, stay = moves
    last = np.ones(len(first), dtype=bool)
    last[:-1] = first[1:]
    forward = _pass(unary, first, enter, leave, stay)
    backward = _pass(unary[::-1], last[::-1], leave, enter, stay)[::-1]
    return forward, backward


def _favoured(form: np.ndarray, place: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct forms, and whether their distinct places are toxic more often than chance allows."""
    _, once = np.unique(mix(form * np.uint64(3) + mix(place)), return_index=True)
    found, at = np.unique(form[once], return_inverse=True)
    hits, total = np.bincount(at, weights=toxic[once], minlength=len(found)), np.bincount(at, minlength=len(found))
    share = np.clip(np.mean(toxic[once]), 1e-6, 1 - 1e-6)
    rate = np.clip(hits / total, 1e-9, 1 - 1e-9)
    evidence = hits * np.log(rate / share) + (total - hits) * np.log((1 - rate) / (1 - share))
    return found, (rate > 0.9) & (evidence > np.log(len(found)) + 5)


def toxic_words(words: Words, toxic: np.ndarray) -> np.ndarray:
    """Which words have a form that is toxic more often than chance allows, by texts and by contexts.

    A context is a form with the words beside it. Asking for both keeps out words that one toxic
    text repeats, and those that stand in one passage of several toxic texts.
    """
    in_toxic = toxic[words.owner]
    tagged = np.zeros(len(in_toxic), dtype=bool)
    if not len(tagged):
        return tagged
    beside = np.roll(words.forms[0], 1) * np.uint64(3) + np.roll(words.forms[0], -1) * np.uint64(5)
    for form in words.forms:
        found, by_text = _favoured(form, words.owner.astype(np.uint64), in_toxic)
        _, by_context = _favoured(form, beside, in_toxic)
        tagged |= np.isin(form, found[by_text & by_context])
    return tagged & in_toxic


@dataclass
class SpanTagger:
    """Fitted field: weight per word cell, general tendency, moves between states, score curve."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    curve: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: list[int], rounds: int = 150) -> SpanTagger:
        """Fit on texts labelled 1 (toxic) or 0; without both classes every text scores low."""
        model = cls(np.zeros(CELLS), -6.0, np.array([0.0, 0.0, 0.0]), np.array([0.0, 0.0, -4.0]))
        toxic = np.array(labels, dtype=bool)
        if not toxic.any() or toxic.all():
            return model
        words = Words.of(texts)
        tagged = toxic_words(words, toxic)
        centres = np.concatenate([np.flatnonzero(tagged), np.arange(0, len(tagged), 50 * CONTEXT)])
        near = np.unique((centres[:, None] + np.arange(-CONTEXT, CONTEXT + 1)).ravel())
        near = near[(near >= 0) & (near < len(tagged))]
        first = words.first[near] | np.concatenate([[True], np.diff(near) > 1])
        model._climb(words.cells()[:, near], tagged[near], first, rounds)
        model.curve = platt(model.summary(words, len(texts))[0], toxic)
        return model

    def _climb(self, cells: np.ndarray, tags: np.ndarray, first: np.ndarray, rounds: int) -> None:
        """Raise the likelihood of the tags by gradient steps scaled per parameter."""
        known, at = np.unique(cells, return_inverse=True)
        at = at.reshape(cells.shape)
        theta, squares = np.zeros(len(known) + 4), np.full(len(known) + 4, 1e-6)
        theta[-4] = -3.0
        then, now = np.flatnonzero(~first) - 1, np.flatnonzero(~first)
        came = np.array([np.sum(tags[now] & ~tags[then]), np.sum(~tags[now] & tags[then]), np.sum(tags[now] & tags[then])])
        for _ in range(rounds):
            unary = theta[at].sum(axis=0) + theta[-4]
            forward, backward = _both_passes(unary, first, theta[-3:])
            chance = sigmoid(forward + backward - unary)
            enter, leave, stay = theta[-3] + backward[now], theta[-2] + forward[then], theta[-1] + forward[then] + backward[now]
            joint = np.stack([enter, leave, stay, np.zeros(len(now))])
            joint = np.exp(joint - joint.max(axis=0))
            expected = (joint[:3] / joint.sum(axis=0)).sum(axis=1)
            miss = tags - chance
            per_cell = np.bincount(at.ravel(), weights=np.tile(miss, len(at)), minlength=len(known))
            slope = np.concatenate([per_cell, [np.sum(miss)], came - expected])
            slope -= 0.05 * theta
            squares += slope**2
            theta += 0.5 * slope / np.sqrt(squares)
        self.weights[known], self.bias, self.moves = theta[:-4], float(theta[-4]), theta[-3:]

    def summary(self, words: Words, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Per text the logarithm of its expected toxic words and its highest log-odds; per word its chance."""
        unary = self.weights[words.cells()].sum(axis=0) + self.bias
        forward, backward = _both_passes(unary, words.first, self.moves)
        odds = forward + backward - unary
        chance = sigmoid(odds)
        expected = np.bincount(words.owner, weights=chance, minlength=texts)
        highest = np.full(texts, -10.0)
        np.maximum.at(highest, words.owner, np.clip(odds, -10, 10))
        return np.column_stack([np.log(expected + 1e-3), highest]), chance

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict[str, int]]]]:
        """Score of each text, and its toxic spans as character offsets (end exclusive)."""
        words = Words.of(texts)
        features, chance = self.summary(words, len(texts))
        raw, bounds = text_bytes(texts)
        characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
        previous = -2
        for i in np.flatnonzero(chance >= SPAN_CHANCE):
            text = words.owner[i]
            start, end = characters[[words.starts[i], words.ends[i]]] - characters[bounds[text]]
            if previous == i - 1 and not words.first[i]:
                spans[text][-1]["end"] = int(end)
            else:
                spans[text].append({"start": int(start), "end": int(end)})
            previous = i
        return sigmoid(features @ self.curve[:2] + self.curve[2]), spans


def fit_span_tagger(docs: DataFrame, labels: DataFrame, usable: Column, most: int = SAMPLE_DOCUMENTS) -> SpanTagger:
    """Fit on up to `most` labelled documents that `usable` admits."""
    texts, toxic = labelled_sample(docs, labels.selectExpr("doc_id", "toxic AS label"), usable, most)
    return SpanTagger.fit(texts, toxic)


def tag_toxicity(docs: DataFrame, model: SpanTagger) -> DataFrame:
    """``(doc_id, score, spans)`` for every row of `docs`.

    `score` is the probability that the document is toxic, `spans` are its toxic stretches as
    character offsets. Only the text counts. NULL and empty texts have no spans and a low score;
    repeated rows get equal results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score, spans = shared.value.tag(part.column(1))
                yield pa.record_batch(
                    [part.column(0), pa.array(score, pa.float64()), pa.array(spans, kind)], names=["doc_id", "score", "spans"]
                )

    return docs.select("doc_id", "text").mapInArrow(
        tag, "doc_id bigint, score double, spans array<struct<start: int, end: int>>"
    )
