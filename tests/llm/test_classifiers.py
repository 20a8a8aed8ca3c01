"""Language, quality and toxicity models: accuracy on documents that were held out."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laminar.llm import queries
from laminar.llm.language_id import OutputCodeModel, codewords, fit_language_model, identify_languages, keep_identified
from laminar.llm.quality_classifier import QualityModel, dual_coordinate_descent, fit_quality_model, score_quality
from laminar.llm.toxicity import SpanTagger, _both_passes, fit_span_tagger, tag_toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_languages_of_held_out_documents(spark, folder):
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.languages(spark, folder).join(truth, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


@pytest.mark.parametrize(("query", "label", "least"), [(queries.quality, "quality", 0.97), (queries.toxicity, "toxic", 0.9)])
def test_labels_of_held_out_documents(spark, folder, query, label, least):
    truth = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = query(spark, folder).join(truth, "doc_id").filter("held_out").select("predicted", "score", label).collect()
    positive, scores = np.array([r[2] == 1 for r in rows]), np.array([r[1] for r in rows])
    ranks = scores.argsort().argsort()
    area = (ranks[positive].mean() - (positive.sum() - 1) / 2) / (~positive).sum()
    assert area > least - 0.02
    assert np.mean([r[0] == r[2] for r in rows]) > least


def test_codewords_are_far_apart():
    for languages in (2, 3, 6, 7, 40):
        code = codewords(languages)
        distance = (code.shape[1] - code @ code.T) / 2 + 99 * np.eye(languages)
        assert distance.min() >= max(1, code.shape[1] // 5)


def test_passes_give_exact_marginals():
    """Forward-backward log-odds against summing over every tagging of a short chain."""
    rng = np.random.default_rng(0)
    unary, moves = rng.normal(size=8) * 2, np.array([-0.7, 0.4, 1.3])
    first = np.array([True, False, False, False, False, True, False, False])
    forward, backward = _both_passes(unary, first, moves)
    enter, leave, stay = moves
    weights = np.zeros((8, 2))
    for state in range(256):
        tags = [(state >> i) & 1 for i in range(8)]
        score = sum(u for u, t in zip(unary, tags, strict=True) if t)
        score += sum({(0, 1): enter, (1, 0): leave, (1, 1): stay, (0, 0): 0}[tags[i - 1], tags[i]] for i in range(1, 8) if not first[i])
        for i, tag in enumerate(tags):
            weights[i, tag] += np.exp(score)
    assert np.allclose(forward + backward - unary, np.log(weights[:, 1] / weights[:, 0]), atol=1e-4)


def test_spans_name_the_toxic_words(prose):
    """Insults and texts are made up for this test."""
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(400):
        words = prose(60, 3000 + i).split()
        if i % 4 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["blockhead", "nitwit", "dimbulb"]))
        texts.append("é " + " ".join(words))
        labels.append(int(i % 4 == 0))
    model = SpanTagger.fit(pa.array(texts[:300]), labels[:300])
    scores, spans = model.tag(pa.array(texts[300:]))
    for text, label, score, found in zip(texts[300:], labels[300:], scores, spans, strict=True):
        assert (score >= 0.7) == bool(label)
        words = {w for s in found for w in text[s["start"] : s["end"]].split()}
        assert words == {w for w in text.replace(",", " ").replace(".", " ").split() if w in ("blockhead", "nitwit", "dimbulb")}


def test_descent_separates_separable_rows():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 5))
    signs = np.sign(x @ np.array([1.0, -2, 0.5, 0, 3]))
    weights = dual_coordinate_descent([(np.arange(5), row) for row in x], signs, 5, cost=100.0, rounds=300)
    assert np.mean(np.sign(x @ weights) == signs) > 0.98


def test_odd_rows_and_missing_labels(spark, table):
    docs = table([(1, None, "s"), (2, "", "s"), (3, " 12 !", "s"), (None, "some words", None), (5, "w " * 30_000, "s"), (5, "w " * 30_000, "s")])
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 1), (5, None, None)], "doc_id bigint, quality int, toxic int")
    everyone = F.lit(True)
    languages = identify_languages(docs, fit_language_model(docs, everyone)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in languages) == [(0, "en"), (1, "und"), (2, "und"), (3, "und"), (5, "en"), (5, "en")]
    assert keep_identified(docs, fit_language_model(docs, everyone), 0.3).columns == docs.columns
    for found in (score_quality(docs, fit_quality_model(docs, labels, everyone)), tag_toxicity(docs, fit_span_tagger(docs, labels, everyone))):
        rows = found.collect()
        assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if r.doc_id == 5}) == 1
    empty = table([])
    assert identify_languages(empty, OutputCodeModel.fit(pa.array([], pa.string()), [])).count() == 0
    assert score_quality(empty, QualityModel.fit(pa.array([], pa.string()), [])).count() == 0


def test_quality_tells_apart_texts_of_equal_word_forms():
    """Made-up texts whose words all look alike: only the words themselves say which are good."""
    rng = random.Random(3)
    draw = lambda words: " ".join(rng.choice(words) for _ in range(12))
    good, poor = ["lane", "moss", "fern", "dune"], ["spam", "sale", "deal", "cash"]
    neutral = ["what", "that", "when", "then"]
    labels = [rng.randrange(2) for _ in range(200)]
    model = QualityModel.fit(pa.array([draw((good if y else poor) + neutral) for y in labels]), labels)
    scores = model.score(pa.array(["lane that moss then", "spam that sale then"]))
    assert scores[0] > 0.7 > 0.3 > scores[1]
