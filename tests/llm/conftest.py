"""Documents and helpers that the corpus operators' tests share."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone light paper window garden market silver copper winter summer ladder bridge candle".split()


@pytest.fixture
def prose():
    """A function that makes up a text of so many words; equal seeds give equal texts."""

    def make(words: int, seed: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) + rng.choice(["", "", "", ",", "."]) for _ in range(words))

    return make


@pytest.fixture
def table(spark):
    """A function that turns (doc_id, text, source) rows into a documents table with odd extra columns."""

    def make(rows, extra=True):
        docs = spark.createDataFrame(
            [(i, text, "en", source, len(text or "")) for i, text, source in rows],
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        )
        if extra:  # names that a careless operator would use itself
            docs = docs.selectExpr("*", "'x' AS size", "1 AS copies", "2 AS component", "3 AS `a.b`", "'h' AS host")
        return docs

    return make
