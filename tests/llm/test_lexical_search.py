"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from laminar.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(items, rows, most=50):
    docs = [(i, Counter(terms(text))) for i, text, _ in rows if i is not None]
    docs = [(i, found) for i, found in docs if found]
    total = sum(sum(found.values()) for _, found in docs)
    holders = Counter(t for _, found in docs for t in found)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, found in docs:
            m = 50 + 50 * sum(found.values()) * len(docs) // total
            score = 0
            for t in set(terms(text)) & set(found):
                w = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holders[t] + 1)))
                score += w * (10**9 * found[t] // (1000 * found[t] + 20 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:most], start=1)]
    return sorted(out, key=str)


@pytest.fixture
def items(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id bigint, text string").selectExpr("*", "1 AS doc_id", "2 AS score", "3 AS rank")


@pytest.mark.parametrize("cells", [lexical_search.CELLS, 300])
def test_ranks_equal_scoring_every_document(table, prose, items, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    rng = random.Random(5)
    rows = [(i, prose(rng.choice([3, 20, 80, 300]), i), "s") for i in range(400)]
    rows += [(1000 + i, prose(40, 7), "s") for i in range(120)]  # equal scores, more than are returned
    rows += [(2000, None, "s"), (2001, "", None), (2002, " .,- ", "s"), (2003, "ÉTÉ Straße 水 x_y", "s"), (7, rows[7][1], "s"), (None, prose(30, 1), "s")]
    rng.shuffle(rows)
    asked = [(k, prose(30, k)) for k in range(12)] + [(50, prose(40, 7)), (51, "été STRASSE straße X水"), (52, None), (53, ""), (54, "unheard"), (3, prose(30, 3))]
    found = lexical_search.rank_documents(items(asked), table(rows))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(asked, rows)


def test_more_items_than_one_pass_takes(table, prose, items, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 40)
    rows = [(i, prose(60, i), "s") for i in range(50)]
    asked = [(k, prose(25, 100 + k)) for k in range(5)]
    found = lexical_search.rank_documents(items(asked), table(rows), most=3)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(asked, rows, most=3)


def test_very_long_text_and_empty_tables(table, prose, items):
    rows = [(1, prose(50_000, 1), "s"), (2, prose(10, 2), "s")]
    asked = [(1, prose(20, 2))]
    assert sorted((tuple(r) for r in lexical_search.rank_documents(items(asked), table(rows)).collect()), key=str) == brute_force(asked, rows)
    assert lexical_search.rank_documents(items(asked), table([])).count() == 0
    assert lexical_search.rank_documents(items([]), table(rows)).count() == 0
