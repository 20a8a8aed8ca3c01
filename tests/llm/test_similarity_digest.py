"""Fingerprints: what they say of edited and of other texts, and the order that edits follow."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from laminar.llm import similarity_digest as sd


def brute_pairs(data):
    return [sum(n * (n - 1) // 2 for n in Counter(data[i : i + sd.WINDOW]).values()) for i in range(len(data) - sd.WINDOW + 1)]


def test_windows_are_counted_within_each_text():
    texts = ["a quick brown fox", "", "short", "été été été", "x" * 40, "exactly8"]
    pairs = [p for t in texts if t for p in brute_pairs(t.encode().ljust(sd.WINDOW, b"\0"))]
    assert list(sd.count_windows(pa.array(texts))) == list(np.bincount(pairs, minlength=sd.PAIRS + 1))


def test_a_text_has_the_same_fingerprint_in_any_company(prose):
    texts = ["", "a", "ab" * 5, *(prose(n, n) for n in (2, 5, 30, 400, 3000))]
    rank = sd.improbability(sd.count_windows(pa.array(texts)))
    together = sd.digests(pa.array(texts), rank)
    for text, chain in zip(texts, together, strict=True):
        assert np.array_equal(sd.digests(pa.array([text]), rank)[0], chain)
        assert sd.likeness(chain, chain) == 1 and len(chain) == 0 if not text else len(chain) > 0
    assert sd.likeness(together[0], together[5]) == 0


def made_up(rng, words):
    return " ".join("".join(rng.choices("abcdefghiklmnoprstuwéö", k=rng.randrange(2, 9))) for _ in range(words))


def test_edited_texts_stay_alike_and_others_do_not(table):
    rng = random.Random(2)
    rows = [(i * 10**9, made_up(rng, rng.choice([60, 200, 900, 5000])), "s") for i in rng.sample(range(10**6), 300)]
    rows += [(-5, None, "s"), (-6, "", "s"), (10**16, "tiny", None)]
    order = sorted(rows, key=lambda r: -r[0])
    rng.shuffle(rows)
    docs = table([*rows, (None, "left out", "s")])
    rank = sd.fit_improbability(docs)
    found = {r.doc_id: r for r in sd.fingerprint_edits(docs, rank).collect()}
    assert len(found) == len(rows)
    assert {r.doc_id: r.fingerprint for r in sd.fingerprint_documents(docs, rank).collect() if r.doc_id is not None} == {
        i: r.fingerprint for i, r in found.items()
    }
    for (doc_id, text, _), (_, following, _) in zip(order, order[1:] + order[:1], strict=True):
        row, text, following = found[doc_id], text or "", following or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert row.edited == edited and row.n_chars == len(text)
        assert row.near_edited == sd.likeness(sd.read_fingerprint(row.fingerprint), sd.read_fingerprint(row.edited_fingerprint))
        if len(text) > 200 and len(following) > 200:
            assert row.near_edited > 0.3 > row.near_next


def test_rows_that_repeat_an_id_follow_each_other(table):
    rng = random.Random(3)
    rows = [(i // 4, made_up(rng, 50), "s") for i in range(80)]
    found = sd.fingerprint_edits(table(rows), sd.fit_improbability(table(rows))).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _, _ in rows)


def test_one_document_follows_itself_and_empty_tables_pass(table):
    docs = table([(4, "only this one text", "s")])
    rank = sd.fit_improbability(docs)
    (row,) = sd.fingerprint_edits(docs, rank).collect()
    assert row.near_next == 1 and row.edited == "only this" * 2
    assert sd.fingerprint_edits(table([]), sd.fit_improbability(table([]))).count() == 0
