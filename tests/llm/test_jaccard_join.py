"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from laminar.llm import jaccard_join
from laminar.llm.tokens import shingles


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows):
    sets = [(i, shingle_set(text)) for i, text in rows]
    group = {i: i for i, _ in sets}
    changed = True
    links = [
        (i, j)
        for k, (i, a) in enumerate(sets)
        for j, b in sets[:k]
        if a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    while changed:
        changed = False
        for i, j in links:
            least = min(group[i], group[j])
            changed |= group[i] != least or group[j] != least
            group[i] = group[j] = least
    return {(i, len(s), group[i]) for i, s in sets}


def edited(text, share, rng):
    return " ".join(w if rng.random() > share else f"new{rng.randrange(10**6)}" for w in text.split(" "))


def test_groups_match_all_pairs(table, prose):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "One", "two words", "a b c d e", "A b c d e", "a b c d e f", "x " * 40]
    for seed, length in enumerate([7, 9, 12, 20, 33, 64, 90, 150, 400, 900] * 2):
        base = prose(length, seed)
        texts += [base, base.upper(), base.replace(" ", "\n"), base + " tail"]
        texts += [edited(base, share, rng) for share in (0.01, 0.02, 0.03, 0.05, 0.1)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = {tuple(r) for r in jaccard_join.near_duplicates(table([(i, t, "s") for i, t in rows])).collect()}
    assert found == brute_force(rows)


def test_large_family_is_compared_in_tiles(table, prose, monkeypatch):
    """A family of many tiles gives the groups that comparing all pairs gives."""
    monkeypatch.setattr(jaccard_join, "TILE", 16)
    rng = random.Random(4)
    rows, text = [], prose(120, 77)
    for i in range(90):
        text = edited(text, 0.02, rng)
        rows.append((i, text))
    found = {tuple(r) for r in jaccard_join.near_duplicates(table([(i, t, "s") for i, t in rows])).collect()}
    assert found == brute_force(rows)


def test_links_grow_with_the_group(table, prose, monkeypatch, spark):
    """A group of near copies has about one link for each, however many tiles it fills; groups are those of all pairs."""
    monkeypatch.setattr(jaccard_join, "TILE", 16)
    rng = np.random.default_rng(2)
    counts = []
    for members, groups in ((100, 3), (150, 1), (300, 1)):
        whole = [set(rng.integers(0, 1 << 40, 60).tolist()) for _ in range(3)]  # three groups of near copies
        sets = [set(rng.permutation(sorted(whole[min(i % 8, groups - 1)]))[: 54 + i % 6].tolist()) for i in range(members)]
        sets += [set(rng.integers(0, 1 << 40, 60).tolist()) for _ in range(8)]
        rows = [(7, i, np.array(sorted(s), dtype=np.uint64).tobytes()) for i, s in enumerate(sets)]
        df = spark.createDataFrame(rows, "family bigint, class bigint, items binary")
        links = [(r.src, r.dst) for r in jaccard_join._links(df, df, jaccard_join.BY_SETS).collect()]
        counts.append(len(links))
        found = jaccard_join._least_reached(len(sets), *(np.array(ends) for ends in zip(*links, strict=True)))
        similar = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 75 * len(a | b)]
        assert found.tolist() == jaccard_join._least_reached(len(sets), *(np.array(ends) for ends in zip(*similar, strict=True))).tolist()
    assert counts[2] < 2.3 * counts[1]


def test_tiles_of_near_copies_are_joined_within_the_family(spark, monkeypatch):
    """Also where what stands for the tiles takes several tiles itself, and without a search over all links."""
    monkeypatch.setattr(jaccard_join, "TILE", 4)
    monkeypatch.setattr(jaccard_join, "connected_components", None)
    common = np.arange(100, dtype=np.uint64)
    sets = [np.append(common, np.uint64(1000 + i)) for i in range(90)] + [np.arange(5000 + 100 * i, 5100 + 100 * i, dtype=np.uint64) for i in range(3)]
    rows = [(7, i, bytearray(items.tobytes())) for i, items in enumerate(sets)]
    df = spark.createDataFrame(rows, "family bigint, class bigint, items binary")
    least = jaccard_join._least_reached(len(sets), *np.array([(r.src, r.dst) for r in jaccard_join._links(df, df, jaccard_join.BY_SETS).collect()]).T)
    assert least.tolist() == [0] * 90 + [90, 91, 92]


def test_similar_texts_are_found_beside_longer_ones_with_the_same_passage(table, prose):
    """Two texts stay linked where each is unlike all of the many longer texts that hold what they share."""
    rows = []
    for k in range(16):
        passage = prose(104, 9000 + k)
        rows += [(1000 * k, passage), (1000 * k + 1, f"{passage} {prose(30, 9100 + k)}")]
        rows += [(1000 * k + i, f"{passage} {prose(148, 10_000 + 1000 * k + i)}") for i in range(2, 300)]
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(table([(i, t, "s") for i, t in rows])).collect()}
    assert found == {i: i - (i % 1000 == 1) for i, _ in rows}


def test_similar_sets_share_a_signature():
    """Pairs exactly at the threshold, of every size, have a signature in common."""
    rng = np.random.default_rng(1)
    for common in [3, 6, 9, 12, 24, 48, 99, 300, 999, 3000] * 6:
        own = common // 3
        values = rng.integers(0, 1 << 50, common + own, dtype=np.uint64)
        left, right = np.sort(values[: common + own // 2]), np.sort(np.concatenate([values[:common], values[common + own // 2 :]]))
        found, sets = jaccard_join.signatures(np.concatenate([left, right]), np.array([0, len(left), len(left) + len(right)]))
        assert set(found[sets == 0]) & set(found[sets == 1]), common


def test_empty_table(table):
    assert jaccard_join.near_duplicates(table([])).count() == 0


def test_shingle_counts_match_words():
    texts = ["a b c d e f g", None, "", "É É É É É É", "x\x0by\x0cz", " lead", "1 2 3 4 5 1 2 3 4 5 1 2"]
    _, bounds = shingles(pa.array(texts))
    assert list(np.diff(bounds)) == [len(shingle_set(t)) for t in texts]
