"""Embedding links against cosines of all pairs."""

from __future__ import annotations

import numpy as np

from laminar.llm import embedding_dedup


def _expected(rows, least):
    unit = {}
    for i, vector, label in rows:
        if label is not None and vector and None not in vector and np.all(np.isfinite(vector)) and np.any(vector):
            x = np.array(vector, dtype=np.float32).astype(float)
            unit[i] = (label, x / np.linalg.norm(x))
    links = {i: [] for i, _, _ in rows}
    for i, (label, x) in unit.items():
        links[i] = [j for j, (other, y) in unit.items() if j != i and label == other and len(x) == len(y) and x @ y >= least]
    least_id = {i: i for i in links}
    for _ in links:
        for i in links:
            least_id[i] = min([least_id[i], *(least_id[j] for j in links[i])])
    return {(i, len(links[i]), least_id[i], least_id[i] == i) for i in links}


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 20)
    rng = np.random.default_rng(8)
    rows, centres = [], rng.normal(size=(6, 16))
    for i in range(160):
        noise = rng.normal(size=16) * rng.choice([0.0, 0.15, 0.3, 0.45])
        rows.append((i, (centres[i % 6] + noise).tolist(), i % 2))
    rows += [(200 + k, rows[4][1], 0) for k in range(40)]  # a very common vector
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [1.0, None], [nan] * 16, [inf] + [1.0] * 15, [1.0], [2.0], [-1.0], [1e-30, 2e-30]]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, rows[0][1], None), (401, rows[0][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").selectExpr("*", "1 AS copies", "2 AS tile")
    found = {tuple(r) for r in embedding_dedup.link_embeddings(vectors).collect()}
    assert found == _expected(rows, embedding_dedup.SIMILARITY)
    assert embedding_dedup.link_embeddings(vectors.limit(0)).count() == 0


def test_rounding_never_hides_a_pair():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 24)) * np.exp(rng.normal(size=(300, 24)) * 2)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    a, b = embedding_dedup.close_pairs(x, x, 0.6)
    assert set(zip(a.tolist(), b.tolist(), strict=True)) == set(zip(*(i.tolist() for i in np.nonzero(x @ x.T >= 0.6)), strict=True))
