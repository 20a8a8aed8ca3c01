"""Connected components against a union-find over the same links."""

from __future__ import annotations

import random

from laminar.operators import components
from laminar.operators.components import connected_components


def _expected(links):
    parent = {x: x for link in links for x in link}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    chain = [(i + 1, i) for i in range(100, 160)]
    star = [(1000, i) for i in range(1001, 1200)]
    scattered = [(rng.randrange(-400, 0), rng.randrange(-400, 0)) for _ in range(260)]
    links = [(a, b) for a, b in chain + star + scattered + star[:3] if a != b]
    rows = spark.createDataFrame([*links, (7, 7), (None, 5)], "src bigint, dst bigint")
    found = [tuple(r) for r in connected_components(rows).collect()]
    assert len(found) == len(dict(found))
    assert dict(found) == _expected(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "src bigint, dst bigint")).count() == 0


def test_stars_take_no_round(spark, monkeypatch):
    rounds = []
    search = components._least_neighbour
    monkeypatch.setattr(components, "_least_neighbour", lambda links: rounds.append(links) or search(links))
    links = [(i, 1) for i in range(2, 40)] + [(100, 101)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(links, "src bigint, dst bigint")).collect()}
    assert found == set(_expected(links).items())
    assert not rounds
