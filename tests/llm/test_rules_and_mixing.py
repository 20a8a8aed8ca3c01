"""URL verdicts, host rules and source mixing against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from laminar.llm.host_rules import judge_by_host
from laminar.llm.mixing import mix_copies, mix_documents
from laminar.llm.url_filter import judge_urls

RULES = {"org/": "allow", "bad.org/": "block", "www.bad.org/ok/": "allow", "net/x/": "block"}


def test_url_rules(spark):
    urls = {
        "http://a.org": None,
        "http://a.org/": "org/",
        "HTTP://A.ORG/q": "org/",
        "http://bad.org/ok/1": "bad.org/",
        "http://m.bad.org/": "bad.org/",
        "https://WWW.bad.org/ok/1?y#z": "www.bad.org/ok/",
        "http://notbad.org/": "org/",
        "http://net/x/": "net/x/",
        "http://c.net/xy": None,
        "http://c.net?/x/": None,
        "no scheme": None,
        None: None,
        "": None,
        "a\nb://k.org/\n": "org/",
        "http://a.org://net/x/": None,
    }
    pages = spark.createDataFrame([(i, u, None, "h") for i, u in enumerate(urls)], "page_id bigint, url string, html string, host string")
    found = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    for i, (url, rule) in enumerate(urls.items()):
        assert found[i].rule == rule, url
        assert found[i].verdict == (RULES[rule] if rule else "allow")
    assert (found[5].host, found[5].path) == ("www.bad.org", "/ok/1") and (found[10].host, found[11].path) == ("", "")


def test_decisions_reach_aliases(spark):
    link = '<link href="{}" rel=canonical>'
    move = '<META http-equiv="refresh" content="0; URL={}">'
    pages = [
        (1, "http://mirror.com/a", link.format("http://mirror.io/b")),  # two steps from a blocked page
        (2, "http://mirror.io/b", move.format("https://bad.org/c")),
        (3, "http://www.mirror.com/a.html?utm=1#top", None),  # another spelling of the first
        (4, "http://both.com/", link.format("http://bad.org/d")),  # blocked and allowed aliases: allowed
        (5, "http://other.io/", link.format("http://both.com/")),
        (6, "http://other.io/", link.format("http://fine.org/")),
        (7, "http://alone.io/", None),
        (8, "http://logged.io/", None),
    ]
    redirects = spark.createDataFrame([("http://logged.io/", "http://c.net/x/1"), (None, "http://c.net/x/1")], "from_url string, to_url string")
    found = judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string"), RULES, redirects)
    blocked = {r.page_id for r in found.collect() if r.verdict == "block"}
    assert blocked == {1, 2, 3, 8}
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string, html string"), RULES).count() == 0


def test_pages_told_apart_by_their_query_and_relative_links(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [
        (1, "http://shop.io/view?id=1", link.format("http://bad.org/x")),
        (2, "http://shop.io/view?id=2", None),
        (3, "https://www.shop.io/view?utm_source=mail&id=1", None),
        (4, "http://c.net/a/b.html", link.format("../x/1")),  # net/x/ is blocked
        (5, "http://c.net/a/b", None),
        (6, "http://c.net/q/", link.format("/x/")),
        (7, "http://d.io/", link.format("//bad.org/y")),
        (8, "http://e.io/", link.format("mailto:a@bad.org")),
        (9, "http://f.io", link.format("here?u=http://bad.org/")),
    ]
    found = judge_urls(spark.createDataFrame(pages, "page_id bigint, url string, html string"), RULES)
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {1, 3, 4, 5, 6, 7}


def _measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_host_verdicts(table, prose):
    texts = [None, "", " \n ", "a b c d e f g h", "a " * 15, "é🙂 #*$ | x\nsame\nsame\n same\n\n\n", "\x0b\x0c a\r\nb\r\na\r\n", "w " * 20_000]
    texts += [prose(30, i) + "\n" + prose(10 + i, i) + "\n" + prose(30, i) for i in range(12)]
    rows = [(i, t, "mixed" if i % 2 else None) for i, t in enumerate(texts)]
    rows += [(1000 + i, "too short", "bad host") for i in range(30)] + [(1100, prose(50, 4), "bad host")]
    rows += [(2000 + i, prose(50, i), "good host") for i in range(60)]
    found = {r.doc_id: r for r in judge_by_host(table(rows, extra=False), "source").collect()}
    assert len(found) == len(rows)
    for doc_id, text, source in rows:
        r, expected = found[doc_id], _measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, doc_id
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert r.kept == (not r.base_failed and source != "bad host")
    assert judge_by_host(table([]), "source").count() == 0


def _targets(sizes, weights, most):
    left, targets = dict(sizes), {}
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total = sum(sizes.values())
    while left:
        level = total / sum(weight[s] for s in left)
        full = [s for s in left if level * weight[s] >= most * sizes[s]]
        if not full:
            return targets | {s: level * weight[s] for s in left}
        for s in full:
            targets[s] = most * sizes[s]
            total -= left.pop(s) * most
    return targets


def test_mix_reaches_targets(table):
    rng = random.Random(6)
    rows = []
    for source, n in [("a", 900), ("b", 150), ("c", 12), ("Z", 300), (None, 200), ("é", 80), ("empty", 3)]:
        rows += [(len(rows) + i, "" if source == "empty" else "w " * rng.choice([3, 3, 3, 20, 70, 200]), source) for i in range(n)]
    docs = table(rows)
    found = mix_copies(docs, (1, 2, 3)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_copies(docs.repartition(7), (1, 2, 3)).collect()), key=str)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3
    expected = _targets(sizes, (1, 2, 3), 3)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - expected[r.source]) < 1e-6 * max(1, r.target)
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 200
    mixed = mix_documents(docs, (1, 2, 3))
    assert mixed.columns == docs.columns
    assert Counter(r[0] for r in mixed.select("doc_id").collect()) == {r.doc_id: r.copies for r in found if r.copies}


def test_mix_of_odd_tables(table):
    repeated = table([(1, "a b", "s"), (1, "c d e", "t"), (None, "x", None), (None, "y", None), (3, None, "s")])
    found = {r.doc_id: (r.source, r.size) for r in mix_copies(repeated, (1,)).collect()}
    assert found == {1: ("s", 5), None: (None, 2), 3: ("s", 0)}
    assert mix_documents(table([]), (1, 2)).count() == 0
