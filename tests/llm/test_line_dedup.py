"""Removal of repeated passages: what must go, and what must stay."""

from __future__ import annotations

import random
import re

from laminar.llm.line_dedup import LEAST_WORDS, WINDOW, delete_repeated_lines


def _rest(df):
    return {r.doc_id: (r.text, r.removed_words) for r in df.collect()}


def test_pasted_passages_go_from_later_documents(table, prose):
    passages = [prose(55, 500 + i) for i in range(20)]
    rows, n = [], 0
    for i, passage in enumerate(passages):
        for copy in range(3):
            rows.append((n, f"{prose(60, 1000 + n)} {passage} {prose(40, 2000 + n)}", "s"))
            n += 1
    rest = _rest(delete_repeated_lines(table(rows)))
    for doc_id, text, _ in rows:
        left, gone = rest[doc_id]
        if doc_id % 3 == 0:
            assert (left, gone) == (text, 0)
            continue
        assert gone == 55
        assert left.split() == text.split()[:60] + text.split()[115:]


def test_copies_lose_all_and_repeats_within_a_text_go(table, prose):
    text, passage = prose(80, 1), prose(40, 2) + ".\n"
    rest = _rest(delete_repeated_lines(table([(1, text, "s"), (2, text.upper(), "s"), (3, passage + prose(9, 3) + ".\n" + passage, "s")])))
    assert rest[1] == (text, 0)
    assert rest[2] == ("", 80)
    assert rest[3][1] == 40 and rest[3][0].startswith(passage)


def test_short_repeats_and_odd_rows_stay(table):
    line = "kind regards from all of us at the office."
    rows = [(1, line, "s"), (2, line + "\nsomething else", "s"), (3, None, "s"), (4, "", "s"), (5, " \n ", "s"), (None, "a. " * 50, "s"), (6, "a. " * 50, None)]
    assert LEAST_WORDS > len(line.split())
    docs = table(rows)
    found = delete_repeated_lines(docs)
    assert found.columns == [*docs.columns, "removed_words"]
    rest = _rest(found)
    for doc_id, text, _ in rows[:6]:
        assert rest[doc_id] == (text, 0)
    assert delete_repeated_lines(table([])).count() == 0


def test_very_long_text(table, prose):
    passage = prose(60, 9)
    rows = [(1, passage, "s"), (2, prose(20_000, 10) + " " + passage + ". " + prose(20_000, 11), "s")]
    assert _rest(delete_repeated_lines(table(rows)))[2][1] in (59, 60)  # the last word has another mark in the copy


def test_passages_without_punctuation_go(table, prose):
    """A passage of 55 words is found without any mark in it, or with marks of other scripts."""
    rows = []
    for i in range(30):
        passage = prose(55, 3000 + i).replace(",", "").replace(".", "\u0964" if i % 2 else "")
        rows += [(2 * i + k, f"{prose(30, 4000 + 2 * i + k)} {passage} {prose(30, 5000 + 2 * i + k)}", "s") for k in (0, 1)]
    rest = _rest(delete_repeated_lines(table(rows)))
    assert all(rest[i][1] == 0 if i % 2 == 0 else rest[i][1] == 55 for i, _, _ in rows)


def test_earlier_variants_do_not_hide_a_repeat(table, prose):
    """A passage goes from the later of two texts, also if still earlier ones hold it with words changed."""
    rows = []
    for i in range(20):
        words = prose(60, 6000 + i).split()
        for k in range(5):
            rows.append((10 * i + k, " ".join(f"other{k}" if j % 10 == 2 * k else w for j, w in enumerate(words)), "s"))
        rows += [(10 * i + k, f"{prose(30, 7000 + 10 * i + k)} {' '.join(words)} {prose(30, 8000 + 10 * i + k)}", "s") for k in (5, 6)]
    rest = _rest(delete_repeated_lines(table(rows)))
    assert all(rest[10 * i + 6][1] >= 44 for i in range(20))


def test_only_repeated_words_go(table, prose):
    """The words next to a repeated passage stay, in each of many texts."""
    passage = prose(40, 1).replace(",", "").replace(".", "") + "."
    rows = [(0, passage, "s"), *((i, f"start{i}. {passage} end{i}.", "s") for i in range(1, 9000))]
    rest = _rest(delete_repeated_lines(table(rows)))
    assert all(rest[i][0].startswith(f"start{i}. ") and rest[i][0].endswith(f"end{i}.") for i in range(1, 9000))


def words_in_repeats(rows, least):
    """By brute force: per row, which words are part of `least` words in a row that stand earlier."""
    texts = [(i, [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]) for i, text in rows]
    out = []
    for i, words in texts:
        lines = {tuple(ws[k : k + least]) for j, ws in texts if i is not None and j is not None and j < i for k in range(len(ws) - least + 1)}
        seen, marks = {}, [False] * len(words)
        for k in range(len(words) - least + 1):
            line = tuple(words[k : k + least])
            if line in lines or (i is not None and k - seen.setdefault(line, k) >= least):
                marks[k : k + least] = [True] * least
        out.append(marks)
    return out


def test_against_brute_force(table, prose):
    """All of a long repeat goes, and nothing that is not repeated; also in texts that share an id."""
    rng = random.Random(5)
    passages = [prose(rng.randrange(26, 140), 100 + i) for i in range(12)]
    rows = []
    for i in range(60):
        parts = [part for k in range(rng.randrange(4)) for part in (prose(rng.randrange(1, 40), 1000 * i + k), rng.choice(passages))]
        rows.append((rng.choice([None, *range(i // 2 + 1)]), " ".join([*parts, prose(8, 90_000 + i)]).replace(" ", rng.choice([" ", "\n"]))))
    rows += rows[:3]
    docs = table([(i, text, str(n)) for n, (i, text) in enumerate(rows)])
    rest = {int(r.source): r.text.split() for r in delete_repeated_lines(docs).collect()}
    sure, possible = words_in_repeats(rows, LEAST_WORDS + WINDOW - 1), words_in_repeats(rows, LEAST_WORDS)
    for n, (_, text) in enumerate(rows):
        words = text.split()
        assert len(rest[n]) <= len(words) - sum(sure[n])
        left = iter(rest[n])
        assert all(w in left for w, repeated in zip(words, possible[n], strict=True) if not repeated)
    assert sum(map(sum, sure)) > 2000
