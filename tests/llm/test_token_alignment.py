"""Aligned tokens against a plain walk through both token sequences."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from laminar.llm import token_alignment
from laminar.llm.byte_bpe import read_ranks


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment.Vocabularies.read(read_ranks(f"{folder}/byte_bpe_50k.tiktoken"), f"{folder}/piece_bpe_32k.model")


def byte_of_character():
    """Byte-level vocabularies write bytes that are no printable character as one above 255."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def brute_force(rows):
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    of = byte_of_character()
    aligned = []
    for doc_id, text, _ in rows:
        a = bpe.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        a_bytes = [bytes(of[c] for c in bpe.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
            for p in map(pieces.id_to_piece, b)
        ]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            aligned.append((doc_id, [], [], [], []))
            continue
        ends_a, ends_b = ({int(end): k for k, end in enumerate(np.cumsum([len(x) for x in found]), 1)} for found in (a_bytes, b_bytes))
        links, groups, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_i, to_j = ends_a[end], ends_b[end]
            links.append((a[to_i - 1], b[to_j - 1]))
            groups.append(f"{','.join(map(str, a[i:to_i]))}|{','.join(map(str, b[j:to_j]))}")
            i, j = to_i, to_j
        aligned.append((doc_id, a, b, links, groups))
    count = Counter(link for row in aligned for link in row[3])
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    return sorted(
        (
            (i, len(a), len(b), len(g), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), ";".join(g))
            for i, a, b, links, g in aligned
        ),
        key=str,
    )


ODD = [None, "", " ", "\n\n", "<|endoftext|> <s> </s> <unk> <0x0A>", "▁ stands for a space", "zwölf Öfen, 水は冷たい 🙂🙂", "a\u0000b", "  two  spaces  ", "tab\tand\r\nline", "é ﬁ ²", "don't", "x" * 500]


def test_aligned_tokens_equal_a_plain_walk(table, prose, vocabularies, monkeypatch):
    monkeypatch.setattr(token_alignment, "PIECE", 100)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    rng = random.Random(1)
    texts = [*ODD, *(prose(rng.randrange(1, 200), i) for i in range(60)), prose(50, 1), prose(50, 1)]
    rows = [(i, text, "s") for i, text in enumerate(texts)] + [(3, "a repeated id", None), (None, "no id", "s")]
    found = token_alignment.align_tokens(table(rows).repartition(7), vocabularies)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(rows)


def test_very_long_text_and_empty_table(table, prose, vocabularies):
    rows = [(1, prose(20_000, 1), "s"), (2, None, "s")]
    assert sorted((tuple(r) for r in token_alignment.align_tokens(table(rows), vocabularies).collect()), key=str) == brute_force(rows)
    assert token_alignment.align_tokens(table([]), vocabularies).count() == 0


def test_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 31, 20_000))
    assert np.array_equal(np.sort(token_alignment.PairHash.build(keys).places(keys)), np.arange(len(keys)))
    assert len(token_alignment.PairHash.build(keys[:0]).places(keys)) == len(keys)
