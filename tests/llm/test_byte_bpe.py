"""Tree-reduced encoding against encoding in one piece, and the round trip."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from laminar.llm.byte_bpe import SPLIT_PATTERN, TreeEncoder, encode_texts, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def _texts():
    rng = random.Random(2)
    pieces = [" ", "  ", "\n", "\t", "a", "b", "1", "'s", "'", "é", "漢", "🙂", ".", "!?", "　", "word", " the"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(3000)]
    return [*texts, "", " ", "x" * 500, " " * 500, "no end\n" * 90, "1" * 99 + " " * 50]


def test_halving_does_not_change_tokens(ranks):
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = TreeEncoder(ranks, leaf_chars=5)
    for text in _texts():
        ids = encoder.encode(text)
        assert ids == whole.encode_ordinary(text), repr(text)
        assert encoder.decode(ids) == text.encode()


def test_all_rows_are_encoded(table, ranks):
    texts = [None, "", "<|endoftext|>", "same", "same", "long text. " * 9000]
    found = encode_texts(table([(i if i != 3 else None, t, "s") for i, t in enumerate(texts)]), ranks).collect()
    whole = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert sorted((r.doc_id is None, r.doc_id or 0, list(r.ids), bytes(r.decoded)) for r in found) == sorted(
        (i == 3, i if i != 3 else 0, whole.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)
    )
    assert encode_texts(table([]), ranks).count() == 0


def test_texts_of_a_few_sentences_are_joined_from_leaves(ranks, prose, monkeypatch):
    joined = []
    join = TreeEncoder.join
    monkeypatch.setattr(TreeEncoder, "join", lambda self, a, b: joined.append(1) or join(self, a, b))
    encoder, text = TreeEncoder(ranks), prose(300, 1)[:2000]
    assert encoder.decode(encoder.encode(text)) == text.encode() and len(joined) == 3
