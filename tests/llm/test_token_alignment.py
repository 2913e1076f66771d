"""Alignment of two tokenizers against a literal version on whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from tidemark.llm import token_alignment
from tidemark.llm.common import tokenizer_file

PATHS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def by_hand(texts):
    """Everything from the libraries' ids of whole texts, pair by pair."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters = token_alignment.byte_of_letter()
    found, counts = [], Counter()
    for text in texts:
        tokens = [], []
        if text:
            tokens = (
                [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                [
                    (i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                    for i in b.encode(text)
                ],
            )
            if any(b"".join(t for _, t in side) != (" " + text).encode() for side in tokens):
                tokens = [], []
        spans = []
        for side in tokens:
            at, own = 0, []
            for i, t in side:
                own.append((i, at, at + len(t)))
                at += len(t)
            spans.append(own)
        links = [(i, j) for i, s, e in spans[0] for j, s2, e2 in spans[1] if s < e2 and s2 < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, _, e in own if low < e <= high) for own in spans) for low, high in zip([0, *cuts], cuts)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append((len(spans[0]), len(spans[1]), len(groups), len(links), digest, links))
        counts.update(links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [(*own, sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links)) for *own, links in found]


def made_up_texts():
    rng = random.Random(11)
    letters = "abcdeinorst  \n\t.,'é日😀0"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 120))) for _ in range(150)]
    texts += [" ".join(rng.choices(["the", "token", "izer's", "überall", "don't", "  ", "<|endoftext|>", "</s>", "x\n", "\x1c"], k=30)) for _ in range(50)]
    return texts + texts[:3] + [None, "", " ", "  a", "a ", "a  ", "▁", "a ▁b", "word", "word", "\r\n    x", "\0", "a" * 3000, " " * 500]


@pytest.mark.parametrize("chunk", [1, 1_000_000])
def test_random_and_odd_texts(spark, monkeypatch, chunk):
    monkeypatch.setattr(token_alignment, "CHUNK_LINKS", chunk)
    texts = made_up_texts()
    first = (1 << 60) + 1  # ids that a floating-point number cannot hold
    rows = [(first + i, t, 1, 2, "clash") for i, t in enumerate(texts)] + [(None, "no id", 1, 2, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk long, n_a long, links string").repartition(3)
    found = token_alignment.align_tokens(docs, *PATHS)
    assert found.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    expected = dict(zip([r[0] for r in rows], by_hand([r[1] for r in rows])))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    assert token_alignment.align_tokens(docs.limit(0), *PATHS).count() == 0
