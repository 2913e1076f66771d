"""Language identification on held-out texts of made-up languages."""

from __future__ import annotations

import random
import zlib

import numpy as np

from tidemark.llm import language_id

SYLLABLES = {"aa": ["the", "ing", "er", "wh", "ou"], "bb": ["sch", "ein", "ü", "er", "keit"], "cc": ["ción", "ue", "los", "er", "ñ"]}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_texts_and_odd_cases(spark):
    rng = random.Random(2)
    langs = [rng.choice(["aa", "aa", "aa", "bb", "cc"]) for _ in range(600)]
    rows = [(i, made_up_text(rng, lang, rng.randint(3, 200)), lang if i % 7 else None, 0.5) for i, lang in enumerate(langs)]
    odd = [(1000, None, "aa", 0.5), (1001, "", "bb", 0.5), (1002, "12 ½ !\n", "cc", 0.5), (None, "the whing", "aa", 0.5), (1003, "日本語のテキスト", None, 0.5)]
    docs = spark.createDataFrame(rows + rows[:1] + odd, "doc_id long, text string, lang string, score double").repartition(3)
    result = language_id.identify_languages(docs).toPandas()
    found = result.drop_duplicates("doc_id").set_index("doc_id")
    assert len(result) == len(rows) + 1 + len(odd) and result.score.between(0, 1).all()
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert set(found.index[found.held_out & (found.index < 600)]) == set(held)
    assert np.mean([found.lang_pred[i] == langs[i] for i in held]) > 0.97
    assert found.accepted[held].mean() > 0.95
    assert set(found.lang_pred[[1000, 1001, 1002]]) == {"und"} and not found.score[[1000, 1001, 1002]].any()
    assert found.lang_pred[1003] in SYLLABLES and not found.accepted[1003]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert {tuple(r)[2:] for r in language_id.identify_languages(docs).collect()} == {("und", 0.0, False)}
    assert language_id.identify_languages(docs.limit(0)).count() == 0


def test_subwords_do_not_depend_on_windows(monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abÉ. \n") for _ in range(rng.randint(0, 40))) for _ in range(50)]

    def of_each():
        found = [[] for _ in texts]
        for owner, rows in language_id.subwords(texts):
            for i, r in zip(owner.tolist(), rows.tolist()):
                found[i].append(r)
        return [sorted(f) for f in found]

    whole = of_each()
    assert [len(f) for f in whole] == [by_hand(t) for t in texts]
    monkeypatch.setattr(language_id, "WINDOW", 7)
    assert of_each() == whole


def by_hand(text):
    """Number of subwords: parts of 2 to 4 characters of each word with a mark at both ends."""
    words = "".join(c if c.isalpha() else " " for c in text).split()
    # Two letters with a mark at each end are one part of four; a mark belongs to one word only.
    return sum(max(0, len(w) + 2 - size + 1) for w in words for size in (2, 3, 4))
