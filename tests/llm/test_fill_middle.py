"""Fill-in-the-middle texts against a literal version with regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tidemark.llm import fill_middle


def by_hand(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "", re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text or ""
    if h[3] % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_random_and_odd_texts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice("abYZ  .\né日😀<PSM>") for _ in range(rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "a", "é", "abc", "<P>", "x <M> y", "<P", "S>", "[\\^`{@", "a" * 5000, "\n" * 3000, "\0 \r\n"]
    rows = [(i, t, 7, "clash") for i, t in enumerate(texts)] + [(None, "no id", 7, "clash"), (3, texts[3], 7, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, form string").repartition(3)
    found = fill_middle.fill_in_middle(docs)
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted((by_hand(i, t) for i, t, *_ in rows), key=key)
    back = found.select("doc_id", fill_middle.restored(found.output, found.form).alias("text"))
    assert sorted((tuple(r) for r in back.collect()), key=key) == sorted(((i, t or "") for i, t, *_ in rows), key=key)
    assert {r["form"] for r in found.select("form").distinct().collect()} == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_ranks_of_a_wavelet_matrix():
    values = np.random.default_rng(2).integers(0, 8, 1000).astype(np.uint8)
    at = np.arange(1001)
    matrix = fill_middle.WaveletMatrix(values, 3)
    for value in range(8):
        assert (matrix.rank(value, at) == np.r_[0, np.cumsum(values == value)]).all()
