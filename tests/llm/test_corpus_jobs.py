"""The corpus jobs against brute-force versions and the tokenizer libraries, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (
    packing,
    piece_codec,
    repeated_text,
    shards,
    similar_texts,
    suffix_order,
    text_quality,
    token_counts,
    toxicity,
    vector_search,
    web_archive,
)
from tidemark.llm.common import tokenizer_file

PIECES = tokenizer_file("piece_bpe_32k.model")
WORDS = tokenizer_file("word_bpe_49k.json")
#: Extra columns share names with columns that the jobs make themselves.
SCHEMA = "doc_id long, text string, lang string, size long, node long, label long, n_tokens long, first long, ranges long"


def made_up_texts(seed: int = 5) -> list[str | None]:
    """Random texts with copies, near copies, shared passages, and odd cases."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 9)))
    fresh = lambda n: [word() for _ in range(n)]
    passage, texts = fresh(40), []
    for _ in range(12):
        own = fresh(rng.randint(30, 160))
        near = list(own)
        near[rng.randrange(len(near))] = word()
        texts += [" ".join(own), " ".join(near), " ".join(own[:20] + passage + own[20:])]
    texts += texts[:4] + [None, "", " ", "one two", "one two", "Émile ▁ 日本 😀\n\n<|endoftext|> a  b", "x" * 400, "ab " * 300]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i, t, ["en", None, "xx"][i % 3], 1, 2, 3, 4, 5, 6) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_suffix_order_of_random_texts():
    rng = random.Random(1)
    for _ in range(2000):
        text = bytes(rng.choice(b"abc") for _ in range(rng.randint(0, 25)))
        assert suffix_order.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def removed_by_hand(rows, length=100):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for run in bytes(gone).split(b"\0") if run)
        out[doc_id] = len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()
    return out


def test_repeated_passages_byte_by_byte(docs, rows, nothing):
    found = repeated_text.remove_repeats(docs).select("doc_id", "_kept.*").collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in found} == removed_by_hand(rows)
    assert repeated_text.remove_repeats(nothing).count() == 0


def test_a_common_passage_is_compared_in_many_tasks(spark, monkeypatch):
    rng = random.Random(21)
    own = lambda n: "".join(rng.choice("abcdeinorst ") for _ in range(n))
    passage, ends = own(300), [own(60) for _ in range(5)]
    rows = [(i, own(150) + rng.choice(ends) + passage + rng.choice(ends) + own(150)) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    by_name = repeated_text.repeats_under_name

    def of_few(own):
        assert len(own) <= 20, "too many stretches in one task"
        return by_name(own)

    monkeypatch.setattr(repeated_text, "BUCKET_ROWS", 20)
    monkeypatch.setattr(repeated_text, "repeats_under_name", of_few)
    found = repeated_text.remove_repeats(docs).select("doc_id", "_kept.*").collect()
    assert {r["doc_id"]: tuple(r)[1:5] for r in found} == removed_by_hand(rows)


def test_stretches_in_several_blocks(monkeypatch):
    text = " ".join(t for t in made_up_texts(9) if t).encode()
    whole = repeated_text.stretches(text)
    monkeypatch.setattr(repeated_text, "BLOCK", 1024)
    parts = repeated_text.stretches(text)
    window_names = lambda s: {w: n for n, _, a, b in zip(*(x.tolist() for x in s)) for w in range(a, b + 1)}
    assert window_names(parts).keys() == window_names(whole).keys() == set(range(len(text) - 99))


def groups_by_hand(rows, percent=80):
    sets = {i: set(similar_texts.shingles(t).tolist()) for i, t, *_ in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y) and label[a] < label[b]:
                    label[b], changed = label[a], True
    return {i: (len(x), label[i]) for i, x in sets.items()}


def test_near_duplicate_groups(docs, rows, nothing):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.similar_groups(docs).collect()}
    assert found == groups_by_hand(rows)
    assert similar_texts.similar_groups(nothing).count() == 0


@pytest.mark.parametrize("percent", [50, 70])
def test_groups_of_less_similar_texts(spark, percent):
    # All texts share most of a frequent passage; what differs is rare and comes first in the index.
    rng = random.Random(percent)
    word = lambda: "".join(rng.choice("abcdeinorst") for _ in range(6))
    shared = [[word() for _ in range(60)] for _ in range(6)]
    rows = [(i, " ".join([word() for _ in range(rng.randint(2, 60 * (100 - percent) // percent))] + shared[i % 6] + [word() for _ in range(4)])) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.similar_groups(docs, percent).collect()}
    expected = groups_by_hand(rows, percent)
    assert found == expected and len({c for _, c in expected.values()}) < 80


def test_documents_without_an_id_stay(spark):
    texts = [t for t in made_up_texts(17) if t and len(t) > 300][:4:3]
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[0]), (None, texts[1])], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert {tuple(r) for r in kept} == {(1, texts[0]), (None, texts[1])} and len(kept) == 2


def test_linked_sets_always_share_an_entry():
    rng = np.random.default_rng(3)
    levels = rng.choice([15, 16, 21, 23], 1 << similar_texts.COUNT_BITS, p=[0.2, 0.2, 0.3, 0.3]).astype(np.uint8)
    linked = 0
    for _ in range(3000):
        n = int(rng.integers(4, 60))
        base = rng.integers(0, 1 << 63, n + 12, dtype=np.uint64) * np.uint64(2)
        x = np.sort(base[:n])
        y = np.sort(base[int(rng.integers(0, 3)) : n + int(rng.integers(0, 4))])
        common = len(np.intersect1d(x, y))
        if 100 * common >= 80 * (len(x) + len(y) - common) and len(x) + len(y) > 2 * common:
            linked += 1
            (a, i), (b, j) = (similar_texts.prefix_entries(s, levels) for s in (x, y))
            left, right = dict(zip(a.tolist(), i.tolist())), dict(zip(b.tolist(), j.tolist()))
            assert any(left[k] + right[k] <= 0 for k in left.keys() & right.keys())
    assert linked > 300


@pytest.fixture
def compared(monkeypatch):
    """Numbers of pairs of texts that were compared."""
    counts, linked = [], similar_texts.linked

    def counted(pairs, sets, *rest):
        counts.append(pairs.count())
        return linked(pairs, sets, *rest)

    monkeypatch.setattr(similar_texts, "linked", counted)
    return counts


def test_texts_with_words_of_their_own_are_not_compared(spark, compared):
    # Made-up texts of numbers: two share 30,000 words each time, and 70,000 are a text's own.
    run = "sequence({0}, {0} + {1})"
    words = f"concat({run.format('id * 100000', 69999)}, {run.format('1000000000 + id div 2 * 100000', 29999)})"
    docs = spark.range(0, 100, 1, 4).selectExpr("id as doc_id", f"array_join({words}, ' ') as text")
    groups = similar_texts.similar_groups(docs)
    assert groups.where("doc_id = component_id").count() == 100
    assert sum(compared) == 0


def test_near_copies_make_few_pairs(spark, compared):
    # Made-up copies of one text, each with other words in three places.
    rng = random.Random(8)
    base, rows = [f"w{i}" for i in range(400)], []
    for i in range(300):
        own = list(base)
        for at in rng.sample(range(400), 3):
            own[at] = f"x{i}-{at}"
        rows.append((i, " ".join(own)))
    groups = similar_texts.similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert groups.where("component_id = 0").count() == 300
    assert sum(compared) < 10 * 300


def test_counted_tokens_lead_to_the_same_entries():
    rng = np.random.default_rng(6)
    common = rng.integers(0, 1 << 56, 40, np.uint64)
    common |= rng.integers(1, 30, 40).astype(np.uint64) << np.uint64(56)  # named by their levels
    levels = np.arange(1 << similar_texts.COUNT_BITS)
    for alone in range(0, 12):
        own = np.arange(alone, dtype=np.uint64)  # level 0: no other set has them
        entries, excess = similar_texts.prefix_entries(np.sort(np.r_[own, common]), levels)
        found, left = similar_texts.set_entries(alone + 40, common, 80)
        several = ~np.isin(entries, own)
        assert found.tolist() == entries[several].tolist() and left.tolist() == excess[several].tolist()
    assert similar_texts.token_levels(np.array([5, 7, 5, 9, 5, 5], np.uint32)).tolist() == [5, 0, 5, 0, 5, 5]


def test_sorting_a_full_bucket_of_entries_takes_little_memory():
    n = similar_texts.BUCKET_ENTRIES
    rng = np.random.default_rng(4)
    pairs = np.c_[rng.integers(0, n // 2, n), rng.integers(0, 1 << 62, n), rng.integers(0, 9, n)].astype(np.uint64)
    packed = [part.tobytes() for part in np.array_split(pairs, 50)]
    tracemalloc.start()
    found = similar_texts.shared_entries(packed)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    print(f"{most / 1e6:.0f} MB")
    assert len(found) > n // 2 and most < 100e6


def test_codec_equals_the_library(docs, rows, nothing):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for row in piece_codec.codec_digests(docs, PIECES).collect():
        ids = model.encode(rows[row["doc_id"]][1] or "")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(model.decode(ids)))
    assert piece_codec.codec_digests(nothing, PIECES).count() == 0


def test_long_texts_are_spliced_to_the_same_count(docs, rows):
    model = token_counts.load_model(PIECES)
    text = " ".join(t for t in made_up_texts(7) if t)
    for chunk, overlap in ((50, 4), (333, 20), (5000, 64)):
        assert token_counts.count_long(model, text, chunk, overlap) == len(model.encode(text))
    for row in token_counts.count_tokens(docs, PIECES, 100).collect():
        text = rows[row["doc_id"]][1] or ""
        n = len(model.encode(text))
        assert tuple(row)[1:] == (len(text.encode()), n, n > 100)


def test_quality_measures(docs):
    assert text_quality.base_measures("a b c d e a b c d e\n#x\n#x\n \n") == (12, 14, 2, 1, 10)
    found = {r["doc_id"]: r for r in text_quality.judge_texts(docs, PIECES).collect()}
    texts = made_up_texts()
    assert all(r["kept"] for i, r in found.items() if texts[i] and len(set(texts[i].split())) > 30)
    assert not found[texts.index(None)]["kept"] and not found[len(texts) - 1]["kept"]


def test_learnt_bands_part_junk_from_clean_text_on_held_out_rows(spark):
    # Invented words; the junk is made up for the test.
    rng = random.Random(12)
    known = ["".join(rng.choice(["the", "ing", "er", "an", "tion", "re", "on"]) for _ in range(rng.randint(1, 3))) for _ in range(400)]
    rows = []
    for i in range(900):
        words = rng.choices(known, k=rng.randint(60, 400))
        if junk := i % 6 == 0:
            words = [w + rng.choice(["###", "$$$", " |"]) for w in words]
        rows.append((i, " ".join(words), "en" if i % 2 else "xx", int(not junk)))
    table = spark.createDataFrame(rows + [(900, None, None, None)], "doc_id long, text string, lang string, quality int")
    docs, labels = table.drop("quality"), table.select("doc_id", "quality")
    bands = text_quality.learn_bands(docs, labels.where(toxicity.learn_from(labels.doc_id)), PIECES)
    held = table.where(~toxicity.learn_from(table.doc_id)).select("doc_id", "quality")
    found = text_quality.judge_texts(docs, PIECES, bands).join(held, "doc_id").toPandas()
    assert found[found.quality == 1].kept.mean() > 0.95
    assert (~found[found.quality == 0].kept).mean() > 0.9
    assert text_quality.learn_bands(docs, labels.limit(0), PIECES) == text_quality.BANDS


def test_bands_are_learnt_from_every_good_text(spark):
    rng = random.Random(14)
    known = ["".join(rng.choice(["the", "ing", "er", "an", "tion", "re", "on"]) for _ in range(rng.randint(1, 3))) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(known, k=rng.randint(65, 90))), "en") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    band = text_quality.learn_bands(docs, docs.select("doc_id", F.lit(1).alias("quality")), PIECES)["en"]
    lowest = text_quality.judge_texts(docs, PIECES).toPandas()[["chars_per_token", "token_entropy"]].quantile(0.005)
    assert [band.least_chars, band.least_entropy] == pytest.approx(lowest.tolist(), abs=0.001)


def test_the_corpus_pipeline_judges_quality_by_every_label(spark, tmp_path):
    # Invented words; the junk is made up for the test. Limits need 100 good texts, so nearly all count.
    rng = random.Random(15)
    known = ["".join(rng.choice(["the", "ing", "er", "an", "tion", "re", "on"]) for _ in range(rng.randint(1, 3))) for _ in range(400)]
    texts = [rng.choices(known, k=200) for _ in range(130)]
    texts[120:] = [[w + rng.choice(["###", "$$$", " |"]) for w in words] for words in texts[120:]]
    docs = spark.createDataFrame([(i, " ".join(t), "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.select("doc_id", (F.col("doc_id") < 120).cast("int").alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.of_good_quality(spark, docs, str(tmp_path))
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and len(ids) > 110 and max(ids) < 120


def test_packing_places_every_piece_once(docs, rows, nothing):
    from tokenizers import Tokenizer

    library, capacity = Tokenizer.from_file(WORDS), 256
    found = packing.pack_documents(docs, WORDS, capacity).toPandas()
    expected = {}
    for doc_id, text, *_ in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for at in range(0, len(ids), capacity):
            part = ids[at : at + capacity]
            expected[doc_id, at // capacity] = at, len(part), zlib.crc32(part.tobytes())
    key = zip(found.doc_id, found.piece)
    assert dict(zip(key, zip(found.start, found.length, found.ids_crc32))) == expected
    ordered = found.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends - ordered.length == ordered.offset).all() and ends.max() <= capacity
    assert packing.pack_documents(nothing, WORDS).count() == 0


def test_bin_plans_hold_all_pieces():
    rng = random.Random(2)
    for _ in range(300):
        counts = Counter(rng.randint(1, 50) for _ in range(rng.randint(0, 200)))
        groups, held = packing.plan_bins(dict(counts), 50), Counter()
        for bins, content in groups:
            assert bins > 0 and sum(size * n for size, n in content) <= 50
            for size, n in content:
                held[size] += bins * n
        assert held == counts


def test_shards_are_cut_at_the_least_capacity(docs, spark, nothing):
    found = shards.assign_shards(docs, 4).toPandas()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    rng = random.Random(4)
    sizes = {rng.getrandbits(63) * rng.choice([1, -1]): rng.choice([1, 5, 400]) for _ in range(500)}
    groups = spark.createDataFrame(list(sizes.items()), "key long, size long")
    cuts, ordered = shards.plan_cuts(groups, 4, 3), sorted(sizes.items())
    largest = max(sum(s for k, s in ordered if sum(k > c for c in cuts) == i) for i in range(4))

    def needed(capacity):
        count, held = 1, 0
        for _, size in ordered:
            count, held = (count + 1, size) if held + size > capacity else (count, held + size)
        return count

    assert needed(largest) <= 4 < needed(largest - 1)
    assert shards.assign_shards(nothing).count() == 0


def test_archives_round_trip(spark):
    long_page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(3, "http://b.org/x", long_page), (1, "https://www.a.org/y z", long_page), (2, None, "short"), (4, "http://[", "short"),
             (5, "http://a.org/", None), (5, "http://a.org/", None), (None, "http://a.org/", "")]
    found = web_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), "2026-01-01T00:00:00Z").collect()
    assert [r["url_key"].encode() for r in found] == sorted(r["url_key"].encode() for r in found)
    assert Counter((r["page_id"], r["payload_digest"]) for r in found) == Counter(
        (i, hashlib.sha256((html or "").encode()).hexdigest()) for i, _, html in pages
    )
    assert {r["page_id"]: r["refers_to"] for r in found if r["record_type"] == "revisit"} == {3: 1}
    rng = random.Random(6)
    runs = [sorted(rng.randint(0, 20) for _ in range(rng.randint(0, 8))) for _ in range(7)]
    assert list(web_archive.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(300, 8))
    vectors[40:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [1.0, None] + [0.0] * 6), (1060, [float("nan")] * 8), (None, [1.0] * 8)]
    found = vector_search.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).toPandas()
    assert set(found.query_id) == set(range(0, 300, 20))
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        expected = sorted((i for i in range(300) if i != query), key=lambda i: (-round(scores[i], 9), i))[:20]
        assert own.sort_values("rank").vec_id.tolist() == expected


@pytest.mark.parametrize("total", [50_000, 1_000_000])
def test_nine_of_ten_neighbours_are_found_in_tables_of_any_size(total):
    # Random directions have no structure that would help the search.
    rng = np.random.default_rng(total)
    vectors = rng.normal(size=(total, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    queries, least = rng.choice(total, 60, replace=False), vector_search.least_candidates(total)
    true = [set(np.argpartition(-(vectors @ vectors[q]), 20)[:21].tolist()) for q in queries]
    codes = np.concatenate([vector_search.hash_strings(part) for part in np.array_split(vectors, -(-total // 20_000))])
    ranges = -(-total * vector_search.TREES // vector_search.range_rows(least))
    ends = {total * vector_search.TREES * i // ranges for i in range(1, ranges)}
    found = {q: {} for q in queries.tolist()}
    for tree in range(vector_search.TREES):
        order = np.argsort(codes[:, tree], kind="stable")
        cuts = sorted({0, total} | {e - tree * total for e in ends if 0 < e - tree * total < total})
        for a, b in zip(cuts, cuts[1:]):
            own = order[a:b]
            asked = np.flatnonzero(np.isin(own, queries))
            for left, right, score in vector_search.search_tree(codes[own, tree], vectors[own], asked, least, 21):
                for q, i, x in zip(own[left].tolist(), own[right].tolist(), score.tolist()):
                    found[q][i] = x
    best = [set(sorted(found[q], key=found[q].get)[-21:]) for q in queries.tolist()]
    recall = np.mean([(len(a & b) - 1) / 20 for a, b in zip(true, best)])
    print(f"recall {recall:.3f} of {total} vectors, {least} candidates a tree")
    assert recall >= 0.9


def test_toxicity_on_held_out_texts(spark):
    # Invented words stand for insults here.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = ["".join(rng.choice("abcdeinorst") for _ in range(3)) for _ in range(60)]
        if toxic := i % 5 == 0:
            words[5:5] = ["grumblefoot", "snarkwit", "moldbrain"]
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    found = toxicity.score_texts(table.drop("toxic"), table.select("doc_id", "toxic")).toPandas().set_index("doc_id")
    truth = {i: t for i, _, t in rows}
    held = found[found.held_out & found.index.isin(truth)]
    assert (held.predicted == held.index.map(truth)).mean() > 0.97 and found.score.between(0, 1).all()
    assert toxicity.score_texts(table.limit(3).drop("toxic"), table.limit(0).select("doc_id", "toxic")).count() == 3


def test_differing_bits_rule_out_no_similar_sets(spark):
    rng = np.random.default_rng(5)
    rows = []
    for size in (1, 7, 60, 400, 3000):
        base = rng.integers(0, 1 << 63, size, np.uint64)
        for cut in (0.0, 0.05, 0.11, 0.3, 0.9):
            other = similar_texts.distinct(np.r_[base[int(cut * size) :], rng.integers(0, 1 << 63, int(cut * size), np.uint64)])
            common = len(np.intersect1d(base, other))
            similar = 100 * common >= 80 * (len(base) + len(other) - common)
            sides = [similar_texts.parity(similar_texts.distinct(x)).tolist() for x in (base, other)]
            rows.append((*sides, len(base), len(other), bool(similar)))
    frame = spark.createDataFrame(rows, "a array<long>, b array<long>, n long, m long, similar boolean")
    judged = frame.withColumn("allowed", similar_texts.bits_allow("a", "b", "n", "m"))
    assert judged.where("similar and not allowed").isEmpty()
    assert not judged.where("not allowed").isEmpty()
