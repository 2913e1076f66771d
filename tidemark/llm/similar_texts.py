"""Near-duplicate documents: groups linked by a Jaccard similarity of word shingles.

A document is the set of hashes of its five-word shingles. Documents with equal sets are one
node, so copies are never paired. To find links between nodes, the tokens of every set are put
in one order, rare ones first, and a prefix of it is indexed:

* Sets that link share a token within their first ``size - least overlap + 1`` tokens. If the
  first token they share is rare, it is found under that token alone.
* If it is frequent, all that they share is frequent. The prefix is then extended until the
  shared tokens in it outnumber all tokens by which the sets can differ. Two shared tokens must
  then be neighbours in both sets, so neighbouring pairs are indexed instead of single tokens.

Every token is counted over all texts, so a token that only one text has is known as such. A set
with more of these than a linked set can lack links with nothing and is not indexed. Tokens are
dealt to tasks by their hash and counted there by 32 more bits of it; where two tokens agree in
these, they count as one, which costs time, never a link.

Nodes under one entry are first compared with one of them, then with a few more. Nodes that are
connected by then need no comparison with each other; every other pair under an entry is compared
as well, so no connection is lost, and a large group of near copies makes about as many pairs as
it has members. Before two sets are compared, their tokens' counts
in a few hundred cells bound the intersection from above, which rules out most unrelated pairs.
All tokens before the first shared one differ, so a pair is also ruled out when both sets have
too many tokens before the entry that brought them together. Where groups of near copies meet
texts that are only somewhat like them, the join itself also compares one bit per cell, which
bounds from below by how many tokens two sets differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import free_worker, read_table, stored

WINDOW_WORDS = 5
LEAST_PERCENT = 80
#: Top bits of a counted token, which tell how frequent it is.
COUNT_BITS = 8
#: Tokens that one task counts.
BUCKET_TOKENS = 2_500_000
#: Tokens, and texts, that are dealt out together.
BATCH_TOKENS = 2_000_000
BATCH_TEXTS = 1 << 16
#: Nodes of an index entry with which all of its nodes are compared first.
HEADS = 8
#: Cells of the counts that bound an intersection.
OUTLINE_CELLS = 512
#: Index entries that one task sorts at a time; sorting takes several times their own memory.
BUCKET_ENTRIES = 400_000
#: Level from which tokens are frequent, and levels by which a doubled count is higher: 256 texts have such a token.
FREQUENT = 20
LEVELS_PER_DOUBLING = 2.5
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    x = np.sort(x)
    return x[np.r_[True, x[1:] != x[:-1]]] if len(x) else x


def shingles(text: str | None, window: int = WINDOW_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``window`` words, or of all words if there are fewer.

    A-Z are lower-cased, and words end at ASCII white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(window, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mixed(runs * ODD + ids[i : i + len(runs)])
    return distinct(runs)


def node_of(tokens: np.ndarray) -> int:
    """Identity of a set of tokens."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def prefix_entries(tokens: np.ndarray, levels: np.ndarray, percent: int = LEAST_PERCENT):
    """Hashes under which a set is indexed: single rare tokens, or pairs of frequent neighbours.

    With each comes its excess: how far the tokens before it, which differ if it is the first
    that is shared, exceed the set's part of all that may differ. Linked sets' sum is at most 0.

    ``levels`` tells how frequent the tokens of each cell are; those from ``FREQUENT`` on count
    as frequent. Tokens are ordered by level and hash.
    """
    n = len(tokens)
    level = levels[cells(tokens)]
    order = np.argsort(level, kind="stable")
    tokens, often = tokens[order], level[order] >= FREQUENT
    rare = tokens[~often]
    missing = n - -(-percent * n // 100)  # tokens that a linked set can lack
    single = rare[: missing + 1]
    before = np.arange(len(single))
    excess = lambda before: (100 + percent) * before - (100 - percent) * n
    if len(rare) > missing:
        return single, excess(before)
    largest = 100 * n // percent  # size of the largest linked set
    differing = (100 - percent) * (n + largest) // (100 + percent)
    common = tokens[often][: differing + 2 + missing - len(rare)]
    pairs = mixed(common[:-1] * ODD + common[1:])
    return np.r_[single, pairs], excess(np.r_[before, np.full(len(pairs), len(rare))])


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document its set's size and node."""

    @F.pandas_udf("n_shingles long, node long")
    def profile(text: pd.Series) -> pd.DataFrame:
        sizes, nodes = [], []
        for tokens in map(shingles, text):
            sizes.append(len(tokens))
            nodes.append(node_of(tokens) if len(tokens) else None)
        return pd.DataFrame({"n_shingles": sizes, "node": pd.array(nodes, "Int64")})

    rows = docs.select(F.col("doc_id").cast("long"), profile("text").alias("_p"))
    return rows.select("doc_id", "_p.*")


def dealt_tokens(sets: list[np.ndarray], buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """For each bucket, which of the sets have tokens there, and 32 bits of each token."""
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(x) for x in sets])
    bucket = ((tokens >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))[:-1]
    parts = zip(np.split(owner[order], ends), np.split(tokens.astype(np.uint32)[order], ends))
    return ((i, own.tobytes(), part.tobytes()) for i, (own, part) in enumerate(parts) if len(own))


def token_levels(tokens: np.ndarray) -> np.ndarray:
    """How frequent each of ``tokens`` is among them: 0 if it is there once."""
    order = np.argsort(tokens)
    ordered = tokens[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    counts = np.diff(np.r_[starts, len(ordered)])
    levels = np.empty(len(tokens), np.uint8)
    levels[order] = np.repeat(np.floor(LEVELS_PER_DOUBLING * np.log2(counts)).astype(np.uint8), counts)
    return levels


def set_entries(size: int, shared: np.ndarray, percent: int = LEAST_PERCENT):
    """``prefix_entries`` of a set of which only the ``shared`` tokens are given, named by level first.

    The others are in no other set. They come first in its order, and their entries are left out.
    """
    alone = size - len(shared)
    if alone > size - -(-percent * size // 100):
        return shared[:0], np.zeros(0, np.int64)
    tokens = np.r_[np.zeros(alone, np.uint64), np.sort(shared)]
    entries, excess = prefix_entries(tokens, np.arange(1 << COUNT_BITS), percent)
    return entries[alone:], excess[alone:]


def shared_entries(packed: Iterable[bytes]) -> pd.DataFrame:
    """Entries of one bucket that several nodes have, from packed rows of entry, node and excess."""
    pairs = np.concatenate([np.frombuffer(p, np.uint64).reshape(-1, 3) for p in packed])
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    pairs = pairs[np.r_[True, (pairs[1:, :2] != pairs[:-1, :2]).any(axis=1)][: len(pairs)]]
    starts = np.flatnonzero(np.r_[True, pairs[1:, 0] != pairs[:-1, 0]][: len(pairs)])
    sizes = np.diff(np.r_[starts, len(pairs)])
    group = np.repeat(np.arange(len(starts)), sizes)
    # Entries with the same nodes get the same name.
    name = np.add.reduceat(mixed(pairs[:, 1] * ODD), starts) if len(starts) else np.zeros(0, np.uint64)
    several = (sizes > 1)[group]
    entry, node = name[group][several].view(np.int64), pairs[several, 1].view(np.int64)
    excess = pairs[several, 2].view(np.int64)
    order = np.lexsort((excess, node, entry))
    entry, node, excess = entry[order], node[order], excess[order]
    first = np.r_[True, (entry[1:] != entry[:-1]) | (node[1:] != node[:-1])][: len(entry)]
    return pd.DataFrame({"entry": entry[first], "node": node[first], "excess": excess[first]})


def _entries(docs: DataFrame, total: int, percent: int) -> DataFrame:
    """Nodes that share an index entry, as (``entry``, ``node``, ``excess``).

    Entries with the same nodes are given once, with the least excess of each node.
    """
    token_buckets = max(1, -(-total // BUCKET_TOKENS))
    buckets = max(1, -(-total // (4 * BUCKET_ENTRIES)))
    kinds = pa.schema([("bucket", pa.int32()), ("batch", pa.int64())] + [(c, pa.binary()) for c in ("owners", "tokens", "nodes")])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        batch, seen, sets, held = TaskContext.get().partitionId() << 32, set(), {}, 0

        def rows() -> pa.RecordBatch:
            about = np.array([(node, len(x)) for node, x in sets.items()], np.int64).tobytes()
            out = [(batch % token_buckets, batch, None, None, about)]
            out += [(bucket, batch, own, part, None) for bucket, own, part in dealt_tokens([*sets.values()], token_buckets)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds.types)], schema=kinds)

        for text in (text for b in batches for text in b["text"]):
            tokens = shingles(text.as_py())
            if len(tokens) and (node := node_of(tokens)) not in seen:
                seen.add(node)
                sets[node] = tokens
                held += len(tokens)
            if held >= BATCH_TOKENS or len(sets) == BATCH_TEXTS:
                yield rows()
                batch, sets, held = batch + 1, {}, 0
        if sets:
            yield rows()

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Of each batch, the tokens of this bucket that come more than once, and their levels."""
        free_worker()
        about = rows.loc[rows["nodes"].notna(), ["batch", "nodes"]]
        rows = rows[rows["nodes"].isna()]
        levels = token_levels(np.frombuffer(b"".join(rows["tokens"]), np.uint32))
        out, at = [], 0
        for batch, owners, tokens in zip(rows["batch"], rows["owners"], rows["tokens"]):
            own, part = np.frombuffer(owners, np.uint16), np.frombuffer(tokens, np.uint32)
            level = levels[at : at + len(part)]
            at += len(part)
            if (several := level > 0).any():
                out.append((batch, key[0], own[several].tobytes(), part[several].tobytes(), level[several].tobytes(), None))
        out += [(batch, key[0], None, None, None, nodes) for batch, nodes in about.itertuples(index=False)]
        return pd.DataFrame(out, columns=["batch", "bucket", "owners", "tokens", "levels", "nodes"])

    def index(rows: pd.DataFrame) -> pd.DataFrame:
        """Entries of the sets of one batch."""
        free_worker()
        about = np.frombuffer(rows["nodes"].dropna().iloc[0], np.int64).reshape(-1, 2)
        rows = rows[rows["nodes"].isna()]
        owner = np.frombuffer(b"".join(rows["owners"]), np.uint16)
        bucket = np.repeat(rows["bucket"].to_numpy(np.uint64), [len(x) for x in rows["levels"]])
        tokens = np.frombuffer(b"".join(rows["tokens"]), np.uint32) | bucket << np.uint64(32)
        tokens |= np.frombuffer(b"".join(rows["levels"]), np.uint8).astype(np.uint64) << np.uint64(64 - COUNT_BITS)
        ends = np.cumsum(np.bincount(owner, minlength=len(about)))[:-1]
        found = [np.zeros((0, 3), np.uint64)]
        for (node, size), shared in zip(about, np.split(tokens[np.argsort(owner, kind="stable")], ends)):
            keys, excess = set_entries(int(size), shared, percent)
            found.append(np.c_[keys, np.full(len(keys), node).view(np.uint64), excess.astype(np.int64).view(np.uint64)])
        pairs = np.concatenate(found)
        bucket = (mixed(pairs[:, 0]) % np.uint64(buckets)).astype(np.int64)
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))[:-1]
        parts = np.split(pairs[np.argsort(bucket, kind="stable")], ends)
        return pd.DataFrame([(i, p.tobytes()) for i, p in enumerate(parts) if len(p)], columns=["bucket", "pairs"])

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        free_worker()
        return shared_entries(rows["pairs"])

    dealt = docs.select("text").mapInArrow(deal, "bucket int, batch long, owners binary, tokens binary, nodes binary")
    layout = "batch long, bucket int, owners binary, tokens binary, levels binary, nodes binary"
    counted = dealt.groupBy("bucket").applyInPandas(count, layout)
    packed = counted.groupBy("batch").applyInPandas(index, "bucket int, pairs binary")
    found = packed.groupBy("bucket").applyInPandas(shared, "entry long, node long, excess long")
    return found.groupBy("entry", "node").agg(F.min("excess").alias("excess"))


def cell_counts(tokens: np.ndarray) -> np.ndarray:
    return np.bincount((tokens % np.uint64(OUTLINE_CELLS)).astype(np.int64), minlength=OUTLINE_CELLS)


def outline(tokens: np.ndarray) -> bytes:
    """Tokens in each of ``OUTLINE_CELLS`` cells, up to 255, which then stands for any number."""
    return np.minimum(cell_counts(tokens), 255).astype(np.uint8).tobytes()


def parity(tokens: np.ndarray) -> np.ndarray:
    """One bit per cell: whether its number of tokens is odd.

    Each token that only one of two sets has flips one bit, so the sets differ by at least as
    many tokens as their bits do.
    """
    return np.packbits((cell_counts(tokens) & 1).astype(np.uint8)).view(np.int64)


def bits_allow(a: str, b: str, a_size: str, b_size: str, percent: int = LEAST_PERCENT) -> Column:
    """Whether sets with the ``parity`` columns ``a`` and ``b`` can be similar enough."""
    differing = sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(OUTLINE_CELLS // 64))
    return differing * (100 + percent) <= (F.col(a_size) + F.col(b_size)) * (100 - percent)


def linked(pairs: DataFrame, sets: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough.

    ``sets`` has every ``node`` with its ``size``, ``outline`` and ``tokens``.
    """

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, a_size: pd.Series, b_size: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(c), np.uint8).reshape(-1, OUTLINE_CELLS) for c in (a, b))
        least = np.minimum(x, y)
        most = least.sum(axis=1, dtype=np.int64)
        most[(least == 255).any(axis=1)] = 1 << 40
        most = np.minimum(most, np.minimum(a_size, b_size))
        return pd.Series(100 * most >= percent * (a_size.to_numpy() + b_size.to_numpy() - most))

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def judge(x: bytes, y: bytes) -> bool:
            both = np.sort(np.frombuffer(x + y, np.uint64))
            common = int((both[1:] == both[:-1]).sum())
            return 100 * common >= percent * (len(both) - common)

        return pd.Series([judge(x, y) for x, y in zip(left, right)], dtype=bool)

    def with_both(rows: DataFrame, *columns: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(sets.select(F.col("node").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns]), side)
        return rows

    near = 100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")
    left = with_both(pairs, "size", "outline").where(near).where(possible("a_outline", "b_outline", "a_size", "b_size"))
    return with_both(stored(left.select("a", "b"), "possible"), "tokens").where(similar("a_tokens", "b_tokens")).select("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``edges`` (``a``, ``b``), as (``node``, ``label``)."""
    both = stored(edges.union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("label")),
        "labels",
    )
    while True:
        # Take the least label around, then that label's own.
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
        around = stored(seen.agg(F.min("label").alias("near")), "labels")
        nearer = stored(labels.join(around, "node").select("node", "label", F.least("label", "near").alias("near")), "labels")
        jump = nearer.select(F.col("node").alias("near"), F.col("near").alias("next"))
        moved = stored(
            nearer.join(jump, "near").select("node", F.col("label").alias("old"), F.least("near", "next").alias("label")),
            "labels",
        )
        labels = moved.select("node", "label")
        if moved.where("old != label").isEmpty():
            return labels


def _links(docs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    total = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    entries = stored(_entries(docs, total, percent), "entries")

    @F.pandas_udf("node long, size long, outline binary, parity array<long>, tokens binary")
    def described(text: pd.Series) -> pd.DataFrame:
        sets = [shingles(t) for t in text]
        measures = {"node": node_of, "size": len, "outline": outline, "parity": parity, "tokens": np.ndarray.tobytes}
        return pd.DataFrame({name: [measure(x) for x in sets] for name, measure in measures.items()})

    nodes = entries.select("node").distinct().join(profiles, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    # Where an id repeats, some nodes come more than once; that only repeats pairs.
    chosen = docs.select("doc_id", "text").join(stored(nodes.select("doc_id").distinct(), "nodes"), "doc_id", "left_semi")
    sets = stored(chosen.select(described("text").alias("_s")).select("_s.*"), "sets")
    smallest = Window.partitionBy("entry").orderBy("node")
    heads = entries.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= HEADS)
    heads = stored(heads.select("entry", "place", F.col("node").alias("a"), F.col("excess").alias("a_excess")), "heads")

    def with_heads(places: Column, rows: DataFrame, heads: DataFrame, apart: str) -> DataFrame:
        met = rows.join(heads.where(places), "entry").where(f"a < node and excess + a_excess <= 0 and {apart}")
        return stored(met.select("a", F.col("node").alias("b")).distinct(), "pairs")

    def labelled(links: DataFrame) -> DataFrame:
        named = entries.join(components(links), "node", "left")
        return stored(named.withColumn("label", F.coalesce("label", "node")), "named")

    pairs = with_heads(F.col("place") == 1, entries, heads, "true")
    first = stored(linked(pairs, sets, percent), "links")
    named = labelled(first)
    own = named.select("entry", F.col("node").alias("a"), F.col("label").alias("a_label"))
    others = with_heads(F.col("place") > 1, named, heads.join(own, ["entry", "a"]), "label != a_label")
    others = others.join(pairs, ["a", "b"], "left_anti")
    first = stored(first.union(linked(others, sets, percent)), "links")
    pairs = pairs.union(others)
    named = labelled(first)
    sizes = named.groupBy("entry", "label").count().groupBy("entry")
    most = sizes.agg(F.max_by("label", "count").alias("most"), F.count("*").alias("labels")).where("labels > 1")
    apart = stored(named.join(most, "entry").join(sets.select("node", "size", "parity"), "node"), "apart")
    columns = ["node", "label", "excess", "size", "parity"]
    rest = apart.where("label != most").select("entry", *[F.col(c).alias(f"x_{c}") for c in columns])
    rest = rest.withColumnRenamed("x_node", "x")
    more = apart.join(rest, "entry").where("label != x_label and excess + x_excess <= 0")
    more = more.where(bits_allow("parity", "x_parity", "size", "x_size", percent))
    more = more.select(F.least("node", "x").alias("a"), F.greatest("node", "x").alias("b")).distinct()
    more = more.join(pairs, ["a", "b"], "left_anti")  # already compared
    return first.union(linked(stored(more, "pairs"), sets, percent))


def similar_groups(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles`` and the group's smallest ``doc_id``.

    Two documents link when their shingle sets' intersection is at least ``percent`` of their
    union. A document without words links with nothing and is its own group. Repeated rows stay
    repeated; other columns are ignored.
    """
    profiles = stored(_profiles(docs), "profiles")
    labels = components(_links(docs, profiles, percent))
    named = stored(
        profiles.join(labels, "node", "left").select("doc_id", "n_shingles", F.coalesce("label", "node").alias("group")),
        "grouped",
    )
    firsts = stored(named.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id")), "firsts")
    return named.join(firsts, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_groups(read_table(spark, folder, "documents"))
