"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree hashes a vector to a long string of bits, one for the side of each random plane it
lies on, and keeps the strings sorted. A query descends to the entries that share its longest
prefix, then ascends, in every tree alike, one bit at a time until the shared prefix holds
enough candidates. Candidates are scored exactly, and the best of all trees are merged. Queries
that end at the same prefix are scored together, as one product of matrices. Sorted ranges of a
tree are dealt evenly to tasks, so a dense region is no hot spot; equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import read_table, stored

TREES = 32
BITS = 40
#: Vectors that one task searches at least.
RANGE_ROWS = 50_000


def least_candidates(vectors: int) -> int:
    """Candidates a query must find in each tree.

    Vectors without any structure are the hardest case: to find nine of ten true neighbours
    there, candidates must grow almost as fast as the number of vectors.
    """
    return max(1024, 6 * isqrt(vectors), int(0.05 * vectors**0.9))


def range_rows(least: int) -> int:
    """Vectors of a tree that one task searches: so many that few queries lack candidates at its ends."""
    return max(RANGE_ROWS, 4 * least)


def hash_strings(vectors: np.ndarray, trees: int = TREES, bits: int = BITS) -> np.ndarray:
    """Bits of every vector in every tree, as numbers whose leading bits are the string's."""
    planes = np.random.default_rng(vectors.shape[1]).normal(size=(vectors.shape[1], trees * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), trees, bits)
    return sides @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64))


def search_tree(codes: np.ndarray, vectors: np.ndarray, asked: np.ndarray, least: int, top: int, bits: int = BITS):
    """Best ``top`` rows for each ``asked`` row of a sorted range: row pairs, and their products.

    ``codes`` are sorted. A query takes all entries that share the longest prefix with at least
    ``least`` entries, or the whole range if there are fewer.
    """
    low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(codes))
    open_ = np.ones(len(asked), bool)
    for cut in range(bits + 1):  # ascend by giving up the last bit
        prefix = codes[asked] >> cut
        a = np.searchsorted(codes, prefix << cut, "left")
        b = np.searchsorted(codes, (prefix + 1) << cut, "left")
        enough = open_ & (b - a >= least)
        low[enough], high[enough] = a[enough], b[enough]
        open_ &= ~enough
        if not open_.any():
            break
    for a, b in np.unique(np.c_[low, high], axis=0).tolist():
        group = asked[(low == a) & (high == b)]
        for part in np.array_split(group, -(-len(group) * (b - a) // 4_000_000)):
            scores = vectors[part] @ vectors[a:b].T
            k = min(top, b - a)
            best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            left, right = np.repeat(part, k), a + best.ravel()
            yield left, right, np.einsum("ij,ij->i", vectors[left], vectors[right])


def nearest(vectors: DataFrame, every: int = 20, top: int = 20) -> DataFrame:
    """The ``top`` nearest rows found for each row whose ``vec_id`` is divisible by ``every``.

    ``vectors`` has ``vec_id`` and ``embedding``; nearness is the inner product. Rows with a
    null id take no part, nor do vectors that are null, zero or hold null or non-finite
    components; vectors of different lengths never meet. Equal scores rank by ``vec_id``. A
    repeated query row is answered each time.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & good & F.exists("embedding", lambda x: x != 0)
    )
    is_query = F.col("vec_id") % every == 0
    points = stored(
        rows.groupBy("embedding").agg(F.min("vec_id").alias("point"), F.max(is_query).alias("asked")), "points"
    )
    members = stored(rows.join(points, "embedding").select("vec_id", "point"), "members")
    total = points.count()
    least, wanted = least_candidates(total), top + 1  # one more: a query finds itself

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["embedding"].map(len)):
                codes = hash_strings(np.stack(part["embedding"]))
                yield part.assign(codes=list(codes))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        for _, own in pd.concat(held).groupby(["tree", "size"]):
            own = own.sort_values("code", kind="stable")
            matrix, ids = np.stack(own["embedding"]), own["point"].to_numpy()
            asked = np.flatnonzero(own["asked"].to_numpy(bool))
            for left, right, score in search_tree(own["code"].to_numpy(), matrix, asked, least, wanted):
                yield pd.DataFrame({"query": ids[left], "point": ids[right], "score": score})

    layout = "embedding array<double>, point long, asked boolean, codes array<long>"
    coded = stored(points.mapInPandas(hashed, layout), "hashes")
    entries = coded.select(
        "point", "asked", "embedding", F.size("embedding").alias("size"), F.posexplode("codes").alias("tree", "code")
    )
    ranges = max(1, -(-total * TREES // range_rows(least)))
    found = entries.repartitionByRange(ranges, "tree", "size", "code", "point").mapInPandas(
        search, "query long, point long, score double"
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    found = stored(
        found.groupBy("query", "point")
        .agg(F.max("score").alias("score"))
        .withColumn("_n", F.row_number().over(best))
        .where(F.col("_n") <= wanted)
        .drop("_n"),
        "found",
    )
    # Of equal vectors only the smallest ids can be among the nearest.
    first = Window.partitionBy("point").orderBy("vec_id")
    copies = members.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= wanted).drop("_n")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = stored(
        found.join(copies, "point")
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= wanted)
        .groupBy("query")
        .agg(F.array_sort(F.collect_list(F.struct("_n", "vec_id", "score"))).alias("near")),
        "answers",
    )
    asked = members.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("point").alias("query"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, top)
    return (
        asked.join(answers, "query")
        .select("query_id", F.posexplode(others).alias("_at", "_near"))
        .select("query_id", (F.col("_at") + 1).alias("rank"), "_near.vec_id", "_near.score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, folder, "embeddings"))
