"""Cutting a corpus into shards of nearly equal size without splitting copies of a text.

Copies of a text form one atomic group, and the groups are ordered by the hash of their text.
The cut that keeps the largest shard smallest is found by a binary search over the shard
capacity: a capacity is feasible if filling shards greedily in order needs no more shards than
there are. The search needs the group sizes only near the cuts. It starts from a few thousand
key ranges, and splits those that a cut could fall into, until each of these is a single group;
so the driver holds a bounded summary, and the result is that of the search over all groups.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import numbered, read_table, stored

SHARDS = 16
#: Bits of the key by which a range is split at a time.
SPLIT_BITS = 12
KEY_BITS = 64


def greedy_cuts(sums: list[int], loose: list[bool], capacity: int, shards: int) -> list[int]:
    """Running sizes at which shards end when each takes all it can, up to ``capacity``.

    ``sums`` are the running sizes of the items in order. A loose item may be cut anywhere.
    """
    ends, at = [], 0
    for _ in range(shards):
        goal = at + capacity
        k = bisect_right(sums, goal)
        whole = sums[k - 1] if k else 0
        at = goal if k < len(sums) and loose[k] else max(at, whole)
        ends.append(min(at, sums[-1]))
    return ends


def least_capacity(sums: list[int], loose: list[bool], shards: int) -> int:
    """Smallest capacity with which ``shards`` shards hold everything."""
    low, high = 0, sums[-1]
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(sums, loose, middle, shards)[-1] == sums[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def plan_cuts(groups: DataFrame, shards: int = SHARDS, bits: int = SPLIT_BITS) -> list[int]:
    """Last key of every shard but the final one, for stored ``groups`` (``key``, ``size``)."""

    def ranges(rows: DataFrame, shift: int) -> list[tuple[int, int, int, bool]]:
        part = F.shiftright("key", shift)
        sums = rows.groupBy(part.alias("part")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        return [(r["part"], shift, r["size"], r["n"] > 1) for r in sums.collect()]

    shift = KEY_BITS - bits
    items = sorted(ranges(groups, shift), key=lambda x: x[0] << x[1])
    if not items:
        return []
    while True:
        sums = list(accumulate(size for _, _, size, _ in items))
        several = [more for *_, more in items]
        atomic = [False] * len(items)
        most = least_capacity(sums, atomic, shards)
        least = least_capacity(sums, several, shards)
        # Where each cut lies at the least and at the greatest capacity still possible.
        spans = list(zip(greedy_cuts(sums, atomic, least, shards), greedy_cuts(sums, several, most, shards)))
        split = {
            (part, by)
            for (part, by, size, more), end in zip(items, sums)
            if more and any(end > low and end - size < high for low, high in spans)
        }
        if not split:
            ends = greedy_cuts(sums, atomic, most, shards)
            last = [bisect_right(sums, end) - 1 for end in ends[:-1]]
            return [((items[k][0] + 1) << items[k][1]) - 1 if k >= 0 else -(1 << 63) for k in last]
        finer = []
        for by in {by for _, by in split}:
            parts = [part for part, level in split if level == by]
            finer += ranges(groups.where(F.shiftright("key", by).isin(parts)), max(0, by - bits))
        items = sorted([x for x in items if x[:2] not in split] + finer, key=lambda x: x[0] << x[1])


def shard_of(key: Column, cuts: list[int]) -> Column:
    """Number of cuts before the key."""
    return sum(((key > F.lit(cut)).cast("int") for cut in cuts), F.lit(0))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every row of ``docs`` (``doc_id``, ``text``).

    A row's size is its text's UTF-8 bytes plus one. Null texts count as empty and go together.
    Repeated rows each get a slot; an empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "shard-rows",
    )
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "shard-groups")
    total = groups.agg(F.sum("n")).first()[0] or 0
    placed = rows.withColumn("shard", shard_of(F.col("key"), plan_cuts(groups, shards)))
    return numbered(placed, "shard", F.struct("doc_id", "key"), total, "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, folder, "documents"))
