"""Keyed summing tables stored as delta rows, folded to states per commit.

Each stored row belongs to a commit (``batch_id``) and has a ``seq`` ordering it within the
table. An insert row (``+I``) adds its values to its key's totals; a delete row (``-D``) resets
the key, so only later inserts count. Totals skip NULLs and stay NULL while every added value
is NULL.

The fold is associative per commit, so it runs in two levels: rows are first reduced to one
delta per ``(key, batch_id)`` (a hot key is spread over its commits), then deltas are folded
along commits per key, whose row count grows with the number of commits, not with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERT, DELETE = "+I", "-D"


def commit_deltas(
    log: DataFrame, key: str = "country", values: Sequence[str] = ("total", "orders_count")
) -> DataFrame:
    """One delta per ``(key, batch_id)``: whether the commit resets the key, and the sums of its
    insert rows after its last reset. Rows with the same ``seq`` are copies and count once.
    """
    part = [key, "batch_id"]
    rows = log.repartition(*part).dropDuplicates([*part, "seq"])
    last_reset = F.max(F.when(F.col("row_kind") == DELETE, F.col("seq"))).over(Window.partitionBy(*part))
    rows = rows.withColumn("__reset", last_reset)
    counted = (F.col("row_kind") == INSERT) & (F.col("__reset").isNull() | (F.col("seq") > F.col("__reset")))
    return rows.groupBy(*part).agg(
        F.max("batch_ts").alias("batch_ts"),
        F.max(F.col("__reset").isNotNull()).alias("reset"),
        F.count(F.when(counted, F.lit(1))).alias("inserts"),
        *[F.sum(F.when(counted, F.col(v))).alias(v) for v in values],
    )


def fold_commits(
    deltas: DataFrame, key: str = "country", values: Sequence[str] = ("total", "orders_count")
) -> DataFrame:
    """The key's state after each commit it has rows in.

    Returns ``key``, ``batch_id``, ``batch_ts``, ``present`` and the folded ``values``.
    """
    by_key = Window.partitionBy(key).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    seg = deltas.withColumn("__seg", F.sum(F.col("reset").cast("int")).over(by_key))
    by_seg = Window.partitionBy(key, "__seg").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return seg.select(
        key,
        "batch_id",
        "batch_ts",
        (F.sum("inserts").over(by_seg) > 0).alias("present"),
        *[F.sum(v).over(by_seg).alias(v) for v in values],
    )


def state_as_of(
    states: DataFrame,
    n: int | None = None,
    key: str = "country",
    values: Sequence[str] = ("total", "orders_count"),
) -> DataFrame:
    """Present keys and their totals as of commit ``n`` (all commits when ``n`` is None)."""
    s = states if n is None else states.where(F.col("batch_id") <= F.lit(n))
    last = s.groupBy(key).agg(F.max(F.struct("batch_id", "present", *values)).alias("__s"))
    return last.where(F.col("__s.present")).select(key, *[F.col(f"__s.{v}").alias(v) for v in values])


def summing_state(
    log: DataFrame,
    n: int | None = None,
    key: str = "country",
    values: Sequence[str] = ("total", "orders_count"),
) -> DataFrame:
    """Current (or as-of-commit ``n``) totals per key of a summing table's stored rows."""
    if n is not None:
        log = log.where(F.col("batch_id") <= F.lit(n))
    return state_as_of(fold_commits(commit_deltas(log, key, values), key, values), None, key, values)
