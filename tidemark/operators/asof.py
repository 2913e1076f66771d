"""As-of lookup of facts (orders) against a keyed table's change points, with optional wait.

Spark has no as-of join, and a range-conditioned equi-join would pair every order of a hot
key with every version of it. Instead the facts and the change points are unioned and
scanned in time order per key: the version an order meets is the last change point at or
before its time. Each change point also carries, computed on the small change-point table,
the next point at which the key is present, so an order whose key is absent finds the first
version that starts after it in the same single forward scan. The scan is a running
aggregate from :mod:`tidemark.operators.prefix`: a hot key is split by time bucket and the
orders are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.prefix import Running, running_by_key

MATCHED_AT = "__matched_us"
VERSION = "__version"


def prepare_points(points: DataFrame, key: str = "id", at: str = "at", bucket_width: int | None = 900_000_000) -> DataFrame:
    """Change points ready for :func:`asof_lookup`: ``key``, ``at`` and ``state``, a struct of
    ``t`` (the instant), ``v`` (the visible row, NULL when absent) and ``n`` (the next point
    at which the key is present, as ``(t, v)``, NULL if none).

    ``points`` come from :func:`tidemark.operators.versions.change_points`, which starts each
    key with an absent point before everything, so a fact older than the key's first change
    still finds its first present version. The table is one row per change, small next to the
    facts; callers may checkpoint it when it feeds several lookups.
    """
    base = points.select(key, at, "cur").withColumn(
        "__present", F.when(F.col("cur").isNotNull(), F.struct(F.col(at).alias("t"), F.col("cur").alias("v")))
    )
    nxt = running_by_key(base, [key], at, [Running("__n", "__present", "min", forward=False, inclusive=False)], bucket_width)
    return nxt.select(
        key, at, F.struct(F.col(at).alias("t"), F.col("cur").alias("v"), F.col("__n").alias("n")).alias("state")
    )


def asof_lookup(
    facts: DataFrame,
    fact_key: str,
    fact_time: Column,
    prepared: DataFrame,
    key: str = "id",
    at: str = "at",
    wait_micros: int | None = None,
    bucket_width: int | None = 900_000_000,
) -> DataFrame:
    """Each fact with a non-NULL key, with the version it matches.

    ``fact_time`` is a BIGINT instant (microseconds); ``prepared`` comes from
    :func:`prepare_points`. A change at the same instant as a fact applies first.

    Without ``wait_micros`` a fact matches the version live at its time. With it, a fact whose
    key is absent then matches the first version that starts within the wait. Adds
    ``__version`` (the matched row, NULL if unmatched) and ``__matched_us`` (the instant of
    the match). Facts with a NULL key are left out.
    """
    tagged = (
        facts.where(F.col(fact_key).isNotNull())
        .withColumn("__k", F.col(fact_key))
        .withColumn("__t", fact_time)
        .withColumn("__fact", F.lit(True))
    )
    pts = prepared.select(F.col(key).alias("__k"), F.col(at).alias("__t"), "state", F.lit(False).alias("__fact"))
    both = tagged.unionByName(pts, allowMissingColumns=True)
    looked = running_by_key(
        both, ["__k"], "__t", [Running("__at", "state", "max", forward=True, inclusive=True)], bucket_width, sparse=True
    ).where(F.col("__fact"))

    now_v = F.col("__at.v")
    version = now_v
    matched = F.when(now_v.isNotNull(), F.col("__t"))
    if wait_micros is not None:
        nxt = F.col("__at.n")
        ahead_ok = nxt.isNotNull() & (nxt["t"] <= F.col("__t") + F.lit(wait_micros))
        version = F.when(now_v.isNotNull(), now_v).when(ahead_ok, nxt["v"])
        matched = F.when(now_v.isNotNull(), F.col("__t")).when(ahead_ok, nxt["t"])
    return looked.withColumn(VERSION, version).withColumn(MATCHED_AT, matched).drop("__k", "__t", "__fact", "state", "__at")
