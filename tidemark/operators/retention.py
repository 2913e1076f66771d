"""History retention: which commits of a table expire, and the table folded past them.

Commits are ranked newest first. One is eligible when its rank exceeds ``max_keep``, or when
its rank exceeds ``min_keep`` and it is older than ``ttl``; never while a named reader has yet
to read it. A run expires the oldest eligible commits, at most ``limit``. Ranks are found from
the ``max_keep`` newest commits (a top-k, combined per partition), so no global sort of the
commit list is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS_PER_SECOND


def kth_newest(commits: DataFrame, k: int, batch: str = "batch_id") -> Column:
    """Scalar: the ``k``-th greatest commit id, NULL when there are fewer than ``k`` commits."""
    top = commits.select(batch).orderBy(F.col(batch).desc()).limit(k)
    return top.select(F.when(F.count(F.lit(1)) == k, F.min(batch))).scalar()


def eligible_commits(
    commits: DataFrame,
    now: Column,
    ttl_seconds: int,
    min_keep: int,
    max_keep: int,
    hold_before: Column | None = None,
    batch: str = "batch_id",
    ts: str = "batch_ts",
) -> DataFrame:
    """Commits (one row each, with ``batch`` and ``ts``) that the policy allows to expire.

    ``hold_before`` is a scalar: commits at or after it are kept for a reader (NULL holds
    nothing).
    """
    b = F.col(batch)
    too_many = b < kth_newest(commits, max_keep, batch)
    too_old = (b < kth_newest(commits, min_keep, batch)) & (
        F.unix_micros(now) - F.unix_micros(F.col(ts)) > F.lit(ttl_seconds * MICROS_PER_SECOND)
    )
    ok = F.coalesce(too_many, F.lit(False)) | F.coalesce(too_old, F.lit(False))
    if hold_before is not None:
        ok = ok & (hold_before.isNull() | (b < hold_before))
    return commits.where(ok)


def expire_run(eligible: DataFrame, limit: int | None, batch: str = "batch_id") -> DataFrame:
    """The commits one run expires: the oldest eligible, at most ``limit`` (all if None)."""
    if limit is None:
        return eligible
    return eligible.orderBy(F.col(batch).asc()).limit(limit)
