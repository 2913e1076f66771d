"""Keyed tables built from change rows: last write wins, and distinct keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row kinds after which a key is absent from a last-write-wins table.
GONE_KINDS = ("-D", "-U")


def latest_by_key(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    kind: str | None = "row_kind",
    gone: Sequence[str] = GONE_KINDS,
) -> DataFrame:
    """The last row per key by ``order``, with deleted keys dropped.

    The winner is picked first and replaces the whole row, NULLs included; a key whose winner
    is a delete (or the before image of an update) is absent. The aggregate is partial then
    final, so a hot key is combined on the map side before the shuffle.
    """
    fields = [*order, *([kind] if kind else []), *values]
    winners = changes.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("__w"))
    if kind:
        winners = winners.where(~F.col(f"__w.{kind}").isin(*gone))
    return winners.select(*keys, *[F.col(f"__w.{v}").alias(v) for v in values])


def distinct_keys(df: DataFrame, columns: Sequence[str], drop_nulls: bool = True) -> DataFrame:
    """Distinct values of ``columns``, compared as exact values; NULL keys left out by default."""
    out = df.select(*columns)
    if drop_nulls:
        out = out.dropna(how="any", subset=list(columns))
    return out.distinct()
