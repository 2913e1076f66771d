"""Visible history of a keyed table whose change rows arrive out of source order.

The table visible at instant ``t`` is the last-write-wins fold (greatest ``seq`` per key) of the
change rows that had arrived by ``t``. A late row never overrides a greater ``seq``, so the
visible winner at each arrival instant is the running maximum of ``(seq, row)`` along arrival
time. Instants where the visible row changes are *change points*; consecutive change points
bound the *versions* used for as-of lookups and backfills.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import FROM_START

# Instant of a synthetic absent step before everything, one per key, so that a lookup older
# than a key's first change still finds that key's first present version.
ORIGIN = FROM_START - 1
from tidemark.operators.prefix import Running, running_by_key

LIVE_KINDS = ("+I", "+U")


def _visible(winner: Column, kind: str, values: Sequence[str]) -> Column:
    return F.when(winner[kind].isin(*LIVE_KINDS), F.struct(*[winner[v].alias(v) for v in values]))


def change_points(
    changes: DataFrame,
    key: str,
    at: str,
    values: Sequence[str],
    bucket_width: int | None,
    seq: str = "seq",
    kind: str = "row_kind",
) -> DataFrame:
    """Instants at which a key's visible row changes.

    ``changes`` holds one row per change with ``key``, ``seq``, ``kind``, ``values`` and ``at``,
    the BIGINT instant it became visible (:data:`FROM_START` for rows visible from the start).
    Returns ``key``, ``at``, ``cur`` (the visible row from ``at`` on, NULL when absent) and
    ``prev`` (the row just before). Rows that change nothing visible give no point, except
    one absent point per key at :data:`ORIGIN`, before everything.

    Every change row also contributes its key's origin step; the copies collapse in the
    partial aggregate that forms the steps, so no separate pass over the keys is needed.
    """
    origin = F.struct(
        F.lit(-1).cast("bigint").alias(seq),
        F.lit("-D").alias(kind),
        *[F.lit(None).cast(changes.schema[v].dataType).alias(v) for v in values],
    )
    own = F.struct(F.col(at).alias("a"), F.struct(seq, kind, *values).alias("w"))
    start = F.struct(F.lit(ORIGIN).cast("bigint").alias("a"), origin.alias("w"))
    both = changes.select(key, F.explode(F.array(own, start)).alias("__s")).select(
        key, F.col("__s.a").alias(at), F.col("__s.w").alias("__w")
    )
    steps = both.groupBy(key, at).agg(F.max("__w").alias("__w"))
    running = running_by_key(
        steps,
        [key],
        at,
        [Running("__cur", "__w", "max", True, True), Running("__prev", "__w", "max", True, False)],
        bucket_width,
    )
    points = running.select(
        key,
        at,
        _visible(F.col("__cur"), kind, values).alias("cur"),
        _visible(F.col("__prev"), kind, values).alias("prev"),
    )
    return points.where(~F.col("cur").eqNullSafe(F.col("prev")) | (F.col(at) == F.lit(ORIGIN)))


def versions(
    points: DataFrame,
    key: str,
    at: str,
    values: Sequence[str],
    bucket_width: int | None,
) -> DataFrame:
    """Versions ``[valid_from, valid_to)`` from :func:`change_points`' output.

    ``valid_from`` is NULL for a version holding from the start, ``valid_to`` NULL for one still
    live. Periods in which the key is absent have no row.
    """
    nxt = running_by_key(points, [key], at, [Running("__next", at, "min", False, False)], bucket_width)
    start = F.when(F.col(at) > F.lit(FROM_START), F.timestamp_micros(F.col(at)))
    return nxt.where(F.col("cur").isNotNull()).select(
        key,
        *[F.col(f"cur.{v}").alias(v) for v in values],
        start.alias("valid_from"),
        F.timestamp_micros(F.col("__next")).alias("valid_to"),
    )
