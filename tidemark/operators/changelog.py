"""Changelogs: net change between consecutive states of a keyed table, and readers' views.

Per key, absent to present is ``+I`` with the new values, present to absent ``-D`` with the
old ones, a change ``-U`` (old) then ``+U`` (new), and no change gives nothing. Replaying the
rows in order, ``-U`` before ``+U``, reproduces the last state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def kind_rank(kind: Column) -> Column:
    """Order of row kinds within one commit of a changelog: an update's before row first."""
    return F.when(kind == "-U", 0).when(kind == "-D", 0).otherwise(1)


def diff_rows(prev: Column, cur: Column, values: Sequence[str]) -> Column:
    """Array of ``(row_kind, values...)`` structs turning state ``prev`` into ``cur``.

    ``prev`` and ``cur`` are structs of ``values``, NULL when the key is absent; they compare
    NULL-safe field by field.
    """

    def row(kind: str, s: Column) -> Column:
        return F.struct(F.lit(kind).alias("row_kind"), *[s[v].alias(v) for v in values])

    both = prev.isNotNull() & cur.isNotNull() & ~prev.eqNullSafe(cur)
    return F.filter(
        F.array(
            F.when(prev.isNull() & cur.isNotNull(), row("+I", cur)),
            F.when(prev.isNotNull() & cur.isNull(), row("-D", prev)),
            F.when(both, row("-U", prev)),
            F.when(both, row("+U", cur)),
        ),
        lambda r: r.isNotNull(),
    )


def publication_point(batch_id: Column, every: int) -> Column:
    """The first commit at or after ``batch_id`` that publishes: ``(b + 1) % every == 0``."""
    return batch_id + F.pmod(F.lit(every - 1) - batch_id, F.lit(every))


def changes_between_points(
    states: DataFrame, keys: Sequence[str], point: str, values: Sequence[str]
) -> DataFrame:
    """Changelog rows from one state per ``(keys, point)``.

    ``states`` holds ``keys``, ``point`` and ``state`` (a struct of ``values``, NULL when
    absent), with a row for each point at which the key may have changed. Each state is
    compared with the key's state at its previous point.
    """
    w = Window.partitionBy(*keys).orderBy(point)
    with_prev = states.withColumn("__prev", F.lag("state").over(w))
    return with_prev.select(*keys, point, F.inline(diff_rows(F.col("__prev"), F.col("state"), values)))


def last_row_per_key(changelog: DataFrame, key: str, values: Sequence[str], keep_deleted: bool = True) -> DataFrame:
    """A reader's view: the last changelog row per key, its kind included.

    Within a commit a ``+U`` follows its ``-U``. With ``keep_deleted`` a deleted key stays as
    its ``-D`` row.
    """
    order = F.struct(F.col("batch_id"), kind_rank(F.col("row_kind")).alias("r"))
    last = changelog.groupBy(key).agg(F.max_by(F.struct("row_kind", *values), order).alias("__l"))
    out = last.select(key, F.col("__l.row_kind").alias("row_kind"), *[F.col(f"__l.{v}").alias(v) for v in values])
    if not keep_deleted:
        out = out.where(F.col("row_kind") != "-D")
    return out
