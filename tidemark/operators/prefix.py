"""Running aggregates per key along a time axis that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key to one task, so a
key holding a third of the rows becomes one enormous task. Here each key's rows are split into
time buckets instead:

1. a partial-then-final aggregate per ``(key, bucket)`` (map-side combined, so a hot key is
   reduced before the shuffle) gives each bucket's own extreme value;
2. a window over that small bucket table gives each bucket what all earlier (or later)
   buckets carry in; its size grows with the time span, not with the data;
3. one join on ``(key, bucket)`` brings the carry to the rows, and a window partitioned by
   ``(key, bucket)`` adds the running value inside the bucket.

The big input is shuffled once, by ``(key, bucket)``, so a hot key spreads over as many tasks
as it has buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import floor_div

_BUCKET = "__bucket"


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    ``name``: output column. ``value``: input column (NULLs are ignored). ``how``: ``"max"`` or
    ``"min"``. ``forward``: aggregate over earlier rows (else over later rows). ``inclusive``:
    include rows at the same instant as the current row.
    """

    name: str
    value: str
    how: str = "max"
    forward: bool = True
    inclusive: bool = True

    def agg(self, c: Column | str) -> Column:
        return F.max(c) if self.how == "max" else F.min(c)

    def combine(self, a: Column, b: Column) -> Column:
        return F.greatest(a, b) if self.how == "max" else F.least(a, b)


def running_by_key(
    df: DataFrame,
    keys: list[str],
    order: str,
    specs: list[Running],
    bucket_width: int | None,
    sparse: bool = False,
) -> DataFrame:
    """Add one column per spec: its aggregate over the rows of the same key before (or after)
    each row along ``order``.

    ``order`` is a BIGINT instant (e.g. microseconds); ``bucket_width`` is in the same unit.
    Keys must be non-NULL; rows with a NULL key are dropped by the key join. A
    ``bucket_width`` of None runs plain windows per key, for inputs whose rows per key are
    already bounded (for example by time), where splitting would only add stages.

    With ``sparse``, most rows carry no value (e.g. facts looking up a few change points):
    bucket values are then aggregated from the valued rows only, and the other rows add just
    their ``(key, bucket)`` through a keys-only hash aggregate.
    """
    if bucket_width is None:
        return _running_unsplit(df, keys, order, specs)
    d = df.withColumn(_BUCKET, floor_div(F.col(order), bucket_width))
    part_keys = [*keys, _BUCKET]

    aggs = [s.agg(s.value).alias(f"__b_{s.name}") for s in specs]
    if sparse:
        has_value = F.lit(False)
        for s in specs:
            has_value = has_value | F.col(s.value).isNotNull()
        values = d.where(has_value).groupBy(*part_keys).agg(*aggs)
        per_bucket = d.select(*part_keys).distinct().join(values, part_keys, "left")
    else:
        per_bucket = d.groupBy(*part_keys).agg(*aggs)
    carries = []
    for s in specs:
        direction = F.col(_BUCKET).asc() if s.forward else F.col(_BUCKET).desc()
        w = Window.partitionBy(*keys).orderBy(direction).rowsBetween(Window.unboundedPreceding, -1)
        carries.append(s.agg(f"__b_{s.name}").over(w).alias(f"__c_{s.name}"))
    carry = per_bucket.select(*part_keys, *carries)

    out = d.join(carry, on=part_keys, how="inner")
    for s in specs:
        axis = F.col(order) if s.forward else -F.col(order)
        w = (
            Window.partitionBy(*part_keys)
            .orderBy(axis)
            .rangeBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        )
        inside = s.agg(s.value).over(w)
        out = out.withColumn(s.name, s.combine(F.col(f"__c_{s.name}"), inside))
    return out.drop(_BUCKET, *[f"__c_{s.name}" for s in specs])


def _running_unsplit(df: DataFrame, keys: list[str], order: str, specs: list[Running]) -> DataFrame:
    out = df
    for s in specs:
        axis = F.col(order) if s.forward else -F.col(order)
        w = Window.partitionBy(*keys).orderBy(axis).rangeBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        out = out.withColumn(s.name, s.agg(s.value).over(w))
    return out
