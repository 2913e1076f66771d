"""Key reconciliation: align a keyed table's keys with a source's distinct keys.

Keys compare as exact values. Matched keys keep their rows untouched; source keys missing
from the target are inserted with fixed values; target keys missing from the source are
deleted. Afterwards the target's keys equal the source's, so a second run changes nothing.
The source is a set of distinct keys; NULL source keys are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _source_keys(source: DataFrame, on: Sequence[str]) -> DataFrame:
    return source.select(*on).dropna(how="any").distinct()


def _inserted(source: DataFrame, target: DataFrame, on: Sequence[str], insert_values: dict[str, Column]) -> DataFrame:
    missing = _source_keys(source, on).join(target.select(*on), list(on), "left_anti")
    return missing.select(*on, *[c.alias(n) for n, c in insert_values.items()])


def merge_insert_missing(
    target: DataFrame, source: DataFrame, on: Sequence[str], insert_values: dict[str, Column]
) -> DataFrame:
    """The target's rows plus one inserted row per source key it lacks."""
    return target.unionByName(_inserted(source, target, on, insert_values))


def merge_delete_stale(target: DataFrame, source: DataFrame, on: Sequence[str]) -> DataFrame:
    """The target's rows whose key is in the source; an empty source empties the target."""
    return target.join(_source_keys(source, on), list(on), "left_semi")


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    insert_values: dict[str, Column],
    kind: str = "row_kind",
) -> DataFrame:
    """Change rows the merge writes: ``-D`` with the old values for each stale target key and
    ``+I`` for each missing source key. Matched keys give nothing."""
    value_cols = [c for c in target.columns if c not in on]
    deleted = target.join(_source_keys(source, on), list(on), "left_anti").select(
        F.lit("-D").alias(kind), *on, *value_cols
    )
    inserted = _inserted(source, target, on, insert_values).select(F.lit("+I").alias(kind), *on, *value_cols)
    return deleted.unionByName(inserted)


def merge_into(
    target: DataFrame, source: DataFrame, on: Sequence[str], insert_values: dict[str, Column], delete_stale: bool = True
) -> DataFrame:
    """The target after inserting missing source keys and (optionally) deleting stale ones."""
    kept = merge_delete_stale(target, source, on) if delete_stale else target
    return kept.unionByName(_inserted(source, target, on, insert_values))
