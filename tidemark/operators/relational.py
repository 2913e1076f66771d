"""Projections and inserts as the pipeline's statements use them.

Inserts bind by position, not by name: ``INSERT INTO t SELECT ...`` maps the i-th selected
column to the i-th column of ``t``. Processing time is one value per micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_columns(df: DataFrame, columns: Sequence[int | str | Column]) -> DataFrame:
    """Select columns by position (int), by name (str) or as expressions (e.g. ``lit(1).alias(..)``)."""
    picked = [F.col(df.columns[c]) if isinstance(c, int) else c for c in columns]
    return df.select(*picked)


def insert_select(df: DataFrame, target: T.StructType) -> DataFrame:
    """Bind ``df``'s columns to ``target``'s by position, renaming and casting to its types.

    The cast does not check string lengths; validate those before writing to a database.
    """
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{len(df.columns)} columns selected for a table of {len(target.fields)}")
    return df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields)])


def with_proc_time(df: DataFrame, name: str = "proc_time") -> DataFrame:
    """Add the processing time: in a stream, the same value for every row of a micro-batch,
    unchanged when the batch is replayed."""
    return df.withColumn(name, F.current_timestamp())
