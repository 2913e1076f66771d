"""Helpers shared by the corpus jobs: stored intermediates, gapless numbering, tokenizer files."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import new_work_dir, table_path

#: Rows that one task numbers at a time.
ROWS_PER_BUCKET = 100_000

C_LIBRARY = ctypes.CDLL(None)

#: What this Python worker keeps from one task to the next.
_kept: dict[tuple, object] = {}


def free_worker() -> None:
    """Forget what earlier tasks left in this Python worker.

    Workers outlive a job. Tasks that hold much data themselves call this first.
    """
    _kept.clear()
    pa.default_memory_pool().release_unused()
    if hasattr(C_LIBRARY, "malloc_trim"):  # with glibc, what was freed goes back to the system
        C_LIBRARY.malloc_trim(0)


def once_per_worker(load: Callable) -> Callable:
    """Keep what ``load`` returns for later tasks, until they load something else."""

    @wraps(load)
    def kept(*args):
        key = (load.__module__, load.__qualname__, *args)
        if key not in _kept:
            free_worker()
            _kept[key] = load(*args)
        return _kept[key]

    return kept


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it back.

    Later steps then survive lost executors without repeating the work, and a join with the
    result starts from its own shuffle, which adaptive execution can split when a key is hot.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer's file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def numbered(df: DataFrame, group: str, spread: Column, rows: int, name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each value of ``group``.

    ``group`` may be one value for every row. Rows are dealt to buckets by the hash of
    ``spread``, counted per bucket, and numbered inside their bucket, so no task holds a whole
    group. ``rows`` (the table's size) only sets the number of buckets. Rows equal in
    ``spread`` meet in one bucket, so it should be a key or several columns.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(spread), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, "_bucket")
        .count()
        .select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(spread)
    return (
        dealt.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(offsets, [group, "_bucket"])
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .drop("_bucket", "_before", "_inside")
    )
