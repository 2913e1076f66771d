"""Database tables through Spark's JDBC source and sink.

The initial load of a source table reads it in parallel ranges of a numeric column. Upserts
are set-based: the table's current rows are read, merged with the new rows by key in Spark,
checkpointed (so the read no longer depends on the table being rewritten) and written back
in one overwrite that keeps the table's definition. A rerun with the same input leaves the
table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.cdc import snapshot_changes


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    split_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """A database table with the database's own schema, read in ``partitions`` ranges of
    ``split_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_column:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", partitions)
        )
    return reader.load()


def database_snapshot_changes(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """The first phase of a sync: the source table's rows as insert change rows."""
    return snapshot_changes(read_database_table(spark, url, table, **kwargs))


def upsert_rows(existing: DataFrame, incoming: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Existing rows with ``incoming`` applied as upserts in ``order``: per key the incoming
    row with the greatest ``order`` replaces the whole row; keys without one keep theirs."""
    cols = existing.columns
    latest = (
        incoming.groupBy(*keys)
        .agg(F.max(F.struct(order, *[c for c in cols if c not in keys])).alias("__w"))
        .select(*keys, *[F.col(f"__w.{c}").alias(c) for c in cols if c not in keys])
    )
    untouched = existing.join(latest.select(*keys), list(keys), "left_anti")
    return untouched.unionByName(latest.select(*cols))


def upsert_database_table(
    incoming: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    order: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into a database table by ``keys``; returns the rows written."""
    spark = incoming.sparkSession
    existing = read_database_table(spark, url, table, properties)
    merged = upsert_rows(existing, incoming, keys, order).checkpoint(eager=True)
    writer = merged.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
    return merged
