"""Declared schemas of the pipeline's tables, and batch and streaming readers for them.

Reads always use the declared schema, never inference, so a stream and a batch read of the
same table agree, and Parquet scans prune to the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import table_path

# The shopper table as the operational database holds it when a sync starts.
SHOPPER_SNAPSHOT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
    ]
)

# Captured changes of the shopper table: source log position, arrival time, JSON record.
SHOPPER_CDC = T.StructType(
    [
        T.StructField("pos", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Shopper rows produced upstream, to be upserted into the database table.
SHOPPER_ENTRIES = T.StructType(
    [
        T.StructField("entry_seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("entered_at", T.TimestampType()),
    ]
)

# The append-only order table.
ORDER_FEED = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("proc_time", T.TimestampType()),
    ]
)

# The word stream feeding the running word count.
WORD_FEED = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("proc_time", T.TimestampType())]
)

# Stored delta rows of the keyed, summing per-country sales table.
COUNTRY_SALES_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("batch_ts", T.TimestampType()),
        T.StructField("row_kind", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("orders_count", T.LongType()),
    ]
)

# Saved positions of named readers.
CONSUMER_POSITIONS = T.StructType(
    [
        T.StructField("consumer_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("next_batch_id", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "shopper_snapshot": SHOPPER_SNAPSHOT,
    "shopper_cdc": SHOPPER_CDC,
    "shopper_entries": SHOPPER_ENTRIES,
    "order_feed": ORDER_FEED,
    "word_feed": WORD_FEED,
    "country_sales_log": COUNTRY_SALES_LOG,
    "consumer_positions": CONSUMER_POSITIONS,
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from a folder of Parquet tables, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def stream_table(
    spark: SparkSession,
    location: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name`` from ``location``: existing files, then new ones.

    ``location`` is the table's own folder, or a path pattern that matches only its files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)
