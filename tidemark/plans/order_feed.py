"""Upkeep of the append-only order table: expiring old commits and rewriting its files.

The order table is a bag: rows are never deduplicated, so expiry removes history (old
versions to time-travel to), never rows, and a rewrite keeps every row as often as it occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import commit_of
from tidemark.operators.retention import eligible_commits
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

# Retention of the order table: 60 s, keeping 1 to 5 versions.
TTL_SECONDS, MIN_KEEP, MAX_KEEP = 60, 1, 5


def order_commits(orders: DataFrame, commit_seconds: int = 10) -> DataFrame:
    """The table's commits (``batch_id``) with ``commit_time``, their latest processing time."""
    return (
        orders.withColumn("batch_id", commit_of("proc_time", commit_seconds))
        .groupBy("batch_id")
        .agg(F.max("proc_time").alias("commit_time"))
    )


def expire_order_feed_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commits of the order table that expire: rank above 5, or above 1 and older than 60 s."""
    orders = read_table(spark, source_dir, "order_feed")
    commits = order_commits(orders)
    now = orders.select(F.max("proc_time")).scalar()
    return eligible_commits(commits, now, TTL_SECONDS, MIN_KEEP, MAX_KEEP, None, ts="commit_time")


def rewrite_table(df: DataFrame, out_dir: str) -> None:
    """Write ``df`` to a new location in evenly sized files.

    The rebalance hint lets adaptive execution size the output partitions
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), so many small input files become
    few large ones without a fixed file count.
    """
    df.hint("rebalance").write.mode("errorifexists").parquet(out_dir)


def order_feed_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order table rewritten into few large files at a new location, read back."""
    out = new_work_dir(spark, "order_feed_compact")
    rewrite_table(read_table(spark, source_dir, "order_feed"), out)
    return spark.read.schema(read_table(spark, source_dir, "order_feed").schema).parquet(out)


# Reference SQL (DuckDB), stating what the jobs above return.

ORDER_FEED_ROWS_SQL = "SELECT order_id, total, customer_id, proc_time FROM order_feed"

EXPIRE_ORDER_FEED_SNAPSHOTS_SQL = """
WITH commits AS (
    SELECT CAST(floor(epoch_us(proc_time) / 10000000) AS BIGINT) AS batch_id, max(proc_time) AS commit_time
    FROM order_feed GROUP BY 1
),
ranked AS (SELECT *, row_number() OVER (ORDER BY batch_id DESC) AS rk FROM commits),
now AS (SELECT max(proc_time) AS t FROM order_feed)
SELECT batch_id, commit_time FROM ranked, now
WHERE rk > 5 OR (rk > 1 AND epoch_us(now.t) - epoch_us(commit_time) > 60000000)
"""
