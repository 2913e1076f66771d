"""Order jobs: each order joined to the shopper row visible when it was processed.

The shopper side is the history of the keyed shopper table (its change points), so an order
meets the row as of its processing time, never a later one. The retrying lookup waits up to
``WAIT_SECONDS`` for a shopper row that has not arrived yet; orders it cannot match either
expire (their deadline has passed the end of the input) or stay pending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import FROM_START, MICROS_PER_SECOND, commit_of, epoch_micros
from tidemark.operators.asof import MATCHED_AT, VERSION, asof_lookup, prepare_points
from tidemark.operators.versions import change_points
from tidemark.plans import shoppers
from tidemark.plans.shoppers import BUCKET_SECONDS, VALUES, folded_history, shopper_points
from tidemark.sources.cdc import decode_changes
from tidemark.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "total", "customer_id", "proc_time"]

# Retry of a missing shopper: a fixed delay of 1 s and 600 attempts, so 599 s of waiting.
RETRY_DELAY_SECONDS = 1
RETRY_ATTEMPTS = 600
WAIT_SECONDS = (RETRY_ATTEMPTS - 1) * RETRY_DELAY_SECONDS


BUCKET_MICROS = BUCKET_SECONDS * MICROS_PER_SECOND


def lookup_points(points: DataFrame, bucket_width: int | None = BUCKET_MICROS, checkpoint: bool = True) -> DataFrame:
    """Shopper change points prepared for lookups. They are small next to the orders and feed
    every lookup of a job, so they are computed once: checkpointed (lineage cut, read back
    from the shared checkpoint folder), or persisted for a short-lived caller that unpersists
    them itself."""
    prepared = prepare_points(points, "id", "at", bucket_width)
    return prepared.checkpoint(eager=True) if checkpoint else prepared.persist()


def points_for(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Lookup points that the ``orders`` of one micro-batch need of the stored shopper ``history``,
    persisted.

    Only the shoppers they name matter, and what these were before the oldest of the orders counts
    as one row each. Plain per-key windows suffice for what is left.
    """
    ids = orders.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("id")).distinct()
    oldest = orders.agg(F.min(epoch_micros("proc_time"))).first()[0]
    rows = folded_history(history.join(ids, "id", "left_semi"), F.lit(oldest).cast("bigint"))
    rows = rows.withColumn("at", F.coalesce(epoch_micros("arrived_at"), F.lit(FROM_START).cast("bigint")))
    return lookup_points(change_points(rows, "id", "at", VALUES, None), None, checkpoint=False)


def shopper_lookup_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return lookup_points(shopper_points(spark, source_dir))


def lookup_orders(
    orders: DataFrame, points: DataFrame, wait_seconds: int | None, bucket_width: int | None = BUCKET_MICROS
) -> DataFrame:
    """Orders with a non-NULL ``customer_id`` and the shopper version each matches;
    ``points`` come from :func:`lookup_points`."""
    return asof_lookup(
        orders,
        "customer_id",
        epoch_micros("proc_time"),
        points,
        key="id",
        at="at",
        wait_micros=None if wait_seconds is None else wait_seconds * MICROS_PER_SECOND,
        bucket_width=bucket_width,
    )


def _with_version(looked: DataFrame) -> DataFrame:
    return looked.where(F.col(VERSION).isNotNull()).select(
        *ORDER_COLUMNS, *[F.col(f"{VERSION}.{v}").alias(v) for v in VALUES], MATCHED_AT
    )


def asof_matches(orders: DataFrame, points: DataFrame) -> DataFrame:
    """Orders joined to the version live at their processing time; unmatched orders dropped."""
    return _with_version(lookup_orders(orders, points, None)).drop(MATCHED_AT)


def retry_matches(orders: DataFrame, points: DataFrame, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """Orders joined to the first version visible within ``[proc_time, proc_time + wait]``,
    with ``matched_at``, the instant of the match."""
    return _with_version(lookup_orders(orders, points, wait_seconds)).withColumn(
        "matched_at", F.timestamp_micros(F.col(MATCHED_AT))
    ).drop(MATCHED_AT)


def input_end(orders: DataFrame, cdc: DataFrame) -> Column:
    """The latest instant seen in either input, as a scalar subquery."""
    return F.greatest(orders.select(F.max("proc_time")).scalar(), cdc.select(F.max("arrived_at")).scalar())


def orders_matched_after_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose shopper was absent at first and appeared within the wait, and how long they
    waited: what the retry window is worth."""
    waited = F.unix_micros("matched_at") - epoch_micros("proc_time")
    matched = orders_lookup_retry(spark, source_dir).withColumn("wait_us", waited).where(F.col("wait_us") > 0)
    return matched.select(*ORDER_COLUMNS, "matched_at", "wait_us")


def split_lookup(
    orders: DataFrame,
    points: DataFrame,
    end: Column,
    wait_seconds: int = WAIT_SECONDS,
    bucket_width: int | None = BUCKET_MICROS,
) -> DataFrame:
    """Every order row once, with the retrying lookup's outcome: the matched version's
    values and ``matched_at`` (NULL if unmatched), and ``expired`` for unmatched rows whose
    deadline is before ``end`` or whose shopper id is NULL."""
    looked = lookup_orders(orders, points, wait_seconds, bucket_width).select(
        *ORDER_COLUMNS,
        *[F.col(f"{VERSION}.{v}").alias(v) for v in VALUES],
        F.col(VERSION).isNotNull().alias("matched"),
        F.timestamp_micros(F.col(MATCHED_AT)).alias("matched_at"),
    )
    no_key = orders.where(F.col("customer_id").isNull()).select(
        *ORDER_COLUMNS,
        *[F.lit(None).cast("string").alias(v) for v in VALUES],
        F.lit(False).alias("matched"),
        F.lit(None).cast("timestamp").alias("matched_at"),
    )
    deadline = epoch_micros("proc_time") + F.lit(wait_seconds * MICROS_PER_SECOND)
    both = looked.unionByName(no_key)
    expired = ~F.col("matched") & (F.col("customer_id").isNull() | (deadline < F.unix_micros(end)))
    return both.withColumn("expired", expired)


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_feed")


def orders_asof_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill: every recorded order joined to the shopper row visible at its time."""
    return asof_matches(_orders(spark, source_dir), shopper_lookup_points(spark, source_dir))


def orders_lookup_retry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order joined to its shopper, waiting up to 599 s for a late shopper row."""
    return retry_matches(_orders(spark, source_dir), shopper_lookup_points(spark, source_dir))


def orders_lookup_expired(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose shopper did not appear within the wait (or that name no shopper)."""
    orders = _orders(spark, source_dir)
    end = input_end(orders, read_table(spark, source_dir, "shopper_cdc"))
    outcome = split_lookup(orders, shopper_lookup_points(spark, source_dir), end)
    return outcome.where(F.col("expired")).select(*ORDER_COLUMNS)


def orders_lookup_pending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders still waiting for their shopper at the end of the input."""
    orders = _orders(spark, source_dir)
    end = input_end(orders, read_table(spark, source_dir, "shopper_cdc"))
    outcome = split_lookup(orders, shopper_lookup_points(spark, source_dir), end)
    return outcome.where(~F.col("matched") & ~F.col("expired")).select(*ORDER_COLUMNS)


def orders_unknown_shoppers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders naming a shopper id that the snapshot and change log never mention."""
    orders = _orders(spark, source_dir)
    snapshot = read_table(spark, source_dir, "shopper_snapshot").select("id")
    seen = snapshot.unionByName(decode_changes(read_table(spark, source_dir, "shopper_cdc")).select("id")).distinct()
    unknown = orders.join(seen, orders["customer_id"] == seen["id"], "left_anti")
    return unknown.select(*ORDER_COLUMNS)


def order_feed_batch_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, their total and the latest processing time per 10-second commit."""
    orders = _orders(spark, source_dir)
    return (
        orders.withColumn("batch_id", commit_of("proc_time"))
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total").cast("bigint").alias("total"),
            F.max("proc_time").alias("last_proc_time"),
        )
    )



# Reference SQL (DuckDB), stating what the jobs above return.

ORDER_FEED_BATCH_STATS_SQL = """
SELECT CAST(floor(epoch_us(proc_time) / 10000000) AS BIGINT) AS batch_id, count(*) AS orders,
       CAST(sum(total) AS BIGINT) AS total, max(proc_time) AS last_proc_time
FROM order_feed GROUP BY 1
"""

ORDERS_UNKNOWN_SHOPPERS_SQL = (
    "WITH"
    + shoppers.SHOPPER_RECORDS_CTE
    + """
SELECT order_id, total, customer_id, proc_time FROM order_feed
WHERE customer_id IS NULL
   OR customer_id NOT IN (SELECT id FROM shopper_snapshot UNION SELECT id FROM decoded)
"""
)
