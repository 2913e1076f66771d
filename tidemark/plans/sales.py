"""Per-country sales: the flagship view and the batch jobs around it.

Each order is matched once, to the shopper row visible when it was processed (waiting up to
599 s for a late shopper row), and adds its total and 1 to that row's country for good, even
if the shopper later moves. Countries are exact text: case, spaces and Unicode form
distinguish keys. Orders matched to a shopper with a NULL country are returned as rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import commit_of
from tidemark.operators.changelog import changes_between_points, publication_point
from tidemark.plans.orders import ORDER_COLUMNS, asof_matches, retry_matches, shopper_lookup_points
from tidemark.plans import shoppers
from tidemark.plans.shoppers import change_rows, current_shoppers_from
from tidemark.sources.tables import read_table

SALES_VALUES = ["total", "orders_count"]


def sum_by_country(matched: DataFrame) -> DataFrame:
    """Total (BIGINT, NULL if every total is NULL) and order count per non-NULL country.

    The aggregate is partial then final, so a country holding most orders is combined on the
    map side before the shuffle.
    """
    return (
        matched.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("total").cast("bigint").alias("total"), F.count(F.lit(1)).alias("orders_count"))
    )


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_feed")


def live_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship's matched orders (see :func:`tidemark.plans.orders.retry_matches`)."""
    return retry_matches(_orders(spark, source_dir), shopper_lookup_points(spark, source_dir))


def country_sales_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: sales total and order count per country, each order joined once to the
    shopper row visible when it was processed, waiting up to 599 s for late shopper rows."""
    return sum_by_country(live_matches(spark, source_dir))


def country_sales_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch backfill of sales per country, each order joined as of its processing time."""
    return sum_by_country(asof_matches(_orders(spark, source_dir), shopper_lookup_points(spark, source_dir)))


def country_sales_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matched orders whose shopper row has a NULL country, returned instead of summed."""
    m = live_matches(spark, source_dir)
    return m.where(F.col("country").isNull()).select(*ORDER_COLUMNS, "matched_at")


def country_sales_current_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per country by each order's shopper's *current* country (the naive join).

    Orders are first reduced per shopper (partial aggregation collapses a hot shopper before
    the shuffle), so the join sees one row per shopper on both sides.
    """
    orders = _orders(spark, source_dir)
    per_shopper = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("orders_count"))
    )
    snapshot = read_table(spark, source_dir, "shopper_snapshot")
    cdc = read_table(spark, source_dir, "shopper_cdc")
    shoppers = current_shoppers_from(change_rows(snapshot, cdc)).where(F.col("country").isNotNull())
    joined = per_shopper.join(shoppers, per_shopper["customer_id"] == shoppers["id"], "inner")
    return joined.groupBy("country").agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("orders_count").cast("bigint").alias("orders_count")
    )


def country_sales_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, how far the naive current-shopper join is from the flagship's sales."""
    live = country_sales_live(spark, source_dir).select(
        "country", F.col("total").alias("lt"), F.col("orders_count").alias("lc")
    )
    cur = country_sales_current_join(spark, source_dir).select(
        "country", F.col("total").alias("ct"), F.col("orders_count").alias("cc")
    )
    j = live.join(cur, "country", "full_outer")
    z = F.lit(0).cast("bigint")
    lt, lc = F.coalesce("lt", z), F.coalesce("lc", z)
    ct, cc = F.coalesce("ct", z), F.coalesce("cc", z)
    return j.select(
        "country",
        lt.alias("live_total"),
        lc.alias("live_count"),
        ct.alias("current_total"),
        cc.alias("current_count"),
        (ct - lt).alias("total_diff"),
        (cc - lc).alias("count_diff"),
    )


def sales_changelog_from(matched: DataFrame, every: int = 2, commit_seconds: int = 10) -> DataFrame:
    """Net change of per-country sales published every ``every`` commits.

    A match counts in the commit of its ``matched_at``. The running sums per country are
    taken at each publication point where the country changed and compared with its previous
    point: first appearance ``+I``, later changes ``-U`` and ``+U``.
    """
    deltas = (
        matched.where(F.col("country").isNotNull())
        .withColumn("batch_id", publication_point(commit_of("matched_at", commit_seconds), every))
        .groupBy("country", "batch_id")
        .agg(F.sum("total").alias("total"), F.count(F.lit(1)).alias("orders_count"))
    )
    w = Window.partitionBy("country").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    states = deltas.select(
        "country",
        "batch_id",
        F.struct(
            F.sum("total").over(w).cast("bigint").alias("total"),
            F.sum("orders_count").over(w).cast("bigint").alias("orders_count"),
        ).alias("state"),
    )
    return changes_between_points(states, ["country"], "batch_id", SALES_VALUES).select(
        "batch_id", "row_kind", "country", *SALES_VALUES
    )


def country_sales_live_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship's changelog: net change per country every second 10-second commit."""
    return sales_changelog_from(live_matches(spark, source_dir))


# Reference SQL (DuckDB), stating what the naive current-shopper join returns.

COUNTRY_SALES_CURRENT_JOIN_SQL = (
    "WITH"
    + shoppers.SHOPPER_RECORDS_CTE
    + """
SELECT c.country, CAST(sum(o.total) AS BIGINT) AS total, count(*) AS orders_count
FROM order_feed o JOIN current c ON o.customer_id = c.id
WHERE c.country IS NOT NULL
GROUP BY c.country
"""
)
