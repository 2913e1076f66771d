"""Bounded runs of the streaming jobs over a folder of tables, returning what they wrote.

Each run reads its inputs as streams with ``availableNow`` (all data present, in as many
commits as the source splits it into, then stop), writes below a fresh folder in the shared
checkpoint location, and reads the written tables back. A live deployment starts the same
jobs with a processing-time trigger instead and leaves them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import MICROS_PER_SECOND, epoch_micros
from tidemark.operators.keyed import distinct_keys
from tidemark.operators.summing import summing_state
from tidemark.plans.entries import COLUMNS as SHOPPER_COLUMNS
from tidemark.plans.orders import shopper_lookup_points
from tidemark.plans.sales_table import periodic_changelog, sorted_report
from tidemark.plans.shoppers import current_shoppers_from
from tidemark.session import new_work_dir
from tidemark.sources.tables import ORDER_FEED, read_table, stream_table
from tidemark.streaming import country_sales, live
from tidemark.streaming.commits import COMMIT, read_commits, write_commit
from tidemark.streaming.shared_table import SharedTable

ONCE = {"availableNow": True}


def _stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    # The pattern matches a table stored as one file, as several numbered ones, or as a folder of
    # part files, but no other table whose name starts the same.
    return stream_table(spark, f"{source_dir.rstrip('/')}/{name}{{,-*}}.parquet", name, max_files_per_trigger=max_files)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def sync_shoppers(
    spark: SparkSession, source_dir: str, work: str, max_files: int | None = None, changelog: bool = False
) -> tuple[SharedTable, str, live.LookupChangelog]:
    """Run the shopper sync once over the folder; returns the table, the rejects' path, and the
    table's lookup changelog, which is empty unless asked for."""
    table, rejects = live.shopper_table(spark, f"{work}/shoppers"), f"{work}/shopper_rejects"
    snapshot = read_table(spark, source_dir, "shopper_snapshot")
    live.load_shopper_snapshot(snapshot, table)
    published = live.LookupChangelog(table, f"{work}/shopper_changelog")
    if changelog:
        published.publish_snapshot(snapshot)
    q = live.sync_shopper_changes(
        _stream(spark, source_dir, "shopper_cdc", max_files),
        table,
        rejects,
        f"{work}/_checkpoints/sync",
        ONCE,
        published if changelog else None,
    )
    _finish(q)
    if changelog:
        published.publish_rest()
    return table, rejects, published


def order_feed_append_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order feed into the append-only order table and read the table back."""
    work = new_work_dir(spark, "order_feed_append_ingest")
    _finish(live.ingest_orders(_stream(spark, source_dir, "order_feed"), f"{work}/orders", f"{work}/_checkpoints/ingest", ONCE))
    return spark.read.schema(ORDER_FEED).parquet(f"{work}/orders")


def word_count_running(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the streaming word count and read the keyed count table's current rows."""
    work = new_work_dir(spark, "word_count_running")
    _finish(live.count_words(_stream(spark, source_dir, "word_feed"), f"{work}/word_count", f"{work}/_checkpoints/words", ONCE))
    return live.read_word_counts(spark, f"{work}/word_count")


def shopper_cdc_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the shopper sync (snapshot, then the change stream) and read the keyed table."""
    table, *_ = sync_shoppers(spark, source_dir, new_work_dir(spark, "shopper_cdc_sync"))
    return current_shoppers_from(live.read_shopper_rows(table))


def shopper_table_compact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the sync, then rewrite the shopper table's change rows into one row per live id
    at a new location (few files), and read it back."""
    work = new_work_dir(spark, "shopper_table_compact")
    table, *_ = sync_shoppers(spark, source_dir, work)
    current_shoppers_from(live.read_shopper_rows(table)).hint("rebalance").write.parquet(f"{work}/compacted")
    return spark.read.parquet(f"{work}/compacted").select(*SHOPPER_COLUMNS)


def shopper_sync_rejects_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the shopper sync and read its quarantine: the malformed records of all commits."""
    _, rejects, _ = sync_shoppers(spark, source_dir, new_work_dir(spark, "shopper_sync_rejects_stream"))
    return live.read_shopper_rejects(spark, rejects)


def shopper_history_fold(spark: SparkSession, source_dir: str, keep_seconds: int = 600) -> DataFrame:
    """Run the sync, fold all but the last minutes of the shopper history into a row per id, and
    read the table as lookups then find it."""
    table, *_ = sync_shoppers(spark, source_dir, new_work_dir(spark, "shopper_history_fold"))
    last = read_table(spark, source_dir, "shopper_cdc").agg(F.max(epoch_micros("arrived_at"))).first()[0]
    live.fold_shopper_table(table, None if last is None else last - keep_seconds * MICROS_PER_SECOND)
    return table.read().select("id", "seq", "row_kind", "name", "country", "postal_code", "arrived_at")


def shopper_cdc_sync_lookup_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the sync and read the changelog that it published: each commit's changes to the table."""
    work = new_work_dir(spark, "shopper_cdc_sync_lookup_changelog")
    return sync_shoppers(spark, source_dir, work, changelog=True)[2].read()


def run_flagship(
    spark: SparkSession, source_dir: str, work: str, max_files: int | None = None, **options
) -> country_sales.SalesTables:
    """Run the flagship over the order and shopper change streams, then flush the orders
    still waiting at the end of the input. ``options`` go to
    :func:`tidemark.streaming.country_sales.run_country_sales`."""
    out = country_sales.SalesTables(spark, f"{work}/sales")
    live.load_shopper_snapshot(read_table(spark, source_dir, "shopper_snapshot"), out.shoppers)
    q = country_sales.run_country_sales(
        _stream(spark, source_dir, "order_feed", max_files),
        _stream(spark, source_dir, "shopper_cdc", max_files),
        out,
        f"{work}/_checkpoints/country_sales",
        ONCE,
        **options,
    )
    _finish(q)
    country_sales.flush_country_sales(out)
    return out


def country_sales_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship, streamed: per-country sales folded from the summing table the job wrote."""
    return summing_state(run_flagship(spark, source_dir, new_work_dir(spark, "country_sales_live")).sales.read())


def country_sales_stream_commits(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the flagship adds to its sales table in each 10-second commit, nothing folded away."""
    out = run_flagship(spark, source_dir, new_work_dir(spark, "country_sales_stream_commits"), retain=False)
    return country_sales.sales_rows(out.sales.read())


def country_sales_retained_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship's sales table as its retention leaves it: a base, and the newest commits."""
    out = run_flagship(spark, source_dir, new_work_dir(spark, "country_sales_retained_live"))
    return country_sales.sales_rows(country_sales.retained(out.sales.read()))


def country_report_from_feeds(spark: SparkSession, source_dir: str, consumer_id: str = "report-console") -> DataFrame:
    """The whole pipeline: sales per country from the feeds, their countries aligned with those
    of current shoppers, and the report of a named reader that follows what was published."""
    work = new_work_dir(spark, "country_report_from_feeds")
    out = run_flagship(spark, source_dir, work)
    countries = distinct_keys(current_shoppers_from(live.read_shopper_rows(out.shoppers)), ["country"])
    country_sales.merge_countries(out, countries)
    return _report(spark, country_sales.stream_changelog(out), f"{work}/readers/{consumer_id}")


def expired_orders_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the flagship, then add the orders it gave up on whose shopper came later: the amounts
    that this adds per country."""
    out = run_flagship(spark, source_dir, new_work_dir(spark, "expired_orders_replay"))
    country_sales.replay_expired(out, shopper_lookup_points(spark, source_dir))
    return country_sales.replayed_sales(out)


def _report(spark: SparkSession, changelog: DataFrame, reader: str) -> DataFrame:
    """Let a reader, whose view and position lie below ``reader``, follow a changelog; show its view."""
    _finish(live.follow_changelog(changelog, f"{reader}/view", f"{reader}/_checkpoint", ONCE))
    return sorted_report(live.read_view(spark, f"{reader}/view").drop("batch_id"))


def orders_lookup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the sync, then stream the orders through the as-of lookup; read the output."""
    work = new_work_dir(spark, "orders_lookup_stream")
    table, *_ = sync_shoppers(spark, source_dir, work)
    q = live.lookup_orders_stream(_stream(spark, source_dir, "order_feed"), table, f"{work}/matched", f"{work}/_checkpoints/lookup", ONCE)
    _finish(q)
    return read_commits(spark, f"{work}/matched", live.ASOF_MATCHED).drop(COMMIT)


def country_report_live(spark: SparkSession, source_dir: str, consumer_id: str = "report-console") -> DataFrame:
    """Publish the sales table's periodic changelog, let a named reader follow it as a
    stream, and render the report from the reader's view."""
    work = new_work_dir(spark, "country_report_live")
    changelog_path = f"{work}/changelog"
    write_commit(periodic_changelog(read_table(spark, source_dir, "country_sales_log")), changelog_path, 0)
    stream = spark.readStream.schema(T.StructType([*live.CHANGELOG.fields, T.StructField(COMMIT, T.LongType())])).parquet(
        changelog_path
    )
    return _report(spark, stream, f"{work}/readers/{consumer_id}")
