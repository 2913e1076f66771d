"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb
import pytest

from helpers import df_bag
from tidemark.plans import entries, order_feed, orders, sales, sales_table, shoppers, words
from tidemark.streaming import runs

PAIRS = [
    (shoppers.shopper_snapshot_changes, shoppers.SHOPPER_SNAPSHOT_CHANGES_SQL),
    (shoppers.shopper_cdc_decode, shoppers.SHOPPER_CDC_DECODE_SQL),
    (shoppers.shopper_cdc_rejects, shoppers.SHOPPER_CDC_REJECTS_SQL),
    (shoppers.current_shoppers, shoppers.CURRENT_SHOPPERS_SQL),
    (shoppers.current_shoppers_as_of, shoppers.CURRENT_SHOPPERS_AS_OF_SQL),
    (shoppers.current_countries, shoppers.CURRENT_COUNTRIES_SQL),
    (shoppers.cdc_late_records, shoppers.CDC_LATE_RECORDS_SQL),
    (shoppers.cdc_duplicate_deliveries, shoppers.CDC_DUPLICATE_DELIVERIES_SQL),
    (shoppers.shopper_batch_stats, shoppers.SHOPPER_BATCH_STATS_SQL),
    (shoppers.shopper_changelog_input, shoppers.SHOPPER_CHANGELOG_INPUT_SQL),
    (runs.shopper_sync_rejects_stream, shoppers.SHOPPER_CDC_REJECTS_SQL),
    (runs.shopper_cdc_sync, shoppers.CURRENT_SHOPPERS_SQL),
    (runs.shopper_table_compact, shoppers.CURRENT_SHOPPERS_SQL),
    (orders.orders_unknown_shoppers, orders.ORDERS_UNKNOWN_SHOPPERS_SQL),
    (orders.order_feed_batch_stats, orders.ORDER_FEED_BATCH_STATS_SQL),
    (sales.country_sales_current_join, sales.COUNTRY_SALES_CURRENT_JOIN_SQL),
    (sales_table.country_sales_state, sales_table.COUNTRY_SALES_STATE_SQL),
    (sales_table.country_sales_as_of, sales_table.COUNTRY_SALES_AS_OF_SQL),
    (sales_table.country_sales_compact, sales_table.COUNTRY_SALES_STATE_SQL),
    (sales_table.merge_insert_missing_countries, sales_table.MERGE_INSERT_MISSING_COUNTRIES_SQL),
    (sales_table.merge_delete_stale_countries, sales_table.MERGE_DELETE_STALE_COUNTRIES_SQL),
    (sales_table.merge_changes, sales_table.MERGE_CHANGES_SQL),
    (sales_table.country_sales_reconcile_merge, sales_table.COUNTRY_SALES_RECONCILE_MERGE_SQL),
    (sales_table.consumer_resume_read, sales_table.CONSUMER_RESUME_READ_SQL),
    (sales_table.consumer_positions_saved, sales_table.CONSUMER_POSITIONS_SAVED_SQL),
    (sales_table.consumer_lag, sales_table.CONSUMER_LAG_SQL),
    (sales_table.expire_country_sales_history, sales_table.EXPIRE_COUNTRY_SALES_HISTORY_SQL),
    (sales_table.expire_history_until_stable, sales_table.EXPIRE_HISTORY_UNTIL_STABLE_SQL),
    (runs.order_feed_append_ingest, order_feed.ORDER_FEED_ROWS_SQL),
    (order_feed.order_feed_compact, order_feed.ORDER_FEED_ROWS_SQL),
    (order_feed.expire_order_feed_snapshots, order_feed.EXPIRE_ORDER_FEED_SNAPSHOTS_SQL),
    (runs.word_count_running, words.WORD_COUNTS_SQL),
    (words.word_count_updates, words.WORD_COUNT_UPDATES_SQL),
    (words.word_count_compact, words.WORD_COUNTS_SQL),
    (entries.shopper_entries_db_upsert, entries.SHOPPER_ENTRIES_DB_UPSERT_SQL),
    (entries.shopper_entries_rejects, entries.SHOPPER_ENTRIES_REJECTS_SQL),
]


def _duckdb(src: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(src, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _sql_bag(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out[tuple(_plain(d[c]) for c in columns)] += 1
    return out


def _plain(v):
    if v is not None and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("job,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
def test_job_matches_reference_sql(spark, src, job, sql):
    got = job(spark, src)
    assert df_bag(got) == _sql_bag(_duckdb(src), sql, got.columns)
