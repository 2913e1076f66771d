"""Plan properties of every batch job: no Python UDFs, no nested-loop or cartesian joins, and
the order table is scanned with only the columns a job needs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from conftest import data_root
from tidemark.plans import entries, order_feed, orders, sales, sales_table, shoppers, words

JOBS = [
    shoppers.shopper_snapshot_changes, shoppers.shopper_cdc_decode, shoppers.shopper_cdc_rejects,
    shoppers.current_shoppers, shoppers.current_shoppers_as_of, shoppers.current_countries,
    shoppers.shopper_versions, shoppers.shopper_country_moves, shoppers.cdc_late_records,
    shoppers.cdc_duplicate_deliveries, shoppers.shopper_batch_stats, shoppers.shopper_changelog_input,
    shoppers.shopper_cdc_sync_lookup_changelog, shoppers.shopper_log_breaks, orders.orders_matched_after_wait,
    orders.orders_asof_backfill, orders.orders_lookup_retry, orders.orders_lookup_expired,
    orders.orders_lookup_pending, orders.orders_unknown_shoppers, orders.order_feed_batch_stats,
    sales.country_sales_live, sales.country_sales_live_changelog, sales.country_sales_backfill,
    sales.country_sales_current_join, sales.country_sales_rejects, sales.country_sales_drift,
    sales_table.country_sales_state, sales_table.country_sales_as_of, sales_table.country_sales_changelog_periodic,
    sales_table.country_sales_live_view, sales_table.changelog_batch_stats, sales_table.country_report_live,
    sales_table.merge_insert_missing_countries, sales_table.merge_delete_stale_countries, sales_table.merge_changes,
    sales_table.country_sales_reconcile_merge, sales_table.consumer_resume_read, sales_table.consumer_lag,
    sales_table.expire_country_sales_history, sales_table.retained_country_sales,
    sales_table.expire_history_until_stable,
    order_feed.expire_order_feed_snapshots, words.word_count_updates,
    entries.shopper_entries_db_upsert, entries.shopper_entries_rejects,
]

# Plans do not depend on the data, so the smallest tables do.
SOURCE = os.path.join(data_root(), "sf0.001")

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "BroadcastNestedLoopJoin", "CartesianProduct"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_udf_or_nested_loop(spark, job):
    plan = _plan(job(spark, SOURCE))
    for op in FORBIDDEN:
        assert op not in plan, f"{job.__name__} plans {op}"


def test_order_scan_reads_only_needed_columns(spark):
    plan = _plan(orders.order_feed_batch_stats(spark, SOURCE))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_feed" in line]
    assert scans and all("order_id" not in line.split("ReadSchema")[-1] for line in scans)
