"""Streaming jobs over inputs split into many commits: equal to the batch definitions, and
unchanged by a stop and restart or by a replayed commit."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import df_bag
from tidemark.operators.summing import summing_state
from tidemark.plans import orders, sales, shoppers, words
from tidemark.streaming import country_sales, live, runs
from tidemark.streaming.commits import COMMIT, read_commits

PARTS = 4


def _split(src: str, dst: str, name: str, time_col: str, parts: int = PARTS) -> list[str]:
    """Write table ``name`` as ``parts`` files ordered by ``time_col``, types kept, with
    increasing modification times, as files arriving one after another have."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by(time_col)
    n, out = table.num_rows, []
    base = time.time() - 3600
    for i in range(parts):
        path = os.path.join(dst, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        os.utime(path, (base + 60 * i, base + 60 * i))
        out.append(path)
    return out


@pytest.fixture(scope="module")
def split_dir(src):
    d = tempfile.mkdtemp(prefix="split-")
    for name, col in [("order_feed", "proc_time"), ("shopper_cdc", "arrived_at"), ("word_feed", "proc_time")]:
        _split(src, d, name, col)
    shutil.copy(os.path.join(src, "shopper_snapshot.parquet"), os.path.join(d, "shopper_snapshot.parquet"))
    return d


def assert_outcome_equals_batch(spark, src, out):
    """Rejected, expired and still waiting orders of a flushed run are those of the batch jobs."""
    columns = [*orders.ORDER_COLUMNS, "matched_at"]
    rejects = country_sales.read_outcome(out, out.rejects, live.MATCHED)
    assert df_bag(rejects, columns) == df_bag(sales.country_sales_rejects(spark, src), columns)
    expired = country_sales.read_outcome(out, out.expired, live.ORDER_FEED)
    assert df_bag(expired, orders.ORDER_COLUMNS) == df_bag(orders.orders_lookup_expired(spark, src), orders.ORDER_COLUMNS)
    waiting = country_sales.read_waiting(out)
    assert df_bag(waiting, orders.ORDER_COLUMNS) == df_bag(orders.orders_lookup_pending(spark, src), orders.ORDER_COLUMNS)


def test_flagship_flush_then_only_orders(spark, src, split_dir):
    # The first run sees every shopper change and half of the orders, and decides those that
    # wait at its end. The second sees no shopper change, so it decides nothing before its own end.
    staged = tempfile.mkdtemp(prefix="only-orders-")
    for name in ["shopper_snapshot.parquet", *(os.path.basename(f) for f in glob.glob(os.path.join(split_dir, "shopper_cdc-*")))]:
        shutil.copy2(os.path.join(split_dir, name), staged)
    feed = sorted(glob.glob(os.path.join(split_dir, "order_feed-*.parquet")))
    work = tempfile.mkdtemp(prefix="only-orders-work-")
    for part in (feed[:2], feed[2:]):
        for f in part:
            shutil.copy2(f, staged)
        out = runs.run_flagship(spark, staged, work)
    cols = ["country", "total", "orders_count"]
    want = df_bag(sales.country_sales_live(spark, src), cols)
    assert df_bag(summing_state(out.sales.read()), cols) == want
    assert_outcome_equals_batch(spark, src, out)


COMMIT_ROWS = ["batch_id", "country", "total", "orders_count"]


def batch_commits(spark, src):
    """The batch flagship's sales per 10-second commit of the match."""
    matched = sales.live_matches(spark, src).withColumn("batch_id", F.expr("unix_seconds(matched_at) div 10"))
    return sales.sum_by_country(matched.withColumn("country", F.struct("batch_id", "country"))).where("country.country is not null").select(
        "country.*", "total", "orders_count"
    )


def retained_by_hand(rows):
    """Rows (commit, country, total, count) after one retention run over all of them."""
    ids = sorted({r[0] for r in rows}, reverse=True)
    expired = [b for i, b in enumerate(ids) if i >= 5 or (i >= 1 and (ids[0] - b) * 10 > 60)]
    last, base = max(expired, default=-1), {}
    for b, country, total, count in rows:
        if b <= last:
            old = base.get(country, (None, 0))
            base[country] = (old[0] if total is None else total + (old[0] or 0), old[1] + count)
    return sorted([(last, c, *v) for c, v in base.items()] + [r for r in rows if r[0] > last])


def replayed(changelog):
    state = {}
    for r in sorted(changelog, key=lambda r: (r.batch_id, r.row_kind in ("+I", "+U"))):
        if r.row_kind in ("-U", "-D"):
            assert state.pop(r.country) == (r.total, r.orders_count)
        else:
            assert r.country not in state
            state[r.country] = (r.total, r.orders_count)
    return state


def test_flagship_over_many_commits_equals_batch(spark, src, split_dir):
    out = runs.run_flagship(spark, split_dir, tempfile.mkdtemp(prefix="flagship-"), max_files=1, retain=False, fold_every=2)
    rows = country_sales.sales_rows(out.sales.read())
    expected = df_bag(batch_commits(spark, src), COMMIT_ROWS)
    assert df_bag(rows, COMMIT_ROWS) == expected
    # Rejects, expired and still-waiting orders add up with the matches to the whole feed.
    assert_outcome_equals_batch(spark, src, out)
    # The snapshot and first changes were folded; what is left is read from few parts.
    assert len(out.shoppers.version().parts) <= 2
    # Everything published is what the batch job publishes.
    columns = live.CHANGELOG.fieldNames()
    published = [read_commits(spark, path, live.CHANGELOG).select(*columns) for path in (out.changelog, out.at_end(out.changelog))]
    published = published[0].union(published[1])
    assert df_bag(published) == df_bag(sales.country_sales_live_changelog(spark, src), columns)
    assert replayed(published.collect()) == {r.country: (r.total, r.orders_count) for r in sales.country_sales_live(spark, src).collect()}


def test_retention_while_the_flagship_runs(spark, src, split_dir):
    work = tempfile.mkdtemp(prefix="retained-")
    out = runs.run_flagship(spark, split_dir, work, max_files=1)
    kept = country_sales.sales_rows(country_sales.retained(out.sales.read()))
    every = [tuple(r) for r in batch_commits(spark, src).select(*COMMIT_ROWS).collect()]
    assert sorted(tuple(r) for r in kept.select(*COMMIT_ROWS).collect()) == retained_by_hand(every)
    assert len([p for p in out.sales.version().parts if not p.provisional]) == 1


def test_merge_into_the_table_that_the_flagship_writes(spark, src):
    out = runs.run_flagship(spark, src, tempfile.mkdtemp(prefix="merged-"))
    before = {r.country: (r.total, r.orders_count) for r in summing_state(out.sales.read()).collect()}
    stale = sorted(before)[0]
    source = spark.createDataFrame([(c,) for c in [*sorted(before)[1:], "Neverland", None]], "country string")
    assert country_sales.merge_countries(out, source) == 2
    assert country_sales.merge_countries(out, source) == 0
    after = {r.country: (r.total, r.orders_count) for r in summing_state(out.sales.read()).collect()}
    assert after == {c: v for c, v in before.items() if c != stale} | {"Neverland": (0, 0)}
    merged = [tuple(r) for r in read_commits(spark, out.merges, live.CHANGELOG).select("row_kind", "country", "total", "orders_count").collect()]
    assert sorted(merged) == [("+I", "Neverland", 0, 0), ("-D", stale, *before[stale])]


def test_expired_orders_are_replayed_once(spark, src, split_dir):
    out = runs.run_flagship(spark, split_dir, tempfile.mkdtemp(prefix="replayed-"), max_files=2)
    points = orders.shopper_lookup_points(spark, src)
    before = {r.country: (r.total, r.orders_count) for r in summing_state(out.sales.read()).collect()}
    assert country_sales.replay_expired(out, points) > 0
    assert country_sales.replay_expired(out, points) == 0
    after = {r.country: (r.total, r.orders_count) for r in summing_state(out.sales.read()).collect()}
    added = {r.country: (r.total, r.orders_count) for r in country_sales.replayed_sales(out).collect()}
    # Together they are what the flagship gives if it never stops waiting.
    end = 10**9
    expired = orders.retry_matches(orders.orders_lookup_expired(spark, src), points, end)
    assert added == {r.country: (r.total, r.orders_count) for r in sales.sum_by_country(expired).collect()}
    for country, (total, count) in added.items():
        old = before.get(country, (None, 0))
        assert after[country] == (old[0] if total is None else total + (old[0] or 0), old[1] + count)


def test_report_of_the_whole_pipeline(spark, src):
    found = {r.country: r for r in runs.country_report_from_feeds(spark, src).collect()}
    current = {r.country for r in shoppers.current_countries(spark, src).collect()}
    last = {}
    for r in sales.country_sales_live_changelog(spark, src).orderBy("batch_id", F.desc("row_kind")).collect():
        if r.row_kind in ("+I", "+U") :
            last[r.country] = (r.row_kind, r.total, r.orders_count)
    for country, (_, *old) in last.items():
        if country not in current:
            last[country] = ("-D", *old)
    last |= {c: ("+I", 0, 0) for c in current - last.keys()}
    cell = lambda v: ("" if v is None else str(v))[:25].ljust(25)
    assert {c: r.line for c, r in found.items()} == {c: cell(k) + cell(c) + cell(t) + cell(n) for c, (k, t, n) in last.items()}
    assert [found[c].position for c in sorted(found)] == list(range(1, len(found) + 1))


def test_lookups_read_a_table_that_is_folded_meanwhile(spark, src, split_dir):
    work = tempfile.mkdtemp(prefix="folded-")
    table, *_ = runs.sync_shoppers(spark, split_dir, work, max_files=1)
    feed = sorted(glob.glob(os.path.join(split_dir, "order_feed-*.parquet")))[1:]
    recent = spark.read.parquet(*feed)
    cut = recent.agg(F.min(F.unix_micros("proc_time"))).first()[0]
    want = df_bag(orders.asof_matches(recent, orders.shopper_lookup_points(spark, src)))
    assert live.fold_shopper_table(table, cut)
    assert len(table.version().parts) == 1
    staged = tempfile.mkdtemp(prefix="folded-orders-")
    for f in feed:
        shutil.copy2(f, staged)
    q = live.lookup_orders_stream(runs._stream(spark, staged, "order_feed", 1), table, f"{work}/m", f"{work}/c", runs.ONCE)
    q.awaitTermination()
    assert df_bag(read_commits(spark, f"{work}/m", live.ASOF_MATCHED).drop(COMMIT)) == want


def test_flagship_resumes_after_stop_and_replay(spark, src, split_dir):
    staged = tempfile.mkdtemp(prefix="staged-")
    shutil.copy(os.path.join(split_dir, "shopper_snapshot.parquet"), staged)
    files = sorted(glob.glob(os.path.join(split_dir, "order_feed-*.parquet")) + glob.glob(os.path.join(split_dir, "shopper_cdc-*.parquet")))
    first, rest = [f for f in files if f.endswith(("-00.parquet", "-01.parquet"))], [
        f for f in files if not f.endswith(("-00.parquet", "-01.parquet"))
    ]
    for f in first:
        shutil.copy2(f, staged)
    work = tempfile.mkdtemp(prefix="resume-")
    runs.run_flagship(spark, staged, work, max_files=1, retain=False)
    for f in rest:
        shutil.copy2(f, staged)
    # Forget that the last commit finished, as if the job died after writing it.
    commits = sorted(glob.glob(os.path.join(work, "_checkpoints", "country_sales", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    out = runs.run_flagship(spark, staged, work, max_files=1, retain=False)
    assert df_bag(country_sales.sales_rows(out.sales.read()), COMMIT_ROWS) == df_bag(batch_commits(spark, src), COMMIT_ROWS)


def test_flagship_waits_for_shopper_changes(spark, src, split_dir):
    # Orders stream in before any shopper change: nothing is matched against a history that
    # does not yet cover them, and nothing is lost; they are decided once changes arrive.
    staged = tempfile.mkdtemp(prefix="orders-first-")
    shutil.copy(os.path.join(split_dir, "shopper_snapshot.parquet"), staged)
    for f in sorted(glob.glob(os.path.join(split_dir, "order_feed-*.parquet"))):
        shutil.copy2(f, staged)
    work = tempfile.mkdtemp(prefix="orders-first-work-")
    out = country_sales.SalesTables(spark, f"{work}/sales")
    live.load_shopper_snapshot(spark.read.parquet(os.path.join(staged, "shopper_snapshot.parquet")), out.shoppers)

    def run():
        q = country_sales.run_country_sales(
            runs._stream(spark, staged, "order_feed", 1), runs._stream(spark, staged, "shopper_cdc", 1), out, f"{work}/ck", runs.ONCE, fold_every=1
        )
        q.awaitTermination()

    run()
    assert out.sales.read().count() == 0
    feed = spark.read.parquet(os.path.join(src, "order_feed.parquet"))
    assert out.pending.read(out.last_commit).count() == feed.where("customer_id is not null").count()
    for f in sorted(glob.glob(os.path.join(split_dir, "shopper_cdc-*.parquet"))):
        shutil.copy2(f, staged)
    run()
    country_sales.flush_country_sales(out)
    cols = ["country", "total", "orders_count"]
    assert df_bag(summing_state(out.sales.read()), cols) == df_bag(sales.country_sales_live(spark, src), cols)


def test_shopper_sync_over_many_commits(spark, src, split_dir):
    work = tempfile.mkdtemp(prefix="sync-")
    table, rejects, changelog = runs.sync_shoppers(spark, split_dir, work, max_files=1, changelog=True)
    rows = live.read_shopper_rows(table)
    assert df_bag(shoppers.current_shoppers_from(rows)) == df_bag(shoppers.current_shoppers(spark, src))
    assert df_bag(live.shopper_changelog(table)) == df_bag(shoppers.shopper_changelog_input(spark, src))
    assert df_bag(live.read_shopper_rejects(spark, rejects)) == df_bag(shoppers.shopper_cdc_rejects(spark, src))
    # What every commit published while the stream ran is what a pass over the whole table gives.
    expected = df_bag(shoppers.shopper_cdc_sync_lookup_changelog(spark, src))
    assert df_bag(shoppers.lookup_changelog_from(rows)) == expected
    assert df_bag(changelog.read(), shoppers.shopper_cdc_sync_lookup_changelog(spark, src).columns) == expected
    # A repeated commit changes nothing.
    changelog.publish_rest()
    assert df_bag(changelog.read(), shoppers.shopper_cdc_sync_lookup_changelog(spark, src).columns) == expected


def test_word_count_over_many_commits(spark, src, split_dir):
    work = tempfile.mkdtemp(prefix="words-")
    stream = runs._stream(spark, split_dir, "word_feed", 1)
    q = live.count_words(stream, f"{work}/t", f"{work}/c", runs.ONCE)
    q.awaitTermination()
    got = live.read_word_counts(spark, f"{work}/t")
    want = words.count_words(spark.read.parquet(os.path.join(src, "word_feed.parquet")))
    assert df_bag(got) == df_bag(want)
    assert read_commits(spark, f"{work}/t", live.WORD_UPSERTS).select(COMMIT).distinct().count() == PARTS


def test_lookup_stream_equals_backfill(spark, src, split_dir):
    work = tempfile.mkdtemp(prefix="lookup-")
    table, *_ = runs.sync_shoppers(spark, split_dir, work)
    q = live.lookup_orders_stream(runs._stream(spark, split_dir, "order_feed", 1), table, f"{work}/m", f"{work}/c", runs.ONCE)
    q.awaitTermination()
    got = read_commits(spark, f"{work}/m", live.ASOF_MATCHED).drop(COMMIT)
    assert df_bag(got) == df_bag(orders.orders_asof_backfill(spark, src))


def test_order_ingest_keeps_every_row(spark, src, split_dir):
    work = tempfile.mkdtemp(prefix="ingest-")
    q = live.ingest_orders(runs._stream(spark, split_dir, "order_feed", 1), f"{work}/t", f"{work}/c", runs.ONCE)
    q.awaitTermination()
    got = spark.read.schema(live.ORDER_FEED).parquet(f"{work}/t")
    assert df_bag(got) == df_bag(spark.read.schema(live.ORDER_FEED).parquet(os.path.join(src, "order_feed.parquet")))
