"""Shopper history and order lookups against the brute-force definitions."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pandas as pd
import pytest

import brute
from helpers import bag, df_bag, read_pd
from tidemark.plans import orders, sales, shoppers
from tidemark.streaming import runs


@pytest.fixture(scope="module")
def inputs(src):
    snap = read_pd(os.path.join(src, "shopper_snapshot.parquet"))
    cdc = read_pd(os.path.join(src, "shopper_cdc.parquet"))
    feed = read_pd(os.path.join(src, "order_feed.parquet"))
    rows = brute.change_rows(snap, cdc)
    vers = brute.versions(rows)
    return {"snap": snap, "cdc": cdc, "feed": feed, "rows": rows, "vers": vers, "looks": brute.lookups(feed, vers)}


def test_decode_and_rejects_partition_positions(spark, src, inputs):
    dec = shoppers.shopper_cdc_decode(spark, src)
    rej = shoppers.shopper_cdc_rejects(spark, src)
    want_rows, want_rej = brute.decode(inputs["cdc"])
    cols = ["pos", "seq", "row_kind", "id", "name", "country", "postal_code", "arrived_at"]
    assert df_bag(dec, cols) == bag(want_rows, cols)
    assert df_bag(rej, ["pos"]) == bag(want_rej, ["pos"])
    decoded = {r.pos for r in dec.select("pos").distinct().collect()}
    rejected = {r.pos for r in rej.collect()}
    assert not decoded & rejected
    assert decoded | rejected == set(inputs["cdc"]["pos"])


def test_current_shoppers(spark, src, inputs):
    got = shoppers.current_shoppers(spark, src)
    want = [{"id": k, **dict(zip(brute.VALUES, v))} for k, v in brute.visible(inputs["rows"], pd.Timestamp.max).items()]
    assert df_bag(got) == bag(want, got.columns)


def test_current_shoppers_as_of(spark, src, inputs):
    t = pd.Timestamp("2026-03-05T12:00:00")
    got = shoppers.current_shoppers_as_of(spark, src)
    want = [{"id": k, **dict(zip(brute.VALUES, v))} for k, v in brute.visible(inputs["rows"], t).items()]
    assert df_bag(got) == bag(want, got.columns)


def test_versions(spark, src, inputs):
    got = shoppers.shopper_versions(spark, src)
    assert df_bag(got) == bag(inputs["vers"], got.columns)


def test_asof_backfill(spark, src, inputs):
    got = orders.orders_asof_backfill(spark, src)
    assert df_bag(got) == bag(inputs["looks"][0], got.columns)


def test_lookup_retry(spark, src, inputs):
    got = orders.orders_lookup_retry(spark, src)
    assert df_bag(got) == bag(inputs["looks"][1], got.columns)


def test_matched_expired_pending_cover_the_feed(spark, src, inputs):
    m = orders.orders_lookup_retry(spark, src)
    e = orders.orders_lookup_expired(spark, src)
    p = orders.orders_lookup_pending(spark, src)
    cols = orders.ORDER_COLUMNS
    assert df_bag(m, cols) + df_bag(e, cols) + df_bag(p, cols) == bag(inputs["feed"].to_dict("records"), cols)
    assert df_bag(e, cols) + df_bag(p, cols) == bag(inputs["looks"][2], cols)


def test_country_sales_live_sums_the_retry_matches(spark, src, inputs):
    got = {r.country: (r.total, r.orders_count) for r in sales.country_sales_live(spark, src).collect()}
    want: dict = {}
    for m in inputs["looks"][1]:
        if m["country"] is None:
            continue
        t, n = want.get(m["country"], (None, 0))
        if m["total"] is not None:
            t = (t or 0) + int(m["total"])
        want[m["country"]] = (t, n + 1)
    assert got == want


def test_expired_orders_are_past_their_deadline(spark, src, inputs):
    end = max(inputs["feed"]["proc_time"].max(), inputs["cdc"]["arrived_at"].max())
    late = lambda o: pd.isna(o["customer_id"]) or o["proc_time"] + pd.Timedelta(seconds=599) < end
    columns = orders.ORDER_COLUMNS
    assert df_bag(orders.orders_lookup_expired(spark, src), columns) == bag([o for o in inputs["looks"][2] if late(o)], columns)
    assert df_bag(orders.orders_lookup_pending(spark, src), columns) == bag([o for o in inputs["looks"][2] if not late(o)], columns)


def test_orders_matched_after_a_wait(spark, src, inputs):
    waited = [
        {**m, "wait_us": (m["matched_at"] - m["proc_time"]) // pd.Timedelta(microseconds=1)}
        for m in inputs["looks"][1]
        if m["matched_at"] > m["proc_time"]
    ]
    got = orders.orders_matched_after_wait(spark, src)
    assert waited and df_bag(got) == bag(waited, got.columns)


def breaks_by_hand(snapshot, cdc):
    """Replay the log record by record."""
    rows = {}
    for r in brute.decode(cdc)[0]:
        rows.setdefault(r["pos"], []).append(r)
    held = {r.id: tuple(getattr(r, f) for f in brute.VALUES) for r in snapshot.itertuples(index=False)}
    last, found = {}, []
    for pos in sorted(rows):
        own = sorted(rows[pos], key=lambda r: r["seq"])
        first = own[0]
        image, row = tuple(first[f] for f in brute.VALUES), held.get(first["id"])
        inserted = first["seq"] % 2 == 1  # only an after image
        problem = ("existing" if row else None) if inserted else "missing" if row is None else "different" if row != image else None
        if problem:
            found.append({"pos": pos, "id": first["id"], "problem": problem, "last_pos": last.get(first["id"])})
        for r in own:
            last[r["id"]] = pos
            held.pop(r["id"], None)
            if r["row_kind"] in ("+I", "+U"):
                held[r["id"]] = tuple(r[f] for f in brute.VALUES)
    return found


@pytest.mark.parametrize("positions", [100_000, 50])
def test_breaks_in_the_change_log(spark, src, inputs, monkeypatch, positions):
    monkeypatch.setattr(shoppers, "LOG_BUCKET", positions)
    got = shoppers.shopper_log_breaks(spark, src)
    assert df_bag(got) == bag(breaks_by_hand(inputs["snap"], inputs["cdc"]), got.columns)
    # The same log with a tenth of its records lost.
    kept = inputs["cdc"][inputs["cdc"]["pos"] % 10 != 0]
    want = breaks_by_hand(inputs["snap"], kept)
    snapshot, records = (shoppers.read_table(spark, src, name) for name in ("shopper_snapshot", "shopper_cdc"))
    got = shoppers.log_breaks(snapshot, records.where("pos % 10 != 0"))
    assert want and df_bag(got) == bag(want, got.columns)


def test_each_kind_of_break(spark):
    # A made-up log: row 1 is in the snapshot, and the insert of row 2 was lost.
    image = lambda i, country: {"id": i, "name": None, "country": country, "postal_code": "1"}
    log = [
        (10, "u", image(1, "A"), image(1, "B")),
        (20, "u", image(1, "A"), image(1, "C")),
        (30, "u", image(2, "A"), image(3, "A")),
        (40, "c", None, image(3, "A")),
        (50, "d", image(3, "A"), None),
        (60, "c", None, image(3, None)),
        (70, "r", None, image(3, None)),
        (80, "d", image(2, "A"), None),
    ]
    rows = [(p, datetime(2026, 3, 2, 0, 59 - p // 2), json.dumps({"op": o, "ts_ms": 1, "before": b, "after": a})) for p, o, b, a in log]
    records = spark.createDataFrame(rows + rows[:1], "pos long, arrived_at timestamp, payload string")
    snapshot = spark.createDataFrame([(1, None, "A", "1")], "id long, name string, country string, postal_code string")
    found = {tuple(r) for r in shoppers.log_breaks(snapshot, records).collect()}
    assert found == {(20, 1, "different", 10), (30, 2, "missing", None), (40, 3, "existing", 30), (80, 2, "missing", 30)}


def test_folded_history(spark, src, inputs):
    cut = inputs["cdc"]["arrived_at"].max() - pd.Timedelta(minutes=10)
    base, later = {}, []
    for r in inputs["rows"]:
        if r["arrived_at"] is not None and r["arrived_at"] > cut:
            later.append(r)
        elif r["id"] not in base or r["seq"] > base[r["id"]]["seq"]:
            base[r["id"]] = {**r, "arrived_at": None}
    got = runs.shopper_history_fold(spark, src)
    assert df_bag(got) == bag([*base.values(), *later], got.columns)
