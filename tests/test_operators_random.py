"""Core operators on random small inputs against the brute-force definitions.

The bucket width is made tiny so that almost every step crosses a bucket boundary, which
exercises the values carried between buckets; instants repeat so that ties are common.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from helpers import bag, df_bag
from tidemark.functions.time import FROM_START
from tidemark.operators.asof import asof_lookup, prepare_points
from tidemark.operators.prefix import Running, running_by_key
from tidemark.operators.versions import change_points, versions

BASE = datetime(2026, 3, 2)
ROWS = "id bigint, seq bigint, row_kind string, name string, country string, postal_code string, at bigint"


def _micros(t: datetime) -> int:
    return int((t - datetime(1970, 1, 1)).total_seconds() * 1_000_000)


def _random_changes(rng: random.Random, n_ids: int, n_records: int):
    """Snapshot rows and decoded-style change rows with arrival instants on a coarse grid."""
    countries = ["DE", "FR", None, "", "fr"]
    snap, rows = [], []
    for i in range(n_ids):
        if rng.random() < 0.6:
            snap.append({"id": i, "name": f"n{i}", "country": rng.choice(countries), "postal_code": "100001"})
    for p in range(1, n_records + 1):
        arrived = BASE + timedelta(seconds=rng.randrange(0, 40) * 30)
        k = rng.randrange(n_ids)
        img = {"id": k, "name": f"n{k}", "country": rng.choice(countries), "postal_code": "100002"}
        op = rng.choice(["c", "u", "u", "d", "move"])
        if op == "c":
            rows.append({"seq": 2 * p + 1, "row_kind": "+I", **img, "arrived_at": arrived})
        elif op == "d":
            rows.append({"seq": 2 * p, "row_kind": "-D", **img, "arrived_at": arrived})
        elif op == "u":
            rows.append({"seq": 2 * p, "row_kind": "-U", **img, "arrived_at": arrived})
            rows.append({"seq": 2 * p + 1, "row_kind": "+U", **{**img, "country": rng.choice(countries)}, "arrived_at": arrived})
        else:
            other = rng.randrange(n_ids)
            rows.append({"seq": 2 * p, "row_kind": "-D", **img, "arrived_at": arrived})
            rows.append({"seq": 2 * p + 1, "row_kind": "+I", **{**img, "id": other}, "arrived_at": arrived})
    all_rows = [{"pos": None, "arrived_at": None, "seq": 0, "row_kind": "+I", **s} for s in snap] + rows
    return all_rows


def _spark_rows(spark, rows):
    data = [
        (r["id"], r["seq"], r["row_kind"], r["name"], r["country"], r["postal_code"],
         FROM_START if r["arrived_at"] is None else _micros(r["arrived_at"]))
        for r in rows
    ]
    return spark.createDataFrame(data, ROWS)


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
@pytest.mark.parametrize("bucket", [1, 60_000_000, 10**12])
def test_versions_and_lookups(spark, seed, bucket):
    rng = random.Random(seed)
    rows = _random_changes(rng, n_ids=6, n_records=60)
    df = _spark_rows(spark, rows)
    points = change_points(df, "id", "at", list(brute.VALUES), bucket)
    got_v = versions(points, "id", "at", list(brute.VALUES), bucket)
    want_v = brute.versions(rows)
    assert df_bag(got_v) == bag(want_v, got_v.columns)

    orders = []
    for i in range(80):
        t = BASE + timedelta(seconds=rng.randrange(-2, 42) * 30 + rng.choice([0, 0, 1]))
        orders.append({"order_id": i % 7, "total": rng.choice([10, None, 2**31 - 1]), "customer_id": rng.choice([None, *range(7)]), "proc_time": t})
    odf = spark.createDataFrame(
        [(o["order_id"], o["total"], o["customer_id"], o["proc_time"]) for o in orders],
        "order_id bigint, total int, customer_id bigint, proc_time timestamp",
    )
    feed = pd.DataFrame(orders, dtype=object)
    prepared = prepare_points(points, "id", "at", bucket)
    for wait in (None, 599):
        wait_micros = None if wait is None else wait * 1_000_000
        looked = asof_lookup(odf, "customer_id", F.unix_micros("proc_time"), prepared, wait_micros=wait_micros, bucket_width=bucket)
        got = looked.where(F.col("__version").isNotNull()).select(
            "order_id", "total", "customer_id", "proc_time", *[F.col(f"__version.{v}").alias(v) for v in brute.VALUES],
            F.timestamp_micros("__matched_us").alias("matched_at"),
        )
        asof, retry, _ = brute.lookups(feed, want_v, wait or 0)
        want = retry if wait else [{**a, "matched_at": a["proc_time"]} for a in asof]
        assert df_bag(got) == bag(want, got.columns)


@pytest.mark.parametrize("bucket", [1, 7, 1000])
def test_running_by_key_matches_a_scan(spark, bucket):
    rng = random.Random(bucket)
    data = [(rng.randrange(3), rng.randrange(0, 50), rng.choice([None, *range(100)])) for _ in range(300)]
    df = spark.createDataFrame(data, "k bigint, t bigint, v bigint")
    specs = [
        Running("fi", "v", "max", True, True),
        Running("fe", "v", "max", True, False),
        Running("bi", "v", "min", False, True),
        Running("be", "v", "min", False, False),
    ]
    got = running_by_key(df, ["k"], "t", specs, bucket).collect()

    def agg(vals, how):
        vals = [x for x in vals if x is not None]
        return (max if how == "max" else min)(vals) if vals else None

    want = []
    for k, t, v in data:
        same = [(t2, v2) for k2, t2, v2 in data if k2 == k]
        want.append((k, t, v,
                     agg([v2 for t2, v2 in same if t2 <= t], "max"), agg([v2 for t2, v2 in same if t2 < t], "max"),
                     agg([v2 for t2, v2 in same if t2 >= t], "min"), agg([v2 for t2, v2 in same if t2 > t], "min")))
    assert sorted(want, key=str) == sorted([tuple(r) for r in got], key=str)
