"""A small worked scenario through every operator, with hand-derived expected results.

Four commits, 10 s apart (commit b happens at 10 * b seconds); the lookup waits 20 s. The
shoppers and orders are made up for the test: shopper 1 moves, shopper 4 arrives after its
order, shopper 2 leaves, shopper 5 never orders, shopper 9 never exists.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.asof import asof_lookup, prepare_points
from tidemark.operators.changelog import last_row_per_key
from tidemark.operators.keyed import latest_by_key
from tidemark.operators.merge import merge_changes, merge_into
from tidemark.operators.relational import insert_select, project_columns, with_proc_time
from tidemark.operators.retention import eligible_commits, expire_run
from tidemark.operators.versions import change_points
from tidemark.plans.sales import sales_changelog_from, sum_by_country
from tidemark.plans.shoppers import lookup_changelog_from
from tidemark.sources.tables import COUNTRY_SALES_LOG

S = 1_000_000
VALUES = ["name", "country", "postal_code"]
BUCKET = 15 * S  # smaller than the scenario, so the carry between buckets is exercised

CHANGES = [  # id, country, row_kind, batch_id, seq
    (1, "DE", "+I", 0, 1),
    (2, "FR", "+I", 0, 2),
    (3, "FR", "+I", 0, 3),
    (1, "ES", "+U", 1, 4),
    (4, "IT", "+I", 2, 5),
    (2, "FR", "-D", 2, 6),
    (5, "JP", "+I", 3, 7),
]

ORDERS = [  # order_id, total, customer_id, batch_id
    (7, 100, 1, 0),
    (7, 50, 2, 0),
    (8, 30, 4, 0),
    (9, 20, 1, 1),
    (10, 40, 9, 0),
    (11, 10, 3, 2),
    (12, 60, 2, 3),
]


@pytest.fixture(scope="module")
def changes(spark):
    rows = [(i, "n", c, "100001", k, b, s, b * 10 * S) for i, c, k, b, s in CHANGES]
    return spark.createDataFrame(
        rows, "id bigint, name string, country string, postal_code string, row_kind string, batch_id bigint, seq bigint, at bigint"
    )


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(o, t, c, b * 10 * S) for o, t, c, b in ORDERS]
    df = spark.createDataFrame(rows, "order_id bigint, total int, customer_id bigint, t bigint")
    return df.withColumn("proc_time", F.timestamp_micros("t"))


def _looked(changes, orders, wait):
    prepared = prepare_points(change_points(changes, "id", "at", VALUES, BUCKET), "id", "at", BUCKET)
    looked = asof_lookup(orders, "customer_id", F.col("t"), prepared, wait_micros=wait, bucket_width=BUCKET)
    return looked.select(
        "order_id", "total", "customer_id", "proc_time", F.col("__version.country").alias("country"),
        F.timestamp_micros("__matched_us").alias("matched_at"),
    )


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_current_shoppers(changes):
    got = latest_by_key(changes, ["id"], ["batch_id", "seq"], ["country"])
    assert _rows(got, ["id", "country"]) == Counter([(1, "ES"), (3, "FR"), (4, "IT"), (5, "JP")])


def test_asof_then_sum(changes, orders):
    matched = _looked(changes, orders, None).where(F.col("country").isNotNull())
    got = sum_by_country(matched)
    assert _rows(got, ["country", "total", "orders_count"]) == Counter([("DE", 100, 1), ("ES", 20, 1), ("FR", 60, 2)])


def test_retry_then_sum(changes, orders):
    looked = _looked(changes, orders, 20 * S)
    got = sum_by_country(looked.where(F.col("country").isNotNull()))
    assert _rows(got, ["country", "total", "orders_count"]) == Counter(
        [("DE", 100, 1), ("ES", 20, 1), ("FR", 60, 2), ("IT", 30, 1)]
    )
    unmatched = {r.order_id for r in looked.where(F.col("country").isNull()).collect()}
    assert unmatched == {10, 12}  # 10 names no shopper and expires; 12 waits for a deleted one


def test_join_to_final_shoppers_differs(changes, orders):
    final = latest_by_key(changes, ["id"], ["batch_id", "seq"], ["country"])
    joined = orders.join(final, orders["customer_id"] == final["id"])
    got = sum_by_country(joined)
    assert _rows(got, ["country", "total", "orders_count"]) == Counter([("ES", 120, 2), ("FR", 10, 1), ("IT", 30, 1)])


def test_lookup_changelog_per_commit(changes):
    got = lookup_changelog_from(changes)
    assert _rows(got, ["batch_id", "row_kind", "id", "country"]) == Counter(
        [
            (0, "+I", 1, "DE"), (0, "+I", 2, "FR"), (0, "+I", 3, "FR"),
            (1, "-U", 1, "DE"), (1, "+U", 1, "ES"),
            (2, "-D", 2, "FR"), (2, "+I", 4, "IT"),
            (3, "+I", 5, "JP"),
        ]
    )


def test_periodic_changelog_merge_and_view(spark, changes, orders):
    matched = _looked(changes, orders, 20 * S).where(F.col("matched_at").isNotNull())
    changelog = sales_changelog_from(matched, every=2)
    assert _rows(changelog, ["batch_id", "row_kind", "country", "total", "orders_count"]) == Counter(
        [
            (1, "+I", "DE", 100, 1), (1, "+I", "ES", 20, 1), (1, "+I", "FR", 50, 1),
            (3, "-U", "FR", 50, 1), (3, "+U", "FR", 60, 2), (3, "+I", "IT", 30, 1),
        ]
    )
    target = spark.createDataFrame([("DE", 100, 1), ("ES", 20, 1), ("FR", 60, 2), ("IT", 30, 1)], "country string, total bigint, orders_count bigint")
    source = latest_by_key(changes, ["id"], ["batch_id", "seq"], ["country"]).select("country")
    zero = {"total": F.lit(0).cast("bigint"), "orders_count": F.lit(0).cast("bigint")}
    written = merge_changes(target, source, ["country"], zero)
    assert _rows(written, ["row_kind", "country", "total", "orders_count"]) == Counter([("-D", "DE", 100, 1), ("+I", "JP", 0, 0)])
    after = merge_into(target, source, ["country"], zero)
    assert _rows(after, ["country", "total", "orders_count"]) == Counter(
        [("ES", 20, 1), ("FR", 60, 2), ("IT", 30, 1), ("JP", 0, 0)]
    )
    assert merge_changes(after, source, ["country"], zero).count() == 0
    view = last_row_per_key(changelog.unionByName(written.withColumn("batch_id", F.lit(4).cast("bigint"))), "country", ["total", "orders_count"])
    assert _rows(view, ["row_kind", "country"]) == Counter(
        [("-D", "DE"), ("+I", "ES"), ("+U", "FR"), ("+I", "IT"), ("+I", "JP")]
    )


@pytest.mark.parametrize(
    "now,limit,hold,want",
    [(70, None, None, [0, 1, 2]), (200, None, None, [0, 1, 2, 3, 4, 5, 6]), (200, 1, None, [0]), (200, None, 2, [0, 1])],
)
def test_retention(spark, now, limit, hold, want):
    commits = spark.createDataFrame([(b, b * 10 * S) for b in range(8)], "batch_id bigint, t bigint").select(
        "batch_id", F.timestamp_micros("t").alias("batch_ts")
    )
    now_c = F.timestamp_micros(F.lit(now * S))
    hold_c = None if hold is None else F.lit(hold).cast("bigint")
    got = expire_run(eligible_commits(commits, now_c, 60, 1, 5, hold_c), limit)
    assert sorted(r.batch_id for r in got.collect()) == want


def test_relational_helpers(spark):
    df = spark.createDataFrame([("FR", 5, 7)], "a string, b int, c int")
    assert project_columns(df, [2, "a", F.lit(1).alias("one")]).columns == ["c", "a", "one"]
    bound = insert_select(df.select("a", "b", "b"), T.StructType(COUNTRY_SALES_LOG.fields[4:]))
    assert bound.columns == ["country", "total", "orders_count"]
    assert [f.dataType.simpleString() for f in bound.schema.fields] == ["string", "bigint", "bigint"]
    with pytest.raises(ValueError):
        insert_select(df, COUNTRY_SALES_LOG)
    stamped = with_proc_time(spark.range(3)).select("proc_time").distinct()
    assert stamped.count() == 1

