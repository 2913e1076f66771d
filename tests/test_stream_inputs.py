"""Streamed inputs in every layout, replaced commits, and change records that are no JSON object."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from helpers import df_bag

from conftest import data_root
from tidemark.sources.cdc import decode_changes, reject_records
from tidemark.streaming import runs
from tidemark.streaming.commits import read_commits, write_commit


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """The smallest feeds, each stored as a folder of part files."""
    root = tmp_path_factory.mktemp("folders")
    spark.range(3).write.parquet(str(root / "order_feed_archive.parquet"))  # another table with a similar name
    for name in ("order_feed", "word_feed", "shopper_cdc", "shopper_snapshot"):
        table = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
        table.repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("job", [runs.order_feed_append_ingest, runs.word_count_running, runs.shopper_cdc_sync])
def test_streams_read_folders_of_part_files(spark, folder_tables, job):
    single = job(spark, os.path.join(data_root(), "sf0.001"))
    assert df_bag(job(spark, folder_tables)) == df_bag(single)
    assert single.count() > 0


def test_an_empty_commit_replaces_its_earlier_attempt(spark, tmp_path):
    path, rows = str(tmp_path / "table"), spark.createDataFrame([(1,), (2,)], "x long")
    write_commit(rows, path, 0)
    write_commit(rows, path, 1)
    write_commit(rows.limit(0), path, 1)
    assert sorted(map(tuple, read_commits(spark, path, rows.schema).collect())) == [(1, 0), (2, 0)]


def test_only_a_single_json_object_is_a_change_record(spark):
    good = '{"op":"c","ts_ms":1,"before":null,"after":{"id":7,"name":"a","country":"b","postal_code":"c"}}'
    # Deliberately damaged variants of the record above.
    damaged = [good.replace('"', "'"), f"{good} tail", good + good, f"{good},{good}", f"[{good}]", None]
    damaged += [f"{good}]", f"{good}] tail", f"{good}],[{good}", f'{good},{{"md5":"x"}}', good.replace("1", "NaN")]
    payloads = [good, f" {good} ", *damaged]
    rows = [(i, datetime(2026, 3, 2), p) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "pos long, arrived_at timestamp, payload string")
    assert {r["pos"] for r in decode_changes(records).collect()} == {0, 1}
    assert {r["pos"] for r in reject_records(records).collect()} == set(range(2, len(payloads)))
