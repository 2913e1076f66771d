"""Jobs over the stored per-country sales table, against literal Python folds."""

from __future__ import annotations

import os
from datetime import timedelta

import pandas as pd
import pytest

from helpers import bag, df_bag, read_pd
from tidemark.plans import sales_table as st
from tidemark.plans import shoppers


def _unique(log: pd.DataFrame) -> list[dict]:
    rows = log.drop_duplicates("seq").to_dict("records")
    return sorted(rows, key=lambda r: (r["batch_id"], r["seq"]))


def fold(rows: list[dict], upto=None) -> dict:
    """Per country (total, orders_count) of the rows with batch_id <= upto, resets applied."""
    st_: dict = {}
    for r in rows:
        if upto is not None and r["batch_id"] > upto:
            break
        c = r["country"]
        if r["row_kind"] == "-D":
            st_.pop(c, None)
        elif r["row_kind"] == "+I":
            t, n = st_.get(c, (None, None))
            if r["total"] is not None:
                t = (t or 0) + int(r["total"])
            if r["orders_count"] is not None:
                n = (n or 0) + int(r["orders_count"])
            st_[c] = (t, n)
    return st_


def periodic(rows: list[dict], every: int = 2) -> list[dict]:
    if not rows:
        return []
    last = max(r["batch_id"] for r in rows)
    out, prev, i, cur = [], {}, 0, {}
    for b in range(every - 1, last + 1, every):
        while i < len(rows) and rows[i]["batch_id"] <= b:
            cur_rows = [rows[i]]
            cur = _apply(cur, cur_rows)
            i += 1
        for c in sorted(set(prev) | set(cur)):
            p, n = prev.get(c), cur.get(c)
            if p is None and n is not None:
                out.append({"batch_id": b, "row_kind": "+I", "country": c, "total": n[0], "orders_count": n[1]})
            elif p is not None and n is None:
                out.append({"batch_id": b, "row_kind": "-D", "country": c, "total": p[0], "orders_count": p[1]})
            elif p is not None and p != n:
                out.append({"batch_id": b, "row_kind": "-U", "country": c, "total": p[0], "orders_count": p[1]})
                out.append({"batch_id": b, "row_kind": "+U", "country": c, "total": n[0], "orders_count": n[1]})
        prev = dict(cur)
    return out


def _apply(state: dict, rows: list[dict]) -> dict:
    state = dict(state)
    for r in rows:
        c = r["country"]
        if r["row_kind"] == "-D":
            state.pop(c, None)
        elif r["row_kind"] == "+I":
            t, n = state.get(c, (None, None))
            if r["total"] is not None:
                t = (t or 0) + int(r["total"])
            if r["orders_count"] is not None:
                n = (n or 0) + int(r["orders_count"])
            state[c] = (t, n)
    return state


def as_rows(state: dict) -> list[dict]:
    return [{"country": c, "total": t, "orders_count": n} for c, (t, n) in state.items()]


@pytest.fixture(scope="module")
def log(src):
    return read_pd(os.path.join(src, "country_sales_log.parquet"))


@pytest.fixture(scope="module")
def positions(src):
    return read_pd(os.path.join(src, "consumer_positions.parquet"))


def test_state_and_as_of(spark, src, log):
    rows = _unique(log)
    assert df_bag(st.country_sales_state(spark, src)) == bag(as_rows(fold(rows)), ["country", "total", "orders_count"])
    got = st.country_sales_as_of(spark, src)
    assert df_bag(got) == bag(as_rows(fold(rows, 30239)), got.columns)


def test_periodic_changelog_view_and_report(spark, src, log):
    want = periodic(_unique(log))
    got = st.country_sales_changelog_periodic(spark, src)
    assert df_bag(got) == bag(want, got.columns)
    # The view is the last row per country; within a commit +U follows -U.
    last: dict = {}
    for r in want:
        last[r["country"]] = r
    view = st.country_sales_live_view(spark, src)
    assert df_bag(view) == bag(last.values(), view.columns)
    report = st.country_report_live(spark, src).orderBy("position").collect()
    countries = sorted(last, key=lambda s: [ord(ch) for ch in s])
    assert [r.country for r in report] == countries
    assert [r.position for r in report] == list(range(1, len(countries) + 1))

    def cell(v):
        return ("" if v is None else str(v)).ljust(25)[:25]

    for r in report:
        v = last[r.country]
        assert r.line == "".join(cell(v[k]) for k in ["row_kind", "country", "total", "orders_count"])
        assert len(r.line) == 100


def test_changelog_replays_to_last_point_state(spark, src, log):
    rows = _unique(log)
    state: dict = {}
    for r in sorted(periodic(rows), key=lambda r: (r["batch_id"], 0 if r["row_kind"] in ("-U", "-D") else 1)):
        if r["row_kind"] in ("-U", "-D"):
            state.pop(r["country"], None)
        else:
            state[r["country"]] = (r["total"], r["orders_count"])
    last = max(r["batch_id"] for r in rows)
    last_point = last if (last + 1) % 2 == 0 else last - 1
    assert state == fold(rows, last_point)


def test_changelog_batch_stats(spark, src, log):
    want_cl = periodic(_unique(log))
    counts: dict = {}
    for r in want_cl:
        counts[r["batch_id"]] = counts.get(r["batch_id"], 0) + 1
    ts = log.groupby("batch_id")["batch_ts"].max().to_dict()
    want = []
    for b, n in counts.items():
        cands = [ts[x] for x in (b - 1, b) if x in ts]
        want.append({"batch_id": b, "rows": n, "last_update": max(cands) if cands else None})
    got = st.changelog_batch_stats(spark, src)
    assert df_bag(got) == bag(want, got.columns)


def test_merges(spark, src, log):
    target = fold(_unique(log))
    source = {r.country for r in shoppers.current_countries(spark, src).collect()}
    cols = ["country", "total", "orders_count"]
    ins = as_rows(target) + [{"country": c, "total": 0, "orders_count": 0} for c in source - set(target)]
    assert df_bag(st.merge_insert_missing_countries(spark, src)) == bag(ins, cols)
    dele = [r for r in as_rows(target) if r["country"] in source]
    assert df_bag(st.merge_delete_stale_countries(spark, src)) == bag(dele, cols)
    changes = [{"row_kind": "-D", **r} for r in as_rows(target) if r["country"] not in source] + [
        {"row_kind": "+I", "country": c, "total": 0, "orders_count": 0} for c in source - set(target)
    ]
    assert df_bag(st.merge_changes(spark, src)) == bag(changes, ["row_kind", *cols])
    after = st.country_sales_reconcile_merge(spark, src)
    assert df_bag(after) == bag(dele + [{"country": c, "total": 0, "orders_count": 0} for c in source - set(target)], cols)


def test_reconcile_is_idempotent(spark, src):
    log = st.read_table(spark, src, "country_sales_log")
    source = shoppers.current_countries(spark, src)
    written, _ = st.reconcile(log, source)
    again, after = st.reconcile(log.unionByName(written), source)
    assert again.count() == 0
    assert {r.country for r in after.collect()} == {r.country for r in source.collect()}


def test_readers(spark, src, log, positions):
    rows = _unique(log)
    first = min(r["batch_id"] for r in rows)
    want_read, want_lag = [], []
    for p in positions.to_dict("records"):
        start = first if p["next_batch_id"] is None else p["next_batch_id"]
        mine = [r for r in rows if r["batch_id"] >= start]
        if p["table_name"] == "country_sales_log":
            want_read += [{"consumer_id": p["consumer_id"], **r} for r in mine]
            want_lag.append({**p, "pending_commits": len({r["batch_id"] for r in mine}), "pending_rows": len(mine)})
        else:
            want_lag.append({**p, "pending_commits": None, "pending_rows": None})
    got = st.consumer_resume_read(spark, src)
    assert df_bag(got) == bag(want_read, got.columns)
    lag = st.consumer_lag(spark, src)
    assert df_bag(lag) == bag(want_lag, lag.columns)


def _eligible(log: pd.DataFrame, positions: pd.DataFrame, ttl: int) -> list[dict]:
    commits = log.groupby("batch_id")["batch_ts"].max().reset_index().sort_values("batch_id", ascending=False)
    now = log["batch_ts"].max()
    holds = [p for p, t in zip(positions["next_batch_id"], positions["table_name"]) if t == "country_sales_log" and p is not None]
    out = []
    for rank, (b, ts) in enumerate(zip(commits["batch_id"], commits["batch_ts"]), start=1):
        ok = rank > 5 or (rank > 1 and now - ts > timedelta(seconds=ttl))
        if ok and all(b < h for h in holds):
            out.append({"batch_id": b, "batch_ts": ts})
    return sorted(out, key=lambda r: r["batch_id"])


def test_retention(spark, src, log, positions):
    elig = _eligible(log, positions, 60)
    cols = ["batch_id", "batch_ts"]
    assert df_bag(st.expire_country_sales_history(spark, src)) == bag(elig[:100], cols)
    assert df_bag(st.expire_history_until_stable(spark, src)) == bag(elig, cols)
    kept = st.retained_country_sales(spark, src)
    rows = _unique(log)
    # Laws: the current state is unchanged, and so is every version from the last expired one.
    assert df_bag(st.summing_state(kept)) == bag(as_rows(fold(rows)), ["country", "total", "orders_count"])
    if elig[:100]:
        m = elig[:100][-1]["batch_id"]
        assert df_bag(st.summing_state(kept, m)) == bag(as_rows(fold(rows, m)), ["country", "total", "orders_count"])
        base = kept.where(f"batch_id <= {m}")
        assert base.where("row_kind != '+I'").count() == 0
        min_kept = kept.where(f"batch_id > {m}").agg({"seq": "min"}).collect()[0][0]
        if min_kept is not None:
            assert base.agg({"seq": "max"}).collect()[0][0] < min_kept
    assert kept.select("seq").distinct().count() == kept.count()


def test_compact(spark, src, log):
    got = st.country_sales_compact(spark, src)
    assert df_bag(got) == bag(as_rows(fold(_unique(log))), ["country", "total", "orders_count"])


def test_a_merge_is_written_once(spark, src, tmp_path):
    table = st.stored_sales_table(spark, src, str(tmp_path / "table"))
    source = shoppers.current_countries(spark, src)
    expected = st.merge_changes(spark, src).count()
    before = table.read().count()
    assert st.merge_into_sales_table(table, source) == expected
    assert st.merge_into_sales_table(table, source) == 0
    assert table.read().count() == before + expected


def test_a_reader_goes_on_from_its_saved_position(spark, src, tmp_path):
    log = st.read_table(spark, src, "country_sales_log")
    positions = st.ReaderPositions(spark, str(tmp_path / "positions"))
    positions.saved.adopt(os.path.join(src, "consumer_positions.parquet"))
    columns = ["consumer_id", "table_name", "next_batch_id"]
    start = df_bag(positions.current(), columns)
    read = []

    def fail(rows):
        raise ConnectionError("the reader stops before its rows are safe")

    with pytest.raises(ConnectionError):
        st.catch_up(log, positions, fail)
    assert df_bag(positions.current(), columns) == start
    half = log.selectExpr("percentile(batch_id, 0.5)").first()[0]
    for part in (log.where(f"batch_id <= {half}"), log, log):
        st.catch_up(part, positions, lambda rows: read.append(df_bag(rows)))
    # Nothing is skipped or read twice, and the last run had nothing to read.
    want = st.resume_reads(log, st.read_table(spark, src, "consumer_positions"))
    assert read[0] + read[1] == df_bag(want) and not read[2]
    assert df_bag(positions.current(), columns) == df_bag(st.consumer_positions_saved(spark, src), columns)
