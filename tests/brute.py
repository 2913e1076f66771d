"""Slow, obviously-correct Python versions of the shopper and order jobs, for small inputs.

Each function follows the definitions literally (scan every instant, every row) so that the
Spark jobs, which reach the same answers with running aggregates, can be checked against them.
"""

from __future__ import annotations

import json
from datetime import timedelta

import pandas as pd

VALUES = ("name", "country", "postal_code")


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def _image(v):
    if not isinstance(v, dict) or not _is_int(v.get("id")):
        return None
    out = {"id": v["id"]}
    for f in VALUES:
        x = v.get(f)
        out[f] = x if (x is None or isinstance(x, str)) else json.dumps(x, separators=(",", ":"))
    return out


def decode(cdc: pd.DataFrame) -> tuple[list[dict], list[dict]]:
    """(change rows, rejects) of the captured records, one record per distinct pos."""
    rows, rejects = [], []
    for r in cdc.drop_duplicates("pos").itertuples(index=False):
        rec = None
        if r.payload is not None:
            try:
                rec = json.loads(r.payload)
            except ValueError:
                rec = None
        op = rec.get("op") if isinstance(rec, dict) else None
        before = _image(rec.get("before")) if isinstance(rec, dict) else None
        after = _image(rec.get("after")) if isinstance(rec, dict) else None
        ok = op in ("r", "c", "u", "d") and (after is not None or op == "d") and (before is not None or op in ("r", "c"))
        if not ok:
            rejects.append({"pos": r.pos, "arrived_at": r.arrived_at, "payload": r.payload})
            continue
        base = {"pos": r.pos, "arrived_at": r.arrived_at}
        p = r.pos
        if op in ("r", "c"):
            rows.append({**base, "seq": 2 * p + 1, "row_kind": "+I", **after})
        elif op == "d":
            rows.append({**base, "seq": 2 * p, "row_kind": "-D", **before})
        elif before["id"] == after["id"]:
            rows.append({**base, "seq": 2 * p, "row_kind": "-U", **before})
            rows.append({**base, "seq": 2 * p + 1, "row_kind": "+U", **after})
        else:
            rows.append({**base, "seq": 2 * p, "row_kind": "-D", **before})
            rows.append({**base, "seq": 2 * p + 1, "row_kind": "+I", **after})
    return rows, rejects


def change_rows(snapshot: pd.DataFrame, cdc: pd.DataFrame) -> list[dict]:
    snap = [
        {"pos": None, "arrived_at": None, "seq": 0, "row_kind": "+I", "id": r.id, **{f: getattr(r, f) for f in VALUES}}
        for r in snapshot.itertuples(index=False)
    ]
    return snap + decode(cdc)[0]


def visible(rows: list[dict], t) -> dict[int, tuple]:
    """The table at instant ``t`` (None = only the snapshot; pd.Timestamp.max = everything)."""
    best: dict[int, dict] = {}
    for r in rows:
        if r["arrived_at"] is not None and (t is None or r["arrived_at"] > t):
            continue
        cur = best.get(r["id"])
        if cur is None or r["seq"] > cur["seq"]:
            best[r["id"]] = r
    return {k: tuple(v[f] for f in VALUES) for k, v in best.items() if v["row_kind"] in ("+I", "+U")}


def versions(rows: list[dict]) -> list[dict]:
    instants = sorted({r["arrived_at"] for r in rows if r["arrived_at"] is not None})
    out: list[dict] = []
    open_: dict[int, dict] = {}
    for t in [None, *instants]:
        state = visible(rows, t)
        for k in list(open_):
            if state.get(k) != open_[k]["vals"]:
                v = open_.pop(k)
                out.append({"id": k, **dict(zip(VALUES, v["vals"])), "valid_from": v["from"], "valid_to": t})
        for k, vals in state.items():
            if k not in open_:
                open_[k] = {"vals": vals, "from": t}
    for k, v in open_.items():
        out.append({"id": k, **dict(zip(VALUES, v["vals"])), "valid_from": v["from"], "valid_to": None})
    return out


def _version_at(vers_by_id: dict[int, list[dict]], k, t):
    for v in vers_by_id.get(k, []):
        if (v["valid_from"] is None or v["valid_from"] <= t) and (v["valid_to"] is None or t < v["valid_to"]):
            return v
    return None


def lookups(orders: pd.DataFrame, vers: list[dict], wait_seconds: int = 599):
    """(as-of matches, retry matches with matched_at, unmatched rows) of every order row."""
    by_id: dict[int, list[dict]] = {}
    for v in vers:
        by_id.setdefault(v["id"], []).append(v)
    wait = timedelta(seconds=wait_seconds)
    asof, retry, unmatched = [], [], []
    for o in orders.itertuples(index=False):
        base = {"order_id": o.order_id, "total": o.total, "customer_id": o.customer_id, "proc_time": o.proc_time}
        if pd.isna(o.customer_id):
            unmatched.append(base)
            continue
        k = int(o.customer_id)
        v = _version_at(by_id, k, o.proc_time)
        if v is not None:
            vals = {f: v[f] for f in VALUES}
            asof.append({**base, **vals})
            retry.append({**base, **vals, "matched_at": o.proc_time})
            continue
        starts = [
            x for x in by_id.get(k, []) if x["valid_from"] is not None and o.proc_time < x["valid_from"] <= o.proc_time + wait
        ]
        if starts:
            x = min(starts, key=lambda x: x["valid_from"])
            retry.append({**base, **{f: x[f] for f in VALUES}, "matched_at": x["valid_from"]})
        else:
            unmatched.append(base)
    return asof, retry, unmatched
