"""Comparison helpers: DataFrames and row lists as sorted bags of tuples."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows, columns) -> Counter:
    out = Counter()
    for r in rows:
        if isinstance(r, dict):
            out[tuple(_norm(r.get(c)) for c in columns)] += 1
        else:
            out[tuple(_norm(getattr(r, c)) for c in columns)] += 1
    return out


def df_bag(df, columns=None) -> Counter:
    columns = columns or df.columns
    return bag((r.asDict() for r in df.select(*columns).collect()), columns)


def read_pd(path: str) -> pd.DataFrame:
    """A small Parquet table as pandas, timestamps naive UTC, missing values as None."""
    df = pd.read_parquet(path)
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df.astype(object).where(df.notna(), None)
