"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _cell(v) -> str:
    if v is None or v is pd.NaT or v is pd.NA:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        if v.is_integer():
            return str(int(v))
        return repr(round(v, 9))
    if isinstance(v, decimal.Decimal):
        return _cell(float(v))
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return "NULL"
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if hasattr(v, "item"):
        return _cell(v.item())
    return str(v)


def normalise(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False, name=None)]
    return sorted(rows)


def diff(expected: pd.DataFrame, got: pd.DataFrame, limit: int = 5) -> str | None:
    """None when equal as multisets of rows with the same columns, else a
    short description of the first differences."""
    if list(expected.columns) != list(got.columns):
        return f"columns differ: {list(expected.columns)} vs {list(got.columns)}"
    a, b = normalise(expected), normalise(got)
    if a == b:
        return None
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    missing = list((ca - cb).elements())[:limit]
    extra = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; missing {missing}; unexpected {extra}"
