"""Comparing a Spark result with expected rows as multisets, tolerant of float rounding."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("tick_records", "snapshots", "alert_log", "coins", "watchlists")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table of ``data_dir`` registered as a view of its name."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if isinstance(v, (int, str, bool)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def spark_rows(df, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in row) for row in df.collect())


def duck_rows(con, sql: str, digits: int = 12) -> Counter:
    cur = con.execute(sql)
    return Counter(tuple(_norm(x, digits) for x in row) for row in cur.fetchall())


def _close(a, b, rel: float = 1e-9) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x == y:
            continue
        if isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y, rel):
                return False
            continue
        if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if abs(x - y) <= rel * max(abs(x), abs(y), 1e-300):
                continue
        return False
    return True


def diff(actual: Counter, expected: Counter, limit: int = 5, rel: float = 1e-9) -> str:
    """Empty when equal as multisets (floats within ``rel``); else a short description."""
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    unmatched = []
    if len(extra) > 2000:
        unmatched, extra = extra, []
    for row in extra:
        for i, other in enumerate(missing):
            if _close(row, other, rel):
                del missing[i]
                break
        else:
            unmatched.append(row)
    if not unmatched and not missing:
        return ""
    return (
        f"{sum(actual.values())} rows vs {sum(expected.values())} expected; "
        f"unexpected {unmatched[:limit]}; missing {missing[:limit]}"
    )
