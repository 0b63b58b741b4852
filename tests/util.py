"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt
import math

T0 = 1704067200  # 2024-01-01 00:00:00 UTC


def at(seconds: float) -> dt.datetime:
    """T0 plus ``seconds`` as a UTC datetime."""
    return dt.datetime.fromtimestamp(T0 + seconds, tz=dt.timezone.utc)


def gold_rows(spark, rows):
    """Flat Gold from (coin_id, start_s, end_s, avg, min, max) with times relative to T0."""
    data = [(float(T0 + s), float(T0 + e), c, a, lo, hi) for c, s, e, a, lo, hi in rows]
    return spark.createDataFrame(
        data,
        "window_start double, window_end double, coin_id string, avg_price double, "
        "min_price double, max_price double",
    )


def silver_rows(spark, rows):
    """Silver from (coin_id, price, seconds after T0 or None)."""
    data = [(c, p, None, None if s is None else at(s), at(0)) for c, p, s in rows]
    return spark.createDataFrame(
        data,
        "coin_id string, price double, volume_24h double, api_timestamp timestamp, "
        "ingestion_timestamp timestamp",
    )


def same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b
