"""Repair of stored Gold: windows whose ticks arrived after they were closed, or never arrived at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.expressions import event_time
from tickhouse.operators.ingest import parse_ticks
from tickhouse.operators.metrics import FLAT_COLUMNS, flatten_windows, window_metrics
from tickhouse.session import run_dir
from tickhouse.sources.versions import read_days, replace_days

GOLD_FLAT = "window_start double, window_end double, coin_id string, avg_price double, min_price double, max_price double"
WINDOW_S = 60


def arrived_ticks(records: DataFrame) -> DataFrame:
    """Every message's tick with its broker time, ``arrived_at``."""
    staged = records.select("partition", "offset", F.col("timestamp").alias("arrived_at"), "value")
    parsed = parse_ticks(staged, keep=("partition", "offset", "arrived_at"))
    return parsed.select("partition", "offset", "coin_id", "price", event_time("epoch_s").alias("api_timestamp"), "arrived_at")


def window_start_us(ts: str = "api_timestamp") -> Column:
    """The start, in microseconds, of the one-minute window that holds ``ts``."""
    us = F.unix_micros(ts)
    return us - F.pmod(us, F.lit(WINDOW_S * 1_000_000))


def is_late(delay_s: float = 30) -> Column:
    """Whether a tick reached the broker more than ``delay_s`` after its window's end; false without event time."""
    closed = window_start_us() + int((WINDOW_S + delay_s) * 1_000_000)
    return F.coalesce(F.unix_micros("arrived_at") > closed, F.lit(False))


def window_day() -> Column:
    """The UTC day of flat Gold rows, by which stored Gold is split."""
    return F.date_from_unix_date(F.floor(F.col("window_start") / 86400).cast("int"))


def _same_window(a: DataFrame, b: DataFrame) -> Column:
    return (a["window_start"] == b["window_start"]) & a["coin_id"].eqNullSafe(b["coin_id"])


def repair_gold(late: DataFrame, ticks: DataFrame, path: str) -> DataFrame:
    """Recompute the windows that ``late`` ticks belong to, and put them into the Gold table at ``path``.

    ``ticks`` holds all ticks, the late ones included; only those of affected windows are aggregated. The
    table's affected days are written anew, with all other windows of these days as they were, and take
    effect together. Returns one row per affected window with its prices before and after. Running it
    again changes nothing.
    """
    spark = late.sparkSession
    start = (window_start_us() / 1_000_000).alias("window_start")
    hit = late.groupBy(start, "coin_id").agg(F.count("*").alias("late_ticks"))
    placed = ticks.withColumn("window_start", start)
    fresh = flatten_windows(window_metrics(placed.join(hit, _same_window(placed, hit), "left_semi")))

    old = read_days(spark, path, GOLD_FLAT)
    before = old.select("window_start", "coin_id", *[F.col(c).alias(f"old_{c}") for c in FLAT_COLUMNS[3:]], F.lit(True).alias("existed"))
    changes = fresh.join(hit, _same_window(fresh, hit)).select(fresh["*"], "late_ticks")
    report = changes.join(before, _same_window(changes, before), "left").select(
        *[changes[c] for c in FLAT_COLUMNS[:3]], "late_ticks", F.coalesce("existed", F.lit(False)).alias("existed"),
        *[f"old_{c}" for c in FLAT_COLUMNS[3:]], *[changes[c] for c in FLAT_COLUMNS[3:]],
    )
    stored = f"{run_dir(spark, 'gold_repair')}/report"
    report.write.parquet(stored)
    report = spark.read.schema(report.schema).parquet(stored)

    days = report.select(window_day().cast("string").alias("day")).distinct()
    others = old.join(days, "day", "left_semi")
    others = others.join(report, _same_window(others, report), "left_anti").select(*FLAT_COLUMNS)
    replace_days(others.unionByName(report.select(*FLAT_COLUMNS)), path, window_day())
    return report


def fill_gold(ticks: DataFrame, path: str) -> DataFrame:
    """Add the windows that the Gold table at ``path`` lacks, from ``ticks`` of another source.

    Stored windows are never replaced or mixed with these prices. The new windows take effect together.
    Returns the added rows; a second run adds none.
    """
    spark = ticks.sparkSession
    old = read_days(spark, path, GOLD_FLAT)
    offered = flatten_windows(window_metrics(ticks))
    added = offered.join(old, _same_window(offered, old), "left_anti")
    stored = f"{run_dir(spark, 'gold_fill')}/added"
    added.write.parquet(stored)
    added = spark.read.schema(added.schema).parquet(stored)
    days = added.select(window_day().cast("string").alias("day")).distinct()
    others = old.join(days, "day", "left_semi").select(*FLAT_COLUMNS)
    replace_days(others.unionByName(added), path, window_day())
    return added
