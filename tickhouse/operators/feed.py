"""The alert feed: newest logged alerts and their dashboard text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.expressions import clock_text, fixed_text, shortest_text, upper_first

LOG_COLUMNS = ("_id", "coin_id", "avg_price", "min_price", "max_price", "volatility", "timestamp")
FEED_COLUMNS = ("_id", "coin_label", "vol_label", "time_label", "avg_label", "max_label")


def recent_alerts(alert_log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest logged alerts across all coins, ties to the smaller id, ``position`` from 1.

    A global top-n: Spark keeps ``n`` rows per task before the single final merge.
    """
    order = [F.col("timestamp").desc_nulls_last(), F.col("_id").asc_nulls_last()]
    top = alert_log.select(*LOG_COLUMNS).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w))


def alert_feed(alerts: DataFrame, tz: str = "America/Sao_Paulo") -> DataFrame:
    """Feed rows: coin label, ``1.98% Vol``, local ``HH:mm:ss`` and ``$`` prices.

    Prices use 4 decimals when the average is below 1, else 2, without separators; the sign of a negative price follows the ``$``.
    """
    places = F.when(F.col("avg_price") < 1, F.lit(4)).otherwise(F.lit(2))

    def price(c: str):
        text = F.when(places == 4, fixed_text(c, 4)).otherwise(fixed_text(c, 2))
        return F.concat(F.lit("$"), text)

    vol = F.col("volatility")
    extra = [c for c in alerts.columns if c == "position"]
    return alerts.select(
        "_id",
        *extra,
        upper_first("coin_id").alias("coin_label"),
        F.when(vol.isNotNull(), F.concat(shortest_text(vol), F.lit("% Vol"))).alias("vol_label"),
        clock_text("timestamp", tz).alias("time_label"),
        price("avg_price").alias("avg_label"),
        price("max_price").alias("max_label"),
    )


def alert_feed_recent(alert_log: DataFrame, n: int = 20, tz: str = "America/Sao_Paulo") -> DataFrame:
    """The dashboard's alert panel: the newest ``n`` alerts, formatted, with their position."""
    return alert_feed(recent_alerts(alert_log, n), tz)
