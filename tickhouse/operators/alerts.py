"""The volatility alert rule, applied to newest windows, to all history and to poll instants.

The rule, in order, on one window of a watched coin:

1. no window at all: ``no_data``;
2. ``as_of - window_end > max_lag_s``: ``stale`` (a lag of exactly ``max_lag_s`` is fresh);
3. volatility (range over average, percent, rounded to 2 places) with ``abs`` strictly above
   the threshold: ``alert``; null or NaN volatility never fires;
4. otherwise ``quiet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.coins import (
    DEFAULT_THRESHOLD,
    DEFAULT_WATCHLIST_ID,
    FOUR_DECIMAL_COINS,
    MAX_LAG_S,
    WORKER_THRESHOLD,
)
from tickhouse.functions.expressions import capitalize, fixed_text
from tickhouse.operators.metrics import FLAT_COLUMNS, volatility, with_volatility
from tickhouse.operators.series import DAY_S, with_neighbour
from tickhouse.operators.watchlists import filter_coins, watchlist_pairs

AsOf = float | int | Column | None

ALERT_COLUMNS = FLAT_COLUMNS + ("volatility", "content")


def now_epoch() -> Column:
    """The current time in epoch seconds (one instant per query or micro-batch)."""
    return F.current_timestamp().cast("double")


def greatest_window_end(metrics: DataFrame) -> Column:
    """The greatest ``window_end`` of flat Gold, as a scalar subquery usable in any plan."""
    return metrics.select(F.max("window_end")).scalar()


def as_of_column(as_of: AsOf) -> Column:
    """The evaluation time in epoch seconds; the current time when ``as_of`` is None."""
    if as_of is None:
        return now_epoch()
    if isinstance(as_of, Column):
        return as_of.cast("double")
    return F.lit(float(as_of))


def fires(vol: Column, threshold: float) -> Column:
    """True when ``abs(vol)`` is strictly above ``threshold``; false for null and NaN."""
    return F.coalesce(~F.isnan(vol) & (F.abs(vol) > F.lit(float(threshold))), F.lit(False))


def fresh_only(metrics: DataFrame, as_of: AsOf = None, max_lag_s: float = MAX_LAG_S) -> DataFrame:
    """Rows whose window ended at most ``max_lag_s`` seconds before ``as_of``; negative lags are fresh."""
    lag = as_of_column(as_of) - F.col("window_end")
    return metrics.where(lag <= F.lit(float(max_lag_s)))


def volatile_only(metrics: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows whose rounded volatility is strictly above ``threshold`` in absolute value."""
    return metrics.where(fires(F.col("volatility"), threshold))


def judge_watchlists(
    latest: DataFrame,
    watchlists: DataFrame,
    as_of: AsOf = None,
    threshold: float = WORKER_THRESHOLD,
    max_lag_s: float = MAX_LAG_S,
) -> DataFrame:
    """:func:`watchlist_status` with the judged window's start and prices beside each status."""
    pairs = watchlist_pairs(watchlists)
    joined = pairs.join(latest, "coin_id", "left")
    vol = volatility(F.col("avg_price"), F.col("min_price"), F.col("max_price"))
    lag = as_of_column(as_of) - F.col("window_end")
    has_row = F.col("window_start").isNotNull()
    status = (
        F.when(~has_row, F.lit("no_data"))
        .when(lag > F.lit(float(max_lag_s)), F.lit("stale"))
        .when(fires(vol, threshold), F.lit("alert"))
        .otherwise(F.lit("quiet"))
    )
    return joined.select(
        "watchlist_id",
        "coin_id",
        status.alias("status"),
        "window_end",
        F.when(has_row, lag).alias("lag_s"),
        F.when(has_row, vol).alias("volatility"),
        "window_start",
        "avg_price",
        "min_price",
        "max_price",
    )


def watchlist_status(
    latest: DataFrame,
    watchlists: DataFrame,
    as_of: AsOf = None,
    threshold: float = WORKER_THRESHOLD,
    max_lag_s: float = MAX_LAG_S,
) -> DataFrame:
    """One evaluation pass: every (watchlist, coin) listed, judged on the coin's newest window.

    ``latest`` holds one newest window per coin (:func:`latest_metrics`). Coin ids match
    exactly. ``window_end``, ``lag_s`` and ``volatility`` are null for ``no_data``.
    """
    judged = judge_watchlists(latest, watchlists, as_of, threshold, max_lag_s)
    return judged.select("watchlist_id", "coin_id", "status", "window_end", "lag_s", "volatility")


def message_content(
    coin_id: Column, avg: Column, low: Column, high: Column, vol: Column,
    four_decimal_coins=FOUR_DECIMAL_COINS,
) -> Column:
    """The five-line chat message of one alert, lines joined by newlines, none at the end."""
    small = F.lower(coin_id).isin(*four_decimal_coins)

    def price(c: Column) -> Column:
        return F.when(small, fixed_text(c, 4)).otherwise(fixed_text(c, 2))

    marker = F.when(vol > 0, F.lit("📈")).otherwise(F.lit("📉"))
    return F.concat(
        F.lit("🚨 **"), capitalize(coin_id), F.lit(" Volatility Alert!** "), marker,
        F.lit("\n**Average Price:** $"), price(avg),
        F.lit("\n**Min Price:** $"), price(low),
        F.lit("\n**Max Price:** $"), price(high),
        F.lit("\n**Change:** "), fixed_text(vol, 2), F.lit("% in the last minute!"),
    )


def alert_messages(alerts: DataFrame, four_decimal_coins=FOUR_DECIMAL_COINS) -> DataFrame:
    """Alerts with their chat ``content`` and JSON ``payload`` (``{"content": ...}``)."""
    content = message_content(
        F.col("coin_id"), F.col("avg_price"), F.col("min_price"), F.col("max_price"),
        F.col("volatility"), four_decimal_coins,
    )
    with_content = alerts.withColumn("content", content)
    return with_content.withColumn(
        "payload", F.to_json(F.struct(F.col("content").alias("content")))
    )


def alert_backtest(
    metrics: DataFrame,
    watchlists: DataFrame,
    threshold: float = WORKER_THRESHOLD,
    watchlist_id: int = DEFAULT_WATCHLIST_ID,
) -> DataFrame:
    """Every window of a watched coin whose volatility passes the threshold, with its message.

    No freshness test: each stored window is judged exactly once.
    """
    watched = filter_coins(metrics, watchlists, watchlist_id)
    judged = volatile_only(with_volatility(watched), threshold)
    return alert_messages(judged).select(*ALERT_COLUMNS)


def watchlist_alert_backtest(
    metrics: DataFrame, watchlists: DataFrame, threshold: float = WORKER_THRESHOLD
) -> DataFrame:
    """The alerts of :func:`alert_backtest` for every watchlist, each window under each list with its coin.

    Windows are judged and worded once, before they meet the watchlists. The shuffle sees to that: without it
    Spark would word each window anew for every list. It also spreads a coin that many lists follow.
    """
    pairs = watchlist_pairs(watchlists)
    watched = filter_coins(metrics, pairs, None)
    fired = alert_messages(volatile_only(with_volatility(watched), threshold)).select(*ALERT_COLUMNS)
    fired = fired.repartition("coin_id", "window_start")
    return pairs.join(fired, "coin_id").select("watchlist_id", *ALERT_COLUMNS)


def alert_poll_history(
    metrics: DataFrame,
    watchlists: DataFrame,
    threshold: float = WORKER_THRESHOLD,
    poll_s: int = 60,
    max_lag_s: float = MAX_LAG_S,
    delay_s: float = 30,
    watchlist_id: int = DEFAULT_WATCHLIST_ID,
    bucket_s: float = DAY_S,
) -> DataFrame:
    """What a worker polling every ``poll_s`` seconds would have fired over stored Gold.

    Polls happen at multiples of ``poll_s`` from the epoch; a window is visible from
    ``window_end + delay_s``. At each poll a coin's current window is its newest visible
    one, so a window is current from its own visibility until the next window's. Each
    poll in that span within ``max_lag_s`` of the window's end is one row when the window
    is volatile: a window can fire several times, and one replaced before any poll never.
    Each window yields at most ``max_lag_s / poll_s + 1`` rows.
    """
    watched = filter_coins(metrics, watchlists, watchlist_id)
    series = with_neighbour(
        watched, "coin_id", "window_start", {"next_end": "window_end"}, "next", bucket_s
    )
    judged = volatile_only(with_volatility(series), threshold)
    poll = F.lit(int(poll_s)).cast("bigint")
    visible = F.col("window_end") + F.lit(float(delay_s))
    first_poll = F.ceil(visible / poll) * poll
    last_fresh = F.floor((F.col("window_end") + F.lit(float(max_lag_s))) / poll) * poll
    superseded = F.col("next_end") + F.lit(float(delay_s))
    last_current = F.ceil(superseded / poll) * poll - poll
    last_poll = F.when(F.col("has_next"), F.least(last_fresh, last_current)).otherwise(last_fresh)
    polls = F.when(
        first_poll <= last_poll, F.sequence(first_poll, last_poll, poll)
    ).otherwise(F.array().cast("array<bigint>"))
    fired = judged.select("coin_id", F.explode(polls).alias("poll_at"), "window_start", "volatility")
    return fired.select(
        "coin_id", F.col("poll_at").cast("double").alias("poll_at"), "window_start", "volatility"
    )
