"""Market views over Gold: the overview table, what followed past alerts, and coins that move together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.operators.alerts import AsOf, as_of_column, greatest_window_end
from tickhouse.operators.watchlists import watchlist_pairs, with_coin_info

DAY_S, HOUR_S = 86400, 3600


def _is_number(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def market_overview(metrics: DataFrame, silver: DataFrame, coins: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Every coin traded in the day before ``as_of``: price, change, high, low and volume, with its name.

    ``as_of`` defaults to the greatest window end. All look-ups of a coin's newest window before some time
    are aggregates over the same rows, so each task sends one row per coin, however long the history.
    The volume is the newest one that any tick before ``as_of`` reports.
    """
    now = greatest_window_end(metrics) if as_of is None else as_of_column(as_of)
    rows = metrics.withColumn("now", now).where((F.col("window_end") <= F.col("now")) & _is_number("avg_price") & F.col("coin_id").isNotNull())
    today = F.col("window_end") > F.col("now") - DAY_S
    prices = rows.groupBy("coin_id").agg(
        F.max_by("avg_price", F.when(today, F.col("window_end"))).alias("price"),
        F.max_by("avg_price", F.when(~today, F.col("window_end"))).alias("before"),
        F.max(F.when(today, F.col("max_price"))).alias("high_24h"),
        F.min(F.when(today, F.col("min_price"))).alias("low_24h"),
    )
    traded = silver.where(_is_number("volume_24h") & F.col("coin_id").isNotNull() & (F.col("api_timestamp").cast("double") < now))
    newest = F.max(F.struct("api_timestamp", "volume_24h"))["volume_24h"]
    volumes = traded.groupBy("coin_id").agg(newest.alias("volume_24h"))
    found = with_coin_info(prices.where("price IS NOT NULL").join(volumes, "coin_id", "left"), coins)
    change = F.try_divide(F.col("price") - F.col("before"), F.col("before")) * 100
    return found.select("coin_id", "name", "symbol", "price", change.alias("change_24h_pct"), "high_24h", "low_24h", "volume_24h")


def alert_outcomes(log: DataFrame, metrics: DataFrame, horizon_s: int = HOUR_S) -> DataFrame:
    """How far each logged alert's coin moved in the ``horizon_s`` seconds after it.

    Windows count that start at or after the alert and end within the horizon. Time is cut into
    buckets as long as the horizon, so that an alert meets the windows of its coin in two of them only, and a
    coin's history spreads over many tasks.
    """
    at = F.col("timestamp").cast("double")
    first = F.floor(at / horizon_s)
    alerts = log.select("_id", "coin_id", "timestamp", "volatility", "avg_price", at.alias("at"), F.explode(F.array(first, first + 1)).alias("bucket"))
    rows = metrics.where(_is_number("avg_price")).select(
        F.col("coin_id").alias("coin"), F.floor(F.col("window_start") / horizon_s).alias("slot"),
        "window_start", "window_end", F.col("avg_price").alias("price"), "max_price", "min_price",
    )
    inside = (F.col("window_start") >= F.col("at")) & (F.col("window_end") <= F.col("at") + horizon_s)
    followed = alerts.join(rows, (F.col("coin_id") == F.col("coin")) & (F.col("bucket") == F.col("slot")) & inside, "left")
    judged = followed.groupBy("_id", "coin_id", "timestamp", "volatility", "avg_price").agg(
        F.count("window_start").alias("windows"),
        F.max_by("price", "window_start").alias("after_price"),
        F.max("max_price").alias("high_after"),
        F.min("min_price").alias("low_after"),
    )
    change = F.try_divide(F.col("after_price") - F.col("avg_price"), F.col("avg_price")) * 100
    return judged.select(
        "_id", "coin_id", "timestamp", "volatility", "windows", "after_price", "high_after", "low_after",
        F.when(~F.isnan("avg_price"), change).alias("change_pct"),
    )


def hourly_returns(metrics: DataFrame) -> DataFrame:
    """Each coin's return by UTC hour: the hour's last price over that of the hour before, minus 1.

    Hours without a price, and those that follow one, have no return.
    """
    priced = metrics.where(F.col("coin_id").isNotNull() & _is_number("avg_price") & (F.col("avg_price") != 0))
    hour = F.floor(F.col("window_start") / HOUR_S).alias("hour")
    hours = priced.groupBy("coin_id", hour).agg(F.max_by("avg_price", "window_start").alias("price"))
    series = Window.partitionBy("coin_id").orderBy("hour")
    before = hours.select("*", F.lag("hour").over(series).alias("last_hour"), F.lag("price").over(series).alias("last_price"))
    return before.where("last_hour = hour - 1").select("coin_id", "hour", (F.col("price") / F.col("last_price") - 1).alias("change"))


def watchlist_correlations(metrics: DataFrame, watchlists: DataFrame) -> DataFrame:
    """For any two coins on a common watchlist, how their hourly returns correlate over all history.

    Pairs come from the lists alone, and returns are only paired within an hour.
    """
    listed = watchlist_pairs(watchlists)
    other = listed.select("watchlist_id", F.col("coin_id").alias("coin_b"))
    pairs = listed.withColumnRenamed("coin_id", "coin_a").join(other, "watchlist_id").where("coin_a < coin_b").select("coin_a", "coin_b").distinct()
    returns = hourly_returns(metrics)
    side = lambda x: returns.select(F.col("coin_id").alias(f"coin_{x}"), "hour", F.col("change").alias(x))
    both = pairs.join(side("a"), "coin_a").join(side("b"), ["coin_b", "hour"])
    # Spark's own corr fails where one side never varies.
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    measured = both.groupBy("coin_a", "coin_b").agg(F.count("*").alias("hours"), F.when(varied, correlation).alias("correlation"))
    return pairs.join(measured, ["coin_a", "coin_b"], "left").select("coin_a", "coin_b", F.coalesce("hours", F.lit(0)).alias("hours"), "correlation")


def alert_thresholds(judged: DataFrame, alerts_per_day: float, current: float) -> DataFrame:
    """For each coin, the lowest volatility threshold at which it fires no more than ``alerts_per_day``.

    ``judged`` is flat Gold with volatility. Windows are counted by volatility first, which has two decimals, so
    that a coin's long history becomes a short list. ``alerts`` and ``alerts_now`` count the windows that fire
    at the new threshold and at the ``current`` one. A coin that fires rarely enough anyway gets 0.
    """
    days = (F.max("window_end") - F.min("window_start")) / DAY_S
    budget = judged.select(F.floor(days * alerts_per_day)).scalar()
    rows = judged.where(F.col("coin_id").isNotNull() & _is_number("volatility"))
    levels = rows.groupBy("coin_id", F.abs("volatility").alias("level")).agg(F.count("*").alias("n")).withColumn("budget", budget)
    reached = F.sum("n").over(Window.partitionBy("coin_id").orderBy(F.desc("level")))
    levels = levels.withColumn("reached", reached).withColumn("above", F.col("reached") - F.col("n"))
    # At the highest level that more windows reach than may fire, only those above it do.
    over = F.col("reached") > F.col("budget")
    return levels.groupBy("coin_id").agg(
        F.sum("n").alias("windows"),
        F.coalesce(F.max(F.when(over, F.col("level"))), F.lit(0.0)).alias("threshold"),
        F.coalesce(F.min(F.when(over, F.col("above"))), F.sum(F.when(F.col("level") > 0, F.col("n"))), F.lit(0)).alias("alerts"),
        F.coalesce(F.sum(F.when(F.col("level") > current, F.col("n"))), F.lit(0)).alias("alerts_now"),
    )


def price_outliers(silver: DataFrame, limit_pct: float = 2, min_ticks: int = 5) -> DataFrame:
    """Ticks more than ``limit_pct`` percent off their coin's median price in the same UTC hour.

    A tick sent again counts once. Hours with fewer than ``min_ticks`` ticks, or a median of 0 or less, are not
    judged. The longest history spreads over its hours.
    """
    ticks = silver.where(F.col("coin_id").isNotNull() & F.col("api_timestamp").isNotNull() & _is_number("price"))
    ticks = ticks.select("coin_id", "api_timestamp", "price").distinct()
    ticks = ticks.withColumn("hour", F.floor(F.unix_micros("api_timestamp") / (HOUR_S * 1_000_000)))
    usual = ticks.groupBy("coin_id", "hour").agg(F.median("price").alias("usual_price"), F.count("*").alias("n"))
    judged = ticks.join(usual.where((F.col("n") >= min_ticks) & (F.col("usual_price") > 0)), ["coin_id", "hour"])
    deviation = (F.col("price") - F.col("usual_price")) / F.col("usual_price") * 100
    return judged.select("coin_id", "api_timestamp", "price", "usual_price", deviation.alias("deviation_pct")).where(F.abs("deviation_pct") > limit_pct)
