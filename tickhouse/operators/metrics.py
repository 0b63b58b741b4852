"""Gold: per-coin window metrics, their flat form, volatility and price change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.expressions import epoch_seconds, round_exact
from tickhouse.operators.series import DAY_S, with_neighbour

FLAT_COLUMNS = ("window_start", "window_end", "coin_id", "avg_price", "min_price", "max_price")


# Exact sums use each price's shortest decimal form at this precision.
EXACT_PRICE = "decimal(38,18)"


def _exact_quotient(total: Column, count: Column) -> Column:
    """``total / count`` rounded once to a double; null beyond 14 digits before the point.

    The digits of the total, as a whole number, are divided with at least 25 significant digits. Only the
    text of that quotient becomes a double.
    """
    digits = F.regexp_replace(F.format_number(total, 18), "[,.]", "")
    small = F.abs(total) < 100
    whole = F.concat(digits, F.when(small, F.lit("0" * 12)).otherwise(F.lit(""))).try_cast("decimal(38,0)")
    quotient = F.try_divide(whole, count.cast("decimal(20,0)")).cast("string")
    return F.concat(quotient, F.when(small, F.lit("E-30")).otherwise(F.lit("E-18"))).try_cast("double")


def mean_price(price: Column) -> Column:
    """The exact mean of the non-null prices, rounded once, in whatever order they are added.

    Each price counts with its shortest decimal form. With a NaN or infinite price, or one that has more
    than 18 decimals or 20 digits before the point, it is the plain double mean, whose last digit can
    depend on the order.
    """
    decimal = price.try_cast(EXACT_PRICE)
    exact = F.when(decimal.cast("double") == price, decimal)
    total, count = F.try_sum(exact), F.count(exact)
    mean = F.coalesce(_exact_quotient(total, count), F.try_divide(total.cast("double"), count))
    return F.when(count == F.count(price), mean).otherwise(F.avg(price))


def window_metrics(
    silver: DataFrame, duration: str = "1 minute", time_col: str = "api_timestamp"
) -> DataFrame:
    """Average, maximum and minimum price per coin per tumbling event-time window.

    Windows are ``[start, end)`` and aligned to the epoch; rows without event time are
    dropped and a null coin is a group of its own. Nulls are ignored, NaN ranks above
    every number (see :func:`mean_price` for the average). The aggregation is partial
    before the shuffle, and the shuffle key is (window, coin), so a coin with many ticks
    still spreads over many tasks.
    """
    price = F.col("price")
    return (
        silver.where(F.col(time_col).isNotNull())
        .groupBy(F.window(time_col, duration).alias("window"), F.col("coin_id"))
        .agg(
            mean_price(price).alias("avg_price"),
            F.max(price).alias("max_price"),
            F.min(price).alias("min_price"),
        )
    )


def flatten_windows(gold: DataFrame, epoch: bool = True) -> DataFrame:
    """Gold with ``window_start`` and ``window_end`` in place of the window struct, min before max.

    The bounds are epoch seconds (doubles), or timestamps with ``epoch=False``.
    """

    def bound(field: str) -> Column:
        c = F.col(f"window.{field}")
        return epoch_seconds(c) if epoch else c

    return gold.select(
        bound("start").alias("window_start"),
        bound("end").alias("window_end"),
        "coin_id",
        "avg_price",
        "min_price",
        "max_price",
    )


def volatility(avg: Column, low: Column, high: Column, base: str = "avg") -> Column:
    """Price range as a percent, rounded to 2 places as Python's ``round`` does.

    ``base="avg"``: ``((high - low) / avg) * 100``, and 0.0 when the average is 0.
    ``base="min"``: ``((high - low) / low) * 100``, null when the minimum is 0.
    Null when a price is null, NaN when one is NaN.
    """
    if base == "avg":
        raw = F.try_divide(high - low, avg) * F.lit(100.0)
        return F.when(avg == 0, F.lit(0.0)).otherwise(round_exact(raw, 2))
    if base == "min":
        raw = F.try_divide(high - low, low) * F.lit(100.0)
        return round_exact(raw, 2)
    raise ValueError("base must be 'avg' or 'min'")


def with_volatility(metrics: DataFrame, base: str = "avg") -> DataFrame:
    """Flat Gold rows with ``volatility`` added (see :func:`volatility`).

    The unrounded ratio is projected first, so the rounding reads it instead of
    recomputing it in each of its branches.
    """
    avg, low, high = F.col("avg_price"), F.col("min_price"), F.col("max_price")
    divisor = avg if base == "avg" else low
    if base not in ("avg", "min"):
        raise ValueError("base must be 'avg' or 'min'")
    staged = metrics.withColumn("__ratio", F.try_divide(high - low, divisor) * F.lit(100.0))
    rounded = round_exact(F.col("__ratio"), 2)
    vol = F.when(avg == 0, F.lit(0.0)).otherwise(rounded) if base == "avg" else rounded
    return staged.withColumn("volatility", vol).drop("__ratio")


def with_price_change(metrics: DataFrame, bucket_s: float = DAY_S) -> DataFrame:
    """Flat Gold rows with the change of the average from the coin's previous window.

    ``price_change`` is the difference, ``price_change_pct`` that difference over the
    previous average times 100 (null when the previous average is 0 or null). Both are
    null on a coin's first window. ``volatility`` is added as in :func:`with_volatility`.
    """
    prev = with_neighbour(
        metrics, "coin_id", "window_start", {"prev_avg": "avg_price"}, "previous", bucket_s
    )
    change = F.col("avg_price") - F.col("prev_avg")
    return with_volatility(
        prev.select(
            *FLAT_COLUMNS,
            change.alias("price_change"),
            (F.try_divide(change, F.col("prev_avg")) * F.lit(100.0)).alias("price_change_pct"),
        )
    )
