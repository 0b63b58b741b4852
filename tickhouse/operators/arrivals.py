"""How ticks arrive: late arrivals the watermark drops, messages repeated by producer retries,
how much of each day a coin's Gold windows cover, and which fields the messages carry.

The reports aggregate per coin and UTC day, with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.expressions import STRICT_JSON, utc_day_number
from tickhouse.functions.schemas import END_MARK
from tickhouse.operators.ingest import event_time, parse_ticks
from tickhouse.operators.series import with_neighbour

REPORT_KEYS = ("coin_id", "day")


def _day(ts: str):
    return F.date_from_unix_date(utc_day_number(ts)).alias("day")


def late_ticks(records: DataFrame, window_s: int = 60, delay_s: float = 30) -> DataFrame:
    """Each parsed tick with its arrival lag and whether it arrived after its window closed.

    A window closes for the stream once the watermark (greatest event time seen, less
    ``delay_s``) passes its end. Event time runs close to broker time, so a tick counts as
    late when the broker received it more than ``delay_s`` after its window's end.
    """
    staged = records.select(F.col("timestamp").alias("broker_time"), "value")
    ticks = parse_ticks(staged, keep=("broker_time",)).where(F.col("coin_id").isNotNull())
    ticks = ticks.withColumn("event_time", F.col("epoch_s").try_cast("timestamp")).where(
        F.col("event_time").isNotNull()
    )
    # Times compare in whole microseconds, so the test is exact.
    event_us = F.unix_micros("event_time")
    arrival_us = F.unix_micros("broker_time")
    width_us = int(window_s * 1_000_000)
    window_end_us = (F.floor(event_us / width_us) + 1) * width_us
    return ticks.select(
        "coin_id",
        "event_time",
        "broker_time",
        ((arrival_us - event_us) / F.lit(1e6)).alias("arrival_lag_s"),
        (arrival_us > window_end_us + F.lit(int(delay_s * 1_000_000))).alias("late"),
    )


def late_tick_report(records: DataFrame, window_s: int = 60, delay_s: float = 30) -> DataFrame:
    """Per coin and UTC day: ticks, late ticks, their share and the longest arrival lag."""
    ticks = late_ticks(records, window_s, delay_s)
    report = ticks.groupBy("coin_id", _day("event_time")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("late"), True)).alias("late_ticks"),
        F.max("arrival_lag_s").alias("max_lag_s"),
    )
    return report.select(
        *REPORT_KEYS,
        "ticks",
        "late_ticks",
        (F.col("late_ticks") / F.col("ticks")).alias("late_share"),
        "max_lag_s",
    )


def ingest_lag_metrics(records: DataFrame) -> DataFrame:
    """Per coin and UTC hour of event time: messages and the spread of their lag to the broker.

    The lag is negative where the producer's clock runs ahead. A percentile is the smallest lag
    that at least that share of the messages does not exceed. Equal lags are counted before they
    are ranked, and shares are compared in whole numbers.
    """
    staged = records.select(F.col("timestamp").alias("broker_time"), "value")
    ticks = parse_ticks(staged, keep=("broker_time",)).withColumn("event_us", F.unix_micros(event_time("epoch_s")))
    hour_us = 3_600_000_000
    lags = (
        ticks.where(F.col("event_us").isNotNull())
        .groupBy(
            "coin_id",
            F.timestamp_micros(F.col("event_us") - F.pmod("event_us", F.lit(hour_us))).alias("hour"),
            (F.unix_micros("broker_time") - F.col("event_us")).alias("lag_us"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy("coin_id", "hour")
    ranked = lags.withColumn("total", F.sum("n").over(group)).withColumn("below", F.sum("n").over(group.orderBy("lag_us")))
    seconds = lambda us: us / F.lit(1e6)
    reached = lambda p: F.min(F.when(100 * F.col("below") >= p * F.col("total"), F.col("lag_us")))
    return ranked.groupBy("coin_id", "hour").agg(
        F.sum("n").alias("ticks"),
        seconds(F.min("lag_us")).alias("min_lag_s"),
        *[seconds(reached(p)).alias(f"p{p}_lag_s") for p in (50, 95, 99)],
        seconds(F.max("lag_us")).alias("max_lag_s"),
    )


def duplicate_message_report(records: DataFrame) -> DataFrame:
    """Per coin and UTC day: distinct messages, extra copies, and the longest gap between copies.

    Copies are messages with identical bytes, so they parse to the same tick; they are grouped
    by a SHA-256 of the bytes together with the parsed coin and event time. The shuffle carries
    fixed-size keys and counts rather than the messages, and a burst of copies of one message
    is combined where it is read.
    """
    staged = records.select(
        F.col("timestamp").alias("broker_time"), "value", F.sha2(F.col("value"), 256).alias("digest")
    )
    ticks = parse_ticks(staged, keep=("broker_time", "digest")).where(
        F.col("epoch_s").isNotNull() & ~F.isnan("epoch_s") & F.col("coin_id").isNotNull()
    )
    copies = ticks.groupBy("digest", "coin_id", "epoch_s").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )
    copies = copies.withColumn("event_time", F.col("epoch_s").try_cast("timestamp")).where(
        F.col("event_time").isNotNull()
    )
    gap = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(1e6)
    return copies.groupBy("coin_id", _day("event_time")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("copies") - 1).alias("extra_copies"),
        F.max(F.when(F.col("copies") > 1, gap)).alias("max_copy_gap_s"),
    )


def gold_coverage(metrics: DataFrame, window_s: int = 60) -> DataFrame:
    """Per coin and UTC day of the window start: windows with data, their share, longest gap.

    ``gap_s`` of a window is the time since the end of the coin's previous window (across
    days; none for the coin's first window); ``max_gap_s`` is the longest gap ending that
    day. A quiet coin has short gaps spread over the day, a stalled feed one long gap.
    """
    flat = metrics.where(F.col("coin_id").isNotNull())
    series = with_neighbour(flat, "coin_id", "window_start", {"prev_end": "window_end"}, "previous")
    gap = F.col("window_start") - F.col("prev_end")
    day = F.date_from_unix_date(F.floor(F.col("window_start") / 86400).cast("int")).alias("day")
    report = series.groupBy("coin_id", day).agg(
        F.count(F.lit(1)).alias("windows"),
        F.max(gap).alias("max_gap_s"),
    )
    return report.select(
        *REPORT_KEYS,
        "windows",
        (F.col("windows") / F.lit(86400 // window_s)).alias("covered_share"),
        "max_gap_s",
    )


def _with_ticks_so_far(times: DataFrame, bucket_us: int = 60_000_000) -> DataFrame:
    """Add to rows of (us, n) how many ticks of all coins came ``before`` the time and ``upto`` it.

    Counts run within a minute, and a table of one total a minute adds what lies before it, so that no
    task holds more than a minute's ticks or that table.
    """
    staged = times.withColumn("bucket", F.floor(F.col("us") / bucket_us))
    minute = Window.partitionBy("bucket").orderBy("us")
    upto = F.sum("n").over(minute.rangeBetween(Window.unboundedPreceding, 0))
    before = F.coalesce(F.sum("n").over(minute.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = staged.groupBy("bucket").agg(F.sum("n").alias("total"))
    earlier = (F.sum("total").over(Window.orderBy("bucket")) - F.col("total")).alias("earlier")
    rows = staged.select("*", upto.alias("upto"), before.alias("before")).join(totals.select("bucket", earlier), "bucket")
    return rows.withColumn("upto", F.col("upto") + F.col("earlier")).withColumn("before", F.col("before") + F.col("earlier")).drop("bucket", "earlier")


def feed_outages(silver: DataFrame, max_gap_s: float = 300) -> DataFrame:
    """Every stretch of more than ``max_gap_s`` seconds in which a coin sent no tick.

    ``other_ticks`` counts the ticks of any coin strictly within it; 0 means that the whole feed was
    silent. The time before a coin's first tick and after its last is no outage.
    """
    us = F.unix_micros("api_timestamp").alias("us")
    times = silver.where(F.col("api_timestamp").isNotNull()).groupBy("coin_id", us).agg(F.count("*").alias("n"))
    counted = _with_ticks_so_far(times).where(F.col("coin_id").isNotNull())
    series = with_neighbour(counted, "coin_id", "us", {"from_us": "us", "from_upto": "upto"}, "previous", 86_400_000_000)
    gap = F.col("us") - F.col("from_us")
    return series.where(gap > int(max_gap_s * 1_000_000)).select(
        "coin_id", F.timestamp_micros("from_us").alias("silent_from"), F.timestamp_micros("us").alias("silent_until"),
        (gap / 1e6).alias("silence_s"), (F.col("before") - F.col("from_upto")).alias("other_ticks"),
    )


def _json_type(value: Column) -> Column:
    """The JSON name of a variant's type."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}
    named = F.lit(None).cast("string")
    for spark_name, name in names.items():
        named = F.when(kind == spark_name, name).otherwise(named)
    return F.when(value.isNull(), "null").otherwise(F.coalesce(named, F.lit("number")))


def message_fields(records: DataFrame) -> DataFrame:
    """Per UTC day of the broker time: each top-level field of the messages, its JSON type and how many carry it.

    A producer that renames a field or quotes a number shows up here as a new row, while Silver only has
    nulls. A message that is not one well-formed JSON object counts under a null field as ``invalid``. A
    field named twice in a message counts once, with its first value's type.
    """
    framed = F.concat(F.lit("["), F.col("value").cast("string"), F.lit(f',{{"{END_MARK}":true}}]'))
    parsed = F.from_json(framed, "array<map<string,variant>>", STRICT_JSON)
    read = records.select("timestamp", F.inline(F.array(F.struct(parsed.alias("parts")))))
    whole = (F.size("parts") == 2) & F.array_contains(F.map_keys(F.get("parts", F.lit(1))), END_MARK)
    message = F.when(whole, F.get("parts", F.lit(0)))
    named = read.select(_day("timestamp"), message.alias("m")).select("day", "m", F.map_keys("m").alias("keys"), F.map_values("m").alias("found"))
    typed = F.transform("keys", lambda k, i: F.struct(k.alias("field"), _json_type(F.get("found", i)).alias("type"), i.alias("i")))
    first = F.filter(typed, lambda x: F.array_position("keys", x["field"]) == x["i"] + 1)
    invalid = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("invalid").alias("type"), F.lit(0).alias("i")))
    fields = named.select("day", F.inline(F.when(F.col("m").isNull(), invalid).otherwise(first)))
    return fields.groupBy("day", "field", "type").agg(F.count(F.lit(1)).alias("messages"))
