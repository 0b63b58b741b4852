"""Topic messages to Bronze, Bronze to Silver, and the optional Silver variants.

Silver never filters: a message that does not parse becomes a row of nulls, so Silver has
exactly as many rows as Bronze. The JSON text is parsed once per message, into the four
payload fields.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse.functions.expressions import STRICT_JSON, event_time, is_json_string, utc_day_number, utc_hour
from tickhouse.functions.schemas import END_MARK, TICK_PAYLOAD, TICK_PAYLOAD_FRAMED

# How the text of a JSON value other than a string can begin.
NOT_A_STRING = r"^([-0-9\[{]|(true|false|NaN|\+?Infinity)$)"

# An object within another one that holds no further object, and how many levels of them are looked through.
NESTED_OBJECT = r"[:\[,]\s*\{[^{}]*\}"
NESTED_LEVELS = 3

SILVER_COLUMNS = ("coin_id", "price", "volume_24h", "api_timestamp", "ingestion_timestamp")


def _instant(ingested_at: _dt.datetime | Column | None) -> Column:
    if ingested_at is None:
        return F.current_timestamp()
    if isinstance(ingested_at, Column):
        return ingested_at.cast("timestamp")
    return F.lit(ingested_at).cast("timestamp")


def to_bronze(records: DataFrame, ingested_at: _dt.datetime | Column | None = None) -> DataFrame:
    """Bronze rows: key and value as UTF-8 text, broker metadata dropped, ingestion time added.

    ``ingested_at`` defaults to the current time, one instant per query (per micro-batch
    on a stream). The broker's own timestamp is not kept.
    """
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        _instant(ingested_at).alias("timestamp"),
    )


def _parsed(messages: DataFrame, value: str, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` plus the four payload fields, from one parse per message.

    Spark's JSON reader stops at the end of the first value, so text behind it would go unseen. The
    message is therefore read as the first element of an array that a marker closes, and counts only
    when the array holds exactly these two.

    The parse is the generator of an ``inline`` over a one-element array, so it runs once
    per message (not once per field read), and filters on parsed fields stay above it
    instead of being pushed down to where the messages are read. A message that does not
    parse gives one row of nulls, never none.
    """
    clash = set(keep) & set(TICK_PAYLOAD.fieldNames())
    if clash:
        raise ValueError(f"columns {sorted(clash)} clash with the payload's field names")
    text = F.col(value).cast("string")
    framed = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":true}}]'))
    ticks = F.from_json(framed, T.ArrayType(TICK_PAYLOAD_FRAMED), STRICT_JSON)
    parsed = messages.select(*keep, text.alias("_text"), F.inline(F.array(F.struct(ticks.alias("_ticks")))))
    whole = (F.size("_ticks") == 2) & F.get("_ticks", F.lit(1))[END_MARK]
    tick = F.when(whole, F.get("_ticks", F.lit(0)))

    def number(field: str) -> Column:
        # The reader also takes NaN and infinities in quotes, which are text. Only for such values is the
        # message's text searched for the quotes, without the objects inside it.
        x = tick[field]
        quoted = reduce(lambda t, _: F.regexp_replace(t, NESTED_OBJECT, ":0"), range(NESTED_LEVELS), F.col("_text"))
        return F.when(F.isnan(x - x) & quoted.rlike(rf'"{field}"\s*:\s*"'), F.lit(None)).otherwise(x).alias(field)

    return parsed.select(
        *keep, number("timestamp"), tick["coin_id"].alias("coin_id"), number("price"), number("volume_24h")
    )


def parse_ticks(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns plus ``coin_id``, ``price``, ``epoch_s`` and ``volume_24h`` of each message.

    The message must be one well-formed JSON object; any other text gives null in all four. A number
    field of another type (a quoted number) is null while the others keep their values; integers
    widen to doubles and a bare ``NaN`` stays NaN. ``coin_id`` keeps text as sent, and any other JSON
    value there becomes its JSON text.
    """
    return _parsed(messages, value, keep).select(
        *keep, "coin_id", "price", F.col("timestamp").alias("epoch_s"), "volume_24h"
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Silver rows: the parsed tick flattened, epoch seconds as event time, ingestion time kept.

    ``api_timestamp`` is the producer's clock truncated to microseconds, null when the field
    is missing, NaN or out of range. One row per Bronze row.
    """
    staged = bronze.select("value", F.col("timestamp").alias("ingestion_timestamp"))
    parsed = _parsed(staged, "value", ("ingestion_timestamp",))
    return parsed.select(
        "coin_id",
        "price",
        "volume_24h",
        event_time("timestamp").alias("api_timestamp"),
        "ingestion_timestamp",
    )


def silver_from_records(
    records: DataFrame, ingested_at: _dt.datetime | Column | None = None
) -> DataFrame:
    """Silver built straight from topic records (Bronze then Silver in one plan)."""
    return to_silver(to_bronze(records, ingested_at))


def dedupe_ticks(silver: DataFrame) -> DataFrame:
    """Silver with repeated ticks removed: one row per (coin_id, api_timestamp).

    Nulls compare equal, so a coin's ticks without event time collapse into one row. The
    aggregation is partial before the shuffle, so a burst of repeats of one tick is
    collapsed where it is read.
    """
    return silver.dropDuplicates(["coin_id", "api_timestamp"])


def judge_ticks(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each message with its text, its Silver fields, ``valid`` and the ``keep`` columns.

    A message is valid when it parses as a JSON object with a text as coin id, an event time and
    a price that is a number other than NaN; ``volume_24h`` may be missing.
    """
    staged = records.select("partition", "offset", F.col("value").cast("string").alias("value"), *keep)
    parsed = _parsed(staged, "value", ("partition", "offset", "value", *keep))
    judged = parsed.select(
        *keep,
        "partition",
        "offset",
        "value",
        "coin_id",
        "price",
        "volume_24h",
        event_time("timestamp").alias("api_timestamp"),
    )
    valid = (
        F.col("coin_id").isNotNull()
        & (~F.col("coin_id").rlike(NOT_A_STRING) | is_json_string("value", "coin_id"))
        & F.col("api_timestamp").isNotNull()
        & F.col("price").isNotNull()
        & ~F.isnan("price")
    )
    return judged.select(
        "partition",
        "offset",
        "value",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        "coin_id",
        "price",
        "volume_24h",
        "api_timestamp",
        *keep,
    )


def split_valid_ticks(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid ticks, rejected messages); every message is in exactly one of them."""
    judged = judge_ticks(records)
    return judged.where("valid"), judged.where(~F.col("valid"))


def write_split_ticks(
    records: DataFrame, path: str, ingested_at: _dt.datetime | Column | None = None
) -> DataFrame:
    """Write valid messages as a Silver table and rejected ones, with their raw text, as a quarantine table.

    The tables are ``<path>/silver`` and ``<path>/quarantine``. Both are filled from
    ``<path>/judged``, which holds every message with its verdict, so that messages are parsed once;
    returns that table.
    """
    judge_ticks(records).write.parquet(f"{path}/judged")
    judged = records.sparkSession.read.parquet(f"{path}/judged")
    silver = judged.where("valid").withColumn("ingestion_timestamp", _instant(ingested_at))
    silver.select(*SILVER_COLUMNS).write.parquet(f"{path}/silver")
    judged.where("not valid").select("partition", "offset", "value").write.parquet(f"{path}/quarantine")
    return judged


def first_copies(valid: DataFrame) -> DataFrame:
    """Of the valid ticks with equal coin and event time, the one that reached the broker first.

    Ties go to the lowest partition, then the lowest offset. A burst of copies is reduced where it is
    read, before the shuffle.
    """
    first = F.min(F.struct("arrived_at", "partition", "offset", "price", "volume_24h")).alias("first")
    return valid.groupBy("coin_id", "api_timestamp").agg(first).select("coin_id", "first.price", "first.volume_24h", "api_timestamp")


def write_clean_ticks(records: DataFrame, path: str, ingested_at: _dt.datetime | Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Write clean Silver and a quarantine table; returns both.

    ``<path>/silver`` holds the first copy of every valid tick, with the calendar columns of its event time.
    ``<path>/quarantine`` holds every rejected message once, with its raw text. Messages are parsed once, into
    ``<path>/judged``.
    """
    spark = records.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{path}/{name}")

    judged = stored(judge_ticks(records.withColumnRenamed("timestamp", "arrived_at"), ("arrived_at",)), "judged")
    silver = first_copies(judged.where("valid")).withColumn("ingestion_timestamp", _instant(ingested_at))
    rejected = judged.where("not valid").select("partition", "offset", "value").dropDuplicates(["partition", "offset"])
    return stored(with_calendar(silver, SILVER_COLUMNS), "silver"), stored(rejected, "quarantine")


def with_calendar(silver: DataFrame, keep: tuple[str, ...] = SILVER_COLUMNS[:4]) -> DataFrame:
    """The ``keep`` columns of Silver rows, and the UTC year, month, day of month and hour of the event time."""
    day = F.date_from_unix_date(utc_day_number("api_timestamp"))
    return silver.select(
        *keep,
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        utc_hour("api_timestamp").alias("hour"),
    )
