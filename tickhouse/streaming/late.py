"""Two streams over the topic that part ticks by when the broker got them: on time, or after their window closed.

The plain Gold stream drops whatever comes behind its watermark, and which ticks those are depends on how
the input was cut into micro-batches. Here the broker's own time decides, message by message, so the late
table and Gold never share a tick and never both miss one, and a replay parts the ticks the same way.
The late table is the input of :func:`tickhouse.operators.repair.repair_gold`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickhouse.operators.metrics import window_metrics
from tickhouse.operators.repair import arrived_ticks, is_late, window_start_us
from tickhouse.sources.tables import PARQUET, TableFormat, append_table_stream
from tickhouse.sources.topic import Topic, read_topic_stream


def late_ticks(records: DataFrame, delay_s: float = 30) -> DataFrame:
    """The ticks that reached the broker more than ``delay_s`` after their window's end, one row per message."""
    return arrived_ticks(records).where(is_late(delay_s)).select(
        "partition", "offset", "coin_id", "price", "api_timestamp", "arrived_at",
        (window_start_us() / 1_000_000).alias("window_start"),
    )


def keep_late_ticks(
    spark: SparkSession, topic: Topic, path: str, checkpoint: str, delay_s: float = 30,
    trigger: dict | None = None, fmt: TableFormat = PARQUET, max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every late tick of the topic to the table at ``path``. Holds no state."""
    late = late_ticks(read_topic_stream(spark, topic, max_per_trigger), delay_s)
    return append_table_stream(late, path, checkpoint, fmt, trigger, "late_ticks")


def gold_of_punctual_ticks(
    spark: SparkSession, topic: Topic, path: str, checkpoint: str, delay_s: float = 30, spread_s: float = 60,
    trigger: dict | None = None, fmt: TableFormat = PARQUET, max_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the closed windows of all ticks that are not late to the Gold table at ``path``.

    ``spread_s`` is how far the topic's partitions may be apart in broker time within the stream. A window
    stays open that much longer; a tick that comes later still would be lost, so choose it generously.
    A producer whose clock runs ahead closes no windows early: both clocks must have passed them.
    """
    records = read_topic_stream(spark, topic, max_per_trigger)
    wait = f"{delay_s + spread_s} seconds"
    columns = ("coin_id", "price", "api_timestamp")
    ticks = arrived_ticks(records).where(~is_late(delay_s)).select(*columns).withWatermark("api_timestamp", wait)
    # Adds no rows, only the broker's clock: of several watermarks Spark follows the slowest.
    broker = records.select(F.lit(None).cast("string"), F.lit(None).cast("double"), "timestamp").toDF(*columns)
    clocked = ticks.union(broker.withWatermark("api_timestamp", wait).where(F.col("api_timestamp").isNull()))
    return append_table_stream(window_metrics(clocked), path, checkpoint, fmt, trigger, "punctual_gold")
