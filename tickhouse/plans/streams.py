"""Streaming jobs over a folder of tables, run as backfills: ``job(spark, data_dir) -> DataFrame``.

Each job streams from the given tables into a fresh run folder under the session's shared
folder (``spark.checkpoint.dir``), processes everything available and stops, then returns
its output table read back. The same functions with a live trigger run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickhouse.operators.ingest import silver_from_records
from tickhouse.session import join_path, run_dir
from tickhouse.sources.snapshots import snapshot_to_ticks
from tickhouse.sources.tables import load_table, read_table, table_stream_path
from tickhouse.sources.topic import Topic, publish_ticks as publish_tick_messages
from tickhouse.sources.topic import read_topic
from tickhouse.streaming.late import gold_of_punctual_ticks, keep_late_ticks
from tickhouse.streaming.medallion import (
    BACKFILL,
    MedallionLayout,
    bronze_ingest,
    dedupe_silver,
    gold_aggregate,
    run_medallion,
    silver_transform,
)
from tickhouse.streaming.snapshots import snapshot_publisher
from tickhouse.plans.queries import GOLD_CTE, tick_records, utc_timestamp_sql


def tick_topic(spark: SparkSession, data_dir: str) -> Topic:
    """The tick records table of a data folder, used as a folder-backed topic."""
    return Topic(kind="files", path=table_stream_path(spark, data_dir, "tick_records"))


def finish(query) -> None:
    """Wait for a query to stop and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic streamed into a new Bronze table; returns the table."""
    layout = MedallionLayout(run_dir(spark, "bronze_ingest"))
    finish(bronze_ingest(spark, tick_topic(spark, data_dir), layout, BACKFILL))
    return read_table(spark, layout.table("bronze"))


def silver_transform_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze streamed into a new Silver table; returns the table."""
    layout = MedallionLayout(run_dir(spark, "silver_transform"))
    finish(bronze_ingest(spark, tick_topic(spark, data_dir), layout, BACKFILL))
    finish(silver_transform(spark, layout, BACKFILL))
    return read_table(spark, layout.table("silver"))


def write_silver_table(spark: SparkSession, data_dir: str, layout: MedallionLayout) -> str:
    """Write Silver of the topic records as the layout's Silver table, for streams to read."""
    path = layout.table("silver")
    silver_from_records(tick_records(spark, data_dir)).write.parquet(path)
    return path


def gold_aggregate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver table streamed into a new Gold table of closed windows; returns the table."""
    layout = MedallionLayout(run_dir(spark, "gold_aggregate"))
    write_silver_table(spark, data_dir, layout)
    finish(gold_aggregate(spark, layout, BACKFILL))
    return read_table(spark, layout.table("gold"))


def medallion_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic to Bronze to Silver to Gold as three backfill streams; returns Gold."""
    layout = MedallionLayout(run_dir(spark, "medallion"))
    for query in run_medallion(spark, tick_topic(spark, data_dir), layout, "backfill"):
        if query.exception() is not None:
            raise query.exception()
    return read_table(spark, layout.table("gold"))


def dedupe_ticks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver streamed without repeated ticks under a 30-second watermark; returns the table."""
    root = run_dir(spark, "dedupe_ticks")
    layout = MedallionLayout(root)
    write_silver_table(spark, data_dir, layout)
    out = join_path(root, "tables", "silver_dedupe")
    finish(dedupe_silver(spark, layout, out, join_path(root, "checkpoints", "silver_dedupe"), trigger=BACKFILL))
    return read_table(spark, out)


def late_ticks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks that came after their window closed, streamed into their own table; Gold takes the others."""
    root = run_dir(spark, "late_ticks")
    for run, name in ((keep_late_ticks, "late"), (gold_of_punctual_ticks, "gold")):
        finish(run(spark, tick_topic(spark, data_dir), join_path(root, name), join_path(root, "checkpoints", name), trigger=BACKFILL))
    return read_table(spark, join_path(root, "late"))


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer: ticks of the landed responses published to a new folder-backed topic."""
    topic = Topic(kind="files", path=join_path(run_dir(spark, "publish_ticks"), "topic"))
    publish_tick_messages(snapshot_to_ticks(load_table(spark, data_dir, "snapshots")), topic)
    return read_topic(spark, topic).select("key", "value")


def snapshot_ticks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses streamed into tick messages on a new folder-backed topic."""
    root = run_dir(spark, "snapshot_ticks")
    topic = Topic(kind="files", path=join_path(root, "topic"))
    finish(
        snapshot_publisher(
            spark, table_stream_path(spark, data_dir, "snapshots"), topic, join_path(root, "checkpoint"), trigger=BACKFILL
        )
    )
    return read_topic(spark, topic).select("key", "value")


# Gold of the streams: window metrics whose end has passed the watermark, the greatest event
# time (cut to milliseconds) less 30 seconds.
CLOSED_GOLD_CTE = f"""{GOLD_CTE},
closed_us AS (
  SELECT * FROM gold_us
  WHERE ws_us + 60000000 <= (SELECT (max(ts_us) // 1000) * 1000 FROM silver_fields) - 30000000
)"""

GOLD_AGGREGATE_STREAM_SQL = f"""WITH {CLOSED_GOLD_CTE}
SELECT struct_pack(start := {utc_timestamp_sql('ws_us')}, "end" := {utc_timestamp_sql('ws_us + 60000000')}) AS "window",
       coin_id, avg_price, max_price, min_price
FROM closed_us"""

MEDALLION_REFRESH_STREAM_SQL = GOLD_AGGREGATE_STREAM_SQL

LATE_TICKS_STREAM_SQL = f"""WITH {GOLD_CTE},
placed AS (
  SELECT s.*, t.timestamp AS arrived_at, ts_us - (((ts_us % 60000000) + 60000000) % 60000000) AS ws_us
  FROM silver_fields s JOIN tick_records t USING ("partition", "offset")
)
SELECT "partition", "offset", coin_id, price, {utc_timestamp_sql('ts_us')} AS api_timestamp, arrived_at, ws_us / 1e6 AS window_start
FROM placed WHERE epoch_us(arrived_at) > ws_us + 90000000"""
