"""The producer as a stream: newly landed responses published as tick messages."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickhouse.functions.schemas import SNAPSHOT
from tickhouse.sources.snapshots import snapshot_to_ticks
from tickhouse.sources.tables import read_table_stream
from tickhouse.sources.topic import Topic, publish_stream, tick_messages


def snapshot_publisher(
    spark: SparkSession,
    landed_path: str,
    topic: Topic,
    checkpoint: str,
    glob: str | None = None,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Publish the ticks of every landed response once, resuming from ``checkpoint``.

    Copies of a response are removed by a state store keyed by ``snapshot_id``, so a copy
    arriving in a later micro-batch is still dropped.
    """
    landed = read_table_stream(
        spark, landed_path, SNAPSHOT, max_files_per_trigger=max_files_per_trigger, path_glob=glob
    )
    messages = tick_messages(snapshot_to_ticks(landed))
    return publish_stream(messages, topic, checkpoint, trigger)
