"""The tick topic: a Kafka topic, or a folder of Parquet files with the same columns.

The folder form has the broker source's ``key`` and ``value`` binary columns and serves where
no broker runs. The Kafka form needs Spark's Kafka package on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickhouse.functions.schemas import TOPIC_RECORD


@dataclass(frozen=True)
class Topic:
    """Where the tick topic lives.

    ``kind="files"``: ``path`` is a folder of Parquet files, or a pattern (``glob`` picks files by name).
    ``kind="kafka"``: ``servers`` and ``name`` name the broker and the topic.
    """

    kind: str = "files"
    path: str | None = None
    glob: str | None = None
    servers: str | None = None
    name: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def read_topic_stream(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic from its earliest offsets, with the broker source's columns."""
    if topic.kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.format("parquet").schema(_file_schema(spark, topic))
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.load(topic.path)


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message currently in the topic, as a batch."""
    if topic.kind == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        for k, v in topic.options.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.read.format("parquet")
    if topic.glob:
        reader = reader.option("pathGlobFilter", topic.glob)
    return reader.load(topic.path)


def _file_schema(spark: SparkSession, topic: Topic):
    """The folder's schema; the broker layout while the folder is still empty."""
    try:
        reader = spark.read.format("parquet")
        if topic.glob:
            reader = reader.option("pathGlobFilter", topic.glob)
        return reader.load(topic.path).schema
    except AnalysisException:
        return TOPIC_RECORD


def tick_messages(ticks: DataFrame) -> DataFrame:
    """Ticks encoded as topic messages: no key, and a UTF-8 JSON value with four fields.

    Nulls are written as JSON null rather than left out, and NaN and infinities as bare words, so
    that every number field holds a number.
    """

    def number(name: str) -> Column:
        return F.coalesce(F.col(name).cast("double").cast("string"), F.lit("null"))

    # to_json writes the text's quotes and escapes; its array brackets are cut off.
    coin = F.coalesce(F.regexp_extract(F.to_json(F.array(F.col("coin_id").cast("string"))), r"(?s)^\[(.*)\]$", 1), F.lit("null"))
    value = F.concat(
        F.lit('{"timestamp":'), number("timestamp"), F.lit(',"coin_id":'), coin,
        F.lit(',"price":'), number("price"), F.lit(',"volume_24h":'), number("volume_24h"), F.lit("}"),
    )
    return ticks.select(F.lit(None).cast("binary").alias("key"), value.cast("binary").alias("value"))


def publish_messages(messages: DataFrame, topic: Topic) -> None:
    """Write messages to the topic; a broker must acknowledge them on all replicas."""
    if topic.kind == "kafka":
        writer = (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .option("kafka.acks", "all")
        )
        for k, v in topic.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    messages.select("key", "value").write.mode("append").parquet(topic.path)


def publish_ticks(ticks: DataFrame, topic: Topic) -> DataFrame:
    """Encode ticks and publish them; returns the messages as encoded."""
    messages = tick_messages(ticks)
    publish_messages(messages, topic)
    return messages


def publish_stream(
    messages: DataFrame, topic: Topic, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish a stream of messages; the checkpoint makes restarts resume where they stopped."""
    if topic.kind == "kafka":
        writer = (
            messages.select("key", "value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .option("kafka.acks", "all")
            .option("checkpointLocation", checkpoint)
        )
        for k, v in topic.options.items():
            writer = writer.option(k, v)
    else:
        writer = (
            messages.select("key", "value")
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", topic.path)
            .option("checkpointLocation", checkpoint)
        )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()

