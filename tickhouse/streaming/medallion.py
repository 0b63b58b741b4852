"""Topic -> Bronze -> Silver -> Gold as three checkpointed streaming queries.

Each query reads the previous table as a stream, appends to its own table (unpartitioned, or
by UTC day with ``partition_by_day`` so that time-bounded reads prune) and keeps its own
checkpoint, so any one of them can be stopped and restarted alone without
losing or repeating rows. The Parquet sink commits each micro-batch through its log, and
readers of a table's root see only committed files.

Gold holds window state only until the watermark (the greatest event time of earlier
micro-batches minus the delay) passes the window's end; then the window is appended once.
The number of state partitions is fixed when a Gold checkpoint is first created; set
``MedallionLayout.state_partitions`` to suit the number of coins and windows held open (and
use the RocksDB state store for large state) before the first run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickhouse.functions.expressions import utc_day_number
from tickhouse.functions.schemas import BRONZE, SILVER
from tickhouse.operators.ingest import dedupe_ticks, to_bronze, to_silver
from tickhouse.operators.metrics import window_metrics
from tickhouse.session import join_path
from tickhouse.sources.tables import PARQUET, TableFormat, append_table_stream, read_table_stream
from tickhouse.sources.topic import Topic, read_topic_stream

BACKFILL = {"availableNow": True}


@dataclass(frozen=True)
class MedallionLayout:
    """Where the three tables and their checkpoints live."""

    root: str
    fmt: TableFormat = PARQUET
    duration: str = "1 minute"
    delay: str = "30 seconds"
    max_per_trigger: int | None = None
    state_partitions: int | None = None
    partition_by_day: bool = False
    names: dict[str, str] = field(
        default_factory=lambda: {"bronze": "bronze", "silver": "silver", "gold": "gold"}
    )

    def table(self, layer: str) -> str:
        return join_path(self.root, "tables", self.names[layer])

    def checkpoint(self, layer: str) -> str:
        return join_path(self.root, "checkpoints", self.names[layer])

    def day_column(self, layer: str) -> tuple[str, ...]:
        """The table's day partition column, when the layout partitions by day."""
        return (DAY_COLUMNS[layer],) if self.partition_by_day else ()

    def schema(self, layer: str) -> T.StructType:
        """The table's schema as stored, with its day column when partitioned."""
        base = {"bronze": BRONZE, "silver": SILVER}[layer]
        if not self.partition_by_day:
            return base
        return T.StructType(base.fields + [T.StructField(DAY_COLUMNS[layer], T.DateType())])


# With a day-partitioned layout: the UTC day of ingestion, of the event and of the window start.
DAY_COLUMNS = {"bronze": "ingest_date", "silver": "event_date", "gold": "window_date"}


def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(ts))


def _with_day(frame: DataFrame, layout: MedallionLayout, layer: str, ts: Column) -> DataFrame:
    if not layout.partition_by_day:
        return frame
    return frame.withColumn(DAY_COLUMNS[layer], _utc_date(ts))


def bronze_frame(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream of Bronze rows (ingestion time is each micro-batch's time)."""
    return to_bronze(read_topic_stream(spark, topic, max_per_trigger))


def silver_frame(
    spark: SparkSession, bronze_path: str, fmt: TableFormat = PARQUET, max_per_trigger: int | None = None
) -> DataFrame:
    """Bronze read as a stream from its start, turned into Silver rows."""
    bronze = read_table_stream(spark, bronze_path, BRONZE, fmt, max_per_trigger)
    return to_silver(bronze)


def gold_frame(
    silver: DataFrame, duration: str = "1 minute", delay: str = "30 seconds"
) -> DataFrame:
    """Watermarked window metrics over a Silver stream; append mode emits closed windows."""
    return window_metrics(silver.withWatermark("api_timestamp", delay), duration)


window_metrics_stream = gold_frame


def bronze_ingest(
    spark: SparkSession, topic: Topic, layout: MedallionLayout, trigger: dict | None = None
) -> StreamingQuery:
    """Stream the topic from its earliest offsets into the Bronze table."""
    frame = _with_day(bronze_frame(spark, topic, layout.max_per_trigger), layout, "bronze", F.col("timestamp"))
    return append_table_stream(
        frame, layout.table("bronze"), layout.checkpoint("bronze"), layout.fmt, trigger, "bronze",
        layout.day_column("bronze"),
    )


def silver_transform(
    spark: SparkSession, layout: MedallionLayout, trigger: dict | None = None
) -> StreamingQuery:
    """Stream Bronze into the Silver table."""
    bronze = read_table_stream(
        spark, layout.table("bronze"), layout.schema("bronze"), layout.fmt, layout.max_per_trigger
    )
    frame = _with_day(to_silver(bronze), layout, "silver", F.col("api_timestamp"))
    return append_table_stream(
        frame, layout.table("silver"), layout.checkpoint("silver"), layout.fmt, trigger, "silver",
        layout.day_column("silver"),
    )


def gold_aggregate(
    spark: SparkSession,
    layout: MedallionLayout,
    trigger: dict | None = None,
    silver_path: str | None = None,
) -> StreamingQuery:
    """Stream Silver into the Gold table, one row per closed (window, coin)."""
    schema = layout.schema("silver") if silver_path is None else SILVER
    silver = read_table_stream(
        spark, silver_path or layout.table("silver"), schema, layout.fmt, layout.max_per_trigger
    )
    frame = _with_day(
        gold_frame(silver, layout.duration, layout.delay), layout, "gold", F.col("window.start")
    )

    def start() -> StreamingQuery:
        return append_table_stream(
            frame, layout.table("gold"), layout.checkpoint("gold"), layout.fmt, trigger, "gold",
            layout.day_column("gold"),
        )

    if layout.state_partitions is None:
        return start()
    # The state partition count is read when the query starts and kept in its checkpoint.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(layout.state_partitions))
    try:
        return start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def dedupe_silver(
    spark: SparkSession,
    layout: MedallionLayout,
    out_path: str,
    checkpoint: str,
    delay: str = "30 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream Silver without repeated ticks, keeping dedupe state for ``delay`` of event time.

    The event time is part of the key, so state is dropped once the watermark passes it;
    ticks older than the watermark are dropped as well.
    """
    silver = read_table_stream(
        spark, layout.table("silver"), layout.schema("silver"), layout.fmt, layout.max_per_trigger
    ).select(*SILVER.fieldNames())
    frame = dedupe_ticks(silver.withWatermark("api_timestamp", delay))
    return append_table_stream(frame, out_path, checkpoint, layout.fmt, trigger, "silver_dedupe")


def ensure_table_folders(spark: SparkSession, layout: MedallionLayout) -> None:
    """Create the table folders so that downstream streams can start before data arrives."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for layer in ("bronze", "silver", "gold"):
        path = jvm.org.apache.hadoop.fs.Path(layout.table(layer))
        path.getFileSystem(conf).mkdirs(path)


def run_medallion(
    spark: SparkSession,
    topic: Topic,
    layout: MedallionLayout,
    mode: str = "backfill",
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Run the three queries.

    ``backfill``: each query processes everything available at its start and stops, one
    after the other; the returned queries have finished. ``live``: all three run until
    stopped, with ``trigger`` (the default trigger starts a batch as soon as the last ends).
    """
    if mode == "backfill":
        done = []
        for start in (
            lambda: bronze_ingest(spark, topic, layout, BACKFILL),
            lambda: silver_transform(spark, layout, BACKFILL),
            lambda: gold_aggregate(spark, layout, BACKFILL),
        ):
            query = start()
            query.awaitTermination()
            done.append(query)
        return done
    if mode != "live":
        raise ValueError("mode must be 'backfill' or 'live'")
    ensure_table_folders(spark, layout)
    return [
        bronze_ingest(spark, topic, layout, trigger),
        silver_transform(spark, layout, trigger),
        gold_aggregate(spark, layout, trigger),
    ]
