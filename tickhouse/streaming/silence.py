"""Alerts for watched coins that have fallen silent, or that never had a price.

The volatility monitor can only speak of windows that arrive. This one follows each coin's newest window
and also wakes when nothing arrives, so that it notices a coin, or the whole feed, that has stopped.

Each micro-batch commits one row per coin under its batch id before anything is sent, and the next one goes
on from there. A batch that runs again after a failure finds its rows and receipts, so no silence is reported
twice. Gold's windows must come in order, as its stream closes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickhouse.functions.coins import MAX_LAG_S
from tickhouse.functions.expressions import capitalize
from tickhouse.functions.schemas import GOLD
from tickhouse.operators.alerts import AsOf, as_of_column
from tickhouse.operators.delivery import Send, alert_id, deliver_alerts, read_if_exists
from tickhouse.operators.metrics import flatten_windows
from tickhouse.operators.series import with_neighbour
from tickhouse.session import join_path
from tickhouse.sources.commits import committed_steps, read_committed, write_once
from tickhouse.sources.tables import PARQUET, TableFormat, read_table_stream
from tickhouse.streaming.alerts import EVERY_MINUTE

SILENCE_COLUMNS = ("coin_id", "status", "silent_since", "resumed_at")
# ``told``: reported in this step or before. ``report``: to be reported in this step.
STEP = "coin_id string, status string, silent_since double, resumed_at double, told boolean, report boolean"


def follow_silences(
    before: DataFrame, ends: DataFrame, watched: DataFrame, as_of: AsOf = None, max_lag_s: float = MAX_LAG_S
) -> DataFrame:
    """One step: what new window ends (``coin_id``, ``end``) mean for the state that the last step left.

    Returns each coin's newest window end as ``silent_since``, with a null ``resumed_at``, and each silence
    of a watched coin that these windows ended. ``status`` is null while a coin is not silent or not watched.
    Ends that are no later than the coin's newest one change nothing.
    """
    last = before.where("resumed_at IS NULL")
    known = last.where("silent_since IS NOT NULL").select("coin_id", F.col("silent_since").alias("end"), "told")
    newest = known.select("coin_id", F.col("end").alias("newest"))
    fresh = ends.where("coin_id IS NOT NULL").distinct().join(newest, "coin_id", "left")
    fresh = fresh.where("newest IS NULL OR end > newest").select("coin_id", "end", F.lit(False).alias("told"))
    series = with_neighbour(known.unionByName(fresh), "coin_id", "end", {"resumed_at": "end"}, "next")

    silent = F.coalesce("resumed_at", as_of_column(as_of)) - F.col("end") > float(max_lag_s)
    stretches = series.withColumn("silent", silent).where("silent OR NOT has_next")
    listed = watched.select("coin_id", F.lit(True).alias("listed")).where("coin_id IS NOT NULL").distinct()
    unheard = last.where("silent_since IS NULL").select("coin_id", F.col("told").alias("told_unheard"))
    rows = stretches.join(listed, "coin_id", "full").join(unheard, "coin_id", "left").where("listed OR resumed_at IS NULL")
    status = F.when(F.col("listed") & F.col("end").isNull(), "no_data").when(F.col("listed") & F.col("silent"), "stale")
    told = F.coalesce("told", "told_unheard", F.lit(False))
    return rows.select(
        "coin_id", status.alias("status"), F.col("end").alias("silent_since"), "resumed_at",
        (told | status.isNotNull()).alias("told"), (~told & status.isNotNull()).alias("report"),
    )


def silence_payload() -> Column:
    """The chat message of one silence as JSON."""
    since = F.date_format(F.timestamp_seconds("silent_since"), "yyyy-MM-dd HH:mm:ss")
    text = F.when(F.col("status") == "no_data", " has no prices yet.").otherwise(F.concat(F.lit(" has sent no prices since "), since, F.lit(".")))
    return F.to_json(F.struct(F.concat(F.lit("🔇 **"), capitalize(F.col("coin_id")), F.lit("**"), text).alias("content")))


def silent_coin_monitor(
    spark: SparkSession,
    gold_path: str,
    watched: DataFrame,
    send: Send,
    work_path: str,
    max_lag_s: float = MAX_LAG_S,
    as_of: AsOf = None,
    trigger: dict | None = None,
    fmt: TableFormat = PARQUET,
) -> StreamingQuery:
    """Start the monitor over the Gold table at ``gold_path``; it evaluates every 60 seconds by default.

    ``as_of`` None compares with the clock. Each silence is sent once, when it is noticed; its end is only
    recorded. :func:`silences` reads the result, which together with the checkpoint lives under ``work_path``.
    """
    windows = flatten_windows(read_table_stream(spark, gold_path, GOLD, fmt)).select("coin_id", F.col("window_end").alias("end"))
    # Rows without a coin, which make the stream run when Gold brings nothing.
    wake = spark.readStream.format("rate").load().select(F.lit(None).cast("string").alias("coin_id"), F.lit(None).cast("double").alias("end"))

    def step_path(batch_id: int) -> str:
        return join_path(work_path, "steps", f"batch={batch_id:012d}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = read_committed(session, step_path(batch_id - 1)) if batch_id else session.createDataFrame([], STEP)
        step = write_once(follow_silences(before, batch, watched, as_of, max_lag_s), step_path(batch_id))
        ended = step.where("resumed_at IS NOT NULL")
        if not ended.isEmpty():
            ended.select(*SILENCE_COLUMNS).write.mode("append").parquet(join_path(work_path, "ended"))
        reports = step.where("report")
        if not reports.isEmpty():
            key = F.concat(F.lit("silent|"), F.col("coin_id"))
            sent = reports.select(
                alert_id(key, F.col("silent_since")).alias("_id"), "coin_id",
                (F.col("silent_since") - 60).alias("window_start"), silence_payload().alias("payload"),
            )
            deliver_alerts(sent, send, join_path(work_path, "receipts", f"batch={batch_id:012d}"))

    return (
        windows.union(wake).writeStream.foreachBatch(handle)
        .option("checkpointLocation", join_path(work_path, "checkpoint"))
        .trigger(**(trigger or EVERY_MINUTE))
        .queryName(f"silent_coins {work_path}")
        .start()
    )


def silences(spark: SparkSession, work_path: str) -> DataFrame:
    """One row per silence so far: ``stale`` from a window's end until ``resumed_at``, or ``no_data``.

    ``resumed_at`` is null while it lasts. A silence that was only Gold's own delay is no longer listed once
    the missing windows have come.
    """
    steps = committed_steps(spark, join_path(work_path, "steps"))
    if not steps:
        return spark.createDataFrame([], STEP).select(*SILENCE_COLUMNS)
    found = spark.read.parquet(steps[-1]).where("status IS NOT NULL").select(*SILENCE_COLUMNS)
    # A batch that ran twice may have appended its rows twice.
    ended = read_if_exists(spark, join_path(work_path, "ended"))
    return (found if ended is None else found.unionByName(ended)).distinct()
