"""Continuous alerting: each closed Gold window of a watched coin is judged once, on arrival.

The monitor reads the Gold table as a stream, so every window reaches it exactly once in
one micro-batch. Each micro-batch's decisions are committed under the batch id before any
alert is sent; a batch re-run after a failure or restart reuses them and its receipts,
so no window is judged or delivered twice. A decision or receipt table counts only once
its write has committed, so an attempt lost part-way is simply redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickhouse.functions.coins import MAX_LAG_S, WORKER_THRESHOLD
from tickhouse.functions.schemas import GOLD
from tickhouse.operators.alerts import AsOf, alert_messages, fresh_only, volatile_only
from tickhouse.operators.delivery import Send, alert_id, append_alert_log, deliver_alerts
from tickhouse.operators.metrics import FLAT_COLUMNS, flatten_windows, with_volatility
from tickhouse.session import join_path
from tickhouse.sources.commits import committed_steps, write_once
from tickhouse.sources.tables import PARQUET, TableFormat, read_table_stream

EVERY_MINUTE = {"processingTime": "60 seconds"}
DECISION_COLUMNS = FLAT_COLUMNS + ("volatility", "content", "payload", "_id")
DECISION_SCHEMA = (
    "window_start double, window_end double, coin_id string, avg_price double, "
    "min_price double, max_price double, volatility double, content string, payload string, "
    "_id string"
)


def judge_batch(
    batch: DataFrame, as_of: AsOf, threshold: float, max_lag_s: float
) -> DataFrame:
    """The fresh, volatile windows of one batch of flat Gold rows, with messages and ids."""
    fired = volatile_only(fresh_only(with_volatility(batch), as_of, max_lag_s), threshold)
    return alert_messages(fired).withColumn("_id", alert_id()).select(*DECISION_COLUMNS)


def alert_monitor(
    spark: SparkSession,
    gold_path: str,
    watched: DataFrame,
    send: Send,
    log_path: str,
    work_path: str,
    threshold: float = WORKER_THRESHOLD,
    max_lag_s: float = MAX_LAG_S,
    as_of: AsOf = None,
    trigger: dict | None = None,
    fmt: TableFormat = PARQUET,
) -> StreamingQuery:
    """Start the monitor over the Gold table at ``gold_path``.

    ``watched`` is a frame of ``coin_id`` values (such as one watchlist's coins). ``as_of``
    None judges freshness at each micro-batch's processing time. Decisions, receipts and
    the query's checkpoint live under ``work_path``; delivered alerts go to ``log_path``.
    The default trigger evaluates every 60 seconds.
    """
    gold = read_table_stream(spark, gold_path, GOLD, fmt)
    flat = flatten_windows(gold).join(watched.select("coin_id").distinct(), "coin_id", "left_semi")

    def handle(batch: DataFrame, batch_id: int) -> None:
        decided = write_once(
            judge_batch(batch, as_of, threshold, max_lag_s),
            join_path(work_path, "decisions", f"batch={batch_id}"),
        )
        receipts = deliver_alerts(
            decided, send, join_path(work_path, "receipts", f"batch={batch_id}")
        )
        append_alert_log(decided, receipts, log_path)

    return (
        flat.writeStream.foreachBatch(handle)
        .option("checkpointLocation", join_path(work_path, "checkpoint"))
        .trigger(**(trigger or EVERY_MINUTE))
        .queryName(f"alert_monitor {work_path}")
        .start()
    )


def monitor_decisions(spark: SparkSession, work_path: str) -> DataFrame:
    """Every alert the monitor has judged so far: the committed decisions of each micro-batch."""
    steps = committed_steps(spark, join_path(work_path, "decisions"))
    if not steps:
        return spark.createDataFrame([], DECISION_SCHEMA)
    return spark.read.parquet(*steps).select(*DECISION_COLUMNS)


alert_stream = alert_monitor
