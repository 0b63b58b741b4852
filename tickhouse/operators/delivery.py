"""Alert delivery through a caller's ``send``, receipts, and the append-only alert log.

Delivery runs on the executors: ``mapInPandas`` hands each task a batch of alerts and calls
``send`` once per alert. Each alert carries a deterministic id of (coin, window), passed to
``send`` as an idempotency key. Receipts are committed as a table before anything reads them,
so the sends are never repeated by re-evaluating a plan; a delivery whose receipts are
already committed is not sent again (see :mod:`tickhouse.sources.commits`). A task retried by Spark may call ``send`` twice for an
alert, but the committed table still holds one receipt per id.

``send(alert) -> status`` receives a dict with ``_id``, ``coin_id``, ``window_start`` and
``payload``; only status 204 counts as delivered, and an exception from it is a failed
receipt with a null status, never a failed job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.functions.coins import DEFAULT_WATCHLIST_ID, MAX_LAG_S, WORKER_THRESHOLD
from tickhouse.functions.schemas import ALERT_LOG, RECEIPT
from tickhouse.operators.alerts import AsOf, alert_messages, judge_watchlists
from tickhouse.operators.serving import latest_metrics
from tickhouse.session import join_path
from tickhouse.sources.commits import write_once

log = logging.getLogger(__name__)

Send = Callable[[Mapping[str, object]], int]

DELIVERED = 204
LOG_COLUMNS = tuple(f.name for f in ALERT_LOG.fields)


def alert_id(coin_id: Column | str = "coin_id", window_start: Column | str = "window_start") -> Column:
    """A 24-hex-digit id of (coin, window start): the same alert always gets the same id."""
    coin = F.col(coin_id) if isinstance(coin_id, str) else coin_id
    start = F.col(window_start) if isinstance(window_start, str) else window_start
    micros = (start * F.lit(1_000_000)).cast("bigint").cast("string")
    return F.substring(F.sha2(F.concat_ws("|", coin, micros), 256), 1, 24)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# Tasks that send alerts at the same time.
SEND_TASKS = 8


def _sender(send: Send) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses: list[int | None] = []
            for alert in batch.to_dict("records"):
                try:
                    statuses.append(int(send(alert)))
                except Exception:
                    statuses.append(None)
            out = batch[["_id", "coin_id", "window_start"]].copy()
            out["status"] = pd.array(statuses, dtype="Int32")
            out["delivered"] = (out["status"] == DELIVERED).fillna(False).astype(bool)
            yield out

    return deliver


def deliver_alerts(
    messages: DataFrame, send: Send, receipts_path: str, tasks: int = SEND_TASKS
) -> DataFrame:
    """Send each alert's payload and return its receipt (``_id``, coin, window, status, delivered).

    ``messages`` needs ``coin_id``, ``window_start`` and ``payload``; an ``_id`` is added
    when missing. The receipts are committed to ``receipts_path`` first and read back; if a
    complete receipts table is already there, the alerts were delivered before and that
    table is returned without sending again. Alerts are dealt by id to ``tasks`` tasks, so a
    slow receiver holds up only a part of them.
    """
    if "_id" not in messages.columns:
        messages = messages.withColumn("_id", alert_id())
    alerts = messages.select("_id", "coin_id", F.col("window_start").cast("double"), "payload")
    return write_once(alerts.repartition(tasks, "_id").mapInPandas(_sender(send), RECEIPT), receipts_path)


def start_alert_log(existing: DataFrame, log_path: str) -> DataFrame:
    """Create the log table from existing documents (kept unchanged, with null ``window_start``)."""
    cols = [
        F.col(c) if c in existing.columns else F.lit(None).cast(t.dataType).alias(c)
        for c, t in ((f.name, f) for f in ALERT_LOG.fields)
    ]
    existing.select(*cols).write.mode("errorifexists").parquet(log_path)
    return existing.sparkSession.read.parquet(log_path)


def append_alert_log(
    alerts: DataFrame, receipts: DataFrame, log_path: str
) -> tuple[DataFrame, bool]:
    """Append the delivered alerts not yet logged, stamped with the current UTC time.

    Only receipts with status 204 count; an id already anywhere in the log is skipped, so
    running the same batch again adds nothing. Of the log, only the id column is read. A
    failed write is reported and returns False instead of raising. Returns the whole log read back and whether the write succeeded.
    """
    spark = alerts.sparkSession
    if "_id" not in alerts.columns:
        alerts = alerts.withColumn("_id", alert_id())
    delivered = receipts.where(F.col("delivered")).select("_id")
    fresh = alerts.join(delivered, "_id", "left_semi")
    logged = read_if_exists(spark, log_path)
    if logged is not None:
        fresh = fresh.join(logged.select("_id"), "_id", "left_anti")
    rows = fresh.select(
        "_id",
        "coin_id",
        "avg_price",
        "min_price",
        "max_price",
        "volatility",
        F.col("window_start").cast("double").alias("window_start"),
        F.current_timestamp().alias("timestamp"),
    )
    ok = True
    try:
        rows.write.mode("append").parquet(log_path)
    except Exception as err:
        ok = False
        log.error("alert log write to %s failed: %s", log_path, err)
    back = read_if_exists(spark, log_path)
    if back is None:
        back = spark.createDataFrame([], ALERT_LOG)
    return back.select(*LOG_COLUMNS), ok


def alert_worker_cycle(
    metrics: DataFrame,
    watchlists: DataFrame,
    send: Send,
    log_path: str,
    work_path: str,
    as_of: AsOf = None,
    threshold: float = WORKER_THRESHOLD,
    max_lag_s: float = MAX_LAG_S,
    watchlist_id: int = DEFAULT_WATCHLIST_ID,
) -> DataFrame:
    """One pass of the alert worker over one watchlist, for all its coins at once.

    Each coin's newest window is judged (``no_data``, ``stale``, ``quiet`` or ``alert``),
    the decisions are committed to ``work_path``, alerts are messaged and delivered, and
    delivered ones are appended to the log. A failed send or log write never stops the
    pass. ``work_path`` names one pass: running it again with the same folder reuses the
    committed decisions and receipts instead of judging and sending again. Returns one row
    per coin: status, volatility, content, status_code, logged.
    """
    latest = latest_metrics(metrics)
    listed = watchlists.where(F.col("watchlist_id") == F.lit(watchlist_id))
    judged = judge_watchlists(latest, listed, as_of, threshold, max_lag_s).drop("watchlist_id")
    fires = F.col("status") == "alert"
    worded = alert_messages(judged).withColumn("_id", alert_id())
    out = worded.withColumns({c: F.when(fires, F.col(c)) for c in ("content", "payload", "_id")})
    decided = write_once(out, join_path(work_path, "decisions"))
    fired = decided.where(F.col("status") == "alert")
    receipts = deliver_alerts(fired, send, join_path(work_path, "receipts"))
    _, ok = append_alert_log(fired, receipts, log_path)
    got = receipts.select("_id", F.col("status").alias("status_code"), "delivered")
    result = decided.join(got, "_id", "left")
    return result.select(
        "coin_id",
        "status",
        "volatility",
        "content",
        "status_code",
        (F.coalesce(F.col("delivered"), F.lit(False)) & F.lit(ok)).alias("logged"),
    )
