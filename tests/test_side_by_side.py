"""Streams that run in one session while others of their kind are active."""

import os
from contextlib import contextmanager

import pytest

from tickhouse.functions.schemas import GOLD
from tickhouse.operators.ingest import to_bronze, to_silver
from tickhouse.plans import streams
from tickhouse.session import join_path
from tickhouse.sources.tables import load_table
from tickhouse.sources.topic import Topic
from tickhouse.streaming.alerts import alert_monitor
from tickhouse.streaming.medallion import MedallionLayout, run_medallion
from tickhouse.streaming.silence import silent_coin_monitor


@contextmanager
def running(queries):
    """The queries are active within the block and stopped behind it."""
    try:
        yield
        assert all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()


@pytest.fixture
def live_medallion(spark, scratch):
    """Three live streams over a topic that has no messages yet."""
    os.mkdir(join_path(scratch, "topic"))
    topic = Topic(kind="files", path=join_path(scratch, "topic"))
    with running(run_medallion(spark, topic, MedallionLayout(join_path(scratch, "run")), "live")):
        yield


def test_gold_is_refreshed_beside_a_live_medallion(spark, data_root, live_medallion):
    folder = os.path.join(data_root, "sf0.001")
    gold = streams.medallion_refresh_stream(spark, folder)
    expected = streams.gold_aggregate_stream(spark, folder)
    assert gold.count() == expected.count() > 0
    assert gold.exceptAll(expected).isEmpty()


@pytest.mark.parametrize("monitor", ["alerts", "silences"])
def test_two_monitors_run_at_once(spark, scratch, monitor):
    gold = join_path(scratch, "gold")
    spark.createDataFrame([], GOLD).write.parquet(gold)
    watched = spark.createDataFrame([("bitcoin",)], "coin_id string")

    def start(name):
        work = join_path(scratch, name)
        if monitor == "alerts":
            return alert_monitor(spark, gold, watched, lambda alert: 204, join_path(work, "log"), work)
        return silent_coin_monitor(spark, gold, watched, lambda alert: 204, work)

    first = start("first")
    with running([first]), running([start("second")]):
        pass


def test_silver_is_filled_beside_a_live_medallion(spark, data_root, live_medallion):
    folder = os.path.join(data_root, "sf0.001")
    fields = ["coin_id", "price", "volume_24h", "api_timestamp"]
    silver = streams.silver_transform_stream(spark, folder).select(fields)
    expected = to_silver(to_bronze(load_table(spark, folder, "tick_records"))).select(fields)
    assert silver.count() == expected.count() > 0
    assert silver.exceptAll(expected).isEmpty()
