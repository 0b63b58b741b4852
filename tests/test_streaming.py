import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tickhouse.operators import ingest, metrics
from tickhouse.session import join_path
from tickhouse.sources.tables import read_table
from tickhouse.sources.topic import Topic
from tickhouse.streaming.alerts import alert_monitor, monitor_decisions
from tickhouse.streaming.snapshots import snapshot_publisher
from tickhouse.streaming.medallion import (
    BACKFILL,
    MedallionLayout,
    bronze_ingest,
    gold_aggregate,
    run_medallion,
    silver_transform,
)
from tests.util import T0

UTC = dt.timezone.utc


def _write_batches(folder, batches, make_table):
    """One Parquet file per batch, with increasing modification times to fix their order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(make_table(rows), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _silver_table(rows):
    ts = [dt.datetime.fromtimestamp(T0 + s, tz=UTC) for _, s, _ in rows]
    return pa.table({
        "coin_id": pa.array([c for c, _, _ in rows], pa.string()),
        "price": pa.array([p for _, _, p in rows], pa.float64()),
        "volume_24h": pa.array([None] * len(rows), pa.float64()),
        "api_timestamp": pa.array(ts, pa.timestamp("us", tz="UTC")),
        "ingestion_timestamp": pa.array(ts, pa.timestamp("us", tz="UTC")),
    })


def _gold(spark, layout):
    rows = read_table(spark, layout.table("gold")).collect()
    return {
        int(r.window.start.replace(tzinfo=UTC).timestamp() - T0): (r.avg_price, r.min_price, r.max_price)
        for r in rows
    }


def _run_gold(spark, scratch, batches):
    layout = MedallionLayout(scratch, max_per_trigger=1)
    _write_batches(layout.table("silver"), batches, _silver_table)
    q = gold_aggregate(spark, layout, BACKFILL)
    q.awaitTermination()
    assert q.exception() is None
    return _gold(spark, layout)


F5 = [
    [("btc", 10, 100.0), ("btc", 40, 102.0)],
    [("btc", 80, 104.0)],
    [("btc", 5, 92.0), ("btc", 90, 106.0)],
    [("btc", 100, 108.0)],
    [("btc", 20, 1.0), ("btc", 150, 110.0)],
]


def test_watermark_emits_closed_windows_once_and_drops_late_ticks(spark, scratch):
    assert _run_gold(spark, scratch, F5) == {0: (98.0, 92.0, 102.0), 60: (106.0, 104.0, 108.0)}


def test_a_tick_older_than_the_watermark_counts_while_its_window_is_open(spark, scratch):
    batches = [list(b) for b in F5]
    batches[3] = batches[3] + [("btc", 15, 50.0)]
    got = _run_gold(spark, scratch, batches)
    assert got[0] == (86.0, 50.0, 102.0)


def _topic_table(rows):
    return pa.table({
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([v.encode() for v in rows], pa.binary()),
    })


def _messages(n0, n):
    return [
        f'{{"timestamp": {T0 + 7 * i + 0.5}, "coin_id": "c{i % 3}", "price": {100 + i}, "volume_24h": 1}}'
        for i in range(n0, n0 + n)
    ]


def test_bronze_resumes_without_loss_or_duplicates(spark, scratch):
    topic_dir = join_path(scratch, "topic")
    layout = MedallionLayout(join_path(scratch, "run"), max_per_trigger=1)
    topic = Topic(kind="files", path=topic_dir)
    _write_batches(topic_dir, [_messages(0, 5), _messages(5, 5)], _topic_table)
    q = bronze_ingest(spark, topic, layout, BACKFILL)
    q.awaitTermination()
    first = [r.value for r in read_table(spark, layout.table("bronze")).collect()]
    assert len(first) == 10
    for i, rows in enumerate([_messages(10, 5), _messages(15, 5)], start=2):
        path = os.path.join(topic_dir, f"part-{i:04d}.parquet")
        pq.write_table(_topic_table(rows), path)
        os.utime(path, (1_700_000_100 + i, 1_700_000_100 + i))
    q = bronze_ingest(spark, topic, layout, BACKFILL)
    q.awaitTermination()
    values = sorted(r.value for r in read_table(spark, layout.table("bronze")).collect())
    assert values == sorted(_messages(0, 20))


def test_silver_restarts_alone_without_loss_or_duplicates(spark, scratch):
    topic_dir = join_path(scratch, "topic")
    layout = MedallionLayout(join_path(scratch, "run"))
    counts = []
    for n in (1, 2):
        _write_batches(topic_dir, [_messages(5 * i, 5) for i in range(n)], _topic_table)
        bronze_ingest(spark, Topic(kind="files", path=topic_dir), layout, BACKFILL).awaitTermination()
        for _ in range(2):  # the second start finds nothing new
            q = silver_transform(spark, layout, BACKFILL)
            q.awaitTermination()
            assert q.exception() is None
        prices = sorted(r.price for r in read_table(spark, layout.table("silver")).collect())
        counts.append(prices)
    assert counts == [[100.0 + i for i in range(5)], [100.0 + i for i in range(10)]]


def test_medallion_backfill_equals_batch_gold_on_closed_windows(spark, scratch):
    topic_dir = join_path(scratch, "topic")
    msgs = _messages(0, 200) + ["not json", ""]  # made-up broken messages
    _write_batches(topic_dir, [msgs[:80], msgs[80:]], _topic_table)
    layout = MedallionLayout(join_path(scratch, "run"))
    queries = run_medallion(spark, Topic(kind="files", path=topic_dir), layout, "backfill")
    assert all(q.exception() is None for q in queries)
    bronze = read_table(spark, layout.table("bronze"))
    silver = read_table(spark, layout.table("silver"))
    assert bronze.count() == silver.count() == len(msgs)
    streamed = read_table(spark, layout.table("gold"))
    batch = metrics.window_metrics(ingest.to_silver(bronze))
    newest = silver.select(F.max("api_timestamp")).first()[0].replace(tzinfo=UTC).timestamp()
    cutoff = dt.datetime.fromtimestamp(int(newest * 1000) / 1000 - 30, tz=UTC)
    closed = batch.where(F.col("window.end") <= F.lit(cutoff))

    def rows(df):
        return sorted(map(repr, df.select("window", "coin_id", "avg_price", "max_price", "min_price").collect()))

    assert rows(streamed) == rows(closed)
    keys = [(r.window, r.coin_id) for r in streamed.collect()]
    assert len(keys) == len(set(keys))


def test_monitor_judges_each_window_once_across_restarts(spark, scratch):
    layout = MedallionLayout(join_path(scratch, "run"))
    gold = spark.createDataFrame(
        [((dt.datetime.fromtimestamp(T0 + s, tz=UTC), dt.datetime.fromtimestamp(T0 + s + 60, tz=UTC)), c, a, hi, lo)
         for c, s, a, lo, hi in [("bitcoin", 0, 101.0, 100.0, 102.0), ("bitcoin", 60, 104.0, 104.0, 104.0),
                                 ("tron", 0, 1.0, 0.5, 1.5), ("litecoin", 0, 10.0, 9.0, 11.0)]],
        "window struct<start: timestamp, end: timestamp>, coin_id string, avg_price double, max_price double, min_price double",
    )
    gold.write.parquet(layout.table("gold"))
    watched = spark.createDataFrame([("bitcoin",), ("tron",)], "coin_id string")
    work, log = join_path(scratch, "monitor"), join_path(scratch, "log")

    def send(alert):
        return 204

    for _ in range(2):
        q = alert_monitor(spark, layout.table("gold"), watched, send, log, work, as_of=T0 + 120, trigger=BACKFILL)
        q.awaitTermination()
        assert q.exception() is None
    decided = sorted((r.coin_id, r.window_start - T0) for r in monitor_decisions(spark, work).collect())
    assert decided == [("bitcoin", 0.0), ("tron", 0.0)]
    assert spark.read.parquet(log).count() == 2


def _snapshot_table(rows):
    return pa.table({
        "snapshot_id": pa.array([r[0] for r in rows], pa.int64()),
        "fetched_at": pa.array([dt.datetime.fromtimestamp(T0 + r[0], tz=UTC) for r in rows], pa.timestamp("us", tz="UTC")),
        "http_status": pa.array([r[1] for r in rows], pa.int32()),
        "body": pa.array([r[2] for r in rows], pa.string()),
    })


def test_snapshot_copies_in_later_batches_are_published_once(spark, scratch):
    # made-up responses: one stored three times, an empty one and a server error
    body = '[{"id":"bitcoin","current_price":100,"total_volume":1},{"id":"tron","current_price":0.1}]'
    batches = [[(1, 200, body)], [(2, 200, "[]"), (1, 200, body)], [(3, 503, "<html>"), (4, 200, body), (1, 200, body)]]
    landed = join_path(scratch, "landed")
    _write_batches(landed, batches, _snapshot_table)
    topic = Topic(kind="files", path=join_path(scratch, "topic"))
    for _ in range(2):
        q = snapshot_publisher(spark, landed, topic, join_path(scratch, "ck"), trigger=BACKFILL, max_files_per_trigger=1)
        q.awaitTermination()
        assert q.exception() is None
    back = ingest.parse_ticks(read_table(spark, topic.path)).collect()
    assert sorted((r.epoch_s - T0, r.coin_id) for r in back) == [(1, "bitcoin"), (1, "tron"), (4, "bitcoin"), (4, "tron")]


def test_live_mode_runs_the_three_queries_until_stopped(spark, scratch):
    topic_dir = join_path(scratch, "topic")
    _write_batches(topic_dir, [_messages(0, 60)], _topic_table)
    layout = MedallionLayout(join_path(scratch, "run"), state_partitions=4)
    queries = run_medallion(spark, Topic(kind="files", path=topic_dir), layout, "live", {"processingTime": "1 second"})
    try:
        for q in queries:
            q.processAllAvailable()
        assert all(q.isActive for q in queries)
        assert read_table(spark, layout.table("bronze")).count() == 60
    finally:
        for q in queries:
            q.stop()
    assert read_table(spark, layout.table("silver")).count() == 60


def test_gold_restarted_from_its_checkpoint_equals_one_run(spark, scratch):
    layout = MedallionLayout(scratch, max_per_trigger=1)
    silver_dir = layout.table("silver")
    _write_batches(silver_dir, F5[:3], _silver_table)
    q = gold_aggregate(spark, layout, BACKFILL)
    q.awaitTermination()
    assert q.exception() is None
    for i, rows in enumerate(F5[3:], start=3):
        path = os.path.join(silver_dir, f"part-{i:04d}.parquet")
        pq.write_table(_silver_table(rows), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    q = gold_aggregate(spark, layout, BACKFILL)
    q.awaitTermination()
    assert q.exception() is None
    assert _gold(spark, layout) == {0: (98.0, 92.0, 102.0), 60: (106.0, 104.0, 108.0)}


def test_day_partitioned_layout_gives_the_same_gold_and_prunes(spark, scratch):
    topic_dir = join_path(scratch, "topic")
    msgs = _messages(0, 300) + ["not json"]  # a made-up broken message
    _write_batches(topic_dir, [msgs[:150], msgs[150:]], _topic_table)
    topic = Topic(kind="files", path=topic_dir)
    plain = MedallionLayout(join_path(scratch, "plain"))
    daily = MedallionLayout(join_path(scratch, "daily"), partition_by_day=True)
    for layout in (plain, daily):
        assert all(q.exception() is None for q in run_medallion(spark, topic, layout, "backfill"))
    cols = ["window", "coin_id", "avg_price", "max_price", "min_price"]

    def rows(df):
        return sorted(map(repr, df.select(*cols).collect()))

    gold_daily = read_table(spark, daily.table("gold"))
    assert rows(read_table(spark, plain.table("gold"))) == rows(gold_daily)
    assert "window_date" in gold_daily.columns
    assert read_table(spark, daily.table("silver")).count() == len(msgs)
    pruned = gold_daily.where(F.col("window_date") == F.lit(dt.date(2024, 1, 1)))
    assert "PartitionFilters: [isnotnull(window_date" in pruned._jdf.queryExecution().executedPlan().toString()
