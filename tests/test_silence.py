import datetime as dt

import pytest

from tickhouse.session import join_path
from tickhouse.streaming.medallion import BACKFILL
from tickhouse.streaming.silence import silences, silent_coin_monitor
from tests.util import T0

GOLD = "window struct<start: timestamp, end: timestamp>, coin_id string, avg_price double, max_price double, min_price double"

# (coin, window end in seconds after T0), in the order in which the windows closed.
WINDOWS = [
    ("bitcoin", 60), ("tron", 60), ("litecoin", 60), (None, 60), ("bitcoin", 360),  # 300 s apart: no silence
    ("bitcoin", 720), ("bitcoin", 780), ("tron", 840), ("litecoin", 900), ("bitcoin", 1500),
]
WATCHED = ["bitcoin", "tron", "tron", "Bitcoin", "cardano"]


def _time(seconds):
    return dt.datetime.fromtimestamp(T0 + seconds, tz=dt.timezone.utc)


@pytest.mark.parametrize("cuts", [(10,), (3, 6, 6, 10)])
def test_each_silence_is_listed_and_reported_once(spark, scratch, cuts):
    gold, work, outbox = (join_path(scratch, name) for name in ("gold", "work", "outbox"))
    watched = spark.createDataFrame([(c,) for c in WATCHED], "coin_id string")

    def send(alert):
        with open(outbox, "a") as out:
            out.write(alert["payload"] + "\n")
        return 204

    done = 0
    for cut in cuts:
        rows = [((_time(end - 60), _time(end)), coin, None, None, None) for coin, end in WINDOWS[done:cut]]
        if rows:
            spark.createDataFrame(rows, GOLD).coalesce(1).write.mode("append").parquet(gold)
        newest = max(end for _, end in WINDOWS[:cut])
        query = silent_coin_monitor(spark, gold, watched, send, work, as_of=T0 + newest, trigger=BACKFILL)
        query.awaitTermination()
        assert query.exception() is None
        done = cut

    seconds = lambda t: None if t is None else t - T0
    got = [(r.coin_id, r.status, seconds(r.silent_since), seconds(r.resumed_at)) for r in silences(spark, work).collect()]
    assert sorted(got, key=str) == sorted([
        ("bitcoin", "stale", 360, 720), ("bitcoin", "stale", 780, 1500), ("tron", "stale", 60, 840),
        ("tron", "stale", 840, None), ("Bitcoin", "no_data", None, None), ("cardano", "no_data", None, None),
    ], key=str)
    sent = open(outbox).read().splitlines()
    assert len(sent) == len(set(sent)) == 6


def test_a_silence_is_reported_while_no_window_arrives(spark, scratch):
    gold, work = join_path(scratch, "gold"), join_path(scratch, "work")
    spark.createDataFrame([((_time(0), _time(60)), "bitcoin", None, None, None)], GOLD).write.parquet(gold)
    watched = spark.createDataFrame([("bitcoin",)], "coin_id string")
    found = []
    for now in (100, 400, 500):
        query = silent_coin_monitor(spark, gold, watched, lambda alert: 204, work, as_of=T0 + now, trigger=BACKFILL)
        query.awaitTermination()
        assert query.exception() is None
        found.append([r.silent_since - T0 for r in silences(spark, work).collect()])
    assert found == [[], [60], [60]]
    assert spark.read.parquet(join_path(work, "receipts", "*", "*")).count() == 1
