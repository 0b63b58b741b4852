import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickhouse.operators.metrics import FLAT_COLUMNS, flatten_windows, window_metrics
from tickhouse.operators.repair import arrived_ticks, is_late
from tickhouse.session import join_path
from tickhouse.sources.tables import read_table
from tickhouse.sources.topic import Topic
from tickhouse.streaming.late import gold_of_punctual_ticks, keep_late_ticks
from tickhouse.streaming.medallion import BACKFILL
from tests.util import T0, at

SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])

# Made-up messages: (event time, broker time, price) in seconds after T0, one file of the topic per list.
FILES = [
    [(10, 10, 100.0), (20, 21, 102.0), (None, 25, 5.0)],
    [(70, 70, 110.0), (50, 90, 104.0), (55, 90.000001, 1.0)],  # 90 s is the last moment for the first window
    [(200, 200, 120.0), (5_000_000, 201, 7.0), (12, 202, 2.0)],  # a clock far ahead, and a late tick
    [(205, 206, 122.0), (75, 207, 3.0), (75, 207, 3.0)],
    [(600, 600, 130.0), (201, 601, None)],
]


def _append(folder, number, rows):
    os.makedirs(folder, exist_ok=True)
    values = []
    for event, _, price in rows:
        fields = {"coin_id": "bitcoin", "price": price} | ({} if event is None else {"timestamp": T0 + event})
        values.append(json.dumps(fields).encode())
    n = len(rows)
    columns = [[None] * n, values, ["ticks"] * n, [0] * n, [number * 10 + i for i in range(n)],
               [at(0) + dt.timedelta(seconds=r[1]) for r in rows], [0] * n]
    path = os.path.join(folder, f"part-{number:04d}.parquet")
    pq.write_table(pa.table([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA), path)
    os.utime(path, (1_700_000_000 + number * 10,) * 2)


@pytest.mark.parametrize("stops", [(5,), (2, 3, 5)])
def test_each_tick_of_a_closed_window_is_in_gold_or_in_the_late_table(spark, scratch, stops):
    topic = Topic(kind="files", path=join_path(scratch, "topic"))
    late_path, gold_path = join_path(scratch, "late"), join_path(scratch, "gold")
    done = 0
    for stop in stops:
        for number in range(done, stop):
            _append(topic.path, number, FILES[number])
        done = stop
        for run, path in ((keep_late_ticks, late_path), (gold_of_punctual_ticks, gold_path)):
            query = run(spark, topic, path, path + "-checkpoint", trigger=BACKFILL, max_per_trigger=1)
            query.awaitTermination()
            assert query.exception() is None
    late = sorted((r.offset, r.price, r.window_start - T0) for r in read_table(spark, late_path).collect())
    assert late == [(12, 1.0, 0.0), (22, 2.0, 0.0), (31, 3.0, 60.0), (32, 3.0, 60.0), (41, None, 180.0)]

    gold = flatten_windows(read_table(spark, gold_path))
    punctual = arrived_ticks(read_table(spark, topic.path)).where(~is_late())
    closed = flatten_windows(window_metrics(punctual)).where(f"window_end <= {T0 + 600 - 90}")
    rows = lambda frame: sorted(map(tuple, frame.select(*FLAT_COLUMNS).collect()))
    assert [r[0] - T0 for r in rows(gold)] == [0, 60, 180]
    assert rows(gold) == rows(closed)
