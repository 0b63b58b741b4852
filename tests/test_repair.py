"""Versions of stored tables, and the repairs of stored Gold, on small made-up ticks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickhouse.operators import metrics, repair
from tickhouse.sources.versions import read_days, replace_days
from tests.util import T0, at

DAY = 86400
TICKS = "partition int, offset long, coin_id string, price double, api_timestamp timestamp, arrived_at timestamp"


def ticks(spark, rows):
    """Ticks from (coin_id, price, event second, arrival second)."""
    return spark.createDataFrame([(0, i, c, p, at(s), at(a)) for i, (c, p, s, a) in enumerate(rows)], TICKS)


def gold(frame):
    return metrics.flatten_windows(metrics.window_metrics(frame))


def rows(frame):
    return sorted((r.window_start - T0, r.coin_id or "", r.avg_price, r.min_price, r.max_price) for r in frame.select(*metrics.FLAT_COLUMNS).collect())


LATE = [
    ("btc", 1.0, 5, 6), ("btc", 3.0, 20, 91), (None, 7.0, 30, 200), ("eth", 2.0, 10, 90), ("btc", 5.0, 70, 71),
    ("btc", 9.0, DAY + 5, DAY + 6), ("new", 4.0, DAY + 5, DAY + 500), ("btc", None, 65, 5000), ("far", 1.0, 3 * DAY, 3 * DAY),
]


@pytest.fixture
def stored(spark, scratch):
    """Stored Gold without the late ticks, all ticks, and the late ones."""
    every = ticks(spark, LATE).cache()
    replace_days(gold(every.where(~repair.is_late())), f"{scratch}/gold", repair.window_day())
    return f"{scratch}/gold", every, every.where(repair.is_late())


def test_a_tick_is_late_just_after_the_delay(spark):
    frame = ticks(spark, [("a", 1.0, 0, 90), ("a", 1.0, 59, 90), ("a", 1.0, 0, 90.000001), ("a", 1.0, 60, 90.000001)])
    assert [r[0] for r in frame.orderBy("offset").select(repair.is_late()).collect()] == [False, False, True, False]


def test_repaired_gold_equals_gold_of_all_ticks(spark, stored):
    path, every, late = stored
    reader = read_days(spark, path, repair.GOLD_FLAT)
    before = rows(reader)
    report = {(r.window_start - T0, r.coin_id): r for r in repair.repair_gold(late, every, path).collect()}
    assert set(report) == {(0, "btc"), (0, None), (60, "btc"), (DAY, "new")}
    first = report[0, "btc"]
    assert (first.late_ticks, first.existed, first.old_avg_price, first.avg_price, first.max_price) == (1, True, 1.0, 2.0, 3.0)
    assert not report[DAY, "new"].existed and report[DAY, "new"].old_avg_price is None
    assert rows(read_days(spark, path, repair.GOLD_FLAT)) == rows(gold(every))
    assert rows(reader) == before  # who had begun to read sees the table as it was
    repair.repair_gold(late, every, path)
    assert rows(read_days(spark, path, repair.GOLD_FLAT)) == rows(gold(every))


def test_a_repair_only_writes_the_days_it_changes(spark, stored):
    path, every, late = stored
    files = lambda: {f.rsplit("/day=", 1)[1][:10]: f for f in read_days(spark, path, repair.GOLD_FLAT).inputFiles()}
    old = files()
    repair.repair_gold(late, every, path)
    day = lambda n: str(dt.date.fromtimestamp(T0 + n * DAY))
    assert {d for d, f in files().items() if old.get(d) != f} == {day(0), day(1)} and old[day(3)] == files()[day(3)]


def test_a_repair_without_late_ticks_changes_nothing(spark, stored):
    path, every, _ = stored
    before = rows(read_days(spark, path, repair.GOLD_FLAT))
    assert repair.repair_gold(every.limit(0), every, path).count() == 0
    assert rows(read_days(spark, path, repair.GOLD_FLAT)) == before


def test_holes_are_filled_and_stored_windows_stay(spark, stored):
    path, _, _ = stored
    before = rows(read_days(spark, path, repair.GOLD_FLAT))
    other = ticks(spark, [("btc", 100.0, 1, 1), ("btc", 100.0, 600, 600), ("btc", 102.0, 601, 601), ("sol", 5.0, 2 * DAY, 2 * DAY)])
    added = rows(repair.fill_gold(other, path))
    assert added == [(600, "btc", 101.0, 100.0, 102.0), (2 * DAY, "sol", 5.0, 5.0, 5.0)]
    assert rows(read_days(spark, path, repair.GOLD_FLAT)) == sorted(before + added)
    assert repair.fill_gold(other, path).count() == 0


def test_an_empty_table_can_be_read(spark, scratch):
    assert read_days(spark, f"{scratch}/none", repair.GOLD_FLAT).where(F.col("coin_id") == "x").count() == 0
