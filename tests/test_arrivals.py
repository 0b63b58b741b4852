import datetime as dt

from tickhouse.operators import arrivals
from tests.util import T0

UTC = dt.timezone.utc


def _records(spark, rows):
    """(value text, broker seconds after T0) rows as topic records."""
    data = [(v.encode(), dt.datetime.fromtimestamp(T0 + b, tz=UTC)) for v, b in rows]
    return spark.createDataFrame(data, "value binary, timestamp timestamp")


def tick(coin, t, price=1.0):
    return f'{{"timestamp": {T0 + t}, "coin_id": "{coin}", "price": {price}}}'


def test_late_ticks_are_those_after_their_window_closed(spark):
    rows = [
        (tick("a", 10), 11),      # on time
        (tick("a", 20), 90),      # window ends at 60: 90 is exactly 60 + 30, not late
        (tick("a", 30), 90.5),    # late by half a second
        (tick("a", 70), 4000),    # very late
        (tick("b", 5), 6),
        ("not json", 7),  # made-up broken message
        ('{"coin_id": "c", "price": 1}', 8),
    ]
    got = {r.coin_id: r for r in arrivals.late_tick_report(_records(spark, rows)).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].ticks, got["a"].late_ticks, got["a"].late_share) == (4, 2, 0.5)
    assert got["a"].max_lag_s == 3930.0 and got["a"].day == dt.date(2024, 1, 1)
    assert (got["b"].ticks, got["b"].late_ticks) == (1, 0)


def test_duplicate_report_counts_extra_copies_and_their_gap(spark):
    rows = [(tick("a", 1), 2), (tick("a", 1), 2.5), (tick("a", 1), 9), (tick("a", 3), 4), (tick("b", 1), 2)]
    rows += [(tick("a", 5), 6)] * 50  # a made-up burst of retries of one message
    got = {r.coin_id: r for r in arrivals.duplicate_message_report(_records(spark, rows)).collect()}
    assert (got["a"].messages, got["a"].extra_copies, got["a"].max_copy_gap_s) == (3, 51, 7.0)
    assert (got["b"].messages, got["b"].extra_copies, got["b"].max_copy_gap_s) == (1, 0, None)


def test_gold_coverage_counts_windows_and_the_longest_gap(spark):
    from tests.util import gold_rows

    day = 86400
    rows = [("a", s, s + 60, 1.0, 1.0, 1.0) for s in (0, 60, 600)]
    rows += [("a", day + 120, day + 180, 1.0, 1.0, 1.0), ("b", 0, 60, 1.0, 1.0, 1.0), (None, 0, 60, 1.0, 1.0, 1.0)]
    got = {(r.coin_id, r.day): r for r in arrivals.gold_coverage(gold_rows(spark, rows)).collect()}
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert set(got) == {("a", first), ("a", second), ("b", first)}
    assert (got[("a", first)].windows, got[("a", first)].max_gap_s) == (3, 480.0)
    assert got[("a", second)].max_gap_s == day + 120 - 660
    assert got[("a", first)].covered_share == 3 / 1440
    assert got[("b", first)].max_gap_s is None


def test_lag_percentiles_are_lags_that_occur(spark):
    rows = [(tick("a", i), i + (i + 1) / 4) for i in range(20)] + [(tick("a", 3600), 3599.5), ("{}", 5)]
    rows += [(f'{{"timestamp": {T0 + 1}}}', 2)] * 3  # made-up messages without a coin
    got = {(r.coin_id, r.hour.hour): r[2:] for r in arrivals.ingest_lag_metrics(_records(spark, rows)).collect()}
    assert got == {
        ("a", 0): (20, 0.25, 2.5, 4.75, 5.0, 5.0),
        ("a", 1): (1, -0.5, -0.5, -0.5, -0.5, -0.5),
        (None, 0): (3, 1.0, 1.0, 1.0, 1.0, 1.0),
    }


def test_message_fields_count_names_and_types(spark):
    # Made-up messages, some of them broken.
    rows = ['{"price": 1, "x": {"y": 2}}', '{"price": 1.5, "x": [1]}', '{"price": "1", "x": null}', '{"price": NaN, "Price": true}', '{"é ": "", "é ": "again"}']
    broken = ["", "[1]", "5", "null", '{"a": 1', '{"a": 1} junk', '{"a": 1},{"b": 2}', '{"a": {"b": 1}', "{'a': 1}", '{"a": "b', '{"a": [1']
    records = _records(spark, [(v, 5) for v in [*rows, "{}", *broken]] + [(rows[0], 86400)])
    got = {(r.day.day, r.field, r.type): r.messages for r in arrivals.message_fields(records).collect()}
    assert got == {
        (1, "price", "number"): 3, (1, "price", "string"): 1, (1, "Price", "boolean"): 1, (1, "é ", "string"): 1,
        (1, "x", "object"): 1, (1, "x", "array"): 1, (1, "x", "null"): 1, (1, None, "invalid"): len(broken),
        (2, "price", "number"): 1, (2, "x", "object"): 1,
    }
