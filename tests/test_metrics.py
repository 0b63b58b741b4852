import math
import random

import pytest
from pyspark.sql import functions as F

from tickhouse.functions.expressions import round_exact
from tickhouse.operators import metrics
from tests.util import T0, gold_rows, silver_rows

F3_TICKS = [
    ("bitcoin", 100.0, 0), ("bitcoin", 102.0, 30),
    ("bitcoin", 104.0, 60), ("bitcoin", 104.0, 90),
    ("bitcoin", 90.0, 185), ("bitcoin", None, 215),
    ("dogecoin", 0.08, 0.5), ("dogecoin", 0.0802, 59.999),
    ("tron", 0.0, 10),
    ("cardano", None, 15),
    (None, 5.0, 20),
    ("solana", 7.0, None),
]


def _flat(spark):
    gold = metrics.window_metrics(silver_rows(spark, F3_TICKS))
    return metrics.flatten_windows(gold)


def test_window_metrics_follow_the_hand_made_cases(spark):
    rows = {
        (r.coin_id, r.window_start - T0): (r.avg_price, r.min_price, r.max_price, r.window_end - r.window_start)
        for r in _flat(spark).collect()
    }
    assert rows.keys() == {
        ("bitcoin", 0), ("bitcoin", 60), ("bitcoin", 180), ("dogecoin", 0), ("tron", 0),
        ("cardano", 0), (None, 0),
    }
    assert rows[("bitcoin", 0)] == (101.0, 100.0, 102.0, 60)
    assert rows[("bitcoin", 60)] == (104.0, 104.0, 104.0, 60)
    assert rows[("bitcoin", 180)] == (90.0, 90.0, 90.0, 60)
    assert rows[("dogecoin", 0)][1:3] == (0.08, 0.0802)
    assert abs(rows[("dogecoin", 0)][0] - 0.0801) < 1e-12
    assert rows[("cardano", 0)][:3] == (None, None, None)
    assert rows[(None, 0)][:3] == (5.0, 5.0, 5.0)


def test_volatility_by_average_and_by_minimum(spark):
    flat = _flat(spark)
    by_avg = {(r.coin_id, r.window_start - T0): r.volatility for r in metrics.with_volatility(flat).collect()}
    by_min = {(r.coin_id, r.window_start - T0): r.volatility for r in metrics.with_volatility(flat, "min").collect()}
    assert by_avg[("bitcoin", 0)] == 1.98 and by_min[("bitcoin", 0)] == 2.0
    assert by_avg[("bitcoin", 60)] == 0.0 and by_avg[("dogecoin", 0)] == 0.25
    assert by_avg[("tron", 0)] == 0.0 and by_min[("tron", 0)] is None
    assert by_avg[("cardano", 0)] is None and by_min[("cardano", 0)] is None
    assert by_avg[(None, 0)] == 0.0


@pytest.mark.parametrize(
    "raw, rounded", [(0.015, 0.01), (0.025, 0.03), (0.125, 0.12), (1.005, 1.0), (2.675, 2.67), (-1.005, -1.0), (12345.675, 12345.67)]
)
def test_rounding_matches_python_round(spark, raw, rounded):
    got = spark.range(1).select(round_exact(F.lit(raw), 2).alias("r")).first().r
    assert got == rounded == round(raw, 2)


def test_rounding_agrees_with_python_on_many_values(spark):
    rng = random.Random(7)
    values = [rng.randrange(0, 2_000_000) / 1000 for _ in range(3000)] + [x / 1000 for x in range(0, 3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.r for r in df.select(round_exact("x", 2).alias("r")).collect()]
    assert got == [round(v, 2) for v in values]


def test_nan_and_infinity_keep_their_meaning(spark):
    df = gold_rows(spark, [("a", 0, 60, float("nan"), 1.0, float("nan")), ("b", 0, 60, 2.0, 1.0, 3.0)])
    vol = {r.coin_id: r.volatility for r in metrics.with_volatility(df).collect()}
    assert math.isnan(vol["a"]) and vol["b"] == 100.0


def test_mean_does_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    ticks = [("c%d" % rng.randrange(4), rng.uniform(0.001, 90000), rng.uniform(0, 600)) for _ in range(4000)]
    silver = silver_rows(spark, ticks)
    base = sorted(metrics.window_metrics(silver).collect())
    for n in (1, 3, 17):
        again = sorted(metrics.window_metrics(silver.repartition(n)).collect())
        assert again == base


def test_mean_with_nan_price_is_nan(spark):
    silver = silver_rows(spark, [("a", 1.0, 0), ("a", float("nan"), 1), ("a", 3.0, 2)])
    row = metrics.window_metrics(silver).first()
    assert math.isnan(row.avg_price) and math.isnan(row.max_price) and row.min_price == 1.0


def test_price_change_crosses_gaps_and_nulls(spark):
    df = gold_rows(spark, [
        ("a", 0, 60, 10.0, 10.0, 10.0), ("a", 180, 240, 12.0, 12.0, 12.0), ("a", 240, 300, None, None, None),
        ("a", 300, 360, 6.0, 6.0, 6.0), (None, 0, 60, 0.0, 0.0, 0.0), (None, 60, 120, 1.0, 1.0, 1.0),
    ])
    rows = {(r.coin_id, r.window_start - T0): (r.price_change, r.price_change_pct) for r in metrics.with_price_change(df).collect()}
    assert rows[("a", 0)] == (None, None)
    assert rows[("a", 180)] == (2.0, 20.0)
    assert rows[("a", 240)] == (None, None)
    assert rows[("a", 300)] == (None, None)
    assert rows[(None, 0)] == (None, None)
    assert rows[(None, 60)] == (1.0, None)


def test_text_and_rounding_at_every_first_tie(spark):
    from tickhouse.functions.expressions import fixed_text

    for places in range(0, 12):
        tie = float(f"5e-{places + 1}")
        values = [tie, -tie, 3 * tie, 0.125, 2.675, 1.005, 43210.505]
        df = spark.createDataFrame([(v,) for v in values], "x double")
        rows = df.select("x", fixed_text("x", places).alias("t"), round_exact("x", places).alias("r")).collect()
        assert [r.t for r in rows] == [f"{v:.{places}f}" for v in values]
        assert [r.r for r in rows] == [round(v, places) for v in values]

