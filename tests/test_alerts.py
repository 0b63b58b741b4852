import datetime as dt
import json

from tickhouse.functions.coins import WATCHED_COINS
from tickhouse.operators import alerts, feed, metrics
from tests.util import T0, gold_rows

F6 = [
    ("bitcoin", 0, 60, 101.0, 100.0, 102.0),
    ("ethereum", -60, 0, 2000.0, 1900.0, 2100.0),
    ("solana", 240, 300, 10000.0, 9998.8, 10001.2),
    ("ripple", 180, 240, 0.5, 0.45, 0.55),
    ("ripple", 240, 300, 0.5, 0.5, 0.5),
    ("dogecoin", 240, 300, 0.0801, 0.08, 0.0802),
    ("tron", 240, 300, 0.0, 0.0, 0.0),
    ("cardano", 240, 300, None, None, None),
    ("avalanche-2", 300, 360, 40.0, 39.9, 40.1),
    ("litecoin", 240, 300, 10.0, 9.0, 11.0),
]


def _watchlists(spark):
    rows = [(1, c) for c in WATCHED_COINS] + [(1, "bitcoin"), (2, "litecoin"), (2, " solana")]
    return spark.createDataFrame(rows, "watchlist_id bigint, coin_id string")


def test_message_text_and_payload(spark):
    rows = gold_rows(spark, [("avalanche-2", 300, 360, 40.0, 39.9, 40.1), ("bitcoin", 0, 60, 43210.5, 43200.0, 43300.0)])
    msgs = {r.coin_id: r for r in alerts.alert_messages(metrics.with_volatility(rows)).collect()}
    assert msgs["avalanche-2"].content == (
        "🚨 **Avalanche-2 Volatility Alert!** 📈\n"
        "**Average Price:** $40.0000\n"
        "**Min Price:** $39.9000\n"
        "**Max Price:** $40.1000\n"
        "**Change:** 0.50% in the last minute!"
    )
    assert json.loads(msgs["avalanche-2"].payload) == {"content": msgs["avalanche-2"].content}
    assert "**Average Price:** $43210.50\n" in msgs["bitcoin"].content


def test_backtest_judges_every_window_of_watched_coins(spark):
    got = alerts.alert_backtest(gold_rows(spark, F6), _watchlists(spark), 0.02)
    assert sorted(r.coin_id for r in got.collect()) == sorted(["bitcoin", "ethereum", "ripple", "dogecoin", "avalanche-2"])


def _poll(spark, windows, poll_s):
    gold = gold_rows(spark, [("bitcoin", s, s + 60, a, lo, hi) for s, a, lo, hi in windows])
    wl = spark.createDataFrame([(1, "bitcoin")], "watchlist_id bigint, coin_id string")
    got = alerts.alert_poll_history(gold, wl, 0.02, poll_s=poll_s)
    return sorted(int(r.poll_at - T0) for r in got.collect())


def test_poll_history_repeats_and_skips_like_the_worker(spark):
    volatile, flat = (10.0, 9.0, 11.0), (10.0, 10.0, 10.0)
    base = T0 % 60
    assert base == 0
    assert _poll(spark, [(0, *volatile)], 60) == [120, 180, 240, 300, 360]
    assert _poll(spark, [(0, *volatile), (180, *flat)], 60) == [120, 180, 240]
    assert _poll(spark, [(0, *flat), (60, *volatile), (120, *flat)], 120) == []


def _log(spark, rows):
    return spark.createDataFrame(
        rows, "_id string, coin_id string, avg_price double, min_price double, max_price double, volatility double, timestamp timestamp"
    )


def test_recent_alerts_are_the_newest_across_coins(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"{i:024x}", ["bitcoin", "tron"][i % 2], 1.0, 1.0, 1.0, 0.5, base + dt.timedelta(seconds=i)) for i in range(1, 26)]
    rows.append(("000000000000000000000000", "tron", 1.0, 1.0, 1.0, 0.5, base + dt.timedelta(seconds=25)))
    got = feed.recent_alerts(_log(spark, rows)).orderBy("position").collect()
    assert len(got) == 20
    assert got[0]._id == "000000000000000000000000" and got[1]._id == f"{25:024x}"
    assert [r.position for r in got] == list(range(1, 21))
    assert got[-1]._id == f"{7:024x}"


def test_feed_labels(spark):
    ts = dt.datetime(2024, 1, 1, 0, 1, tzinfo=dt.timezone.utc)
    rows = [("a", "bitcoin", 43210.5, 43000.0, 43300.123, 1.98, ts),
            ("b", "avalanche-2", 40.0, 39.9, 40.1, 2.0, ts),
            ("c", "dogecoin", 0.0801, 0.08, 0.0802, 0.5, ts),
            ("d", "Tron", 0.2, 0.2, None, None, ts)]
    got = {r._id: r for r in feed.alert_feed(_log(spark, rows), "America/Sao_Paulo").collect()}
    assert (got["a"].coin_label, got["a"].vol_label, got["a"].avg_label, got["a"].max_label) == ("Bitcoin", "1.98% Vol", "$43210.50", "$43300.12")
    assert (got["b"].coin_label, got["b"].vol_label, got["b"].avg_label) == ("Avalanche-2", "2% Vol", "$40.00")
    assert (got["c"].vol_label, got["c"].avg_label, got["c"].max_label) == ("0.5% Vol", "$0.0801", "$0.0802")
    assert (got["d"].vol_label, got["d"].max_label) == (None, None)
    assert got["a"].time_label == "21:01:00"


def test_backtest_of_every_watchlist_holds_the_default_ones_rows(spark):
    gold = gold_rows(spark, [("bitcoin", 0, 60, 100.0, 99.0, 101.0), ("tron", 0, 60, 1.0, 1.0, 1.0), ("cardano", 0, 60, 2.0, 1.0, 3.0)])
    lists = spark.createDataFrame(
        [(1, "bitcoin"), (1, "bitcoin"), (1, "tron"), (2, "bitcoin"), (2, "cardano"), (3, " cardano")], "watchlist_id long, coin_id string"
    )
    rows = alerts.watchlist_alert_backtest(gold, lists).collect()
    assert sorted((r.watchlist_id, r.coin_id) for r in rows) == [(1, "bitcoin"), (2, "bitcoin"), (2, "cardano")]
    assert [tuple(r[1:]) for r in rows if r.watchlist_id == 1] == [tuple(r) for r in alerts.alert_backtest(gold, lists).collect()]
