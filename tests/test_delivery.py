import datetime as dt

from pyspark.sql import functions as F

from tickhouse.operators import alerts, delivery, metrics
from tests.test_alerts import F6, _watchlists
from tests.util import T0, gold_rows


def make_send():
    """A made-up webhook: delivers bitcoin, refuses dogecoin with 200, fails for avalanche-2."""

    def send(alert):
        if alert["coin_id"] == "avalanche-2":
            raise ConnectionError("made-up outage")
        return 204 if alert["coin_id"] == "bitcoin" else 200

    return send


def _fired(spark):
    flat = gold_rows(spark, [r for r in F6 if r[0] in ("bitcoin", "dogecoin", "avalanche-2")])
    return alerts.alert_messages(alerts.volatile_only(metrics.with_volatility(flat), 0.02))


def _empty_log(spark, path):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    old = spark.createDataFrame(
        [("65920080" + "0" * 16, "Bitcoin", 1.0, None, None, None, base)],
        "_id string, coin_id string, avg_price double, min_price double, max_price double, volatility double, timestamp timestamp",
    )
    return delivery.start_alert_log(old, path)


def test_only_status_204_is_delivered_and_logged(spark, scratch):
    fired = _fired(spark)
    receipts = delivery.deliver_alerts(fired, make_send(), scratch + "/receipts")
    got = {r.coin_id: (r.status, r.delivered) for r in receipts.collect()}
    assert got == {"bitcoin": (204, True), "dogecoin": (200, False), "avalanche-2": (None, False)}
    ids = [r._id for r in receipts.collect()]
    assert len(set(ids)) == 3 and all(len(i) == 24 for i in ids)

    _empty_log(spark, scratch + "/log")
    log, ok = delivery.append_alert_log(fired.withColumn("volatility", F.col("volatility")), receipts, scratch + "/log")
    assert ok
    rows = log.collect()
    assert len(rows) == 2
    new = [r for r in rows if r.window_start is not None]
    assert [(r.coin_id, r.window_start - T0, r.volatility) for r in new] == [("bitcoin", 0.0, 1.98)]
    old = [r for r in rows if r.window_start is None]
    assert old[0].coin_id == "Bitcoin"

    again, ok = delivery.append_alert_log(fired, receipts, scratch + "/log")
    assert ok and again.count() == 2


def test_committed_receipts_are_not_sent_again(spark, scratch):
    fired = _fired(spark)
    first = delivery.deliver_alerts(fired, make_send(), scratch + "/receipts")

    def exploding(alert):
        raise AssertionError("a delivered batch must not be sent again")

    second = delivery.deliver_alerts(fired, exploding, scratch + "/receipts")
    assert sorted(map(repr, first.collect())) == sorted(map(repr, second.collect()))


def test_a_failed_log_write_is_reported_not_raised(spark, scratch):
    fired = _fired(spark)
    receipts = delivery.deliver_alerts(fired, make_send(), scratch + "/receipts")
    blocked = scratch + "/not-a-folder"
    open(blocked, "w").close()
    _, ok = delivery.append_alert_log(fired, receipts, blocked + "/log")
    assert ok is False


def test_worker_cycle_judges_delivers_and_logs(spark, scratch):
    flat = gold_rows(spark, F6)
    _empty_log(spark, scratch + "/log")
    got = delivery.alert_worker_cycle(
        flat, _watchlists(spark), make_send(), scratch + "/log", scratch + "/work", as_of=T0 + 360
    )
    rows = {r.coin_id: r for r in got.collect()}
    assert len(rows) == 10
    assert (rows["bitcoin"].status, rows["bitcoin"].status_code, rows["bitcoin"].logged) == ("alert", 204, True)
    assert (rows["dogecoin"].status, rows["dogecoin"].status_code, rows["dogecoin"].logged) == ("alert", 200, False)
    assert (rows["avalanche-2"].status, rows["avalanche-2"].status_code, rows["avalanche-2"].logged) == ("alert", None, False)
    assert rows["avalanche-2"].content.startswith("🚨 **Avalanche-2 Volatility Alert!** 📈")
    assert rows["polkadot"].status == "no_data" and rows["polkadot"].content is None
    assert rows["ethereum"].status == "stale"
    log = spark.read.parquet(scratch + "/log")
    assert sorted(r.coin_id for r in log.collect()) == ["Bitcoin", "bitcoin"]
