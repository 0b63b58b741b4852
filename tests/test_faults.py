"""Cases that once went wrong: rounded means, tiny prices, logged ids, feed signs, shared folder."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tickhouse.operators import delivery, feed, metrics
from tickhouse.session import shared_dir


def mean(spark, prices):
    df = spark.createDataFrame([(float(p),) for p in prices], "price double")
    return df.agg(metrics.mean_price(F.col("price"))).first()[0]


def test_mean_price_stays_between_the_lowest_and_highest_price(spark):
    assert mean(spark, [0.1, 0.1, 0.1]) == 0.1
    assert mean(spark, [2.5e-19, 2.5e-19]) == 2.5e-19
    assert mean(spark, [1.0, 2.0]) == 1.5


def test_an_id_logged_without_its_window_is_not_logged_again(spark, scratch):
    columns = "_id string, coin_id string, avg_price double, min_price double, max_price double, volatility double"
    # Made-up alerts for this test.
    alerts = spark.createDataFrame([("a", "bitcoin", 1.0, 1.0, 1.0, 2.0), ("b", "bitcoin", 1.0, 1.0, 1.0, 2.0)], columns)
    alerts = alerts.withColumn("window_start", F.lit(60.0))
    delivery.start_alert_log(alerts.where("_id = 'a'").drop("window_start").withColumn("timestamp", F.current_timestamp()), f"{scratch}/log")
    receipts = alerts.select("_id", "coin_id", "window_start", F.lit(204).alias("status"), F.lit(True).alias("delivered"))
    log, ok = delivery.append_alert_log(alerts, receipts, f"{scratch}/log")
    assert ok and sorted(r._id for r in log.collect()) == ["a", "b"]


def test_several_tasks_send_and_each_id_gets_one_receipt(spark, scratch):
    alerts = spark.range(40).select(F.col("id").cast("string").alias("_id"), F.lit("c").alias("coin_id"), F.lit(0.0).alias("window_start"), F.lit("{}").alias("payload"))

    def send(alert):
        from pyspark import TaskContext

        return 200 + TaskContext.get().partitionId()

    rows = delivery.deliver_alerts(alerts, send, f"{scratch}/receipts").collect()
    assert len({r._id for r in rows}) == len(rows) == 40
    assert len({r.status for r in rows}) > 1


def test_feed_labels_start_with_the_currency_sign(spark):
    row = spark.createDataFrame(
        [("a", "bitcoin", -5.0, 1234.5, 1.0)], "_id string, coin_id string, avg_price double, max_price double, volatility double"
    ).withColumn("timestamp", F.current_timestamp())
    got = feed.alert_feed(row).first()
    assert (got.avg_label, got.max_label) == ("$-5.0000", "$1234.5000")


def test_a_session_without_a_shared_folder_is_refused():
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
