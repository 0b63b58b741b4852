"""Streams over tables that are stored as folders of several files."""

import os

import pytest

from tickhouse.plans import streams
from tickhouse.sources.tables import load_table


@pytest.fixture
def folder(spark, data_root, scratch):
    """The small tables, each a folder of three files."""
    for name in ("tick_records", "snapshots"):
        load_table(spark, os.path.join(data_root, "sf0.001"), name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_bronze_takes_every_record_of_a_folder(spark, folder):
    expected = load_table(spark, folder, "tick_records").selectExpr("CAST(value AS string)")
    bronze = streams.bronze_ingest_stream(spark, folder).select("value")
    assert bronze.count() == expected.count() > 0
    assert bronze.exceptAll(expected).isEmpty()


def test_late_ticks_of_a_folder(spark, data_root, folder):
    expected = streams.late_ticks_stream(spark, os.path.join(data_root, "sf0.001"))
    late = streams.late_ticks_stream(spark, folder)
    assert late.count() == expected.count() > 0
    assert late.exceptAll(expected).isEmpty()


def test_gold_of_a_folder(spark, data_root, folder):
    expected = streams.medallion_refresh_stream(spark, os.path.join(data_root, "sf0.001"))
    gold = streams.medallion_refresh_stream(spark, folder)
    assert gold.count() == expected.count() > 0
    assert gold.exceptAll(expected).isEmpty()


def test_silver_takes_every_record_of_a_folder(spark, data_root, folder):
    fields = ["coin_id", "price", "volume_24h", "api_timestamp"]
    expected = streams.silver_transform_stream(spark, os.path.join(data_root, "sf0.001")).select(fields)
    silver = streams.silver_transform_stream(spark, folder).select(fields)
    assert silver.count() == expected.count() > 0
    assert silver.exceptAll(expected).isEmpty()


def test_messages_of_every_response_in_a_folder(spark, data_root, folder):
    expected = streams.snapshot_ticks_stream(spark, os.path.join(data_root, "sf0.001"))
    messages = streams.snapshot_ticks_stream(spark, folder)
    assert messages.count() == expected.count() > 0
    assert messages.exceptAll(expected).isEmpty()


@pytest.fixture
def by_day(spark, data_root, scratch):
    """The small topic table, split into a folder for each day."""
    records = load_table(spark, os.path.join(data_root, "sf0.001"), "tick_records")
    records.selectExpr("*", "date(timestamp) AS day").write.partitionBy("day").parquet(f"{scratch}/tick_records.parquet")
    return scratch


def test_late_ticks_of_a_table_split_by_day(spark, data_root, by_day):
    expected = streams.late_ticks_stream(spark, os.path.join(data_root, "sf0.001"))
    late = streams.late_ticks_stream(spark, by_day)
    assert late.count() == expected.count() > 0
    assert late.exceptAll(expected).isEmpty()


def test_gold_of_a_table_split_by_day(spark, data_root, by_day):
    expected = streams.medallion_refresh_stream(spark, os.path.join(data_root, "sf0.001"))
    gold = streams.medallion_refresh_stream(spark, by_day)
    assert gold.count() == expected.count() > 0
    assert gold.exceptAll(expected).isEmpty()


def test_silver_of_a_table_split_by_day(spark, data_root, by_day):
    fields = ["coin_id", "price", "volume_24h", "api_timestamp"]
    expected = streams.silver_transform_stream(spark, os.path.join(data_root, "sf0.001")).select(fields)
    silver = streams.silver_transform_stream(spark, by_day).select(fields)
    assert silver.count() == expected.count() > 0
    assert silver.exceptAll(expected).isEmpty()
