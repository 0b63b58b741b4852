"""Every job with expected-result SQL, compared with DuckDB over the same tables."""

import pytest

from tickhouse.plans import analysis, queries, streams
from tests.frames import diff, duck, duck_rows, spark_rows

BATCH = sorted(
    n for n in dir(queries)
    if n.endswith("_SQL") and not n.startswith("_") and callable(getattr(queries, n[:-4].lower(), None))
)
ANALYSIS = sorted(n for n in dir(analysis) if n.endswith("_SQL"))
STREAMS = sorted(
    n for n in dir(streams)
    if n.endswith("_SQL") and callable(getattr(streams, n[:-4].lower(), None))
)


@pytest.fixture(scope="module")
def tables(data_root):
    folder = f"{data_root}/sf0.01"
    return folder, duck(folder)


@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_sql(spark, tables, name):
    folder, con = tables
    job = getattr(queries, name[:-4].lower())
    assert diff(spark_rows(job(spark, folder)), duck_rows(con, getattr(queries, name))) == ""


@pytest.mark.parametrize("name", ANALYSIS)
def test_analysis_job_matches_sql(spark, tables, name):
    folder, con = tables
    job = getattr(analysis, name[:-4].lower())
    assert diff(spark_rows(job(spark, folder)), duck_rows(con, getattr(analysis, name))) == ""


@pytest.mark.parametrize("name", STREAMS)
def test_stream_job_matches_sql(spark, tables, name):
    folder, con = tables
    job = getattr(streams, name[:-4].lower())
    assert diff(spark_rows(job(spark, folder)), duck_rows(con, getattr(streams, name))) == ""


def test_silver_has_a_row_per_message(spark, data_root):
    folder = f"{data_root}/sf0.01"
    records = queries.tick_records(spark, folder)
    assert queries.to_silver(spark, folder).count() == records.count()
    assert queries.to_bronze(spark, folder).count() == records.count()
    bronze_values = sorted(r.value for r in queries.to_bronze(spark, folder).select("value").collect())
    raw = sorted(bytes(r.value).decode() for r in records.select("value").collect())
    assert bronze_values == raw


def test_published_messages_parse_back_to_the_ticks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    ticks = queries.snapshot_to_ticks(spark, folder)
    messages = streams.publish_ticks(spark, folder)
    assert all(r.key is None for r in messages.collect())
    from tickhouse.operators.ingest import parse_ticks

    back = parse_ticks(messages).select("epoch_s", "coin_id", "price", "volume_24h")
    want = ticks.select("timestamp", "coin_id", "price", "volume_24h")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, want.toDF(*back.columns).collect()))
