import datetime as dt
import json

from tickhouse.functions.schemas import BRONZE
from tickhouse.sources.tables import append_table_stream, read_table, read_table_stream, write_table
from tickhouse.sources.topic import Topic, publish_ticks, read_topic, read_topic_stream, tick_messages

UTC = dt.timezone.utc


def _ticks(spark):
    return spark.createDataFrame(
        [(1704067200.5, "bitcoin", 43210.5, None), (1704067201.25, None, float("nan"), 7.0)],
        "timestamp double, coin_id string, price double, volume_24h double",
    )


def test_messages_have_no_key_and_four_json_fields(spark):
    rows = tick_messages(_ticks(spark)).collect()
    assert all(r.key is None for r in rows)
    first = json.loads(bytes(rows[0].value).decode())
    assert first == {"timestamp": 1704067200.5, "coin_id": "bitcoin", "price": 43210.5, "volume_24h": None}
    assert b'"coin_id":null' in bytes(rows[1].value)


def test_folder_topic_publish_then_read_as_batch_and_stream(spark, scratch):
    topic = Topic(kind="files", path=scratch + "/topic")
    publish_ticks(_ticks(spark), topic)
    publish_ticks(_ticks(spark), topic)
    assert read_topic(spark, topic).count() == 4
    stream = read_topic_stream(spark, topic)
    assert stream.isStreaming and set(stream.columns) >= {"key", "value"}
    q = (stream.writeStream.format("memory").queryName("topic_copy")
         .option("checkpointLocation", scratch + "/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("topic_copy").count() == 4


def test_table_stream_appends_and_resumes(spark, scratch):
    src, out = scratch + "/src", scratch + "/out"
    rows = [("k", "v1", dt.datetime(2024, 1, 1, tzinfo=UTC))]
    write_table(spark.createDataFrame(rows, BRONZE), src)
    for _ in range(2):
        q = append_table_stream(read_table_stream(spark, src, BRONZE), out, scratch + "/ck", trigger={"availableNow": True})
        q.awaitTermination()
    assert read_table(spark, out).count() == 1
    write_table(spark.createDataFrame([("k", "v2", dt.datetime(2024, 1, 2, tzinfo=UTC))], BRONZE), src)
    q = append_table_stream(read_table_stream(spark, src, BRONZE), out, scratch + "/ck", trigger={"availableNow": True})
    q.awaitTermination()
    assert sorted(r.value for r in read_table(spark, out).collect()) == ["v1", "v2"]
