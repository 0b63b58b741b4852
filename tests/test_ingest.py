import datetime as dt

from tickhouse.functions.schemas import SILVER
from tickhouse.operators import ingest
from tickhouse.sources.snapshots import snapshot_to_ticks
from tests.util import T0, at


def test_snapshot_bodies_become_one_tick_per_coin(spark):
    # made-up responses, including an error object and a truncated body
    rows = [
        (1, at(0), 200, '[{"id":"bitcoin","current_price":100,"total_volume":5000,"name":"x"},'
                        '{"id":"tron","current_price":0.1,"total_volume":null}]'),
        (2, at(30), 200, "[]"),
        (3, at(60), None, None),
        (4, at(90), 429, '{"status":{"error_code":429}}'),
        (5, at(120), 200, '{"id":"x","current_price":1}'),
        (6, at(150), 200, '[{"id":"solana","current_price":"42.5"'),
        (7, at(180), 200, '[{"id":"solana","current_price":"42.5","total_volume":7}]'),
        (1, at(0), 200, '[{"id":"bitcoin","current_price":100,"total_volume":5000,"name":"x"},'
                        '{"id":"tron","current_price":0.1,"total_volume":null}]'),
    ]
    snaps = spark.createDataFrame(rows, "snapshot_id bigint, fetched_at timestamp, http_status int, body string")
    got = sorted(
        (r.snapshot_id, r.coin_id, r.price, r.volume_24h, r.timestamp)
        for r in snapshot_to_ticks(snaps).collect()
    )
    assert got == [
        (1, "bitcoin", 100.0, 5000.0, float(T0)),
        (1, "tron", 0.1, None, float(T0)),
        (7, "solana", None, 7.0, float(T0 + 180)),
    ]


def test_snapshot_extra_fields_follow_the_same_typing(spark):
    body = '[{"id":"a","current_price":1,"total_volume":2,"market_cap":3,"price_change_percentage_24h":"4"}]'
    snaps = spark.createDataFrame([(1, at(0), 200, body)], "snapshot_id bigint, fetched_at timestamp, http_status int, body string")
    row = snapshot_to_ticks(snaps, extra_fields=True).first()
    assert (row.market_cap, row.price_change_percentage_24h) == (3.0, None)


# Made-up messages, deliberately malformed after the first five.
BRONZE_VALUES = [
    '{"timestamp":1704067200.25,"coin_id":"bitcoin","price":100,"volume_24h":5}',
    '{"timestamp":1704067259.9999995,"coin_id":"tron","price":null,"extra":1}',
    '{"timestamp":1704067200,"coin_id":"solana","price":"42.5","volume_24h":5}',
    '{"timestamp":"2024-01-01","coin_id":"ripple","price":1}',
    '{"timestamp":NaN,"coin_id":"cardano","price":1}',
    "not json",
    '[{"coin_id":"bitcoin"}]',
    "",
]


def _bronze(spark):
    ingested = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(None, v.encode()) for v in BRONZE_VALUES], "key binary, value binary"
    )
    return ingest.to_bronze(records, ingested), ingested


def test_bronze_keeps_every_message_as_text(spark):
    bronze, ingested = _bronze(spark)
    rows = bronze.collect()
    assert [r.value for r in rows] == BRONZE_VALUES
    assert all(r.key is None for r in rows)
    assert {r.timestamp.replace(tzinfo=dt.timezone.utc) for r in rows} == {ingested}


def test_silver_parses_permissively_and_drops_nothing(spark):
    bronze, ingested = _bronze(spark)
    rows = ingest.to_silver(bronze).collect()
    assert len(rows) == len(BRONZE_VALUES)

    def secs(ts):
        return None if ts is None else ts.replace(tzinfo=dt.timezone.utc).timestamp() - T0

    got = [(r.coin_id, r.price, r.volume_24h, secs(r.api_timestamp)) for r in rows]
    assert got[0] == ("bitcoin", 100.0, 5.0, 0.25)
    assert got[1][:3] == ("tron", None, None) and abs(got[1][3] - 59.999999) < 1e-7
    assert got[2] == ("solana", None, 5.0, 0.0)
    assert got[3] == ("ripple", 1.0, None, None)
    assert got[4] == ("cardano", 1.0, None, None)
    assert got[5:] == [(None, None, None, None)] * 3
    assert all(r.ingestion_timestamp.replace(tzinfo=dt.timezone.utc) == ingested for r in rows)


def test_dedupe_is_idempotent_and_keys_are_unique(spark):
    bronze, _ = _bronze(spark)
    silver = ingest.to_silver(bronze.unionAll(bronze))
    once = ingest.dedupe_ticks(silver)
    twice = ingest.dedupe_ticks(once)
    keys = [(r.coin_id, r.api_timestamp) for r in once.collect()]
    assert len(keys) == len(set(keys))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    # all-null rows share one (null, null) key
    assert sum(1 for k in keys if k == (None, None)) == 1


def test_split_valid_ticks_partitions_the_input(spark, scratch):
    records = spark.createDataFrame(
        [(0, i, v.encode()) for i, v in enumerate(BRONZE_VALUES)],
        "partition int, offset bigint, value binary",
    )
    judged = ingest.judge_ticks(records)
    valid, rejected = ingest.split_valid_ticks(records)
    assert valid.count() + rejected.count() == len(BRONZE_VALUES)
    assert [r.offset for r in valid.collect()] == [0]
    back = ingest.write_split_ticks(records, scratch + "/split")
    assert sorted(back.collect()) == sorted(judged.collect())
    silver = spark.read.parquet(scratch + "/split/silver")
    assert silver.schema == SILVER and [r.coin_id for r in silver.collect()] == ["bitcoin"]
    rejects = spark.read.parquet(scratch + "/split/quarantine")
    assert {(r.offset, r.value) for r in rejects.collect()} == set(enumerate(BRONZE_VALUES)) - {(0, BRONZE_VALUES[0])}


def test_calendar_fields_are_utc(spark):
    silver = spark.createDataFrame(
        [("a", 1.0, None, dt.datetime(2025, 3, 3, 23, 59, 59, tzinfo=dt.timezone.utc), None),
         ("b", 1.0, None, None, None)],
        "coin_id string, price double, volume_24h double, api_timestamp timestamp, ingestion_timestamp timestamp",
    )
    rows = ingest.with_calendar(silver).orderBy("coin_id").collect()
    assert (rows[0].year, rows[0].month, rows[0].day, rows[0].hour) == (2025, 3, 3, 23)
    assert (rows[1].year, rows[1].month, rows[1].day, rows[1].hour) == (None, None, None, None)


def test_parse_keeps_nan_and_unicode(spark):
    records = spark.createDataFrame(
        [(b'{"timestamp": 1.5, "coin_id": " Solana\\u00e9 ", "price": NaN}',)], "value binary"
    )
    row = ingest.parse_ticks(records).first()
    assert row.coin_id == " Solanaé "
    assert row.price != row.price and row.epoch_s == 1.5


def test_other_json_values_as_coin_id_become_text_but_are_not_valid(spark):
    # made-up messages with ids of other JSON types
    ids = ["5", "true", '{"a":1}', '"5"', "null", '"true"']
    rows = [(0, i, f'{{"coin_id":{v},"price":1,"timestamp":1}}'.encode()) for i, v in enumerate(ids)]
    judged = ingest.judge_ticks(spark.createDataFrame(rows, "partition int, offset bigint, value binary")).collect()
    assert [r.coin_id for r in judged] == ["5", "true", '{"a":1}', "5", None, "true"]
    assert [r.valid for r in judged] == [False, False, False, True, False, True]


def test_text_that_is_not_one_json_object_gives_nulls(spark):
    # made-up messages, deliberately malformed
    good = '{"timestamp":1,"coin_id":"a","price":2}'
    bad = [good + " junk", good + good, good + "," + good, good + "}", good + "]", good.replace('"', "'"), f"[{good}]", "5", "null", good[:-3]]
    records = spark.createDataFrame([(v.encode(),) for v in [good, f" {good} ", *bad]], "value binary")
    rows = [tuple(r) for r in ingest.parse_ticks(records).collect()]
    assert rows == [("a", 2.0, 1.0, None)] * 2 + [(None,) * 4] * len(bad)


def test_quoted_nan_and_infinity_are_text(spark):
    # made-up messages
    values = ['{"price":"NaN","volume_24h":NaN}', '{"price":"Infinity","timestamp":"-Infinity"}', '{"price":Infinity}']
    rows = ingest.parse_ticks(spark.createDataFrame([(v.encode(),) for v in values], "value binary")).collect()
    assert [r.price for r in rows] == [None, None, float("inf")]
    assert rows[0].volume_24h != rows[0].volume_24h and rows[1].epoch_s is None


def test_one_bad_element_leaves_the_rest_of_a_response(spark):
    # made-up responses
    bodies = ['[{"id":"x","current_price":2},5,{"id":7,"current_price":true}]', '[{"id":"y"}] junk', "[{'id':'y'}]", '[{"id":"y"}],[1]']
    rows = [(i, at(0), 200, b) for i, b in enumerate(bodies)]
    snaps = spark.createDataFrame(rows, "snapshot_id bigint, fetched_at timestamp, http_status int, body string")
    assert [(r.snapshot_id, r.coin_id, r.price) for r in snapshot_to_ticks(snaps).collect()] == [(0, "x", 2.0), (0, None, None), (0, None, None)]
