"""Odd but possible JSON texts; all are made up for the test."""

import pytest

from tickhouse.operators.ingest import parse_ticks
from tickhouse.sources.snapshots import snapshot_to_ticks
from tests.util import at

GOOD = '{"timestamp": 1, "coin_id": "a", "price": 2, "volume_24h": 3}'


@pytest.mark.parametrize("text, want", [
    (GOOD, ("a", 2.0, 1.0, 3.0)),
    (GOOD + ',{"_end":true}] junk', (None,) * 4),
    (GOOD + " junk", (None,) * 4),
    (GOOD + "," + GOOD, (None,) * 4),
    ('{"timestamp": 1, "coin_id": "a", "price": NaN, "x": {"price": "text"}}', ("a", "nan", 1.0, None)),
    ('{"timestamp": 1, "coin_id": "a", "price": "NaN", "x": {"price": 2}}', ("a", None, 1.0, None)),
])
def test_messages(spark, text, want):
    found = parse_ticks(spark.createDataFrame([(text,)], "value string")).first()
    assert tuple("nan" if x != x else x for x in found) == want


@pytest.mark.parametrize("body, want", [
    ('[{"id": "x", "id": "y", "current_price": 1}, {"id": "z", "current_price": 2}]', [(None, None), ("z", 2.0)]),
    ('[{"id": "z", "current_price": 2}],["end"]] junk', []),
    ('[{"id": "z", "current_price": "2"}, 5, null, "text"]', [("z", None), (None, None), (None, None), (None, None)]),
    ('[{"id": "z", "current_price": 2}', []),
])
def test_responses(spark, body, want):
    landed = spark.createDataFrame([(1, at(0), 200, body)], "snapshot_id long, fetched_at timestamp, http_status int, body string")
    assert [(r.coin_id, r.price) for r in snapshot_to_ticks(landed).collect()] == want
