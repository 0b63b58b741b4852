import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tickhouse.operators.ingest import parse_ticks
from tickhouse.sources.topic import tick_messages

prices = st.one_of(st.none(), st.floats(allow_infinity=False), st.integers(-10**6, 10**6).map(float))
coins = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(prices, coins, prices, prices), min_size=1, max_size=40))
def test_encoding_then_parsing_gives_back_the_ticks(spark, rows):
    ticks = spark.createDataFrame(rows, "timestamp double, coin_id string, price double, volume_24h double")
    back = parse_ticks(tick_messages(ticks)).collect()

    def key(t):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in t)

    got = sorted((key((r.epoch_s, r.coin_id, r.price, r.volume_24h)) for r in back), key=repr)
    want = sorted((key(r) for r in rows), key=repr)
    assert got == want
