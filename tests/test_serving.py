import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from tickhouse.operators.series import with_neighbour
from tickhouse.plans import queries
from tests.util import T0

BITCOIN = [("bitcoin", 0, 60, 101.0, 100.0, 102.0), ("bitcoin", 60, 120, 104.0, 104.0, 104.0),
           ("bitcoin", 180, 240, 90.0, 90.0, 90.0)]


def _candles(df):
    return [(r.time - T0, r.open, r.high, r.low, r.close) for r in df.orderBy("time").collect()]


def test_neighbour_matches_plain_window_functions(spark):
    rng = random.Random(11)
    rows = []
    for key in ("a", "b", None, "c"):
        starts = sorted(rng.sample(range(0, 20000), 300))
        rows += [(key, float(s), rng.choice([None, rng.uniform(1, 9)])) for s in starts]
    df = spark.createDataFrame(rows, "k string, t double, v double")
    got = with_neighbour(df, "k", "t", {"pv": "v"}, "previous", bucket_s=700.0)
    nxt = with_neighbour(df, "k", "t", {"nv": "v", "nt": "t"}, "next", bucket_s=900.0)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("pv"), F.lag("t").over(w).isNotNull().alias("has_previous"))
    want_n = df.select("k", "t", F.lead("v").over(w).alias("nv"), F.lead("t").over(w).alias("nt"))
    def rows(frame):
        return sorted(map(repr, frame.collect()))

    assert rows(got.select("k", "t", "pv", "has_previous")) == rows(want)
    assert rows(nxt.select("k", "t", "nv", "nt")) == rows(want_n)
