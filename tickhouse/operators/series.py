"""Per-series look-back that stays parallel when one series holds a large share of rows.

A plain ``lag`` over ``partitionBy(key)`` sends a whole series to one task. Here the series
is cut into time buckets: the look-back runs inside each (key, bucket), and the first row of
a bucket takes its neighbour from a per-bucket summary (one row per key and bucket) that
is itself looked back over buckets. The result equals the plain window function.

The large side is shuffled once, on (key, bucket); the summary is small (one row per key
and bucket) and is shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_S = 86400.0


def with_neighbour(
    df: DataFrame,
    key: str,
    order: str,
    values: dict[str, str],
    direction: str = "previous",
    bucket_s: float = DAY_S,
) -> DataFrame:
    """Add, for every row, columns taken from the previous (or next) row of its series.

    ``values`` maps an output column to the input column it is taken from. A series is
    the rows with equal ``key`` (null is a series of its own) in ascending ``order``,
    which must be unique within a series; gaps in ``order`` are crossed. The first
    (last) row of a series gets nulls, and ``has_<direction>`` tells such rows apart
    from neighbours whose value is null.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    forward = direction == "previous"
    # Rows are sorted so that the neighbour comes first, then taken with lag.
    sort = (lambda c: F.col(c).asc()) if forward else (lambda c: F.col(c).desc())
    edge = F.max_by if forward else F.min_by
    parts = ["__k", "__k_null", "__bucket"]

    staged = df.select(
        "*",
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("__k"),
        F.col(key).isNull().alias("__k_null"),
        F.floor(F.col(order) / F.lit(bucket_s)).alias("__bucket"),
    )

    inner = Window.partitionBy(*parts).orderBy(sort(order))
    within = staged.select(
        "*",
        F.lag(F.col(order)).over(inner).alias("__n_order"),
        *[F.lag(F.col(src)).over(inner).alias(f"__n_{out}") for out, src in values.items()],
    )

    summary = staged.groupBy(*parts).agg(
        edge(F.col(order), F.col(order)).alias("__e_order"),
        *[edge(F.col(src), F.col(order)).alias(f"__e_{out}") for out, src in values.items()],
    )
    across = Window.partitionBy("__k", "__k_null").orderBy(sort("__bucket"))
    summary = summary.select(
        *parts,
        F.lag("__e_order").over(across).alias("__b_order"),
        *[F.lag(f"__e_{out}").over(across).alias(f"__b_{out}") for out in values],
    )

    joined = within.join(summary, parts, "left")
    first_in_bucket = F.col("__n_order").isNull()
    out_cols = [
        F.when(first_in_bucket, F.col(f"__b_{out}")).otherwise(F.col(f"__n_{out}")).alias(out)
        for out in values
    ]
    has = F.when(first_in_bucket, F.col("__b_order").isNotNull()).otherwise(F.lit(True))
    return joined.select(*[F.col(c) for c in df.columns], *out_cols, has.alias(f"has_{direction}"))


def top_n_per_key(
    df: DataFrame, key: str, order: str, n: int, rank_col: str = "rank", descending: bool = True
) -> DataFrame:
    """The ``n`` rows of each non-null ``key`` with the greatest (or least) ``order``.

    Ranking by ``row_number`` under a ``<= n`` filter lets Spark cut each key to ``n`` rows
    on both sides of the shuffle, so a key with many rows sends only ``n`` per partition.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc() if descending else F.col(order).asc())
    return (
        df.where(F.col(key).isNotNull())
        .withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= n)
    )
