"""Mixing sources to target weights along a curriculum.

Each source gets a target number of words. Its documents, in a fixed random order, cover the
words 0, 1, 2, ... of the source and start again from the first when the target exceeds the
source. A source's weight may change over training; the integral of its schedule is the number
of words it has supplied by any moment. Inverting that integral turns a document's place in its
source into a position in training, and sorting by position gives the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.llm.quality import words_of

WEIGHTS = (5, 2, 1)
# Change of a source's weight over training, in the order of WEIGHTS: -1 falls from twice its
# mean to nothing, 0 stays, 1 rises from nothing to twice its mean.
SLOPES = (-0.5, 0.0, 0.5)
MOST_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES) -> DataFrame:
    """Target words of each source, from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn. A target stops at
    ``MOST_REPEATS`` times its source's size, and the excess goes to the others by weight. With
    the sources sorted by how soon they fill up, the words per unit of weight that use up the
    total are the largest quotient of words and weight left at any source. The windows read one
    row per source.
    """
    pick = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), ((F.col("place") - 1) % len(values)).cast("int"))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = rows.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    rows = rows.withColumn("weight", pick(weights)).withColumn("slope", pick(slopes))
    rows = rows.withColumn("most", F.col("source_size") * float(MOST_REPEATS))
    filled = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("rate", (F.sum("source_size").over(everything) - full) / left)
    target = F.least("most", F.col("weight") * F.max("rate").over(everything))
    return rows.select("source", "source_size", "slope", target.alias("target"))


def training_position(share: Column, slope: Column) -> Column:
    """When a source with this weight slope has supplied ``share`` of its target; both in 0 to 1."""
    flat = 1 - slope
    return 2 * share / (flat + F.sqrt(flat * flat + 4 * slope * share))


def plan_mix(docs: DataFrame, text: str = "text", buckets: int = 256, **targets) -> DataFrame:
    """One row per document: size, its source's size and target, copies taken and their positions.

    ``positions`` lists the place in training, 0 to 1, of each copy. Rows with the same id,
    source and text are placed together and taken equally often, as ``members``. The order within a source comes
    from a hash of the id, so reruns agree. Running totals are taken within hash ranges of a
    source, ``buckets`` for each, and a table of bucket totals adds what lies before.
    """
    sized = docs.select(
        "doc_id", "source", F.xxhash64(text).alias("content"), F.size(words_of(F.col(text))).cast("long").alias("size")
    )
    rows = sized.groupBy("doc_id", "source", "content", "size").agg(F.count(F.lit(1)).alias("members"))
    rows = rows.withColumn("total", F.col("size") * F.col("members"))
    rows = rows.withColumn("order", F.xxhash64("doc_id")).withColumn("bucket", F.expr(f"order div {2**64 // buckets}"))
    within = Window.partitionBy("source", "bucket").orderBy("order", "doc_id", "content")
    before = lambda what, w: F.coalesce(F.sum(what).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    totals = rows.groupBy("source", "bucket").agg(F.sum("total").alias("words"))
    starts = totals.select(
        F.col("source").alias("s"), F.col("bucket").alias("b"), before("words", Window.partitionBy("source").orderBy("bucket")).alias("bucket_start")
    )
    goals = source_targets(sized, **targets).withColumnRenamed("source", "of")
    placed = (
        rows.withColumn("within", before("total", within))
        .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .join(goals, F.col("source").eqNullSafe(F.col("of")))
    )
    at = F.col("within") + F.col("bucket_start")
    turns = F.filter(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda k: at + k * F.col("source_size") < F.col("target"))
    turns = F.when(F.col("size") > 0, turns).otherwise(F.array().cast("array<int>"))
    place = lambda k: training_position((at + k * F.col("source_size")) / F.col("target"), F.col("slope"))
    return placed.select(
        "doc_id", "source", "content", "size", "members", "source_size", "target", F.size(turns).alias("copies"), F.transform(turns, place).alias("positions")
    )


def mix(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents of the mix in training order, each as often as it is taken, with their columns.

    Documents without words are not taken. The output is range-sorted by position.
    """
    plan = plan_mix(docs, text, **options).where("copies > 0")
    plan = plan.select(F.col("doc_id").alias("id"), F.col("source").alias("of"), F.col("content").alias("hash"), "positions")
    rows = docs.select(F.struct("*").alias("row"))
    same = (
        (F.col("row.doc_id").eqNullSafe(F.col("id")))
        & (F.col("row.source").eqNullSafe(F.col("of")))
        & (F.xxhash64(f"row.{text}") == F.col("hash"))
    )
    taken = rows.join(plan, same).select("row", F.explode("positions").alias("position"))
    return taken.orderBy("position", "row.doc_id").select("row.*")
