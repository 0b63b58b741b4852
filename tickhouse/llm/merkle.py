"""A Merkle manifest of a table: one digest for the whole, and a short proof for every row.

Rows are leaves. Within each tree the leaves are numbered in order, and every ``fan_out`` consecutive
nodes become the digest of their concatenated digests, until one is left. The trees' own digests, in
order, form a last tree above them. A row's proof lists its siblings on the way up, so that one row can
be checked against the root without the others.

Nodes are numbered, cut into blocks of whole runs, and climbed a block at a time: in a window over a
block, a node's siblings lie a fixed number of rows before and behind it, and the first row of each run
takes the digest of the run. The blocks' digests are the next, much shorter, list of nodes. So no task
ever holds more than a block, however large a tree is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.session import run_dir

BLOCK_LEVELS = 7  # levels climbed in one window; with two nodes a run, a block has 128


def digest(*parts: Column) -> Column:
    """The hexadecimal SHA-256 of the parts' concatenated texts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """A row's digest: each field as ``-`` if null, else as its length in UTF-8 bytes, ``:`` and its text."""
    text = lambda c: c.cast("string")
    return digest(*[F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-")) for c in fields])


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def number_nodes(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """The rows with ``place``, their number within their ``tree``, and ``n``, the tree's size.

    They are sorted by (tree, ``order``) over all tasks and stored, so that a row's number follows from
    its place in its task and the sizes of the tasks before. Null sorts first.
    """
    keys = ["tree", *order]
    placed = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    placed = _stored(placed, f"{path}/sorted")
    part = F.shiftright("at", 33)
    parts = placed.groupBy("tree", part.alias("part")).agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select(F.col("tree").alias("t"), "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    joined = placed.join(parts, F.col("tree").eqNullSafe(F.col("t")) & (part == F.col("part")))
    return joined.select(*nodes.columns, (F.col("at") + F.col("shift")).alias("place"), "n")


def _climb_block(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add ``steps``, the siblings before and behind on each level of the block, and ``top``, the block's digest.

    ``top`` is only set on a block's first row. A level that its tree doesn't have adds no step.
    """
    size = fan_out**BLOCK_LEVELS
    block = Window.partitionBy("tree", "block").orderBy("place")
    nodes = nodes.withColumn("block", F.expr(f"place div {size}")).withColumn("level_0", F.col("digest"))
    nothing = F.lit("")
    for level in range(BLOCK_LEVELS):
        stride, own = fan_out**level, f"level_{level}"
        slot = F.expr(f"place div {stride} % {fan_out}")
        behind = [F.lead(own, i * stride).over(block) for i in range(1, fan_out)]
        before = [F.lag(own, i * stride).over(block) for i in range(fan_out - 1, 0, -1)]
        is_node, is_first = F.col("place") % stride == 0, F.col("place") % (stride * fan_out) == 0
        masked = lambda columns, inside: F.concat(nothing, *[F.when(i, F.coalesce(c, nothing)).otherwise(nothing) for c, i in zip(columns, inside)])
        nodes = nodes.withColumn(
            f"step_{level}",
            F.when(
                is_node & (F.col("n") > stride),
                F.struct(
                    masked(before, [slot >= i for i in range(fan_out - 1, 0, -1)]).alias("before"),
                    masked(behind, [slot + i < fan_out for i in range(1, fan_out)]).alias("behind"),
                ),
            ),
        )
        up = F.when(F.col("n") > stride, digest(F.col(own), F.col(f"step_{level}.behind"))).otherwise(F.col(own))
        nodes = nodes.withColumn(f"level_{level + 1}", F.when(is_first, up))
    # A row below a node takes over the node's step: the newest one in the block's order.
    so_far = block.rowsBetween(Window.unboundedPreceding, 0)
    steps = F.array_compact(F.array(*[F.last(f"step_{i}", ignorenulls=True).over(so_far) for i in range(BLOCK_LEVELS)]))
    return nodes.select("*", steps.alias("steps"), F.col(f"level_{BLOCK_LEVELS}").alias("top")).drop(
        "block", *[f"level_{i}" for i in range(BLOCK_LEVELS + 1)], *[f"step_{i}" for i in range(BLOCK_LEVELS)]
    )


def _climb(nodes: DataFrame, fan_out: int, path: str) -> DataFrame:
    """Numbered nodes with ``steps`` up to their tree's digest, and that digest as ``top``."""
    size = fan_out**BLOCK_LEVELS
    layers, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while True:
        layer = _stored(_climb_block(nodes, fan_out), f"{path}/{len(layers)}")
        layers.append(layer)
        if most <= size:
            break
        most = -(-most // size)
        nodes = layer.where("top IS NOT NULL").select(
            "tree", F.expr(f"place div {size}").alias("place"), F.expr(f"(n + {size - 1}) div {size}").alias("n"), F.col("top").alias("digest")
        )

    def under(above: DataFrame, below: DataFrame) -> DataFrame:
        above = above.select(F.col("tree").alias("t"), F.col("place").alias("p"), F.col("steps").alias("more"), F.col("top").alias("all"))
        rows = below.drop("top").join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.expr(f"place div {size}") == F.col("p")))
        return rows.withColumn("steps", F.concat("steps", "more")).withColumnRenamed("all", "top").drop("t", "p", "more")

    # The last layer has one block a tree, whose first row holds the tree's digest.
    tops = layers[-1].where("top IS NOT NULL").select("tree", F.lit(0).cast("long").alias("place"), F.array().cast(layers[-1].schema["steps"].dataType).alias("steps"), "top")
    return reduce(under, reversed(layers), tops)


def build_manifest(
    rows: DataFrame, leaf: Column, tree: Column, order: Column, keep: list[Column], fan_out: int = 2
) -> DataFrame:
    """The ``keep`` columns of every row as the struct ``row``, with ``leaf``, ``steps``, ``subroot`` and ``root``.

    Rows with equal ``tree`` (null is a tree of its own) are its leaves in ascending ``order``, nulls
    first; leaves that are equal in it follow their digests, so repeated rows are leaves of their own
    and the result does not depend on how the rows are stored. The digests of the trees, in
    ascending order of ``tree``, make up the root. ``steps`` lists, from the leaf up to the root, the
    concatenated digests of the siblings ``before`` and ``behind``. An empty table gives no rows.
    """
    path = run_dir(rows.sparkSession, "manifest")
    leaves = rows.select(F.struct(*keep).alias("row"), tree.alias("tree"), order.alias("key"), leaf.alias("digest"))
    leaves = _climb(number_nodes(leaves, ["key", "digest"], f"{path}/leaves"), fan_out, f"{path}/leaves")
    trees = leaves.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"))
    trees = _climb(number_nodes(trees, ["key"], f"{path}/trees"), fan_out, f"{path}/trees")
    trees = trees.select(F.col("key").alias("t"), F.col("steps").alias("more"), F.col("top").alias("root"))
    return leaves.join(trees, F.col("tree").eqNullSafe(F.col("t"))).select(
        "row", F.col("digest").alias("leaf"), F.concat("steps", "more").alias("steps"), F.col("top").alias("subroot"), "root"
    )


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its siblings lead to. It equals the manifest's only if the row is unchanged."""
    return F.aggregate(steps, leaf, lambda node, step: digest(step["before"], node, step["behind"]))


def siblings(steps: Column) -> Column:
    """The digests of all siblings as one text, from the leaf's level up, left to right."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["behind"])), "")
