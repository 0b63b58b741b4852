"""Near-duplicate groups by MinHash bands, with odd sketches to pick the pairs worth checking.

A document's MinHash values give its band keys. Folded into a bitmap by parity they give its odd
sketch: the number of ones in the exclusive or of two sketches estimates how alike the sets are. Pairs from
shared bands whose sketches look alike are confirmed on the full shingle sets.

A second odd sketch covers the whole set. Two such sketches never differ in more bits than the sets do in
shingles, so it rules out pairs below the wanted similarity with certainty, most of all between short texts.

A band shared by n documents is not expanded into all pairs. First every document is paired
with its neighbours in the band. Documents left outside the band's largest group are paired with
its best-linked members, and only those still outside with everything else in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.llm import packed
from tickhouse.llm.ids import with_keys
from tickhouse.session import run_dir

BANDS = 28
ROWS = 4
SKETCH = 4  # 64-bit words in the odd sketch of a document's MinHash values
PARITY = 8  # 64-bit words in the odd sketch of its whole set
NEIGHBOURS = 3
HUBS = 6
# Sketches that differ in more bits belong to sets below the wanted similarity: of the 112 values
# about 22 differ at 0.8, which sets some 41 bits; chance seldom moves that by more than 25.
MOST_BITS = 66


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row, one row after another, and where each row begins.

    Letters A-Z are lower-cased. A row with fewer words than ``size`` has its whole word sequence as one shingle.
    """
    lower = packed.LOWER[data]
    starts, ends, rows = packed.words(lower, offsets)
    codes = packed.range_hash(packed.BYTE_CODES[lower], starts, ends)
    counts = np.diff(rows)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), number)
    first = rows[row] + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    hashes = packed.range_hash(codes, first, np.minimum(first + size, rows[row + 1]))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and odd sketch of every set; the sets must not be empty."""
    factors = packed.mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(977)) | np.uint64(1)
    low = np.stack([np.minimum.reduceat(hashes * f, bounds[:-1]) for f in factors]) if len(bounds) > 1 else np.zeros((len(factors), 0), np.uint64)
    low = packed.mix(low + np.arange(len(factors), dtype=np.uint64)[:, None])
    keys = np.zeros((BANDS, low.shape[1]), np.uint64)
    for r in range(ROWS):
        keys = packed.mix(keys * np.uint64(packed.FACTOR) + low[r::ROWS])
    sketch = np.zeros((SKETCH, low.shape[1]), np.uint64)
    for values in low:
        word = (values >> np.uint64(6)) % np.uint64(SKETCH)
        bit = np.uint64(1) << (values & np.uint64(63))
        for w in range(SKETCH):
            sketch[w] ^= np.where(word == w, bit, np.uint64(0))
    return keys.T, sketch.T


def parities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Odd sketch of every whole set; the sets must not be empty."""
    spread = packed.mix(hashes)
    bit, word = np.uint64(1) << (spread & np.uint64(63)), (spread >> np.uint64(6)) % np.uint64(PARITY)
    if len(bounds) < 2:
        return np.zeros((0, PARITY), np.uint64)
    return np.stack([np.bitwise_xor.reduceat(np.where(word == w, bit, np.uint64(0)), bounds[:-1]) for w in range(PARITY)]).T


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = lambda x: pa.array(list(np.ascontiguousarray(x).view(np.int64)), pa.list_(pa.int64()))
        for batch in batches:
            for part, data, offsets in packed.slices(batch, "t"):
                hashes, bounds = shingle_sets(data, offsets, size)
                count = np.diff(bounds)
                full = np.flatnonzero(count)
                keys, sketch, parity = (np.zeros((len(count), n), np.uint64) for n in (BANDS, SKETCH, PARITY))
                filled = np.r_[bounds[full], len(hashes)]
                keys[full], sketch[full] = signatures(hashes, filled)
                parity[full] = parities(hashes, filled)
                sums = [np.diff(np.r_[np.uint64(0), np.cumsum(h)][bounds]).view(np.int64) for h in (hashes, packed.mix(hashes))]
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("known"), pa.array(count, pa.int64()), *map(pa.array, sums), *map(longs, (keys, sketch, parity))],
                    names=["doc_id", "known", "n_shingles", "a", "b", "keys", "sketch", "parity"],
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in packed.slices(batch, "t"):
                hashes, bounds = shingle_sets(data, offsets, size)
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.record_batch([part.column("doc_id"), sets], names=["doc_id", "shingles"])

    return run


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows at most ``NEIGHBOURS`` apart that share a band key and have like sketches."""
    tail: pa.Table | None = None
    for batch in batches:
        rows = pa.concat_tables([*([tail] if tail else []), pa.Table.from_batches([batch])]).combine_chunks()
        held = tail.num_rows if tail else 0
        band, key, doc = (rows[c].to_numpy() for c in ("band", "key", "doc_id"))
        sketch = rows["sketch"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH)
        for step in range(1, NEIGHBOURS + 1):
            b = np.arange(max(held, step), len(doc))
            a = b - step
            bits = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1)
            near = (band[a] == band[b]) & (key[a] == key[b]) & (bits <= MOST_BITS)
            a, b = a[near], b[near]
            yield pa.record_batch({"a": np.minimum(doc[a], doc[b]), "b": np.maximum(doc[a], doc[b]), "bits": bits[near].astype(np.int32)})
        tail = rows.slice(max(0, rows.num_rows - NEIGHBOURS))


class _Store:
    """Tables of one run in the shared folder, so that each is computed once and survives lost executors."""

    def __init__(self, docs: DataFrame):
        self.spark, self.count = docs.sparkSession, 0
        self.path = run_dir(self.spark, "near-duplicates")

    def __call__(self, rows: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.path}/{self.count}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def components(links: DataFrame, store: _Store) -> DataFrame:
    """(doc_id, label): the smallest id that each linked document can reach.

    Each round takes the smallest label among the neighbours, then the label of that label, which
    doubles the distance covered, until nothing changes.
    """
    both = store(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = store(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("doc_id")).alias("label")))
    while True:
        near = both.join(labels, both.b == labels.doc_id).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, labels.doc_id == near.a).select("doc_id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("doc_id").alias("via"), F.col("label").alias("far"))
        after = step.join(jump, step.label == jump.via, "left").select("doc_id", "old", F.least("label", "far").alias("label"))
        after = store(after)
        labels = after.select("doc_id", "label")
        if after.where("label < old").isEmpty():
            return labels


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"{x}_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - both
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * union).select("a", "b")


def _bits_apart(column: str, other: str, words: int) -> Column:
    """How many bits differ between two sketches."""
    return sum((F.bit_count(F.get(column, F.lit(i)).bitwiseXOR(F.get(other, F.lit(i)))) for i in range(words)), F.lit(0))


def _outside_pairs(members: DataFrame, labels: DataFrame, links: DataFrame, percent: int, most: int | None) -> DataFrame:
    """Pairs of documents outside a band's largest group with the band's other groups.

    With ``most``, only that many documents of a band with the most links are offered as partners.
    A pair that shares several bands is made in the first of them.
    """
    degree = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("degree"))
    named = members.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    groups = named.groupBy("band", "key", "label").count()
    main = groups.groupBy("band", "key").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count(F.lit(1)).alias("labels"))
    split = named.join(main.where("labels > 1"), ["band", "key"])
    outside = split.where("label != main").select("band", "key", *[F.col(c).alias(f"x_{c}") for c in ("doc_id", "label", "n_shingles", "sketch", "parity", "keys")])
    once = F.lit(True)
    if most:
        order = Window.partitionBy("band", "key").orderBy(F.desc_nulls_last("degree"), "doc_id")
        split = split.join(degree, "doc_id", "left").withColumn("n", F.row_number().over(order)).where(F.col("n") <= most)
    else:
        earlier: Column = F.exists(F.slice(F.zip_with("keys", "x_keys", lambda x, y: x == y), F.lit(1), F.col("band")), lambda same: same)
        once = ((F.col("label") == F.col("main")) | (F.col("label") < F.col("x_label"))) & ~earlier
    alike = _bits_apart("sketch", "x_sketch", SKETCH) <= MOST_BITS
    # Sets that share p % of their union differ in at most (100 - p) / (100 + p) of their added sizes.
    possible = (100 + percent) * _bits_apart("parity", "x_parity", PARITY) <= (100 - percent) * (F.col("n_shingles") + F.col("x_n_shingles"))
    pairs = split.join(outside, ["band", "key"]).where((F.col("label") != F.col("x_label")) & alike & possible & once)
    pairs = pairs.select(F.least("doc_id", "x_doc_id").alias("a"), F.greatest("doc_id", "x_doc_id").alias("b"))
    return pairs.distinct() if most else pairs


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): every document's group of near duplicates.

    Documents are linked when their sets of ``size``-word shingles share ``percent`` of their
    union. A group is named by its smallest id, or by a made-up number if no member has an id. A
    null text or one without words is alone. Rows that repeat an id are kept, in the same group.
    """
    groups = _groups(with_keys(docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("t"))), size, percent)
    return groups.select(F.when(F.col("known"), F.col("doc_id")).alias("doc_id"), "n_shingles", "component_id")


def _groups(rows: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, known, n_shingles, component_id) of rows (doc_id, known, t) whose ids are not null."""
    store = _Store(rows)
    kinds = "doc_id long, known boolean, n_shingles long, a long, b long, keys array<long>, sketch array<long>, parity array<long>"
    signed = store(rows.mapInArrow(_sign(size), kinds))
    full = signed.where("n_shingles > 0")
    same = ["n_shingles", "a", "b"]
    heads = full.groupBy(same).agg(F.min("doc_id").alias("head"), F.min_by(F.struct("n_shingles", "keys", "sketch", "parity"), "doc_id").alias("s"))
    banded = heads.select(F.col("head").alias("doc_id"), F.posexplode("s.keys").alias("band", "key"))
    shared = banded.groupBy("band", "key").count().where("count > 1").drop("count")
    members = banded.join(shared, ["band", "key"])
    members = store(members.join(heads.select(F.col("head").alias("doc_id"), "s.*"), "doc_id"))
    wanted = members.select("doc_id").distinct()
    sets = store(rows.join(wanted, "doc_id").dropDuplicates(["doc_id"]).mapInArrow(_sets(size), "doc_id long, shingles array<long>"))

    order = F.get("keys", (F.col("band") + 1) % BANDS)
    lined = members.withColumn("next", order).repartitionByRange("band", "key", "next", "doc_id")
    lined = lined.sortWithinPartitions("band", "key", "next", "doc_id").select("band", "key", "doc_id", "sketch")
    first = lined.mapInArrow(_neighbours, "a long, b long, bits int").distinct()
    best = Window.partitionBy("b").orderBy("bits", "a")
    first = first.withColumn("n", F.row_number().over(best)).where(F.col("n") <= NEIGHBOURS + 1)
    links = store(_confirmed(first, sets, percent))
    labels = components(links, store)

    for most in (HUBS, None):
        rest = _confirmed(_outside_pairs(members, labels, links, percent, most), sets, percent)
        links = store(links.union(rest))
        labels = components(links, store)

    groups = heads.select(*same, "head").join(labels.withColumnRenamed("doc_id", "head"), "head", "left")
    groups = groups.select(*same, F.coalesce("label", "head").alias("component_id"))
    return signed.join(groups, same, "left").select("doc_id", "known", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """One document of each group, the one with the smallest id, with its columns.

    A document without an id stays when no document with one, and no other chosen before it, is like it.
    Of rows that repeat an id with the same text, one stays.
    """
    rows = with_keys(docs.select("doc_id", F.struct("*").alias("row"))).withColumn("t", F.coalesce(f"row.{text}", F.lit("")))
    groups, store = _groups(rows.select("doc_id", "known", "t"), **options), _Store(docs)
    # Only ids that need something done are listed, so the texts are seldom shuffled to meet them, and at most once.
    listed = store(groups.groupBy("doc_id").agg(F.count_if(F.col("doc_id") == F.col("component_id")).alias("heads")).where("heads != 1"))
    repeated = store(listed.where("heads > 1"))
    once = rows.join(listed, "doc_id", "left_anti")
    again = rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "t"])
    return once.unionByName(again).select("row.*")
