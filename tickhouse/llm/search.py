"""Ranked word search by exact inner products, after the LEMP method.

Every document is a vector of impacts, one for each of its words that a query uses; a query is a vector
of word weights, and the score is their inner product. Each task takes its vectors in order of length, in
buckets. By Cauchy-Schwarz, a bucket whose longest vector is too short for a query's best scores so far
is skipped. Inside a bucket, the products over a query's heaviest words and the lengths of what
remains bound every score, and only vectors whose bound reaches the best scores so far are scored in
full, in whole numbers.

Queries are taken in blocks of bounded size, so that their words fit into every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.llm.packed import BYTE_CODES, LOWER, range_hash, slices, words
from tickhouse.session import run_dir

TOP = 50
BLOCK_CHARS = 1 << 22  # characters of query text whose words are sent to the tasks at once
BUCKET = 2048  # vectors in a bucket

# Bytes that belong to no word: all ASCII but digits and letters.
OUTSIDE = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, A-Z taken as a-z, and the index of each text's first word."""
    starts, ends, firsts = words(data, offsets, OUTSIDE)
    return range_hash(BYTE_CODES[LOWER[data]], starts, ends), firsts


class Queries(NamedTuple):
    """Queries as sparse vectors: query i has the terms and weights from ``firsts[i]`` on, heaviest first."""

    ids: np.ndarray
    firsts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class Bucket(NamedTuple):
    """Document vectors as sparse rows: vector i has the terms and impacts from ``firsts[i]`` on."""

    ids: np.ndarray
    known: np.ndarray  # whether the id is not null
    firsts: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    lengths: np.ndarray


def _count_words(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Of every document: its id, its number of words, and the known ``terms`` in it with their ``counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch):
                hashes, firsts = _word_hashes(data, offsets)
                n = np.diff(firsts)
                term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[term] == hashes)
                owner = np.repeat(np.arange(len(n)), n)[known]
                keys, counts = np.unique(owner * len(vocabulary) + term[known], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(len(n) + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (keys % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(n), *lists], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def _vectors(counted: DataFrame, n_docs: int, n_words: int) -> DataFrame:
    """The documents' ``terms``, whole-number ``impacts`` and ``length``, each task's longest vector first."""
    damping = F.expr(f"50 + (cast(n AS decimal(38,0)) * {50 * n_docs}) div {n_words}")
    impact = lambda count: F.call_function("div", 1_000_000_000 * count.cast("long"), 1000 * count.cast("long") + 20 * F.col("damping"))
    vectors = counted.where(F.size("terms") > 0).withColumn("damping", damping)
    vectors = vectors.select("doc_id", "terms", F.transform("counts", impact).alias("impacts"))
    square = F.aggregate("impacts", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    return vectors.withColumn("length", F.sqrt(square)).sortWithinPartitions(F.desc("length"))


def _buckets(batch: pa.RecordBatch) -> Iterator[Bucket]:
    for at in range(0, batch.num_rows, BUCKET):
        ids, terms, impacts, lengths = batch.slice(at, BUCKET).columns
        firsts = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
        flat = lambda x: x.flatten().to_numpy()
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        yield Bucket(ids.fill_null(0).to_numpy(), known, firsts, flat(terms), flat(impacts), lengths.to_numpy())


def _exact_scores(bucket: Bucket, chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The whole-number scores of the chosen vectors, each of which has at least one term; weights by term."""
    sizes = np.diff(bucket.firsts)[chosen]
    starts = np.cumsum(sizes) - sizes
    entries = np.repeat(bucket.firsts[chosen] - starts, sizes) + np.arange(sizes.sum())
    return np.add.reduceat(weights[bucket.terms[entries]] * bucket.impacts[entries], starts)


class Best:
    """The best documents of every query so far, over buckets of falling vector length."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        n = len(queries.ids)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))] * n
        self.least = np.ones(n)  # a score below it is of no use
        # By query, how long the rest of its vector is from each term on.
        self.rests = []
        for i in range(n):
            squares = np.square(queries.weights[queries.firsts[i] : queries.firsts[i + 1]], dtype=float)
            self.rests.append(np.sqrt(np.append(np.cumsum(squares[::-1])[::-1], 0.0)))
        self.lengths = np.array([r[0] for r in self.rests])
        self.by_term = np.zeros(int(queries.terms.max(initial=0)) + 1, np.int64)

    def add(self, bucket: Bucket) -> None:
        longest = bucket.lengths[0] * (1 + 1e-9)  # more than any rounding of the bounds
        active = np.flatnonzero(self.lengths * longest >= self.least)
        if not len(active):
            return
        order = np.argsort(bucket.terms, kind="stable")
        owners = np.repeat(np.arange(len(bucket.ids)), np.diff(bucket.firsts))[order]
        terms, impacts = bucket.terms[order], bucket.impacts[order].astype(float)
        for i in active:
            span = slice(self.queries.firsts[i], self.queries.firsts[i + 1])
            wanted, weights, rest = self.queries.terms[span], self.queries.weights[span], self.rests[i]
            # Vectors without any of the heaviest terms can't reach the best scores by the others alone.
            heavy = int(np.argmax(rest * longest < self.least[i]))
            starts = np.searchsorted(terms, wanted[:heavy])
            sizes = np.searchsorted(terms, wanted[:heavy], "right") - starts
            places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            part = np.bincount(owners[places], impacts[places] * np.repeat(weights[:heavy], sizes), len(bucket.ids))
            used = np.bincount(owners[places], impacts[places] ** 2, len(bucket.ids))
            # Whole scores are no lower than their parts, so the best parts already rule others out.
            if np.count_nonzero(part) > self.k:
                self.least[i] = max(self.least[i], np.partition(part, -self.k)[-self.k] * (1 - 1e-9))
            bound = part + rest[heavy] * np.sqrt(np.maximum(bucket.lengths**2 - used, 0))
            chosen = np.flatnonzero((part > 0) & (bound * (1 + 1e-9) >= self.least[i]))
            if len(chosen):
                self.by_term[wanted] = weights
                self._keep(i, bucket, chosen, _exact_scores(bucket, chosen, self.by_term))
                self.by_term[wanted] = 0

    def _keep(self, i: int, bucket: Bucket, chosen: np.ndarray, scores: np.ndarray) -> None:
        new = (bucket.ids[chosen], bucket.known[chosen], scores)
        ids, known, scores = (np.concatenate(x) for x in zip(self.found[i], new))
        best = np.lexsort((ids, ~known, -scores))[: self.k]
        self.found[i] = ids[best], known[best], scores[best]
        if len(best) == self.k:
            self.least[i] = max(self.least[i], scores[best[-1]])


def _search(vectors: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Every task's best ``k`` documents for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k)
        for batch in batches:
            for bucket in _buckets(batch):
                best.add(bucket)
        for query, (ids, known, scores) in zip(queries.ids, best.found):
            columns = [pa.array(np.full(len(ids), query)), pa.array(ids, mask=~known), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return vectors.mapInArrow(run, "query long, doc_id long, score long")


def _rank_block(docs: DataFrame, block: DataFrame, k: int, path: str) -> DataFrame:
    """The best ``k`` documents for each of a block of queries, which fits into every task."""
    texts = block.select("query", F.coalesce("text", F.lit("")).alias("text")).toArrow().combine_chunks().to_batches()
    parts = [(rows.column("query").to_numpy(), *_word_hashes(data, offsets)) for batch in texts for rows, data, offsets in slices(batch)]
    uses = [np.unique(hashes[a:b]) for _, hashes, firsts in parts for a, b in zip(firsts, firsts[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *uses]))

    _count_words(docs, vocabulary).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    n_docs, n_words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    spread = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        spread[term] = n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * spread + 1))).astype(np.int64)

    terms = [np.searchsorted(vocabulary, u) for u in uses]
    terms = [t[spread[t] > 0] for t in terms]
    terms = [t[np.argsort(-weights[t], kind="stable")] for t in terms]
    flat = np.concatenate([np.zeros(0, np.int64), *terms])
    queries = Queries(np.concatenate([np.zeros(0, np.int64), *[p[0] for p in parts]]), np.cumsum([0, *map(len, terms)]), flat.astype(np.int32), weights[flat])
    return _search(_vectors(counted, n_docs, n_words), queries, k)


def rank(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Words are runs of digits, letters and characters outside ASCII. Rare words weigh more, and repeated
    words of a document add ever less. Equal scores rank by ascending ``doc_id``, null last. A null
    text has no words. Repeated rows count as documents, or as items, of their own.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "search")
    items.select("item_id", "text", F.monotonically_increasing_id().alias("query")).write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    n_blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("query"), F.lit(n_blocks))
    found = [_rank_block(docs, items.where(block == i), k, f"{path}/words-{i}") for i in range(n_blocks)]
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(items.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")
