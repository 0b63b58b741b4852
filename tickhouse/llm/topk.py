"""Exact top-k inner-product search by a three-phase uniform threshold.

The dimensions are cut into lists, each of which ranks the vectors by its part of the score.

1. Every block of vectors takes the best entries of each list, scores them in full and reports
   its best totals. The k-th best total of a query over all blocks is a safe cutoff.
2. A vector whose total reaches the cutoff must reach cutoff / lists in at least one list, so
   only entries above that share are collected.
3. Their remaining parts are added exactly, and the k best are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64
LISTS = 2
QUERY_BLOCK = 2048
VECTOR_BLOCK = 16384


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v): each component times ``scale``, rounded down.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    number = F.transform("embedding", lambda x: x.cast("double"))
    return vectors.where(F.col("embedding").isNotNull() & F.forall(number, finite)).select(
        "vec_id", F.transform(number, lambda x: F.floor(x * scale).cast("long")).alias("v")
    )


def _blocks(rows: DataFrame, count: int, size: int, dims: int, name: str) -> DataFrame:
    """Rows packed into blocks of about ``size``; shorter vectors are filled up with zeros."""
    full = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("v")))
    block = F.pmod(F.xxhash64("vec_id", "v"), F.lit(max(1, -(-count // size)))).alias(name)
    packed = rows.select(block, F.struct("vec_id", full.alias("v"), *[c for c in rows.columns if c == "cutoff"]).alias("r"))
    packed = packed.groupBy(name).agg(F.collect_list("r").alias("r"))
    columns = [F.col("r.vec_id").alias(f"{name}_ids"), F.flatten("r.v").alias(f"{name}_v")]
    return packed.select(name, *columns, *([F.col("r.cutoff").alias("cutoff")] if "cutoff" in rows.columns else []))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in floating point where no sum can be rounded."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _parts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per row of block pairs: query ids, vector ids, parts of the score by list, the row's index."""
    for i in range(batch.num_rows):
        ids = [np.asarray(batch[f"{n}_ids"][i].values, dtype=np.int64) for n in "qc"]
        q, c = (np.asarray(batch[f"{n}_v"][i].values, dtype=np.int64).reshape(len(x), -1) for n, x in zip("qc", ids))
        lists = [_product(q[:, d], c[:, d]) for d in np.array_split(np.arange(q.shape[1]), LISTS)]
        yield (*ids, lists, i)


def _local_lists(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q, c, lists, _ in _parts(batch):
                total, most = sum(lists), min(k + 1, len(c))
                best = np.hstack([np.argpartition(-p, most - 1, axis=1)[:, :most] for p in lists])
                scores = [np.sort(t[(u := np.unique(b))][c[u] != i])[::-1][:k].astype(np.int64) for t, b, i in zip(total, best, q)]
                yield pa.record_batch({"vec_id": q, "scores": pa.array(scores, pa.list_(pa.int64()))})

    return run


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for q, c, lists, i in _parts(batch):
            cutoff = np.asarray(batch["cutoff"][i].values.fill_null(-(2**62)), dtype=np.float64)[:, None]
            row, col = np.nonzero(np.logical_or.reduce([p >= cutoff / LISTS for p in lists]) & (q[:, None] != c))
            total = sum(p[row, col].astype(np.int64) for p in lists)
            keep = total >= cutoff[row, 0]
            yield pa.record_batch({"query_id": q[row[keep]], "vec_id": c[col[keep]], "score": total[keep]})


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest scores for each query.

    Ties go to the smaller id, a query never finds its own id, and a query with fewer than ``k``
    others gets them all. ``is_query`` picks the queries by ``vec_id``; they are compared with
    all vectors block by block.
    """
    rows = whole_vectors(vectors)
    queries = rows.where(is_query)
    found = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(0)), F.count_if(is_query)).first()
    count, dims, n_queries = found
    dims = max(dims, LISTS)
    candidates = _blocks(rows, count, VECTOR_BLOCK, dims, "c")
    places = F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-count // VECTOR_BLOCK)) - 1))).alias("c")

    def pairs(asked: DataFrame) -> DataFrame:
        return _blocks(asked, n_queries, QUERY_BLOCK, dims, "q").select("*", places).join(candidates, "c")

    lists = pairs(queries).mapInArrow(_local_lists(k), "vec_id long, scores array<long>")
    best = F.sort_array(F.flatten(F.collect_list("scores")), asc=False)
    cutoffs = lists.groupBy("vec_id").agg(F.get(best, F.lit(k - 1)).alias("cutoff"))
    entries = pairs(queries.join(cutoffs, "vec_id", "left")).mapInArrow(_entries, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
