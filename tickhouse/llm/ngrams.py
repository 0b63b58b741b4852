"""Stupid-backoff language-model scores from n-gram counts over the whole collection.

Documents are dealt into groups, and each group lists its distinct n-grams once. The lists are
cut by hash into blocks. A block adds up the counts of all groups, which makes it one part of
the count table, and returns to every group the totals of the n-grams that it listed. Joined to the
group's documents, they give each n-gram its score, and the scores are summed per document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm import packed

ORDER = 3
BACKOFF = 0.4
LEAST = 2  # an n-gram counted less often is treated as unseen; single words always count
GROUP = 8 << 20  # characters of text in a group
SPARE_BITS = 20  # by which hashes are longer than it takes to number all n-grams: one in 2^20 shares its hash
TOTAL = "group long, block int, totals binary"


def _grams(table: pa.Table, order: int, bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each document's first word, and per order the n-gram hash of ``bits`` that ends at each word (0: none)."""
    rows, codes = [0], []
    for batch in table.combine_chunks().to_batches():
        for _, data, offsets in packed.slices(batch, "t"):
            starts, ends, first = packed.words(data, offsets)
            codes.append(packed.range_hash(packed.BYTE_CODES[data], starts, ends))
            rows.extend((first[1:] + rows[-1]).tolist())
    words, rows = np.concatenate(codes), np.array(rows)
    place = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
    short = lambda hashes: np.maximum(hashes >> np.uint64(64 - bits), np.uint64(1))
    grams, whole = [short(words)], words
    for n in range(1, order):
        before = np.concatenate([np.zeros(1, np.uint64), whole[:-1]])[: len(words)]
        whole = packed.mix(before * np.uint64(packed.FACTOR) + words + np.uint64(n))
        grams.append(np.where(place >= n, short(whole), np.uint64(0)))
    return rows, grams


def _distinct(grams: list[np.ndarray], blocks: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of all orders in order, their counts, and where each block's part begins."""
    distinct, counts = np.unique(np.concatenate(grams), return_counts=True)
    limits = [(i << bits) // blocks for i in range(1, blocks)]
    return distinct, counts, np.r_[0, np.searchsorted(distinct, np.array(limits, np.uint64)), len(distinct)].astype(int)


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all lowest bytes first, so that the zeros of small ones compress away."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).reshape(-1).view(kind)


def score(docs: DataFrame, order: int = ORDER, least: int = LEAST, backoff: float = BACKOFF, text: str = "text") -> DataFrame:
    """(doc_id, n_words, log_score, mean_score) of every document.

    A word scores count(context and word) / count(context) with the longest context for which
    the n-gram occurs at least ``least`` times in the collection, times ``backoff`` for every
    word that the context was shortened by; without context it scores its share of all words. ``log_score``
    adds the natural logarithms. A text without words scores 0 and has no mean.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("t"))
    size = rows.agg(F.coalesce(F.sum(F.char_length("t")), F.lit(0))).first()[0]
    groups = blocks = max(1, math.ceil(size / GROUP))
    dealt = rows.select(F.pmod(F.xxhash64("doc_id", F.char_length("t")), F.lit(groups)).alias("group"), "doc_id", "t")

    def listed(table: pa.Table) -> pa.Table:
        distinct, counts, cuts = _distinct(_grams(table, order, bits)[1], blocks, bits)
        parts = [(_pack(np.diff(distinct[a:b], prepend=np.uint64(0))), _pack(counts[a:b].astype(np.int64))) for a, b in zip(cuts, cuts[1:])]
        group = pa.array([table["group"][0].as_py()] * blocks, pa.int64())
        grams, sums = (pa.array(x, pa.binary()) for x in zip(*parts))
        return pa.table({"group": group, "block": pa.array(range(blocks), pa.int32()), "grams": grams, "counts": sums})

    def added(table: pa.Table) -> pa.Table:
        lists = [np.cumsum(_unpack(x.as_py(), np.uint64)) for x in table["grams"]]
        distinct, place = np.unique(np.concatenate(lists), return_inverse=True)
        counts = np.concatenate([_unpack(x.as_py(), np.int64) for x in table["counts"]])
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, place, counts)
        cuts = np.cumsum([0, *map(len, lists)])
        back = pa.array([_pack(totals[place[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary())
        return pa.table({"group": table["group"], "block": table["block"], "totals": back})

    def scored(documents: pa.Table, totals: pa.Table) -> pa.Table:
        rows, grams = _grams(documents, order, bits)
        distinct = _distinct(grams, blocks, bits)[0]
        counts = np.concatenate([_unpack(x.as_py(), np.int64) for x in totals.sort_by("block")["totals"]])
        count = [np.where(g != 0, counts[np.searchsorted(distinct, g)], 0) for g in grams]
        value = np.log(count[0] / words)
        for n in range(1, order):
            context = np.r_[1, count[n - 1][:-1]][: len(value)]
            seen = count[n] >= least
            longer = np.log(np.where(seen, count[n], 1) / np.where(seen, context, 1))
            shortened = np.where(grams[n] != 0, math.log(backoff), 0.0)
            value = np.where(seen, longer, value + shortened)
        sums = np.r_[0.0, np.cumsum(value)]
        n_words = np.diff(rows)
        total = sums[rows[1:]] - sums[rows[:-1]]
        mean = pa.array(total / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table({"doc_id": documents["doc_id"], "n_words": pa.array(n_words, pa.int64()), "log_score": total, "mean_score": mean})

    words = rows.agg(F.sum(F.size(F.array_remove(F.split("t", r"[\x20\x09-\x0D]+"), ""))).cast("long")).first()[0] or 1
    bits = min(64, (order * words).bit_length() + SPARE_BITS)
    lists = dealt.groupBy("group").applyInArrow(listed, "group long, block int, grams binary, counts binary")
    totals = lists.groupBy("block").applyInArrow(added, TOTAL)
    return dealt.groupBy("group").cogroup(totals.groupBy("group")).applyInArrow(
        scored, "doc_id long, n_words long, log_score double, mean_score double"
    )
