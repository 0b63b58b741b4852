"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Every text is measured once: shares of capitals, marks and repeated words, variety, and lengths of words
and lines. Each class is a normal density over these statistics, whose covariance is shrunk towards that
of both classes. A text's score is the probability of class 1, from the difference of the two log
densities. Means and covariances come from sums over all labelled rows; only these sums, whose size
depends on the number of statistics, reach Spark's driver.

Kinds of text that no label covers get low scores when they differ from all labelled ones: a model
trained on prose rejects program code, and texts in scripts without spaces between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.packed import BYTE_CODES, range_hash, slices, words

SHRINKAGE = 0.3  # weight of the covariance common to both classes in that of each class
RIDGE = 0.1  # weight of the common variances alone, as if the statistics were independent
USUAL_WORDS = 30  # ordinary words that are thought to stand before each text


def _marked(text: str) -> np.ndarray:
    return np.isin(np.arange(256), list(text.encode()))


# The bytes whose share is a statistic, and their usual number for each word.
SHARES = (
    (_marked("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), 0.15),
    (_marked("#*$%&|<>@^~_=+/\\{}[]`"), 0.0),
    (_marked("!"), 0.0),
    (_marked(".,;:?"), 0.12),
    (_marked("0123456789"), 0.02),
)
CHARACTER = (np.arange(256) & 0xC0 != 0x80) & ~_marked(" \t\n\v\f\r")  # bytes that begin one
N_STATISTICS = len(SHARES) + 5


def _repeats(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each text's hashes: how many equal the one before, and how many are different."""
    n = len(firsts) - 1
    rows = np.repeat(np.arange(n), np.diff(firsts))
    twins = np.flatnonzero((hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1]))
    order = np.lexsort((hashes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    return np.bincount(rows[twins], minlength=n), np.bincount(rows[order][new], minlength=n)


def _lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every line that holds a word."""
    first = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
    last = np.append(first[1:], len(data))
    full = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    first, last = first[full], last[full]
    return first, last - (data[last - 1] == 10)


def measure(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The statistics of each text in an array of UTF-8 bytes, one row per text.

    Every text is measured as if a few ordinary words stood before it, so that short and empty texts
    lie near ordinary ones.
    """
    starts, ends, firsts = words(data, offsets)
    codes = BYTE_CODES[data]

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask[data])])[offsets])

    twins, different = _repeats(range_hash(codes, starts, ends), firsts)
    line_starts, line_ends = _lines(data, offsets, starts)
    line_firsts = np.searchsorted(line_starts, offsets)
    different_lines = _repeats(range_hash(codes, line_starts, line_ends), line_firsts)[1]
    lines = np.diff(line_firsts)
    n = np.diff(firsts) + USUAL_WORDS
    share = lambda part, usual: np.log((part + usual * USUAL_WORDS) / n + 0.02)
    return np.column_stack(
        [
            *[share(count(mask), usual) for mask, usual in SHARES],
            share(twins, 0.005),
            np.log((different + USUAL_WORDS) / n**0.9),
            np.log((count(CHARACTER) + 5 * USUAL_WORDS) / n),
            np.log(n / (lines + 1)),
            np.log((lines - different_lines) / (lines + 3) + 0.05),
        ]
    )


def measure_texts(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row, and the statistics of its text as the array ``stats``.

    A null text counts as empty. Rows need no id, and repeated rows are measured one by one.
    """
    staged = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = ", ".join(f"`{c}` {t}" for c, t in staged.dtypes[:-1]) + ", stats array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in slices(batch, "_text"):
                stats = measure(data, offsets).ravel()
                ends = pa.array(np.arange(0, len(stats) + 1, N_STATISTICS, dtype=np.int32))
                arrays = [*rows.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(stats))]
                yield pa.RecordBatch.from_arrays(arrays, [*keep, "stats"])

    return staged.mapInArrow(run, schema)


class Density(NamedTuple):
    """A class: its mean, the inverse of its covariance's Cholesky factor, and its log weight."""

    mean: np.ndarray
    unfold: np.ndarray
    weight: float


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _sums(labelled: DataFrame) -> dict[int, np.ndarray]:
    """By class: the sum of the outer products of (1, statistics) over its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
        for batch in batches:
            x = np.column_stack([np.ones(batch.num_rows), _matrix(batch)])
            label = batch.column("label").to_numpy()
            for k in (0, 1):
                sums[k] += x[label == k].T @ x[label == k]
        label, place = np.divmod(np.arange(sums.size), sums[0].size)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(place), pa.array(sums.ravel())], ["label", "place", "x"])

    rows = labelled.mapInArrow(run, "label long, place long, x double").groupBy("label", "place").agg(F.sum("x").alias("x"))
    out = np.zeros((2, (N_STATISTICS + 1) ** 2))
    for r in rows.collect():
        out[r.label, r.place] = r.x
    return {k: out[k].reshape(N_STATISTICS + 1, -1) for k in (0, 1)}


def train(measured: DataFrame, label: str = "label") -> tuple[Density, Density]:
    """The densities of class 0 and class 1, from every row whose ``label`` is 0 or 1.

    Needs at least one row of each class, else a ``ValueError`` says so.
    """
    labelled = measured.select(F.col(label).cast("long").alias("label"), "stats").where("label IN (0, 1)")
    sums = _sums(labelled)
    n = [sums[k][0, 0] for k in (0, 1)]
    if not all(n):
        raise ValueError("training needs labelled texts of both classes")
    means = [sums[k][0, 1:] / n[k] for k in (0, 1)]
    own = [sums[k][1:, 1:] / n[k] - np.outer(means[k], means[k]) for k in (0, 1)]
    common = (n[0] * own[0] + n[1] * own[1]) / sum(n)
    spread = np.diag(np.diag(common) + 1e-4)

    def density(k: int) -> Density:
        shrunk = (1 - SHRINKAGE) * own[k] + SHRINKAGE * common
        factor = np.linalg.cholesky((1 - RIDGE) * shrunk + RIDGE * spread)
        return Density(means[k], np.linalg.inv(factor), float(np.log(n[k] / sum(n)) - np.log(np.diag(factor)).sum()))

    return density(0), density(1)


def score_texts(measured: DataFrame, model: tuple[Density, Density]) -> DataFrame:
    """The measured rows with ``score``, the probability of class 1, in place of ``stats``."""
    kept = [(c, t) for c, t in measured.dtypes if c not in ("stats", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch)
            bad, good = (d.weight - (((x - d.mean) @ d.unfold.T) ** 2).sum(1) / 2 for d in model)
            score = 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c, _ in kept], pa.array(score.round(9))], [*[c for c, _ in kept], "score"])

    return measured.mapInArrow(run, ", ".join(f"`{c}` {t}" for c, t in kept) + ", score double")
