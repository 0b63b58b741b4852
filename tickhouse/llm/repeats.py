"""Find text windows that occur more than once, without sending every window through a shuffle.

Documents are cut into runs of windows that share an anchor. Runs meet by anchor. Where all runs
of an anchor are the same text, one comparison settles all their windows. Where they differ, as
at the ends of copied passages, they are cut into short runs, which meet by the text that all
their windows share. The few that still differ are compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.llm import packed
from tickhouse.llm.ids import with_keys

ENTRY = "anchor long, run long, count long, doc_id long, place long"
# ``count`` is 0 for a run whose windows are settled and stay.
LISTED = "array<struct<place:long,count:long>>"
SHORT_RUN = 8
BITS = 10  # windows are shorter than 1,024 units, and so are runs and the way from their start to the anchor


def pack(start: np.ndarray, lead: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A run's first window, the distance from there to its anchor and its number of windows in one number."""
    return (start << 2 * BITS) | (lead << BITS) | n


def unpack(place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    low = (1 << BITS) - 1
    return place >> 2 * BITS, (place >> BITS) & low, place & low


class Units(NamedTuple):
    """What windows are made of: ``size`` words or bytes, with anchors of ``gram`` of them."""

    size: int
    gram: int
    words: bool

    def codes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code for each unit, and each row's first unit."""
        codes = packed.BYTE_CODES[data]
        if not self.words:
            return codes, offsets
        starts, ends, rows = packed.words(data, offsets)
        return packed.range_hash(codes, starts, ends), rows


Entries = tuple[np.ndarray, ...]  # anchor, run, count, doc_id, place


def combine(entries: Entries) -> Entries:
    """One entry for each anchor and run, sorted by them: how many there are, and the first place."""
    order = np.lexsort((entries[4], entries[3], entries[1], entries[0]))
    anchor, run, count, doc, place = (x[order] for x in entries)
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1])
    first = np.flatnonzero(new)
    return (*(x[first] for x in (anchor, run)), np.add.reduceat(count, first) if len(first) else count, *(x[first] for x in (doc, place)))


class OneByOne:
    """Combines the entries of each slice by itself."""

    def add(self, entries: Entries) -> Iterator[Entries]:
        yield combine(entries)

    def rest(self) -> Iterator[Entries]:
        return iter(())


def _batch(entries: Entries) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x.view(np.int64)) for x in entries], names=[c.split()[0] for c in ENTRY.split(", ")])


def _runs(units: Units, index: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = index()
        for batch in batches:
            for part, data, offsets in packed.slices(batch, "t"):
                codes, rows = units.codes(data, offsets)
                row, start, n, lead, anchor, text = packed.anchored_runs(codes, rows, units.size, units.gram)
                doc = np.asarray(part.column("doc_id"))[row] if len(row) else np.zeros(0, np.int64)
                place = pack(start - rows[row], lead, n)
                yield from map(_batch, kept.add((anchor, text, np.ones(len(row), np.int64), doc, place)))
        yield from map(_batch, kept.rest())

    return run


def _short_runs(units: Units, width: int) -> Callable:
    """The open runs of each document cut into runs of at most ``width`` windows.

    Cuts lie at fixed distances from the anchor, so that equal windows fall into runs with an
    equal core, the text that all windows of a full run share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in packed.slices(batch.filter(batch.column("t").is_valid()), "t"):
                codes, rows = units.codes(data, offsets)
                runs = part.column("runs")
                place, count = (np.asarray(runs.flatten().field(i)) for i in range(2))
                row = np.repeat(np.arange(part.num_rows), np.asarray(runs.value_lengths()))[count > 0]
                start, lead, n = unpack(place[count > 0])
                start, count = start + rows[row], count[count > 0]
                last, anchor = start + n - 1, start + lead
                low = (anchor - last) // width
                number = (anchor - start) // width - low + 1
                of = np.repeat(np.arange(len(start)), number)
                group = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(number) - number, number)
                core = anchor[of] - group * width
                first, final = np.maximum(start[of], core - width + 1), np.minimum(last[of], core)
                keys = packed.range_hash(codes, core, core - width + 1 + units.size)
                texts = packed.range_hash(codes, first, final + units.size)
                doc = np.asarray(part.column("doc_id"))[row[of]]
                yield _batch(combine((keys, texts, count[of], doc, pack(first - rows[row[of]], core - first, final - first + 1))))

    return run


def _cut_batches(units: Units) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in packed.slices(batch, "t"):
                starts = ends = None
                rows = offsets
                if units.words:
                    starts, ends, rows = packed.words(data, offsets)
                kept, out = part.column("kept"), []
                for i in range(part.num_rows):
                    size = int(rows[i + 1] - rows[i])
                    change = np.zeros(size + 1, np.int64)
                    windows = np.ones(max(0, size - units.size + 1), bool)
                    if kept[i].is_valid and len(kept[i].values):
                        steps = np.zeros(len(windows) + 1, np.int64)
                        at, _, n = unpack(np.asarray(kept[i].values.field(0)))
                        np.add.at(steps, at, 1)
                        np.add.at(steps, at + n, -1)
                        windows = np.cumsum(steps)[:-1] == 0
                    hit = np.flatnonzero(windows)
                    change[hit] += 1
                    change[hit + units.size] -= 1
                    stay = np.cumsum(change)[:-1] == 0
                    if units.words:
                        a, b = starts[rows[i] : rows[i + 1]][stay], ends[rows[i] : rows[i + 1]][stay]
                        text = b" ".join(data[x:y].tobytes() for x, y in zip(a.tolist(), b.tolist()))
                    else:
                        text = data[offsets[i] : offsets[i + 1]][stay].tobytes()
                    spans = int(np.count_nonzero(np.diff(np.r_[True, stay].astype(np.int8)) == -1))
                    out.append((size, size - int(stay.sum()), spans, text))
                columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.record_batch([part.column("doc_id"), *columns], names=["doc_id", "n_units", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, units: Units, stays: Column, index: Callable = OneByOne, text: str = "text") -> DataFrame:
    """(doc_id, n_units, n_removed, n_spans, kept): each text without the units that repeated windows cover.

    ``stays`` decides from ``count``, the occurrences of a window, whether its first one stays;
    the others never do. ``kept`` holds the remaining UTF-8 bytes, with words joined by a space.
    A null text counts as empty. Document ids are expected to be unique, but any number may be null.
    """
    # All joins below read the same columns of the texts, so that these are shuffled once.
    rows = with_keys(docs.select("doc_id", F.coalesce(F.col(text), F.lit("")).alias("t")))

    def settled(entries: DataFrame) -> DataFrame:
        """For each document, its runs that stay, and its open ones, whose anchor has other runs too."""
        first = F.min(F.struct("doc_id", "place")).alias("first")
        runs = entries.repartition("anchor").groupBy("anchor", "run").agg(F.sum("count").alias("count"), first)
        runs = runs.withColumn("open", F.count(F.lit(1)).over(Window.partitionBy("anchor")) > 1).where(F.col("open") | stays)
        one = F.struct("first.place", F.when(F.col("open"), F.col("count")).otherwise(0).alias("count"))
        return runs.groupBy("first.doc_id").agg(F.collect_list(one).cast(LISTED).alias("runs"))

    levels = [settled(rows.mapInArrow(_runs(units, index), ENTRY))]
    for width in (SHORT_RUN, 1):
        undecided = rows.join(levels[-1], "doc_id", "left")
        undecided = undecided.withColumn("t", F.when(F.exists("runs", lambda r: r["count"] > 0), F.col("t")))
        levels.append(settled(undecided.mapInArrow(_short_runs(units, width), ENTRY)))
    kept = rows
    for i, level in enumerate(levels):
        kept = kept.join(level.withColumnRenamed("runs", f"runs{i}"), "doc_id", "left")
    found = F.concat(*[F.coalesce(f"runs{i}", F.array().cast(LISTED)) for i in range(len(levels))])
    doc_id = F.when(F.col("known"), F.col("doc_id")).alias("doc_id")
    return kept.select(doc_id, "t", F.filter(found, lambda r: r["count"] == 0).alias("kept")).mapInArrow(
        _cut_batches(units), "doc_id long, n_units long, n_removed long, n_spans long, kept binary"
    )
