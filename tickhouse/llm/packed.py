"""Vectorised words, hashes and window runs over the texts of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE = 1 << 20  # bytes of text hashed at a time, whole documents; a longer one is a slice of its own
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FACTOR = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that similar ones differ everywhere."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    steps = [np.full(1 << bits, x, np.uint64) for x in (FACTOR, pow(FACTOR, -1, 1 << 64))]
    for s in steps:
        s[0] = 1
    return tuple(np.multiply.accumulate(s) for s in steps)


def range_hash(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``codes``; equal ranges have equal hashes wherever they lie."""
    up, down = _powers(max(16, int(len(codes) + 1).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with their text as one byte array and the offsets of the rows in it."""
    column = batch.column(text).cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, "right")) - 1)
        yield batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word (one more at the end).

    Words are the longest runs within a row of bytes that are not marked in ``between``, by default
    space and control white space.
    """
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[full] = inside[full]
    full = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[full] = inside[full]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def anchored_runs(codes: np.ndarray, rows: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows of ``size`` codes that share their anchor.

    A window's anchor is the gram of ``gram`` codes in it with the lowest hash, the leftmost if
    several are equal. Equal windows have equal anchors at the same place, so only runs with equal anchors can share
    a window. Returns for each run its row, first window, number of windows, how far its anchor lies
    behind its start, the anchor's hash and the hash of all codes it spans. ``rows`` holds the rows' first codes and the number of codes.
    """
    none = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    if len(codes) < size:
        return none
    at = np.arange(len(codes) - gram + 1)
    grams = range_hash(codes, at, at + gram)
    low = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, width = 1, size - gram + 1
    while span < width:
        step = min(span, width - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[: len(low)]
    valid = np.arange(len(low)) + size <= rows[owner + 1]
    change = np.ones(len(low), bool)
    change[1:] = (low[1:] != low[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(change & valid)
    if not len(starts):
        return none
    stops = np.append(np.flatnonzero(change), len(low))
    ends = np.minimum(stops[np.searchsorted(stops, starts, "right")], rows[owner[starts] + 1] - size + 1)
    anchor = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return owner[starts], starts, ends - starts, anchor - starts, grams[anchor], range_hash(codes, starts, ends + size - 1)
