"""Removal of byte strings that occurred earlier, found by anchor hashes.

It works as the removal of passages does, on windows of 100 bytes. Before the shuffle, each task adds up
equal entries in levels: lists sorted by hash, of which two of about equal size are merged, so that a task with n
batches holds about log n of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.repeats import Entries, Units, combine, remove_repeats

BYTES = Units(size=100, gram=24, words=False)
MOST = 2_000_000  # entries that a task holds before it hands its levels on


class Levels:
    """Entries sorted by hash in levels, each at least twice as long as the next."""

    def __init__(self) -> None:
        self.levels: list[Entries] = []

    def add(self, entries: Entries) -> Iterator[Entries]:
        self.levels.append(combine(entries))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            last, before = self.levels.pop(), self.levels.pop()
            self.levels.append(combine(tuple(map(np.concatenate, zip(before, last)))))
        if sum(len(x[0]) for x in self.levels) > MOST:
            yield from self.rest()

    def rest(self) -> Iterator[Entries]:
        """Hand on all levels, merged."""
        if self.levels:
            yield combine(tuple(map(np.concatenate, zip(*self.levels))))
        self.levels = []


def remove_earlier(docs: DataFrame, units: Units = BYTES, text: str = "text") -> DataFrame:
    """Every document without the bytes of strings that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    """
    return remove_repeats(docs, units, F.lit(True), Levels, text)
