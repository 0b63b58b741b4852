"""Removal of passages that occur more than once, found by anchor hashes.

Windows of 35 words that share an anchor, their word group with the lowest hash, form runs. Runs with equal
anchors meet in one group and are compared by the hashes of their texts, whole first and in parts where
they differ. See ``repeats`` for the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.llm.repeats import Units, remove_repeats

WORDS = Units(size=35, gram=10, words=True)


def remove_passages(docs: DataFrame, units: Units = WORDS, text: str = "text") -> DataFrame:
    """Every document without the words of passages that occur again anywhere, the first one included."""
    return remove_repeats(docs, units, F.col("count") == 1, text=text)
