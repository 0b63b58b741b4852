"""Keys for rows without an id, so that joins and Arrow batches can treat all rows alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.session import run_dir


def with_keys(rows: DataFrame) -> DataFrame:
    """The rows with a ``doc_id`` that is never null, and ``known``, false where it was.

    Rows without an id get numbers of their own, from the largest down, so that they sort behind
    the others. These rows are stored, since a recomputed task could number them differently.
    """
    path = run_dir(rows.sparkSession, "keys")
    made = (F.lit(2**63 - 1) - F.monotonically_increasing_id()).alias("doc_id")
    rest = [c for c in rows.columns if c != "doc_id"]
    new = rows.where("doc_id IS NULL").select(made, *rest, F.lit(False).alias("known"))
    new.write.parquet(path)
    stored = rows.sparkSession.read.schema(new.schema).parquet(path)
    return rows.where("doc_id IS NOT NULL").withColumn("known", F.lit(True)).unionByName(stored)
