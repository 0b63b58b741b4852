"""Tables in which whole days are replaced while others read them.

Every version of a table is a small list that names, for each day, the folder with that day's rows.
Replacing days writes new folders first and then commits a new list, so a reader sees the table before
or after, never in between, and days that don't change are neither read nor written. Older versions stay
readable. One job at a time may write a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.session import join_path
from tickhouse.sources.commits import committed_steps, write_once


def _versions(spark: SparkSession, path: str) -> list[str]:
    return committed_steps(spark, join_path(path, "versions"))


def _folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The newest version: for each day, the load that holds it."""
    versions = _versions(spark, path)
    return {r.day: r.load for r in spark.read.parquet(versions[-1]).collect()} if versions else {}


def replace_days(rows: DataFrame, path: str, day: Column) -> None:
    """Commit a version of the table in which ``rows`` replace all rows of the days that they belong to.

    Days without new rows stay as they are. The first call makes the table.
    """
    spark = rows.sparkSession
    load = uuid.uuid4().hex
    folder = join_path(path, "data", f"load={load}")
    rows.withColumn("day", day.cast("date").cast("string")).hint("rebalance", "day").write.partitionBy("day").parquet(folder)
    schema = rows.limit(0).withColumn("day", F.lit("")).schema
    written = {r.day: load for r in spark.read.schema(schema).parquet(folder).select("day").distinct().collect()}
    days = list((_folders(spark, path) | written).items())
    number = len(_versions(spark, path)) + 1
    write_once(spark.createDataFrame(days, "day string, load string").coalesce(1), join_path(path, "versions", f"{number:010d}"))


def read_days(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest version of the table, as it is now: later versions don't change what this frame reads.

    ``schema`` names the table's columns. The result also has ``day``, on which filters skip whole folders.
    """
    base = join_path(path, "data")
    folders = [join_path(base, f"load={load}", f"day={day}") for day, load in _folders(spark, path).items()]
    if not folders:
        return spark.createDataFrame([], f"{schema}, day string")
    reader = spark.read.schema(f"{schema}, load string, day string").option("basePath", base)
    return reader.parquet(*folders).drop("load")
