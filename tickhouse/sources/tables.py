"""Tables in a configurable format, read as a batch snapshot or as a stream.

Parquet is the default; ``delta`` works the same way where its package is installed.
A Parquet folder written by a streaming query carries a commit log, and reading the
folder's root honours it, so readers see only committed files while writers continue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableFormat:
    """Storage format of a table and extra read options."""

    name: str = "parquet"

    @property
    def needs_schema_for_stream(self) -> bool:
        return self.name in ("parquet", "json", "csv", "orc")


PARQUET = TableFormat("parquet")
DELTA = TableFormat("delta")


def table_path(folder: str, name: str) -> str:
    """Where a named table lives in a folder of one Parquet file or folder per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_stream_path(spark: SparkSession, folder: str, name: str) -> str:
    """The path by which streams read a named table, be it one file or a folder of files.

    Spark streams from folders and patterns only, so a single file is named by a pattern. A folder is
    named as it is: through a pattern, Spark would see neither its partition folders nor its commit log.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(path):
        return table_path(folder, name)
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def read_table(spark: SparkSession, path: str, fmt: TableFormat = PARQUET) -> DataFrame:
    """The committed snapshot of a table, read while writers continue."""
    return spark.read.format(fmt.name).load(path)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    fmt: TableFormat = PARQUET,
    max_files_per_trigger: int | None = None,
    path_glob: str | None = None,
) -> DataFrame:
    """A table's existing rows, then its new ones, as a stream."""
    reader = spark.readStream.format(fmt.name)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt.needs_schema_for_stream:
        reader = reader.schema(spark.read.format(fmt.name).load(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.load(path)


def append_table_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: TableFormat = PARQUET,
    trigger: dict | None = None,
    query_name: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append a stream to a table (unpartitioned unless ``partition_by``); restarts resume from ``checkpoint``.

    The query is named by ``query_name`` and ``path``: a session runs no two queries of one name at a time,
    and streams into different tables must not stop each other.
    """
    writer = (
        df.writeStream.format(fmt.name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(f"{query_name} {path}")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def write_table(df: DataFrame, path: str, fmt: TableFormat = PARQUET, mode: str = "append") -> None:
    """Write a batch to a table (append by default)."""
    df.write.format(fmt.name).mode(mode).save(path)
