"""Write-once tables that survive lost executors, failed jobs and restarted drivers.

A step that must happen once (judging a micro-batch, sending its alerts) writes its result to
``<base>/attempt=<id>`` and counts as done only when that attempt's ``_SUCCESS`` marker exists.
A later attempt of the same step finds the committed one and reuses it; an attempt that died
part-way leaves a folder without a marker, which is ignored and never deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickhouse.session import join_path

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, jvm = _fs(spark, pattern)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern))
    return sorted(str(s.getPath().getParent().toString()) for s in (found or []))


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The committed attempt folder under ``base`` (the first by name), or None."""
    attempts = _glob(spark, join_path(base, "attempt=*", MARKER))
    return attempts[0] if attempts else None


def write_once(df: DataFrame, base: str) -> DataFrame:
    """Write ``df`` as the result of the step at ``base`` unless an attempt already committed.

    Returns the committed result read back, so that nothing downstream re-evaluates ``df``.
    """
    spark = df.sparkSession
    done = committed_attempt(spark, base)
    if done is None:
        attempt = join_path(base, f"attempt={uuid.uuid4().hex}")
        df.write.mode("errorifexists").parquet(attempt)
        done = attempt
    return spark.read.parquet(done)


def read_committed(spark: SparkSession, base: str) -> DataFrame | None:
    """The committed result of the step at ``base``, or None when no attempt has committed."""
    done = committed_attempt(spark, base)
    return None if done is None else spark.read.parquet(done)


def committed_steps(spark: SparkSession, root: str) -> list[str]:
    """One committed attempt folder for each step folder directly under ``root``."""
    firsts: dict[str, str] = {}
    for attempt in _glob(spark, join_path(root, "*", "attempt=*", MARKER)):
        step = attempt.rsplit("/", 1)[0]
        firsts.setdefault(step, attempt)
    return [firsts[s] for s in sorted(firsts)]
