"""Session set-up and the shared folder that jobs write their tables and checkpoints to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC clocks, runtime re-planning, Arrow transfer.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# The state store for large streaming state (many coins, long deduplication history).
ROCKSDB_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "tickhouse",
    conf: dict[str, str] | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """A session with the settings the jobs expect; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if rocksdb_state:
        settings.update(ROCKSDB_STATE_STORE)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    It names storage that every executor can reach. Where neither is set, a ``ValueError`` says so.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job under the shared folder: ``<shared>/<name>/<run id>``."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with ``/`` for local paths and URIs alike."""
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])
