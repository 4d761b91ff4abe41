"""Spark session setup for the CLI, and the settings that jobs use to size their tasks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.twinledger.taskRows"
DEFAULT_TASK_ROWS = 500_000  # about 70 MB of HOT lines

# Streaming state never expires, so store it on disk instead of on the heap.
DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory budget across all partitions on an executor, and do not preallocate disk space.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join keys even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Apply dynamic partition pruning even if the other side of the join is too large to broadcast.
    "spark.sql.optimizer.dynamicPartitionPruning.reuseBroadcastOnly": "false",
    # The JVM does not JIT-compile methods above this size, so larger generated code would be interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A file comparison generates more classes than the default cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **DISK_STATE_SETTINGS,
    # Recording the Python call site of every expression dominates planning time for wide reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``overrides``."""
    builder = SparkSession.builder.appName("twinledger")
    return builder.config(map={**SESSION_SETTINGS, **(overrides or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply default settings without overriding those already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before any coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_bytes(spark: SparkSession) -> int:
    """The most bytes that a scan gives one task, from ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one file, list or graph to process in a single task."""
    max_rows = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    if max_rows < 1:
        raise ValueError(f"{TASK_ROWS_SETTING} must be positive, not {max_rows}")
    return max_rows
