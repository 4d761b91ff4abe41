"""Helpers for sizing the corpus operators' tasks and limiting their disk usage."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from twinledger.session import settings, task_bytes
from twinledger.sinks.workspace import checkpoint

MIN_TASK_BYTES = 1 << 20

# Jobs that write their result to a table never reread their shuffle files, so those can be cleaned up.
WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def estimate_task_count(spark: SparkSession, total_bytes: float) -> int:
    """Return a task count that keeps each task within the scan task size and still parallelizes small inputs."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, int(total_bytes // MIN_TASK_BYTES)
    )
    return max(1, parallelism, math.ceil(total_bytes / task_bytes(spark)))


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to a table on shared storage and clean up its shuffle files."""
    with settings(rows.sparkSession, WRITE_SETTINGS):
        return checkpoint(rows)
