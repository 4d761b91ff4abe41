"""Helpers for running an operator's Python code in Spark tasks with bounded memory."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextvars import Context
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinledger.sinks.workspace import scratch_folder, write_bytes

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20
INPUT_BATCH_ROWS = 256
OUTPUT_BATCH_ROWS = 4096
OUTPUT_BATCH_ITEMS = 1 << 19

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield the columns of one output batch at a time."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for columns in func(batches):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            if len(arrays[0]):
                yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows. Input and output rows are tuples, serialized as Arrow batches."""
    return map_batches(
        df, lambda batches: _rows_to_columns(func(_batches_to_rows(batches))), schema
    )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and set a small Arrow batch size unless one is already configured.

    Several copies of each batch are held outside the JVM heap. The setting is not restored afterwards, because
    Spark only reads it when a plan is executed.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, as ``--py-files`` would."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for module_path in package_dir.rglob("*.py"):
                    archive.write(
                        module_path, module_path.relative_to(package_dir.parent)
                    )
            # Executors that start later need the archive too, so keep it out of any short-lived scratch directory.
            archive_path = (
                f"{Context().run(scratch_folder, spark)}/{package_dir.name}-tasks.zip"
            )
            write_bytes(spark, archive_path, buffer.getvalue())
            spark.sparkContext.addPyFile(archive_path)
        _shipped_contexts.add(spark.sparkContext)


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for offset in range(0, len(batch), INPUT_BATCH_ROWS):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(offset, INPUT_BATCH_ROWS).columns
                )
            )


def _rows_to_columns(rows: Iterable[tuple]) -> Iterator[Iterable]:
    buffer, item_count = [], 0
    for row in rows:
        buffer.append(row)
        item_count += sum(
            len(value)
            for value in row
            if isinstance(value, (bytes, str, list, np.ndarray))
        )
        if len(buffer) == OUTPUT_BATCH_ROWS or item_count >= OUTPUT_BATCH_ITEMS:
            yield zip(*buffer)
            buffer, item_count = [], 0
    if buffer:
        yield zip(*buffer)
