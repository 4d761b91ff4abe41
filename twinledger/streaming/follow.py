"""Helpers for running streaming queries that write to stored tables.

None of the streams uses a watermark: status changes and tickets are processed however late they arrive.
State is kept in the stream's checkpoint or in stored tables.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from twinledger.sinks.stored_table import StoredTable
from twinledger.sources.tables import stream_table

# Number of table versions retained for readers while a stream runs.
LIVE_HISTORY = 16


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size of a streaming query.

    If ``every`` is set, the query triggers at that interval in seconds until it is stopped. Otherwise it processes
    the available input and returns; the next call with the same output folder resumes from the checkpoint.
    """

    every: int | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream in which ``weight`` marks each row as an insert or a retraction."""
        return stream_table(spark, data_dir, table, self.files_per_batch)

    def run(self, writer: DataStreamWriter, checkpoint_dir: str) -> None:
        """Start the query, resuming from its checkpoint if there is one, and wait for it to terminate."""
        trigger = (
            {"processingTime": f"{self.every} seconds"}
            if self.every
            else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def turns(self) -> Iterator[None]:
        """Yield once, then after every trigger interval if one is set, for work that must run even on an idle stream."""
        yield
        while self.every:
            time.sleep(self.every)
            yield


AVAILABLE_NOW = Pace()


def stream_log_changes(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream changes to the load or job log, with their ``weight``. A correction never spans two micro-batches."""
    return stream_table(spark, data_dir, table, whole_imports=True)


def open_live_table(spark: SparkSession, path: str, key: Sequence[str]) -> StoredTable:
    """Open a table with limited version retention, since a stream updates it in every micro-batch."""
    return StoredTable(spark, path, key, history=LIVE_HISTORY)


def run_foreach_batch(
    table: StoredTable,
    updates: DataFrame,
    process_batch: Callable[[DataFrame], object],
    pace: Pace,
) -> DataFrame:
    """Pass each micro-batch's updated rows to ``process_batch``, which maintains ``table``, then read the table.

    After a restart, Spark replays the unfinished batch with the same rows, so ``process_batch`` must be
    idempotent, as upserts are.
    """
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: process_batch(batch)
    )
    pace.run(writer, f"{table.path}/progress")
    if not table.exists():
        process_batch(table.spark.createDataFrame([], updates.schema))
    return table.read()
