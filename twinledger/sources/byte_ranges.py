"""Read files in byte ranges to balance the load across tasks, whether the input is one huge file or many small ones."""

from __future__ import annotations

import io
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, sequence

from twinledger.functions.money import null_to_zero
from twinledger.operators.python_tasks import map_rows
from twinledger.session import task_bytes
from twinledger.sources.storage import open_for_reading

BLOCK_BYTES = 1 << 20
FILES_PER_TASK = 1000


def split_files(files_df: DataFrame, range_bytes: int) -> DataFrame:
    """Split each file by its ``size`` into one or more (``start``, ``length``) ranges of at most ``range_bytes``."""
    ranges_df = files_df.selectExpr(
        "*", f"explode(sequence(0L, greatest(size - 1, 0), {range_bytes})) as start"
    )
    return ranges_df.selectExpr("*", f"least(size - start, {range_bytes}) as length")


def sum_over_preceding_ranges(count_col: str, file_key: Sequence[str]) -> Column:
    """Sum ``count_col`` over the preceding ranges of the same file, identified by the ``file_key`` columns."""
    window = (
        Window.partitionBy(*file_key)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return null_to_zero(F.sum(count_col).over(window))


def map_ranges(
    ranges_df: DataFrame,
    sort_by: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `map_rows` to the ranges in ``sort_by`` order, balancing the total ``length`` read by each task."""
    spark = ranges_df.sparkSession
    weight = expr(f"length div {max(task_bytes(spark) // FILES_PER_TASK, 1)} + 1")
    num_ranges, total_weight = ranges_df.agg(
        count("*"), null_to_zero(F.sum(weight))
    ).first()
    num_tasks = max(
        min(num_ranges, spark.sparkContext.defaultParallelism),
        total_weight // FILES_PER_TASK + 1,
    )
    # Spark balances partitions by row count, so replicate each range by its weight and read only the first copy.
    weighted_df = ranges_df.withColumn("share", explode(sequence(lit(1), weight)))
    partitioned_df = weighted_df.repartitionByRange(
        num_tasks, *sort_by
    ).sortWithinPartitions(*sort_by)
    return map_rows(
        partitioned_df,
        lambda rows: func(row[:-1] for row in rows if row[-1] == 1),
        schema,
    )


def read_line_blocks(
    uri: str, start: int, length: int, line_break: bytes
) -> Iterator[bytes]:
    """Yield the lines of a byte range in blocks, including their line breaks.

    A line belongs to the range that contains its preceding line break. The first line belongs to the first range.
    """
    with open_for_reading(uri) as file:
        end = start + length
        if start:
            file.seek(start)
            _read_rest_of_line(file, line_break, length + 1)
        while file.tell() <= end:
            block = file.read(min(BLOCK_BYTES, end - file.tell())) + _read_rest_of_line(
                file, line_break
            )
            if not block:
                break
            yield block


def _read_rest_of_line(
    file: io.BufferedReader, line_break: bytes, max_bytes: int = sys.maxsize
) -> bytes:
    line = bytearray()
    while not line.endswith(line_break) and (
        lookahead := file.peek()[: max_bytes - len(line)]
    ):
        line += file.read(lookahead.find(line_break) + 1 or len(lookahead))
    return bytes(line)
