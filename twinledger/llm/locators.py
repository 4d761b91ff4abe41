"""Build row locators (Parquet file path and row index) and fetch the rows they reference."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    shiftright,
    struct,
    substring,
)

from twinledger.llm.tasks import materialize

# A block is a range of consecutive rows in a file, sized to fit one 4 KB Spark bitmap at one bit per row.
BLOCK_BITS = 15
BLOCKS_PER_BATCH = 8192


def row_locator(scan: DataFrame) -> Column:
    """Return the ``locator`` column for a direct file scan: a struct of ``file`` and ``row``."""
    metadata = scan.metadataColumn("_metadata")
    return struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    ).alias("locator")


def fetch_rows(
    locators: DataFrame, schema: str, blocks_per_batch: int = BLOCKS_PER_BATCH
) -> Iterator[DataFrame]:
    """Yield the rows referenced by the ``locator`` column, in batches to be processed sequentially.

    Each row is returned once, with its locator. Only files containing requested rows are read, and the scan is filtered
    with a broadcast bitmap per block to avoid shuffling the rows. A batch has at most ``blocks_per_batch`` bitmaps,
    which is 32 MB by default.
    """
    block = struct(
        col("locator.file"), shiftright("locator.row", BLOCK_BITS).alias("number")
    ).alias("block")
    bit = col("locator.row") % (1 << BLOCK_BITS)
    bitmaps = materialize(
        locators.groupBy(block).agg(bitmap_construct_agg(bit).alias("bitmap"))
    )
    byte = conv(
        F.hex(substring("bitmap", shiftright(bit, 3).cast("int") + 1, lit(1))), 16, 10
    ).cast("int")
    is_requested = getbit(byte, (bit % 8).cast("int")) == 1

    blocks = bitmaps.select("block.*").orderBy("file", "number").toLocalIterator()
    for batch in batched(blocks, blocks_per_batch):
        first_block, last_block = (_block_literal(*batch[index]) for index in (0, -1))
        scan = locators.sparkSession.read.schema(schema).parquet(
            *{_plain_path(file) for file, _ in batch}
        )
        rows = scan.select(row_locator(scan), struct("*").alias("fields")).withColumn(
            "block", block
        )
        rows = rows.join(
            broadcast(bitmaps.filter(col("block").between(first_block, last_block))),
            "block",
        )
        yield rows.filter(is_requested).select("locator", "fields.*")


def _block_literal(file: str, block_number: int) -> Column:
    return struct(
        lit(file).alias("file"), lit(block_number).cast("long").alias("number")
    )


def _plain_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark treats it as a literal path."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))
