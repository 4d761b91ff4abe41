"""Read directory trees of text files losslessly, preserving every file, every byte and the line order.

Spark's built-in text source skips some file names, drops a leading byte order mark and replaces invalid bytes. Tasks
therefore read `byte_ranges` through PyArrow, and pass blocks of whole lines to the JVM to be split.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from twinledger.functions.sides import NEW, OLD
from twinledger.functions.text import with_trimmed_record
from twinledger.session import task_bytes
from twinledger.sinks.stored_table import overwrite_table
from twinledger.sinks.workspace import checkpoint, exists, qualify_path
from twinledger.sources.byte_ranges import (
    BLOCK_BYTES,
    sum_over_preceding_ranges,
    map_ranges,
    split_files,
    read_line_blocks,
)
from twinledger.sources.charsets import UTF8, Charset
from twinledger.sources.listing import list_files
from twinledger.sources.storage import open_for_reading, open_storage


class Tree(NamedTuple):
    """A directory tree with one side's files. If set, ``stands_for`` replaces the root in the stored folder paths."""

    root: str
    side: str
    stands_for: str | None = None

    def stored_root(self, spark: SparkSession) -> str:
        """Return the prefix of the stored folder paths, by default the root path without scheme and host."""
        if self.stands_for is not None:
            return self.stands_for
        return "/" + open_storage(qualify_path(spark, self.root))[1].strip("/")


def list_trees(spark: SparkSession, trees: Sequence[Tree]) -> DataFrame:
    """List the files of the trees, with the ``side``, ``folder`` and ``file_name`` under which their lines are stored.

    Raises ``FileNotFoundError`` if a root is missing.
    """
    for tree in trees:
        if not exists(spark, tree.root):
            raise FileNotFoundError(
                f"the root folder of the {tree.side} files does not exist: {tree.root}"
            )
    tree_rows = [
        {"tree": index, "side": tree.side, "prefix": tree.stored_root(spark)}
        for index, tree in enumerate(trees)
    ]
    schema = pa.schema({"tree": pa.int32(), "side": pa.string(), "prefix": pa.string()})
    files = list_files(spark, [tree.root for tree in trees])
    files = files.join(
        broadcast(spark.createDataFrame(pa.Table.from_pylist(tree_rows, schema))),
        "tree",
    )
    files = files.selectExpr(
        "*", "prefix || below as path", "substring_index(path, '/', -1) as file_name"
    )
    return files.selectExpr(
        "tree",
        "uri",
        "size",
        "side",
        "left(path, length(path) - length(file_name)) as folder",
        "file_name",
    )


def read_text_files(
    files: DataFrame, charset: Charset = UTF8, split_bytes: int | None = None
) -> DataFrame:
    """Read the files listed by `list_trees` into the ``hot_lines`` schema. An empty file yields one empty line.

    Decoding is strict. A line that fails to decode is rendered by `Charset.mark` and keeps its raw bytes in the
    ``undecodable`` column, which is otherwise null. Line breaks in large files are counted first, so that each byte
    range can number its own lines without shuffling them.
    """
    split_size = split_bytes or task_bytes(files.sparkSession)
    ranges = split_files(files, split_size)
    if files.filter(col("size") > split_size).isEmpty():
        ranges = ranges.withColumn("breaks", lit(0))
    else:
        break_counts = (
            ranges.filter("start + length < size")
            .select("uri", "start", "length")
            .distinct()
        )
        count_breaks = partial(_count_line_breaks, charset=charset)
        break_counts = map_ranges(
            break_counts,
            ["uri", "start"],
            count_breaks,
            "uri string, start long, breaks long",
        )
        ranges = ranges.join(break_counts, ["uri", "start"], "left")
        ranges = checkpoint(
            ranges.withColumn(
                "breaks",
                sum_over_preceding_ranges("breaks", ["side", "folder", "file_name"]),
            )
        )

    blocks = map_ranges(
        ranges.select(
            "uri", "start", "length", "breaks", "file_name", "side", "folder"
        ),
        # With this sort order, scans of a table written from the lines can use its statistics to skip other folders.
        ["folder", "file_name", "side", "start"],
        partial(_read_blocks, charset=charset),
        "file_name string, side string, folder string, first_line_no long, text string, undecodable binary",
    )
    lines = blocks.select("*", posexplode(split("text", "\n")).alias("later", "line"))
    return lines.selectExpr(
        "file_name",
        "side",
        "folder",
        "first_line_no + later as line_no",
        "line",
        "undecodable",
    )


def read_layout_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's XML files into the ``layout_files`` schema, naming each layout after its file."""
    # Spark reports file names percent-encoded, except for plus signs.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    documents = spark.read.text(f"{folder}/*.xml", wholetext=True)
    return documents.select(regexp_replace(file_name, r"\.xml\z", ""), "value").toDF(
        "layout_name", "xml_text"
    )


def ingest_records(
    spark: SparkSession,
    old_root: str,
    new_root: str,
    out_dir: str,
    charset: Charset = UTF8,
) -> DataFrame:
    """Overwrite the records table with the trimmed, non-blank lines of both trees, and return them.

    Files with the same name are distinguished by ``folder``. The table also stores the bytes of ``undecodable`` lines.
    """
    lines = read_text_files(
        list_trees(spark, [Tree(old_root, OLD), Tree(new_root, NEW)]), charset
    )
    records = (
        with_trimmed_record(lines)
        .filter("record != ''")
        .withColumnRenamed("line_no", "position")
    )
    return overwrite_table(records, f"{out_dir}/tables/settlement_records").drop(
        "undecodable"
    )


def _count_line_breaks(ranges: Iterator[tuple], charset: Charset) -> Iterator[tuple]:
    for uri, start, length in ranges:
        with open_for_reading(uri) as file:
            file.seek(start)
            blocks = (
                file.read(min(BLOCK_BYTES, length - offset))
                for offset in range(0, length, BLOCK_BYTES)
            )
            yield uri, start, sum(block.count(charset.line_break) for block in blocks)


def _read_blocks(ranges: Iterator[tuple], charset: Charset) -> Iterator[tuple]:
    for uri, start, length, preceding_breaks, *file_key in ranges:
        first_line_no = preceding_breaks + 2 if start else 1
        for block in (
            read_line_blocks(uri, start, length, charset.line_break)
            if length
            else [b""]
        ):
            block = block.removesuffix(charset.line_break)
            if (text := charset.decode_uniquely(block)) is not None:
                yield *file_key, first_line_no, text, None
            else:
                for line_no, line in enumerate(
                    block.split(charset.line_break), first_line_no
                ):
                    text = charset.decode_uniquely(line)
                    yield *file_key, line_no, *(
                        (charset.mark(line), line) if text is None else (text, None)
                    )
            first_line_no += block.count(charset.line_break) + 1
