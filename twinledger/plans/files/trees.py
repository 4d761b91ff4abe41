"""Screen two directory trees at the byte level, before any decoding or import.

Each file is read once, in byte ranges that can run on any task, to compute its digest and find undecodable lines.
Only pairs whose digests differ are read again, in lockstep, up to the first differing record. No lines are shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    expr,
    last,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    when,
)

from twinledger.functions.sides import NEW, OLD, SIDES, is_side
from twinledger.operators.line_order import transform_selected_files
from twinledger.plans.files.catalog import with_missing_files
from twinledger.plans.files.publish import FileReport
from twinledger.plans.files.records import summarise_file_presence
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import checkpoint, short_lived_scratch
from twinledger.sources.byte_ranges import (
    sum_over_preceding_ranges,
    map_ranges,
    split_files,
    read_line_blocks,
)
from twinledger.sources.charsets import UTF8, Charset
from twinledger.sources.layouts import Layout
from twinledger.sources.roots import (
    BARE_NAME_SQL,
    LOCATION_SEPARATOR,
    qualified_file_name,
)
from twinledger.sources.text_files import Tree, list_trees, read_text_files

# Byte range size. A file's digest is the SHA-256 of its range digests, so changing this changes large files' digests.
STRETCH_BYTES = 8 << 20

MATCHING_STATES = ("identical", "equivalent")

_FILE_COLUMNS = ("side", "path", "uri", "size")
_RANGE_STATS_SCHEMA = """side string, path string, uri string, size long, start long, length long,
    digest string, lines long, records long, undecodable map<long, binary>"""
_STATE_SQL = """case when new_uri is null then 'old_only' when old_uri is null then 'new_only'
    when old_digest = new_digest then 'identical' when first_difference is null then 'equivalent'
    else 'different' end as state"""


def screen_trees(
    spark: SparkSession,
    old_root: str,
    new_root: str,
    out_dir: str,
    charset: Charset = UTF8,
    regions: Sequence[str] = (),
) -> DataFrame:
    """Screen two trees, overwrite the screening and undecodable-line tables, and return the screening rows.

    Files are paired by ``path`` relative to their roots, ignoring a top-level folder in the new tree if it is one of
    ``regions``. Each side that has a copy reports its ``uri``, ``bytes``, ``digest`` and ``undecodable`` line count.

    ``state`` is 'old_only', 'new_only', 'identical' (same bytes), 'equivalent' (same records) or 'different'. For
    'different' pairs, ``first_difference`` is the number of the first mismatched record, and ``old_record`` and
    ``new_record`` hold its text, or null if it is missing or undecodable.
    """
    screening = StoredTable(spark, f"{out_dir}/tables/file_screening")
    with short_lived_scratch(spark):
        files = list_trees(
            spark,
            [Tree(old_root, OLD, stands_for=""), Tree(new_root, NEW, stands_for="")],
        )
        range_stats = _compute_range_stats(
            files.withColumn("path", concat("folder", "file_name")), charset
        )
        StoredTable(spark, f"{out_dir}/tables/undecodable_lines").replace(
            _get_undecodable_lines(range_stats)
        )

        pairs = checkpoint(_pair_files(range_stats, regions))
        diffs = _find_first_differences(
            pairs.filter("old_digest != new_digest"), range_stats, charset
        )
        results = pairs.join(diffs, "new_uri", "left").selectExpr(
            "path", _STATE_SQL, *pairs.columns[1:], *diffs.columns[1:]
        )
        screening.replace(results.withColumn("charset", lit(charset.name)))
    return screening.read()


def compare_screened_trees(
    screening: DataFrame, report: FileReport, layout: Layout
) -> DataFrame:
    """Return HOT or CSI report rows, by ``path``, for the output of `screen_trees`. Matching files are not read."""
    stack_args = ", ".join(f"'{side}', {side}_uri, {side}_bytes" for side in SIDES)
    files = screening.filter(~col("state").isin(*MATCHING_STATES)).selectExpr(
        f"stack({len(SIDES)}, {stack_args}) as (side, uri, size)",
        "substring_index(path, '/', -1) as file_name",
        "regexp_extract(path, '(?s).*/', 0) as folder",
    )
    files = files.filter("uri is not null").withColumn(
        "file_name", qualified_file_name("folder")
    )
    charset = Charset(screening.agg(F.max("charset")).first()[0] or UTF8.name)
    lines = checkpoint(read_text_files(files, charset).drop("undecodable"))
    presence = checkpoint(summarise_file_presence(lines, report.output_group))
    compare = partial(report.compare, layout=layout)
    diffs = transform_selected_files(
        lines,
        presence.filter("old and new").drop(*SIDES),
        compare,
        task_lines=report.task_lines,
    )
    report_rows = with_missing_files(diffs, presence, ["file_name"]).withColumn(
        "name", expr(BARE_NAME_SQL)
    )
    path_sql = (
        f"substr(file_name, length(name || '{LOCATION_SEPARATOR}') + 1) || name as path"
    )
    return report_rows.selectExpr(
        path_sql,
        "name as file_name",
        *(name for name in diffs.columns if name != "file_name"),
    )


def _compute_range_stats(files: DataFrame, charset: Charset) -> DataFrame:
    """Return one `_RANGE_STATS_SCHEMA` row per byte range. Undecodable line numbers are relative to the range."""

    def scan_ranges(ranges: Iterator[tuple]) -> Iterator[tuple]:
        for side, path, uri, size, start, length in ranges:
            digest = hashlib.sha256()
            line_count = 0
            record_count = 0
            undecodable = []
            for block in read_line_blocks(uri, start, length, charset.line_break):
                lines = block.removesuffix(charset.line_break).split(charset.line_break)
                if charset.decode(block) is None:
                    numbered_lines = enumerate(lines, line_count + 1)
                    undecodable += [
                        (line_no, line)
                        for line_no, line in numbered_lines
                        if charset.decode(line) is None
                    ]
                digest.update(block)
                line_count += len(lines)
                record_count += sum(
                    1 for line in lines if line.strip(charset.white_space)
                )
            yield side, path, uri, size, start, length, digest.hexdigest(), line_count, record_count, undecodable

    ranges = split_files(files.select(*_FILE_COLUMNS), STRETCH_BYTES)
    return checkpoint(
        map_ranges(ranges, ["path", "side", "start"], scan_ranges, _RANGE_STATS_SCHEMA)
    )


def _get_undecodable_lines(range_stats: DataFrame) -> DataFrame:
    offsets = range_stats.select(
        *_FILE_COLUMNS,
        "start",
        sum_over_preceding_ranges("lines", _FILE_COLUMNS).alias("before"),
    )
    lines = range_stats.select(
        *_FILE_COLUMNS, "start", explode("undecodable").alias("number", "bytes")
    )
    return lines.join(offsets, [*_FILE_COLUMNS, "start"]).selectExpr(
        "side", "path", "before + number as line_no", "bytes"
    )


def _pair_files(range_stats: DataFrame, regions: Sequence[str]) -> DataFrame:
    ordered_digests = sort_array(collect_list(struct("start", "digest")))["digest"]
    files = range_stats.groupBy(*_FILE_COLUMNS).agg(
        sha2(array_join(ordered_digests, ""), 256).alias("digest"),
        F.sum(F.size("undecodable")).alias("undecodable"),
    )
    files, side_columns = files.withColumnRenamed("size", "bytes"), (
        "path",
        "uri",
        "bytes",
        "digest",
        "undecodable",
    )
    old, new = (
        files.filter(is_side(side)).selectExpr(
            *(f"{name} as {side}_{name}" for name in side_columns)
        )
        for side in SIDES
    )
    path_without_region = regexp_replace(
        "new_path", rf"\A/(?:{'|'.join(map(re.escape, regions))})(?=/)", ""
    )
    return old.join(new, col("old_path") == path_without_region, "full").selectExpr(
        "coalesce(new_path, old_path) as path",
        *(f"{side}_{name}" for name in side_columns[1:] for side in SIDES),
    )


def _find_first_differences(
    pairs: DataFrame, range_stats: DataFrame, charset: Charset
) -> DataFrame:
    """Find the first mismatched record of each pair, if any, keyed by ``new_uri``.

    Each range of the old file is read in lockstep with the new file, starting from the new file's range that contains
    the same record number.
    """
    offsets = range_stats.select(
        "side",
        "uri",
        "start",
        "length",
        sum_over_preceding_ranges("records", _FILE_COLUMNS).alias("before"),
    )
    side_uris = explode(create_map(lit(OLD), "old_uri", lit(NEW), "new_uri")).alias(
        "side", "uri"
    )
    pair_ranges = pairs.select(
        "old_uri", "new_uri", "old_bytes", "new_bytes", side_uris
    ).join(offsets, ["side", "uri"])
    running_window = Window.partitionBy("new_uri").orderBy(
        "before", is_side(OLD), "start"
    )
    aligned_new_range = last(
        when(is_side(NEW), struct("start", "before")), ignorenulls=True
    ).over(running_window)
    ranges = (
        pair_ranges.withColumn("beside", aligned_new_range)
        .filter(is_side(OLD))
        .selectExpr(
            "old_uri",
            "start",
            "length",
            "start + length = old_bytes as is_last",
            "before",
            "new_uri",
            "beside.start as new_start",
            "new_bytes",
            "before - beside.before as skipped",
        )
    )
    schema = (
        "new_uri string, first_difference long, old_record string, new_record string"
    )
    diffs = map_ranges(
        checkpoint(ranges),
        ["new_uri", "start"],
        partial(_compare_ranges, charset=charset),
        schema,
    )
    return (
        diffs.groupBy("new_uri")
        .agg(F.min(struct(*diffs.columns[1:])).alias("first"))
        .select("new_uri", "first.*")
    )


def _compare_ranges(ranges: Iterator[tuple], charset: Charset) -> Iterator[tuple]:
    last_mismatched_uri = None
    for (
        old_uri,
        start,
        length,
        is_last,
        record_offset,
        new_uri,
        new_start,
        new_bytes,
        skip_count,
    ) in ranges:
        if new_uri == last_mismatched_uri:
            continue
        # Append None as an end-of-file sentinel so that a file ending early counts as a mismatch.
        old_records = chain(_records(old_uri, start, length, charset), [None] * is_last)
        new_records = islice(
            chain(_records(new_uri, new_start, new_bytes - new_start, charset), [None]),
            skip_count,
            None,
        )
        for record_no, pair in enumerate(
            zip(old_records, new_records), record_offset + 1
        ):
            if pair[0] != pair[1]:
                yield new_uri, record_no, *(
                    record and charset.decode(record) for record in pair
                )
                last_mismatched_uri = new_uri
                break


def _records(uri: str, start: int, length: int, charset: Charset) -> Iterator[bytes]:
    for block in read_line_blocks(uri, start, length, charset.line_break):
        yield from filter(
            None,
            (
                line.strip(charset.white_space)
                for line in block.split(charset.line_break)
            ),
        )
