"""Storage for a table of lines: the base data in ``<table>.parquet``, overlaid with imported files.

Imported lines are stored in Parquet batches, and an index maps each file to its batch and metadata. The index update
commits an import, so an interrupted import leaves nothing visible. A re-imported file moves entirely to the newer
batch. Batches are immutable, and reading a subset of files opens only the batches that contain them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, xxhash64

from twinledger.concurrency import run_concurrently
from twinledger.functions.sql import build_in_predicate
from twinledger.operators.lookup import build_pushdown_filter, join_summary
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import checkpoint, exists
from twinledger.sources.roots import DEFAULT_ROOTS, qualified_file_name
from twinledger.sources.schemas import LINES_SCHEMA

FILE_KEY = ("folder", "file_name", "side")

# Up to this many folders are selected with an IN filter, which prunes row groups and partitions. Larger sets use
# a join, which prunes only partitions.
MAX_LISTED_FOLDERS = 2000
# Broadcast the paths of up to this many files, so their lines can be filtered without a shuffle.
MAX_BROADCAST_FILES = 200_000
# Where false positives are acceptable, broadcast up to this many path hashes instead.
MAX_BROADCAST_HASHES = 2_000_000
ROW_GROUP_BYTES = 16 << 20

# Disable dictionary encoding and statistics for the line column: values rarely repeat and are never looked up.
_BATCH_WRITE_OPTIONS = {
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.enable.dictionary#line": False,
    "parquet.column.statistics.enabled#line": False,
}

_BATCH_PATH_SQL = "import || '/twinned=' || twinned"
_REJECTS_SCHEMA = """output_group string, file_name string, side string, folder string, line_no bigint,
    record_key string, reason string, record string, import string"""

type Selection = Callable[[DataFrame], DataFrame]


def everywhere(rows: DataFrame) -> DataFrame:
    """Select all folders by returning the rows unfiltered."""
    return rows


def in_folders(folders_df: DataFrame) -> Selection:
    """Return a filter that keeps rows whose ``folder`` is in ``folders_df``, which must be distinct."""
    folder_rows = folders_df.take(MAX_LISTED_FOLDERS + 1)
    if len(folder_rows) <= MAX_LISTED_FOLDERS:
        return lambda rows: rows.filter(
            build_in_predicate("folder", (row.folder for row in folder_rows))
        )
    # Dynamic partition pruning only applies if the other side of the join has a filter.
    folders_df = checkpoint(folders_df).filter(col("folder").endswith("/"))
    return lambda rows: rows.join(folders_df, "folder", "left_semi").select(
        *rows.columns
    )


class LineStore:
    """Reads and writes the lines table ``name`` in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self._spark = spark
        self._plain_path = f"{data_dir}/{name}.parquet"
        self.path = f"{data_dir}/{name}.imports"
        self.index = StoredTable(spark, f"{self.path}/index", key=FILE_KEY)

    def add(self, lines: DataFrame, files: DataFrame, rejects: DataFrame) -> None:
        """Store complete files and their rejects, replacing earlier files with the same side and path.

        ``files`` is upserted into the index and must include each file's ``place`` and ``digest``. Files that are
        identical on both sides go to a separate batch, which comparisons can skip.
        """
        name = uuid.uuid4().hex
        is_identical_sql = "min(side) over ({0}) != max(side) over ({0})".format(
            "partition by file_name, place, digest"
        )
        files = checkpoint(
            files.selectExpr(
                "*", f"{is_identical_sql} as twinned", f"'{name}' as import"
            )
        )
        file_counts = {True: 0, False: 0} | dict(
            files.groupBy("twinned").count().collect()
        )
        identical_files_df = _with_join_hint(
            files.filter("twinned").select(*FILE_KEY, "twinned"), file_counts[True]
        )
        lines = (
            lines.join(identical_files_df, list(FILE_KEY), "left")
            .fillna({"twinned": False})
            .withColumn("import", lit(name))
        )
        writer = lines.write.partitionBy("twinned").options(**_BATCH_WRITE_OPTIONS)
        run_concurrently(
            self._spark,
            lines=lambda: writer.parquet(f"{self.path}/batches/{name}"),
            rejects=lambda: rejects.withColumn("import", lit(name)).write.parquet(
                f"{self.path}/rejects/{name}"
            ),
        )
        entries_df = files.selectExpr(
            "*",
            f"if(twinned, {file_counts[True]}L, {file_counts[False]}L) as batch_files",
        )
        self.index.upsert(entries_df.sortWithinPartitions(*FILE_KEY))

    def read(self, folder_filter: Selection = everywhere) -> DataFrame:
        """Read the current lines of the files in the selected folders."""
        if not self.index.exists():
            return folder_filter(self._plain_lines())
        return folder_filter(
            self.with_plain_lines(self.imported_lines(folder_filter(self.index.read())))
        )

    def read_by_name(self) -> DataFrame:
        """Read all lines, for jobs that identify a file only by name and side.

        If a name occurs in several folders on one side, all files with that name get a `qualified_file_name`.
        """
        lines = self.read()
        if not self.index.exists():
            return lines
        files = self.index.read().select(*FILE_KEY, "place")
        if self.has_plain_lines():
            files = files.union(
                self._plain_lines()
                .select(*FILE_KEY)
                .distinct()
                .withColumn("place", DEFAULT_ROOTS.place())
            )
        duplicate_names_df = (
            files.groupBy("file_name", "side").count().filter("count > 1")
        )
        # Files on one side can also share a relative folder, e.g. one per region. Qualify those with the full folder.
        place_sql = "if(count(*) over (partition by file_name, side, place) > 1, folder, place) as place"
        ambiguous_files_df = checkpoint(
            join_summary(
                files, duplicate_names_df, ["file_name"], "left_semi"
            ).selectExpr(*FILE_KEY, place_sql)
        )
        if not (count := ambiguous_files_df.count()):
            return lines
        joined_df = lines.join(
            _with_join_hint(ambiguous_files_df, count), list(FILE_KEY), "left"
        )
        return joined_df.withColumn(
            "file_name", coalesce(qualified_file_name("place"), "file_name")
        ).select(*lines.columns)

    def imported_lines(self, entries_df: DataFrame) -> DataFrame:
        """Read the lines of the files in the given index entries."""
        return self._stored(entries_df).drop("undecodable")

    def lines_including(self, entries_df: DataFrame) -> DataFrame:
        """Like `imported_lines`, but may include other current files, so callers must join the result to their files.

        This avoids shuffling the lines when there are too many files to broadcast their paths.
        """
        if not MAX_BROADCAST_FILES < entries_df.count() <= MAX_BROADCAST_HASHES:
            return self.imported_lines(entries_df)
        paths = [batch.path for batch in _count_batch_files(entries_df)]
        current_batches = _count_batch_files(
            self.index.read().filter(build_in_predicate(_BATCH_PATH_SQL, paths))
        )
        # The remaining batches contain superseded files, which must never be returned.
        intact_paths = [
            batch.path for batch in current_batches if batch.wanted == batch.held
        ]
        path_hash = xxhash64(*FILE_KEY).alias("path_hash")
        candidates_df = (
            self._batches(intact_paths)
            .filter(build_pushdown_filter(entries_df, ["file_name"]))
            .select("*", path_hash)
        )
        lines = candidates_df.join(
            broadcast(entries_df.select(path_hash)), "path_hash", "left_semi"
        )
        remaining_df = self.imported_lines(
            entries_df.filter(
                f"not {build_in_predicate(_BATCH_PATH_SQL, intact_paths)}"
            )
        )
        return remaining_df.unionByName(lines.select(*remaining_df.columns))

    def undecodable_lines(self) -> DataFrame:
        """Read the imported lines that were invalid in their character set, including their raw bytes."""
        return self._stored(self.index.read()).filter("undecodable is not null")

    def rejects(self, entries_df: DataFrame) -> DataFrame:
        """Read the rejects stored for the files in the given index entries."""
        reject_paths = (
            f"{self.path}/rejects/{row[0]}"
            for row in entries_df.select("import").distinct().collect()
        )
        rejects = self._spark.read.schema(_REJECTS_SCHEMA).parquet(*reject_paths)
        return (
            join_summary(rejects, entries_df, [*FILE_KEY, "import"], "left_semi")
            .select(*rejects.columns)
            .drop("import")
        )

    def has_plain_lines(self) -> bool:
        """Check whether the base table ``<table>.parquet`` exists."""
        return exists(self._spark, self._plain_path)

    def with_plain_lines(self, imported_df: DataFrame) -> DataFrame:
        """Union imported lines with the lines of ``<table>.parquet`` whose file no import has replaced."""
        return (
            imported_df.unionByName(self._plain_lines())
            if self.has_plain_lines()
            else imported_df
        )

    def _plain_lines(self) -> DataFrame:
        lines = self._spark.read.schema(LINES_SCHEMA).parquet(self._plain_path)
        return (
            join_summary(lines, self.index.read(), FILE_KEY, "left_anti")
            if self.index.exists()
            else lines
        )

    def _stored(self, entries_df: DataFrame) -> DataFrame:
        batches = _count_batch_files(entries_df)
        lines = self._batches(
            [batch.path for batch in batches if batch.wanted == batch.held]
        )
        if partial_paths := [
            batch.path for batch in batches if batch.wanted < batch.held
        ]:
            requested_files_df = _with_join_hint(
                entries_df.select(*FILE_KEY, "import"),
                sum(batch.wanted for batch in batches),
            )
            candidates_df = self._batches(partial_paths).filter(
                build_pushdown_filter(entries_df, ["file_name"])
            )
            lines = lines.unionByName(
                candidates_df.join(
                    requested_files_df, [*FILE_KEY, "import"], "left_semi"
                )
            )
        return lines.drop("import")

    def _batches(self, paths: list[str]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{LINES_SCHEMA}, undecodable binary, import string"
        )
        return reader.parquet(*(f"{self.path}/batches/{path}" for path in paths))


def _count_batch_files(entries_df: DataFrame) -> list[Row]:
    """Return each batch's ``path`` with its counts of requested (``wanted``) and originally written (``held``) files."""
    grouped = entries_df.groupBy(expr(_BATCH_PATH_SQL).alias("path"))
    return grouped.agg(
        F.count("*").alias("wanted"), F.max("batch_files").alias("held")
    ).collect()


def _with_join_hint(files: DataFrame, count: int) -> DataFrame:
    return files.hint("broadcast" if count <= MAX_BROADCAST_FILES else "rebalance")
