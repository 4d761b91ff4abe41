"""Readers for input tables: Parquet files or folders named ``<table>.parquet`` in a data directory.

Imported data is written to ``<table>.imports`` and read together with the base data. Tables of lines use a `LineStore`,
tables that change daily use a `Journal`, and all others are snapshots, of which only the latest is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from twinledger.operators.increments import WEIGHT
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import exists, is_file
from twinledger.sources.journal import PARTITION_SPECS, Journal
from twinledger.sources.line_store import LineStore
from twinledger.sources.schemas import LINES_SCHEMA, SCHEMAS

# Stateful streams run without adaptive query execution, so cap the micro-batch size to limit skew from hot keys.
BYTES_PER_BATCH = 4 << 30


def read_table(
    spark: SparkSession, data_dir: str, name: str, parts: Column | None = None
) -> DataFrame:
    """Read an input table with its declared schema. ``parts`` prunes the day or period partitions of a `Journal`.

    Duplicate file names are disambiguated as in `LineStore.read_by_name`.
    """
    if SCHEMAS[name] == LINES_SCHEMA:
        return LineStore(spark, data_dir, name).read_by_name()
    if name in PARTITION_SPECS:
        return Journal(spark, data_dir, name).read(parts)
    snapshot_table = open_snapshot_table(spark, data_dir, name)
    if snapshot_table.exists():
        return snapshot_table.read()
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def open_snapshot_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """Open the table that stores the imported snapshots of a reference table."""
    return StoredTable(spark, f"{data_dir}/{name}.imports")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    whole_imports: bool = False,
) -> DataFrame:
    """Stream the changes of a `Journal` with their ``weight``, including files added to its base table.

    With ``whole_imports``, each micro-batch reads all available files, so a correction is never split across batches.
    """
    if not Journal(spark, data_dir, name).exists():
        raise FileNotFoundError(f"there is no table {name} in {data_dir}")

    def read_stream(suffix: str, schema: str, **options) -> DataFrame:
        reader = (
            _stream_reader(spark, schema)
            if whole_imports
            else _rate_limited_reader(spark, schema, files_per_batch)
        )
        path = f"{data_dir}/{name}.{suffix}"
        return reader.parquet(
            (
                path
                if exists(spark, path) and not is_file(spark, path)
                else _pattern(path)
            ),
            **options,
        )

    imported_df = read_stream(
        "imports", f"{SCHEMAS[name]}, {WEIGHT} int", recursiveFileLookup=True
    )
    return (
        read_stream("parquet", SCHEMAS[name])
        .withColumn(WEIGHT, lit(1))
        .unionByName(imported_df)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a single Parquet file, or a folder that receives new Parquet files."""
    return _rate_limited_reader(spark, schema, files_per_batch, batch_bytes).parquet(
        _pattern(path) if is_file(spark, path) else path
    )


def filter_by_source_table(df: DataFrame, *source_tables: str) -> DataFrame:
    """Filter ``sta_billing`` or ``ref_setup`` to the rows from the given source tables."""
    return df.filter(col("source_table").isin(*source_tables))


def _stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader with a high ``maxFileAge``, as by default Spark skips added files over a week old."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def _rate_limited_reader(
    spark: SparkSession,
    schema: str,
    files_per_batch: int | None,
    batch_bytes: int = BYTES_PER_BATCH,
) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    return _stream_reader(spark, schema).options(**rate_limit)


def _pattern(path: str) -> str:
    """Convert a path to a glob. The streaming file source rejects single files and missing folders, but not globs."""
    folder, _, name = path.rpartition("/")
    return f"{folder}/{{{name}}}"
