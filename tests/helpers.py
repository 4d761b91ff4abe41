"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import csv
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from twinledger.session import TASK_ROWS_SETTING
from twinledger.sources.schemas import SCHEMAS
from twinledger.statements import load_statement


def _get_arrow_schema(name):
    with duckdb.connect() as connection:
        connection.sql(
            f"create table shape ({SCHEMAS[name].replace('timestamp_ntz', 'timestamp')})"
        )
        return connection.table("shape").to_arrow_table().schema


def append_rows(data_dir, name, rows):
    """Append dict rows to an input table as a new Parquet file. Missing columns are filled with null."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), _get_arrow_schema(name)),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def read_table_rows(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def create_data_dir(folder, like=None, **tables):
    """Create a data directory with the given tables. Other tables are copied from ``like`` if set, or left empty."""
    for name in SCHEMAS:
        append_rows(
            folder,
            name,
            (
                tables[name]
                if name in tables
                else read_table_rows(like, name) if like else []
            ),
        )
    return str(folder)


def make_line_rows(file_name, side, lines, folder=None):
    """Build one row per line for the old or new side of a file. ``folder`` defaults to that side's standard folder."""
    folder = (
        folder
        or {"old": "/data/baseline/XA/", "new": "/data/outbound/Europe/XA/"}[side]
    )
    return [
        {
            "file_name": file_name,
            "side": side,
            "folder": folder,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def make_fixed_width_record(*fields):
    """Build a fixed-width record from ``(position, text)`` pairs. Positions are 1-based."""
    record = ""
    for position, text in fields:
        record = (
            record[: position - 1].ljust(position - 1)
            + text
            + record[position - 1 + len(text) :]
        )
    return record


def make_hot_record(key, *fields, number=1):
    """Build a HOT record with the given key and sequence number that meets the minimum length for comparison."""
    return make_fixed_width_record(
        (1, f"{key[:3]}{number:08d}{key[3:]}240216"), *fields
    )


def with_task_row_limit(spark, max_rows):
    """Return a new session that treats files, lists and graphs with more than ``max_rows`` rows as oversized."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, max_rows)
    return session


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def to_multiset(table):
    """Convert an Arrow table to a multiset of rows, rounding floats to nine significant digits."""
    return Counter(
        tuple(
            f"{value:.9g}" if isinstance(value, float) else repr(value)
            for value in row.values()
        )
        for row in table.to_pylist()
    )


def assert_matches_sql(result, name, data_dir, where="true", **overrides):
    """Assert that an Arrow table matches the result of the named job's reference SQL."""
    expected = run_sql(
        data_dir, f"select * from ({load_statement(name, **overrides)}) where {where}"
    )
    assert result.column_names == expected.column_names
    actual_rows = to_multiset(result)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"surplus {list(actual_rows - expected_rows)[:3]}, lacking {list(expected_rows - actual_rows)[:3]}"


def read_csv_reports(folder):
    """Read the rows of every CSV report under ``folder``, keyed by partition values."""
    reports = {}
    for path in sorted(Path(folder).rglob("part-*")):
        partition_values = tuple(
            part.partition("=")[2] for part in path.relative_to(folder).parts[:-1]
        )
        with path.open(newline="", encoding="utf-8") as csv_file:
            reports.setdefault(partition_values, []).extend(csv.reader(csv_file))
    return reports


def format_rows(df, *excluded_columns):
    """Format DataFrame rows as sorted, pipe-delimited strings, with nulls as ``-`` and any trailing ``.00`` removed."""
    rows = df.drop(*excluded_columns).collect()
    return sorted(
        "|".join(
            "-" if value is None else str(value).removesuffix(".00") for value in row
        )
        for row in rows
    )


def write_tree(root, files):
    """Write a mapping of relative paths to bytes under ``root`` and return the root path."""
    Path(root).mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        Path(root, path).parent.mkdir(parents=True, exist_ok=True)
        Path(root, path).write_bytes(content)
    return str(root)


@contextmanager
def unreadable(files):
    """Temporarily overwrite files with zero bytes so that any job that reads them fails."""
    original_contents = {file: file.read_bytes() for file in map(Path, files)}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


@contextmanager
def stopping(owner, name):
    """Patch ``owner.<name>`` to raise a simulated failure, and assert that the block fails with it."""
    with mock.patch.object(
        owner, name, side_effect=OSError("power cut")
    ), pytest.raises(Exception, match="power cut"):
        yield


def count_spark_jobs(spark):
    """Return the number of Spark jobs the application has run."""
    return spark._jsc.sc().dagScheduler().numTotalJobs()
