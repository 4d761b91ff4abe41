"""Tests that lines are shuffled once and never sorted between import and comparison, regardless of file count."""

from __future__ import annotations

import re

import pytest

from tests.helpers import make_line_rows
from twinledger.operators import line_order
from twinledger.operators.line_order import transform_selected_files
from twinledger.plans.imports.files import import_lines
from twinledger.sinks.workspace import checkpoint
from twinledger.sources import line_store
from twinledger.sources.line_store import LineStore
from twinledger.sources.schemas import LINES_SCHEMA


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 1
    )
    return session


@pytest.mark.parametrize("broadcast_files", [0, 1000])
def test_selected_files_join_lines_without_sort_or_second_shuffle(
    large, monkeypatch, broadcast_files
):
    monkeypatch.setattr(line_order, "MAX_BROADCAST_GROUPS", broadcast_files)
    lines_df = large.range(100).selectExpr(
        "string(id % 10) as file_name", "id as line_no"
    )
    files_df = checkpoint(
        lines_df.groupBy("file_name").count().filter("file_name < '3'")
    )
    sums_df = transform_selected_files(
        lines_df,
        files_df,
        lambda df, order: order.place(df).groupBy("file_name").sum("line_no"),
    )
    assert not re.search("Sort|ENSURE_REQUIREMENTS", get_physical_plan(sums_df))
    assert (
        get_physical_plan(sums_df).count("Exchange ") == 2
    )  # One exchange for the lines and one for the files
    assert dict(sums_df.collect()) == {"0": 450, "1": 460, "2": 470}


def test_selecting_many_imported_files_avoids_shuffle_and_excludes_superseded_versions(
    large, monkeypatch, tmp_path
):
    def import_and_select(names, text):
        rows = [row for name in names for row in make_line_rows(name, "new", [text])]
        import_lines(
            large.createDataFrame(rows, LINES_SCHEMA), str(tmp_path), "hot_lines"
        )
        store = LineStore(large, str(tmp_path), "hot_lines")
        return store.lines_including(
            checkpoint(store.index.read().filter("file_name in ('A', 'B')"))
        )

    monkeypatch.setattr(line_store, "MAX_BROADCAST_FILES", 1)
    lines_df = import_and_select("ABC", "first")
    assert not re.search("Exchange (hash|RoundRobin)", get_physical_plan(lines_df))
    assert sorted((row.file_name, row.line) for row in lines_df.collect()) == [
        ("A", "first"),
        ("B", "first"),
    ]
    lines_df = import_and_select("BD", "second")
    assert sorted((row.file_name, row.line) for row in lines_df.collect()) == [
        ("A", "first"),
        ("B", "second"),
    ]
