"""Tests for stored tables, CSV reports and scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import read_csv_reports, with_task_row_limit
from twinledger.sinks import stored_table
from twinledger.sinks.reports import ReportFolder
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import (
    checkpoint,
    exists,
    scratch_folder,
    get_checkpoint_folder,
    short_lived_scratch,
)


def create_df(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


def content(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_upsert_replaces_all_rows_per_key_and_retains_earlier_versions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    table.replace(create_df(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))
    table.upsert(
        create_df(spark, ("a", 6), (None, 7), ("d", 8)),
        cleared=create_df(spark, ("a", 0), ("b", 0)),
    )
    table.upsert(create_df(spark, ("d", 9)))

    reopened = StoredTable(spark, str(tmp_path))
    assert content(reopened.read()) == [("a", 6), ("c", 4), ("d", 9), (None, 7)]
    assert content(reopened.read(version=1)) == [
        ("a", 1),
        ("a", 2),
        ("b", 3),
        ("c", 4),
        (None, 5),
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    table.replace(create_df(spark, ("a", 1)))
    failing_df = create_df(spark, ("a", 2), ("b", 3)).selectExpr(
        "key", "if(key = 'b', raise_error('lost'), value) as value"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    assert content(table.read()) == [("a", 1)]
    table.upsert(create_df(spark, ("b", 4)))
    assert (table.version(), content(table.read())) == (2, [("a", 1), ("b", 4)])


def test_upserts_are_compacted_without_rewriting_base(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "FOLD", 3)
    table = StoredTable(spark, str(tmp_path), key=["key"])
    table.replace(create_df(spark, ("base", 0), ("gone", 0), ("0", 0)))
    table.upsert(
        spark.sql("select string(null) as key, 0 as value"),
        cleared=spark.sql("select 'gone' as key"),
    )
    for value in range(1, 40):
        table.upsert(spark.sql(f"select '{value % 2}' as key, {value} as value"))

    assert content(table.read()) == [("0", 38), ("1", 39), ("base", 0), (None, 0)]
    assert content(table.read(version=12, where="key < 'c'")) == [
        ("0", 10),
        ("1", 9),
        ("base", 0),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1 + len(
        [27, 9, 3, 1]
    )
    assert spark.read.parquet(f"{tmp_path}/*").filter("key = 'base'").count() == 1


def test_retention_expires_only_versions_from_current_writer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLD", 3)
    for value in range(2):
        StoredTable(spark, str(tmp_path), key=["key"]).upsert(
            create_df(spark, ("earlier", value))
        )
    existing_paths = set(tmp_path.iterdir())
    table = StoredTable(spark, str(tmp_path), key=["key"], history=2)
    for value in range(3, 21):
        table.upsert(spark.sql(f"select 'own' as key, {value} as value"))

    assert existing_paths < set(tmp_path.iterdir()) and len(
        set(tmp_path.iterdir()) - existing_paths
    ) == len([9, 9, 1])
    assert content(table.read(version=19)) == [("earlier", 1), ("own", 19)]
    with pytest.raises(FileNotFoundError, match="expired"):
        table.read(version=12)


def test_reports_preserve_whitespace_and_quotes_and_sort_nulls_last(spark, tmp_path):
    def add_partition_columns(df, run_date):
        return df.selectExpr("*", "'XA' as bsp_code", f"date '{run_date}' as run_date")

    report_df = add_partition_columns(
        create_df(spark, (None, 1), ('say "a", b', 2), (" padded ", 3)), "2024-02-16"
    )
    partitions_df = add_partition_columns(spark.range(1), "2024-02-16").union(
        add_partition_columns(spark.range(1), "2024-02-17")
    )
    ReportFolder(str(tmp_path)).write(
        report_df, partitions_df, sort_by=["key"], header=False
    )
    assert read_csv_reports(tmp_path) == {
        ("XA", "2024-02-16"): [[" padded ", "3"], ['say "a", b', "2"], ["", "1"]],
        ("XA", "2024-02-17"): [],
    }


@pytest.mark.parametrize(("limit", "files"), [(1000, 1), (100, 6)])
def test_report_is_split_only_when_large_and_stays_sorted(
    spark, tmp_path, limit, files
):
    session = with_task_row_limit(spark, limit)
    report_df = session.range(500).selectExpr(
        "'XA' as bsp_code", "'today' as run_date", "499 - id as n"
    )
    ReportFolder(str(tmp_path)).write(
        report_df, report_df.limit(1), sort_by=["n"], header=False
    )
    assert len(list(tmp_path.rglob("part-*.csv"))) == files
    assert read_csv_reports(tmp_path) == {
        ("XA", "today"): [[str(n)] for n in range(500)]
    }


def test_checkpoint_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in checkpoint(spark.range(3)).inputFiles()
    )


def test_scratch_context_removes_only_dirs_created_inside_it(spark):
    outer_dir = scratch_folder(spark)
    with short_lived_scratch(spark):
        inner_dir = scratch_folder(spark)
    assert (exists(spark, outer_dir), exists(spark, inner_dir)) == (True, False)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
