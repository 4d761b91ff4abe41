"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from tests.helpers import create_data_dir, with_task_row_limit
from twinledger import Scope
from twinledger.jobs import JOBS
from twinledger.operators import line_order
from twinledger.operators.lookup import join_summary
from twinledger.plans.files.catalog import select_candidate_folders
from twinledger.sinks.workspace import ScratchTable
from twinledger.sources.line_store import LineStore
from twinledger.sources.tables import read_table


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 5000)
    return session


@pytest.mark.parametrize(
    "name",
    [
        "hot_section_index",
        "hot_section_matches",
        "hot_align_sequential",
        "hot_align_keyed",
        "hot_extra_records",
        "hot_field_diffs",
        "hot_cancellation_changes",
        "hot_control_totals",
        "hot_file_integrity",
        "csi_payments",
        "csi_missing_payments",
        "csi_align_records",
        "csi_field_diffs",
        "csi_batch_totals",
    ],
)
def test_files_within_task_limit_use_one_shuffle_and_no_python_udfs(large, tiny, name):
    plan = get_physical_plan(JOBS[name](large, tiny))
    assert plan.count("Exchange ") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "ticket_pairs",
        "unpaired_tickets",
        "pair_with_baseline",
        "bill_period_grid",
        "readiness_gate",
        "agent_summary_diff",
        "billing_break_streaks",
        "renamed_file_candidates",
        "difference_patterns",
    ],
)
def test_plan_has_no_cross_or_broadcast_joins(large, tiny, name):
    assert not re.search(
        "Cartesian|Broadcast", get_physical_plan(JOBS[name](large, tiny))
    )


def test_windows_over_long_files_are_partitioned_by_chunk(spark, messy, monkeypatch):
    plans = []
    original_checkpoint = line_order.checkpoint
    monkeypatch.setattr(
        line_order,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    JOBS["hot_file_integrity"](with_task_row_limit(spark, 50), messy)
    window_specs = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", "".join(plans)
    )
    assert window_specs and all("_chunk" in spec for spec in window_specs)


@pytest.mark.parametrize(
    ("name", "shuffles"), [("hot_field_diffs", 3), ("csi_field_diffs", 1)]
)
def test_short_sections_of_long_file_are_repartitioned_once(
    large, tiny, name, shuffles
):
    session = with_task_row_limit(large, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    lines_df = read_table(session, tiny, f"{name[:3]}_lines")
    assert lines_df.groupBy("file_name").count().filter("count > 100").count() > 0
    assert (
        get_physical_plan(JOBS[name](session, tiny)).count("Exchange ") <= 1 + shuffles
    )


@pytest.mark.parametrize("long_groups", [1000, 0])
def test_selected_long_file_is_split_across_partitions(spark, monkeypatch, long_groups):
    monkeypatch.setattr(line_order, "MAX_LONG_GROUPS", long_groups)
    session = with_task_row_limit(spark, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines_df = session.range(5000).selectExpr(
        "'long' as file_name", "'old' as side", "id as line_no", "id as mark"
    )
    chunks_df = line_order.transform_selected_files(
        lines_df,
        lines_df.groupBy("file_name").count(),
        lambda df, order: order.gather(df, ["mark"], "mark"),
    )
    assert chunks_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_join_summary_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    skewed_df = session.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 10 = 0, id, 0) as key"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_market_and_date_filters_are_pushed_down_to_parquet_scan(large, tiny):
    plan = get_physical_plan(
        JOBS["select_hot_outputs"](
            large, tiny, Scope.parse(["XA"], ["2024-02-16", "2024-02-18"])
        )
    )
    pushed_filters = re.search(r"PushedFilters: (.*), ReadSchema", plan).group(1)
    for predicate in (
        "EqualTo(bsp_code,XA)",
        "GreaterThanOrEqual(create_date",
        "LessThan(create_date",
    ):
        assert predicate in pushed_filters


def test_single_day_folder_filter_is_pushed_down_to_lines_scan(large, tiny):
    outputs_df = JOBS["select_hot_outputs"](large, tiny).orderBy("path").limit(1)
    candidate_lines_df = LineStore(large, tiny, "hot_lines").read(
        select_candidate_folders(outputs_df)
    )
    assert re.search(
        r"PushedFilters: \[In\(folder", get_physical_plan(candidate_lines_df)
    )


def test_thousands_of_folders_use_dynamic_partition_pruning(spark, tmp_path):
    lines_df = spark.range(3).selectExpr(
        "'F' file_name", "'new' side", "'/' || (id * 2000) || '/' folder", "id line_no"
    )
    lines_df.write.partitionBy("folder").parquet(f"{tmp_path}/hot_lines.parquet")
    outputs_df = spark.range(2500).selectExpr("'/' || id || '/F' as path")
    candidate_lines_df = LineStore(spark, str(tmp_path), "hot_lines").read(
        select_candidate_folders(outputs_df)
    )
    assert re.search(
        r"PartitionFilters: .*dynamicpruning", get_physical_plan(candidate_lines_df)
    )
    assert sorted(row.folder for row in candidate_lines_df.collect()) == [
        "/0/",
        "/2000/",
    ]


def test_load_id_range_is_pushed_down_to_ticket_scans(large, tmp_path):
    loads = [
        {
            "side": side,
            "inputfile_log_seq": base_seq + day,
            "orig_filename": f"F{day}",
            "bill_period": "1",
        }
        | {
            "file_type": "RET",
            "file_status": "COMPLETE",
            "start_datetime": datetime(2024, 2, day + delay),
        }
        for side, base_seq, delay in (("old", 500, 3), ("new", 100, 0))
        for day in range(1, 20)
    ]
    data_dir = create_data_dir(tmp_path, opr_inputfile_log=loads)
    plan = get_physical_plan(
        JOBS["ticket_pairs"](
            large, data_dir, Scope.parse(first_day="2024-02-07", last_day="2024-02-08")
        )
    )
    filters_per_scan = re.findall(
        r"PushedFilters: (.*), ReadSchema: struct<trans_seq", plan
    )
    for pushed_filters, min_seq in zip(filters_per_scan, (507, 107), strict=True):
        assert f"GreaterThanOrEqual(inputfile_log_seq,{min_seq})" in pushed_filters
        assert f"LessThanOrEqual(inputfile_log_seq,{min_seq + 1})" in pushed_filters


@pytest.mark.parametrize(
    ("kind", "task_rows", "scans", "writes"),
    [("hot", 10**6, 2, 3), ("csi", 10**6, 2, 4), ("hot", 500, 3, 9)],
)
def test_report_scans_lines_once_for_prefilter_and_once_per_code_path(
    spark, tiny, monkeypatch, kind, task_rows, scans, writes
):
    plans, original_append = [], ScratchTable.append
    monkeypatch.setattr(
        ScratchTable,
        "append",
        lambda table, df: plans.append(get_physical_plan(df))
        or original_append(table, df),
    )
    JOBS[f"{kind}_diff_report"](with_task_row_limit(spark, task_rows), tiny)
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*\bline#", "".join(plans))),
        len(plans),
    ) == (scans, writes)


def test_partition_count_scales_with_row_count_beyond_shuffle_partitions(spark):
    lines_df = (
        with_task_row_limit(spark, 100)
        .range(5000)
        .selectExpr("string(id % 500) as file_name")
    )
    assert (
        line_order.transform_by_file(
            lines_df, lambda df, order: order.place(df)
        ).rdd.getNumPartitions()
        == 50
    )


def test_ticket_pairs_prunes_unused_columns(large, tiny):
    assert "bal_pay" not in get_physical_plan(JOBS["ticket_pairs"](large, tiny))


def test_top_n_limit_is_applied_before_shuffle(large, tiny):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(JOBS["top_difference_agents"](large, tiny)),
    )
