"""Tests for jobs that write reports or update stored tables: persisted output, interruption and restart."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tests.helpers import (
    append_rows,
    assert_matches_sql,
    to_multiset,
    read_csv_reports,
    create_data_dir,
)
from twinledger import Scope
from twinledger.plans.balance.reloads import (
    apply_loads,
    read_current_tickets,
    open_ticket_store,
    ticket_reload_upsert,
)
from twinledger.plans.balance.report import balance_report
from twinledger.plans.billing.run import billing_run
from twinledger.plans.operations.job_feed import (
    job_status_merge,
    merge_changes,
    open_job_store,
)
from twinledger.plans.operations.patches import (
    add_flag_column,
    append_by_name,
    restore_and_patch_funds,
    statistics_schema_patch,
)
from twinledger.plans.operations.release import daily_job_release
from twinledger.plans.operations.status import readiness_gate
from twinledger.sinks.stored_table import StoredTable
from twinledger.sources.tables import read_table


def test_billing_reports_are_sorted_counted_and_overwritten_by_day(
    spark, messy, tmp_path
):
    out_dir = tmp_path / "out"
    counts_df = billing_run(
        spark,
        messy,
        str(out_dir),
        Scope.parse(["xa"], first_day="2024-03-11", last_day="2024-03-13"),
    )
    reports = read_csv_reports(out_dir / "reports/billing")
    assert {partition: len(rows) for partition, rows in reports.items()} == {
        (row.bsp_code, str(row.run_date), row.report): row.difference_rows
        for row in counts_df.collect()
    }
    assert {partition[:2] for partition in reports} == {
        ("XA", "2024-03-11"),
        ("XA", "2024-03-12"),
    }
    sort_keys = [
        [(code == "", code) for code in row[3:9]]
        for row in reports["XA", "2024-03-11", "settle_detail_diff"]
    ]
    assert len(sort_keys) > 2 and sort_keys == sorted(sort_keys)

    empty_billing_dir = create_data_dir(
        tmp_path / "settled", like=messy, sta_billing=[]
    )
    billing_run(
        spark, empty_billing_dir, str(out_dir), Scope.parse(["XA"], ["2024-03-12"])
    )
    assert read_csv_reports(out_dir / "reports/billing") == {
        partition: [] if "2024-03-12" in partition else rows
        for partition, rows in reports.items()
    }


def test_balance_report_filters_by_market_and_date(spark, messy, tmp_path):
    report = balance_report(
        spark, messy, str(tmp_path), Scope.parse(["XB"], last_day="2024-03-12")
    ).toArrow()
    assert_matches_sql(
        report,
        "balance_report",
        messy,
        where="bsp_code = 'XB' and process_date <= '2024-03-12'",
    )
    written_counts = Counter(
        {
            partition: len(rows)
            for partition, rows in read_csv_reports(
                tmp_path / "reports/balance"
            ).items()
        }
    )
    assert +written_counts and +written_counts == Counter(
        ("XB", str(day)) for day in report["process_date"].to_pylist()
    )


def test_jobs_are_released_incrementally_by_wave_and_day(spark, messy, tmp_path):
    released_df = daily_job_release(
        spark, messy, str(tmp_path), Scope.parse(["XA"], ["2024-03-10"])
    ).dropna(subset="wave")
    assert {
        (row.bsp_code, row.expected_starttime) for row in released_df.collect()
    } == {("XA", datetime(2024, 3, 10))}
    schedule_table = StoredTable(spark, f"{tmp_path}/tables/job_schedule")
    assert [
        {row.wave for row in schedule_table.read(version).collect()}
        for version in (1, 2, 3)
    ] == [
        {None},
        {None, "netfare"},
        {None, "netfare", "jobs"},
    ]
    channels_df = StoredTable(spark, f"{tmp_path}/tables/input_channels").read()
    assert [row.next_scan_time for row in channels_df.collect()] == [None, None]

    daily_job_release(spark, messy, str(tmp_path))
    rerun_df = daily_job_release(spark, messy, str(tmp_path), Scope.parse(["XB"]))
    assert_matches_sql(rerun_df.toArrow(), "daily_job_release", messy)


@pytest.mark.parametrize(("minute", "state"), [(59, "PENDING"), (60, "TIMED_OUT")])
def test_stage_times_out_at_deadline(spark, messy, minute, state):
    readiness_df = readiness_gate(
        spark, messy, as_of=datetime(2024, 3, 10, *divmod(minute, 60))
    )
    assert (
        readiness_df.filter("run_date = '2024-03-10' and stage = 'netfare'")
        .first()
        .state
        == state
    )


def test_status_merge_ignores_late_and_replayed_batches(spark, messy, tmp_path):
    job_store = open_job_store(
        read_table(spark, messy, "opr_job"), f"{tmp_path}/tables/job_statuses"
    )
    merge_changes(
        job_store,
        read_table(spark, messy, "opr_status_change").filter("change_seq > 200"),
    )
    assert_matches_sql(
        job_status_merge(spark, messy, str(tmp_path), batches=3).toArrow(),
        "job_status_merge",
        messy,
    )


def test_reload_upsert_handles_out_of_order_and_replayed_batches(
    spark, messy, tmp_path
):
    ticket_store = open_ticket_store(spark, f"{tmp_path}/tables/current_tickets")
    tickets_df = read_table(spark, messy, "bsd_ticket")
    apply_loads(
        ticket_store,
        read_table(spark, messy, "opr_inputfile_log").filter("inputfile_log_seq > 10"),
        tickets_df,
    )
    result_df = ticket_reload_upsert(spark, messy, str(tmp_path), batches=3)
    assert_matches_sql(result_df.toArrow(), "ticket_reload_upsert", messy)
    assert set(tickets_df.columns) < set(read_current_tickets(ticket_store).columns)


def test_empty_reload_removes_previously_loaded_tickets(spark, tmp_path):
    load = {
        "side": "new",
        "orig_filename": "F",
        "file_type": "RET",
        "file_status": "COMPLETE",
    }
    data_dir = create_data_dir(
        tmp_path,
        opr_inputfile_log=[
            {**load, "inputfile_log_seq": load_seq} for load_seq in (1, 2)
        ],
        bsd_ticket=[{"side": "new", "trans_seq": 1, "inputfile_log_seq": 1}],
    )
    assert ticket_reload_upsert(spark, data_dir).isEmpty()


def test_fund_patch_is_idempotent_and_rejects_duplicate_agents(spark, messy, tmp_path):
    first_run, second_run = (
        to_multiset(restore_and_patch_funds(spark, messy, f"{tmp_path}/out").toArrow())
        for _ in range(2)
    )
    assert first_run == second_run

    duplicate_agents = [{"agent_seq": 1, "ins_cal_method": method} for method in "MA"]
    funds = [{"fund_agt_seq": 1, "agent_seq": 1}]
    data_dir = create_data_dir(
        tmp_path / "data", ref_agent=duplicate_agents, ref_instrustfund_agt=funds
    )
    with pytest.raises(ValueError, match="several agents"):
        restore_and_patch_funds(spark, data_dir, f"{tmp_path}/out")
    assert (
        "ins_cal_method"
        not in StoredTable(spark, f"{tmp_path}/out/tables/trust_funds").read().columns
    )


def test_flag_column_is_added_once_without_rewriting_files(spark, tmp_path):
    spark.range(2).write.saveAsTable(
        "patched_statistics", format="parquet", path=f"{tmp_path}/table"
    )
    files_before = set(Path(tmp_path).rglob("*"))
    add_flag_column(spark, "patched_statistics")
    add_flag_column(spark, "patched_statistics", default="Y")
    assert set(Path(tmp_path).rglob("*")) == files_before

    append_by_name(spark.range(2, 3), "patched_statistics")
    append_by_name(spark.sql("select 'Y' as bop_flag, 3L as id"), "patched_statistics")
    assert dict(spark.table("patched_statistics").collect()) == {
        0: "N",
        1: "N",
        2: "N",
        3: "Y",
    }


def test_statistics_patch_is_idempotent(spark, messy, tmp_path):
    for _ in range(2):
        totals_df = statistics_schema_patch(spark, messy, str(tmp_path))
        assert_matches_sql(totals_df.toArrow(), "statistics_schema_patch", messy)


def test_appended_statistics_are_loaded_exactly_once(spark, tmp_path):
    def append_and_count(*postings):
        append_rows(
            tmp_path,
            "sta_billing",
            [{"side": side, "bill_period": period} for side, period in postings],
        )
        totals = statistics_schema_patch(
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
        return {(row.side, row.bop_flag): row.row_count for row in totals}

    assert append_and_count(("old", "1"), ("new", "1"), ("new", None)) == {
        ("old", "N"): 1,
        ("new", "N"): 2,
    }
    assert append_and_count(("new", "1"), ("new", "2"), ("new", None)) == {
        ("old", "N"): 1,
        ("new", "N"): 5,
    }
    assert append_and_count() == {("old", "N"): 1, ("new", "N"): 5}
