"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.helpers import (
    append_rows,
    assert_matches_sql,
    create_data_dir,
    count_spark_jobs,
    read_table_rows,
    unreadable,
)
from twinledger.jobs import JOBS
from twinledger.plans.imports.tables import import_table
from twinledger.sinks.stored_table import StoredTable
from twinledger.sources.schemas import SCHEMAS
from twinledger.streaming import follow
from twinledger.streaming.follow import Pace

SOURCE_TABLE_BY_JOB = {
    "stream_hot_file_results": "opr_report_log",
    "stream_ticket_differences": "bsd_ticket",
    "stream_inputfile_status": "opr_status_change",
    "stream_job_gate": "opr_status_change",
    "stream_overdue_jobs": "opr_status_change",
    "stream_settlement_totals": "sta_billing",
}


def feed_in_parts(spark, name, messy, folder):
    """Run the stream on a third of the shuffled source rows, append the rest as two files, and resume."""
    rows = read_table_rows(messy, SOURCE_TABLE_BY_JOB[name])
    random.Random(0).shuffle(rows)
    data_dir = create_data_dir(
        folder / "data", like=messy, **{SOURCE_TABLE_BY_JOB[name]: rows[0::3]}
    )
    JOBS[name](spark, data_dir, f"{folder}/out")
    for offset in (1, 2):
        append_rows(data_dir, SOURCE_TABLE_BY_JOB[name], rows[offset::3])
    return JOBS[name](
        spark, data_dir, f"{folder}/out", Pace(files_per_batch=1)
    ).toArrow()


@pytest.fixture(scope="module")
def resumed(spark, pool, messy, tmp_path_factory):
    futures = {
        name: pool.submit(
            feed_in_parts, spark, name, messy, tmp_path_factory.mktemp(name)
        )
        for name in SOURCE_TABLE_BY_JOB
    }
    for future in futures.values():
        future.exception()
    return futures


@pytest.mark.parametrize(
    "name",
    ["stream_inputfile_status", "stream_overdue_jobs", "stream_settlement_totals"],
)
def test_stream_recovers_from_crash_after_write(
    spark, messy, tmp_path, monkeypatch, name
):
    original_upsert = StoredTable.upsert

    def upsert_and_crash(table, *args, **kwargs):
        original_upsert(table, *args, **kwargs)
        raise OSError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "upsert", upsert_and_crash)
        with pytest.raises(Exception, match="power cut"):
            JOBS[name](spark, messy, str(tmp_path))
    assert_matches_sql(JOBS[name](spark, messy, str(tmp_path)).toArrow(), name, messy)


def test_running_ticket_stream_picks_up_late_arriving_loads(
    spark, tmp_path, monkeypatch
):
    def append_load_and_ticket(side, balance_payable):
        load = {
            "orig_filename": "F",
            "bill_period": "1",
            "file_type": "RET",
            "file_status": "COMPLETE",
        }
        ticket_keys = {
            "bsp_code": "XA",
            "trnn": "1",
            "doc_num": "1",
            "trnc": "TKTT",
            "sequence": 1,
        }
        load_keys = {"side": side, "inputfile_log_seq": 1}
        append_rows(
            tmp_path,
            "opr_inputfile_log",
            [{**load_keys, **load, "start_datetime": datetime(2024, 2, 16)}],
        )
        append_rows(
            tmp_path,
            "bsd_ticket",
            [
                {
                    **load_keys,
                    **ticket_keys,
                    "trans_seq": 1,
                    "bal_pay": Decimal(balance_payable),
                }
            ],
        )

    pending_loads = [("new", "7.50")]
    monkeypatch.setattr(
        follow,
        "time",
        SimpleNamespace(
            sleep=lambda seconds: append_load_and_ticket(*pending_loads.pop())
        ),
    )
    append_load_and_ticket("old", "10.00")
    with pytest.raises(IndexError, match="empty list"):
        JOBS["stream_ticket_differences"](
            spark, str(tmp_path), f"{tmp_path}/out", Pace(every=30)
        )
    stored_df = StoredTable(
        spark, f"{tmp_path}/out/tables/live_ticket_differences"
    ).read()
    assert [row.bal_pay_diff for row in stored_df.collect()] == [Decimal("2.50")]


def overwrite_load_log(spark, data_dir, *loads):
    """Overwrite the load log with the given (side, sequence number, market, status) tuples."""
    defaults = {
        "orig_filename": "F",
        "bill_period": "1",
        "file_type": "RET",
        "start_datetime": datetime(2024, 2, 16),
    }
    rows = [
        dict(zip(("side", "inputfile_log_seq", "bsp_code", "file_status"), load))
        | defaults
        for load in loads
    ]
    import_table(
        spark.createDataFrame(rows, SCHEMAS["opr_inputfile_log"]),
        str(data_dir),
        "opr_inputfile_log",
    )


def test_tickets_are_deferred_until_load_is_logged_and_complete(spark, tmp_path):
    keys = {
        "bsp_code": "XA",
        "trnn": "1",
        "doc_num": "D",
        "trnc": "TKTT",
        "sequence": 1,
        "inputfile_log_seq": 1,
    }
    tickets = [
        {"side": "old", "trans_seq": 4, "bal_pay": Decimal(10)},
        {"side": "new", "trans_seq": 9},
    ]
    append_rows(tmp_path, "bsd_ticket", [ticket | keys for ticket in tickets])

    def run_with_loads(*new_loads):
        overwrite_load_log(spark, tmp_path, ("old", 1, "XA", "COMPLETE"), *new_loads)
        return list(
            map(
                tuple,
                JOBS["stream_ticket_differences"](
                    spark, str(tmp_path), f"{tmp_path}/out"
                ).collect(),
            )
        )

    expected = [(4, 9, "XA", date(2024, 2, 16), "D", 1, Decimal("10.00"))]
    assert run_with_loads() == []
    assert run_with_loads(("new", 1, "XA", "LOADING")) == []
    assert run_with_loads(("new", 1, "XA", "COMPLETE")) == expected
    append_rows(tmp_path, "bsd_ticket", [tickets[1] | keys] * 2)
    assert run_with_loads(("new", 1, "XA", "COMPLETE")) == expected


def test_status_change_is_counted_after_load_is_logged_and_reads_only_affected_state(
    spark, tmp_path, monkeypatch
):
    changes = [
        {"inputfile_log_seq": 1, "status": "COMPLETE"},
        {"inputfile_log_seq": 2, "status": "FAILED"},
    ]
    append_rows(tmp_path, "opr_status_change", changes)

    def run_with_loads(*loads):
        overwrite_load_log(spark, tmp_path, *loads)
        rows = JOBS["stream_inputfile_status"](
            spark, str(tmp_path), f"{tmp_path}/out"
        ).collect()
        return {row.bsp_code: (row.total, row.completed, row.failed) for row in rows}

    def spy_read(table, **kwargs):
        df = original_read(table, **kwargs)
        keys_read.extend(
            row[0] for row in df.collect() if table.path.endswith("live_load_statuses")
        )
        return df

    assert run_with_loads(("new", 1, "XA", None)) == {"XA": (1, 1, 0)}
    keys_read, original_read = [], StoredTable.read
    monkeypatch.setattr(StoredTable, "read", spy_read)
    for _ in range(2):
        assert run_with_loads(("new", 1, "XA", None), ("new", 2, "XB", None)) == {
            "XA": (1, 1, 0),
            "XB": (1, 0, 1),
        }
    assert keys_read == [2]


def test_batch_reads_only_new_log_rows_and_idle_trigger_runs_no_spark_jobs(
    spark, tmp_path
):
    def run_stream():
        return JOBS["stream_inputfile_status"](
            spark, str(tmp_path), f"{tmp_path}/out"
        ).select("bsp_code", "total")

    append_rows(
        tmp_path,
        "opr_status_change",
        [
            {"inputfile_log_seq": load_seq, "status": "COMPLETE"}
            for load_seq in (1, 2, 3)
        ],
    )
    overwrite_load_log(
        spark,
        tmp_path,
        ("new", 1, "XA", None),
        ("new", 2, "XB", None),
        ("new", 3, "XC", None),
    )
    assert dict(run_stream().collect()) == {"XA": 1, "XB": 1, "XC": 1}
    processed_files = [
        file
        for table_dir in Path(tmp_path).glob("opr_*")
        for file in table_dir.rglob("[!.]*.parquet")
    ]
    overwrite_load_log(spark, tmp_path, ("new", 1, "XA", None), ("new", 2, "XA", None))
    with unreadable(processed_files):
        assert dict(run_stream().collect()) == {"XA": 2}

    class IdleTrigger(Pace):
        def turns(self):
            initial_job_count = count_spark_jobs(spark)
            yield from range(3)
            assert count_spark_jobs(spark) == initial_job_count

    JOBS["stream_inputfile_status"](
        spark, str(tmp_path), f"{tmp_path}/out", IdleTrigger()
    )


@pytest.mark.parametrize("name", ["stream_job_gate", "stream_overdue_jobs"])
def test_stream_handles_late_corrected_and_deleted_jobs(spark, messy, tmp_path, name):
    def import_jobs_and_run(jobs):
        import_table(
            spark.createDataFrame(jobs, SCHEMAS["opr_job"]), data_dir, "opr_job"
        )
        return JOBS[name](spark, data_dir, f"{tmp_path}/out")

    data_dir = create_data_dir(tmp_path / "data", like=messy, opr_job=[])
    jobs = read_table_rows(messy, "opr_job")
    import_jobs_and_run(
        [
            other_job | {"job_seq": job["job_seq"] + 5}
            for job, other_job in zip(jobs[::2], reversed(jobs))
        ]
    )
    assert_matches_sql(import_jobs_and_run(jobs).toArrow(), name, messy)


def test_inactive_job_from_earlier_day_becomes_overdue_as_event_time_advances(
    spark, tmp_path
):
    def append_change_and_get_alerts(job_seq, day):
        append_rows(
            tmp_path,
            "opr_status_change",
            [{"job_seq": job_seq, "changed_at": datetime(2024, 2, day, 1)}],
        )
        return [
            row.job_seq
            for row in JOBS["stream_overdue_jobs"](
                spark, str(tmp_path), f"{tmp_path}/out"
            ).collect()
        ]

    append_rows(
        tmp_path,
        "opr_job",
        [{"job_seq": 1, "expected_starttime": datetime(2024, 2, 16)}],
    )
    assert (
        append_change_and_get_alerts(1, 16),
        append_change_and_get_alerts(None, 18),
    ) == ([], [1])


def test_empty_source_returns_empty_table_and_missing_source_raises(spark, tmp_path):
    (tmp_path / "sta_billing.parquet").mkdir()
    assert JOBS["stream_settlement_totals"](spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError, match="no table sta_billing"):
        JOBS["stream_settlement_totals"](spark, f"{tmp_path}/mistyped")
