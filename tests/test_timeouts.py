"""Tests for stage verdicts on synthetic jobs: when they are emitted, and that timeouts fire without new input."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count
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
from twinledger.sinks.stored_table import StoredTable
from twinledger.streaming import follow, timers
from twinledger.streaming.follow import Pace
from twinledger.streaming.timeouts import stream_stage_timeouts

CHANGE_SEQUENCE = count(1)


def at(minutes):
    return datetime(2024, 3, 10) + timedelta(minutes=minutes)


def job(number, market, start_minute=0):
    return {
        "job_seq": number,
        "bsp_code": market,
        "job_type": "PROCESS_NET_FARE",
        "expected_starttime": at(start_minute),
    }


def make_status_change(number, status, received, changed=None):
    timestamps = {
        "received_at": at(received),
        "changed_at": at(received if changed is None else changed),
    }
    return {
        "change_seq": next(CHANGE_SEQUENCE),
        "job_seq": number,
        "status": status,
    } | timestamps


def collect_by_market(verdicts_df):
    minute = timedelta(minutes=1)
    return {
        row.bsp_code: (row.state, (row.decided_at - at(0)) // minute, row.unfinished)
        for row in verdicts_df.collect()
    }


def test_verdicts_match_hand_computed_values(spark, tmp_path):
    jobs = [
        job(1, "early", 10),
        job(2, "retry"),
        job(3, "retry"),
        job(4, "stale"),
        job(5, "edge"),
        job(6, "mute", 5),
    ]
    changes = [
        *(make_status_change(1, "COMPLETED", 3), make_status_change(1, "RUNNING", 20)),
        *(
            make_status_change(2, "FAILED", 5),
            make_status_change(2, "RUNNING", 8),
            make_status_change(3, "COMPLETED", 8),
            make_status_change(2, "COMPLETED", 30),
        ),
        *(
            make_status_change(4, "RUNNING", 10),
            make_status_change(4, "FAILED", 20, changed=5),
            make_status_change(4, None, 25),
        ),
        make_status_change(5, "COMPLETED", 60),
    ]
    data_dir = create_data_dir(tmp_path, opr_job=jobs, opr_status_change=changes * 2)
    assert collect_by_market(stream_stage_timeouts(spark, data_dir)) == {
        "early": ("READY", 10, 0),
        "retry": ("READY", 30, 0),
        "stale": ("TIMED_OUT", 60, 1),
        "edge": ("TIMED_OUT", 60, 0),
        "mute": ("TIMED_OUT", 65, 1),
    }


def test_timeout_fires_after_restart_and_verdict_is_final(spark, tmp_path):
    def get_verdicts_at(minutes):
        return collect_by_market(
            stream_stage_timeouts(spark, data_dir, f"{tmp_path}/out", as_of=at(minutes))
        )

    data_dir = create_data_dir(tmp_path / "data", opr_job=[job(1, "XA")])
    assert get_verdicts_at(59) == {}
    with unreadable(Path(data_dir).glob("opr_*/*.parquet")):
        assert get_verdicts_at(60) == {"XA": ("TIMED_OUT", 60, 1)}
        append_rows(
            data_dir,
            "opr_status_change",
            [
                make_status_change(1, "COMPLETED", 30),
                make_status_change(2, "COMPLETED", 40),
            ],
        )
        append_rows(data_dir, "opr_job", [job(2, "XB"), job(3, "XA")])
        assert get_verdicts_at(61) == {
            "XA": ("TIMED_OUT", 60, 1),
            "XB": ("READY", 40, 0),
        }


def test_running_stream_is_idle_until_deadline(spark, tmp_path, monkeypatch):
    data_dir = create_data_dir(tmp_path / "data", opr_job=[job(1, "XA")])
    snapshots = []
    verdicts_table = StoredTable(spark, f"{tmp_path}/out/tables/stage_verdicts")

    def fake_sleep(seconds):
        snapshots.append((count_spark_jobs(spark), verdicts_table.version()))
        if len(snapshots) == 5:
            raise TimeoutError

    monkeypatch.setattr(follow, "time", SimpleNamespace(sleep=fake_sleep))
    monkeypatch.setattr(
        timers, "time", SimpleNamespace(monotonic=lambda: 600 * len(snapshots))
    )
    with pytest.raises(TimeoutError):
        stream_stage_timeouts(
            spark, data_dir, f"{tmp_path}/out", Pace(every=600), as_of=at(35)
        )
    assert snapshots[0] == snapshots[1] == snapshots[2] < snapshots[3] == snapshots[4]
    assert collect_by_market(verdicts_table.read()) == {"XA": ("TIMED_OUT", 60, 1)}


def test_replay_in_arrival_order_with_crash_matches_reference_sql(
    spark, messy, tmp_path, monkeypatch
):
    def run_stream(as_of=None):
        return stream_stage_timeouts(
            spark, data_dir, f"{tmp_path}/out", Pace(files_per_batch=1), as_of
        )

    def upsert_and_crash(table, *args, **kwargs):
        result = original_upsert(table, *args, **kwargs)
        if table.path.endswith("stage_verdicts"):
            raise OSError("power cut")
        return result

    data_dir = create_data_dir(tmp_path / "data", like=messy, opr_status_change=[])
    original_upsert = StoredTable.upsert
    changes = read_table_rows(messy, "opr_status_change")
    cutoff = sorted(row["received_at"] for row in changes)[len(changes) // 2]
    append_rows(
        data_dir,
        "opr_status_change",
        [row for row in changes if row["received_at"] <= cutoff],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "upsert", upsert_and_crash)
        run_stream(cutoff)
    assert_matches_sql(
        run_stream(cutoff).toArrow(),
        "stream_stage_timeouts",
        messy,
        where=f"decided_at <= '{cutoff}'",
    )
    for offset in (0, 1):
        append_rows(data_dir, "opr_status_change", changes[offset::2])
    assert_matches_sql(run_stream().toArrow(), "stream_stage_timeouts", messy)
