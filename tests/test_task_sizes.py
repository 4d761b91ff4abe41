"""Tests that file jobs scale their task count with the line count, and that partitioning does not affect results."""

from __future__ import annotations

from unittest import mock

import pytest

from tests.helpers import to_multiset
from twinledger.jobs import JOBS
from twinledger.operators import line_order
from twinledger.operators.line_order import LineOrder
from twinledger.session import shuffle_partitions

FILE_JOBS = [
    "csi_payments",
    "stream_hot_file_results",
    "csi_missing_payments",
    "csi_diff_report",
    "csi_align_records",
    "csi_extra_records",
    "csi_field_diffs",
    "csi_single_scan_parity",
]


@pytest.mark.parametrize("name", FILE_JOBS)
def test_small_files_are_spread_across_more_tasks_without_changing_results(
    spark, messy, name
):
    expected = to_multiset(JOBS[name](spark, messy).toArrow())
    with (
        mock.patch.object(line_order, "SHARED_TASK_LINES", 20),
        mock.patch.object(
            LineOrder, "place", autospec=True, side_effect=LineOrder.place
        ) as place_spy,
    ):
        assert to_multiset(JOBS[name](spark, messy).toArrow()) == expected
    assert expected
    assert min(
        call.args[0].tasks for call in place_spy.call_args_list
    ) > shuffle_partitions(spark)
