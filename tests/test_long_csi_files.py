"""Tests that a long CSI file is partitioned by section well below the row limit and all differences are found."""

from __future__ import annotations

from unittest import mock

import pytest

from tests.helpers import assert_matches_sql, create_data_dir, make_line_rows, run_sql
from twinledger.jobs import JOBS
from twinledger.operators import line_order
from twinledger.operators.line_order import LineOrder, transform_by_file, tally
from twinledger.statements import has_statement, load_statement

PAYMENTS, BATCH = 13_000, 100
LOST, SHORTENED, CHANGED = 5, 6007, 12_009

EXPECTED_ROWS = {
    "csi_payments": 2 * PAYMENTS - 1,
    "csi_missing_payments": 1,
    "csi_diff_report": 3,
    "csi_align_records": 1 + 2 * (PAYMENTS - 1) + PAYMENTS // BATCH,
    "csi_extra_records": 1,
    "csi_field_diffs": 1,
    "csi_single_scan_parity": 3,
}


def generate_cap_file(is_new):
    """Yield the lines of a CAP file of synthetic card payments, with one merchant per batch."""
    yield "TFH00000001SUBMITXA   2402290538000000"
    for number in range(1, PAYMENTS + 1):
        transaction_code = "RFND" if is_new and number == CHANGED else "TKTT"
        payment = [
            f"CBR00000002048{number:010d} 240229{transaction_code}",
            f"COR00000003048{number:010d} XQ2  XZ6",
        ]
        yield from payment[: {LOST: 0, SHORTENED: 1}.get(number) if is_new else None]
        if number % BATCH == 0:
            yield f"TBT00000004 {number:015d}"


@pytest.fixture(scope="module")
def long_file(tmp_path_factory, tiny):
    paths_query = f"select path, baseline_path from ({load_statement('pair_with_baseline')}) where output_group = 'CSI'"
    paths = run_sql(
        tiny, f"{paths_query} and has_old group by all having count(*) = 1 order by all"
    ).to_pylist()[0]
    lines = []
    for side, path in (("old", paths["baseline_path"]), ("new", paths["path"])):
        folder, _, name = path.rpartition("/")
        lines += make_line_rows(
            name, side, generate_cap_file(side == "new"), f"{folder}/"
        )
    return create_data_dir(tmp_path_factory.mktemp("long"), like=tiny, csi_lines=lines)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_long_file_is_partitioned_by_section(spark, long_file, name):
    max_group_sizes = {}
    original_place = LineOrder.place

    def place_spy(order, df):
        if not order.chunked and order.placed_by not in max_group_sizes:
            max_group_sizes[order.placed_by] = (
                df.groupBy(*order.placed_by).count().groupBy().max("count").first()[0]
                or 0
            )
        return original_place(order, df)

    with mock.patch.object(LineOrder, "place", place_spy):
        result = JOBS[name](spark, long_file).toArrow()
    assert max(max_group_sizes.values()) == 2 * (2 * BATCH + 1)
    assert result.num_rows == EXPECTED_ROWS[name]
    if has_statement(name):
        assert_matches_sql(result, name, long_file)


def test_chunked_scan_partition_count_scales_with_line_count(spark, monkeypatch):
    partition_counts = []
    original_checkpoint = line_order.checkpoint
    monkeypatch.setattr(line_order, "SHARED_TASK_LINES", 50)
    monkeypatch.setattr(
        line_order,
        "checkpoint",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_checkpoint(df),
    )
    lines_df = spark.range(1, 1001).selectExpr(
        "string(id div 2000) as file_name", "id as line_no"
    )
    running_count_df = transform_by_file(
        lines_df, lambda df, order: order.scan(df, [], so_far=tally()), task_lines=100
    )
    assert running_count_df.filter("so_far = line_no").count() == 1000
    assert partition_counts == [20]
