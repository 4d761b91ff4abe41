"""Test fetching rows by file path and row index."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from twinledger.llm.locators import fetch_rows, row_locator

NUM_ROWS = 70_000
FILE_NAMES = "plain", "odd [1] {a,b} 100% é+", "unwanted"
# Rows at byte, block and file boundaries.
REQUESTED_ROWS = [
    0,
    7,
    8,
    32_767,
    32_768,
    65_536,
    NUM_ROWS - 1,
    NUM_ROWS,
    NUM_ROWS + 40_000,
]


@pytest.fixture
def located(spark, tmp_path):
    for file_index, name in enumerate(FILE_NAMES):
        table = pa.table(
            {"id": range(file_index * NUM_ROWS, (file_index + 1) * NUM_ROWS)}
        )
        pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=10_000)
    df = spark.read.parquet(str(tmp_path))
    return df.select("id", row_locator(df))


@pytest.mark.parametrize(("blocks_at_once", "expected_portions"), [(2, 3), (100, 1)])
def test_fetches_only_requested_rows_without_shuffle(
    located, blocks_at_once, expected_portions
):
    requested_df = located.filter(located.id.isin(REQUESTED_ROWS))
    batches = list(
        fetch_rows(requested_df.union(requested_df), "id long", blocks_at_once)
    )
    assert len(batches) == expected_portions
    assert sorted(
        (row.id, row.locator) for batch_df in batches for row in batch_df.collect()
    ) == sorted(requested_df.collect())
    for batch_df in batches:
        assert not any("unwanted" in file for file in batch_df.inputFiles())
        assert (
            "Exchange hashpartitioning"
            not in batch_df._jdf.queryExecution().executedPlan().toString()
        )


def test_empty_input_yields_no_batches(located):
    assert not list(fetch_rows(located.filter("id < 0"), "id long"))
