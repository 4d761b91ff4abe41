"""Tests for comparing the sections and fields that file reports skip by default. All records are synthetic."""

from __future__ import annotations

import pytest

from tests.helpers import (
    read_csv_reports,
    create_data_dir,
    read_table_rows,
    with_task_row_limit,
)
from tests.test_files import (
    make_file_pair,
    hot_file,
    make_listing_entry,
    make_ticket_records,
)
from twinledger import cli
from twinledger.jobs import JOBS
from twinledger.plans.imports.tables import import_table
from twinledger.sources.schemas import LINES_SCHEMA

ALL_SECTIONS = {"hot_sectioned_records": "hot_records_of_all_sections"}

# Each case is (job name, option to enable, maximum lines per task).
CASES = [
    ("hot_diff_report", "keep_all", 60),
    ("hot_diff_report", "compare_all", 10_000),
    ("csi_diff_report", "compare_all", 10_000),
    ("hot_field_diffs", "compare_all", 10_000),
    ("hot_field_diffs", "keep_all", 10_000),
    ("hot_extra_records", "keep_all", 10_000),
    ("hot_missing_sections", "keep_all", 10_000),
    ("hot_section_matches", "keep_all", 10_000),
]


@pytest.fixture(scope="module")
def unmarked(tmp_path_factory, messy):
    """Return the messy dataset with layouts that exclude no fields from comparison."""
    layouts = read_table_rows(messy, "layout_files")
    layouts = [
        {**row, "xml_text": row["xml_text"].replace('output="N"', "")}
        for row in layouts
    ]
    return create_data_dir(
        tmp_path_factory.mktemp("unmarked"), like=messy, layout_files=layouts
    )


@pytest.fixture(scope="module")
def results(spark, pool, messy):
    def run_job(name, option, task_row_limit):
        return JOBS[name](
            with_task_row_limit(spark, task_row_limit), messy, **{option: True}
        ).toArrow()

    return {case: pool.submit(run_job, *case) for case in CASES}


def test_keep_all_adds_no_extra_shuffle(spark, tiny):
    plan = (
        JOBS["hot_field_diffs"](spark, tiny, keep_all=True)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange ") == 1


def test_report_includes_differences_skipped_by_default_in_imported_files(
    spark, tiny, tmp_path, monkeypatch
):
    old = hot_file(
        make_ticket_records(1, "TKTT", "FIRST"),
        make_ticket_records(1, "TKTT", "LAST"),
        make_ticket_records(2),
    )
    new = hot_file(
        make_ticket_records(1, "TKTT", "WRONG"),
        make_ticket_records(1, "TKTT", "LAST"),
        make_ticket_records(2),
        make_ticket_records(2),
        make_ticket_records(2),
    )
    renumbered = [*old[:-1], f"{old[-1][:3]}00000099{old[-1][11:]}"]
    catalog = [make_listing_entry("REPEATS", 16), make_listing_entry("RENUMBERED", 16)]
    data_dir = create_data_dir(
        tmp_path / "data",
        layout_files=read_table_rows(tiny, "layout_files"),
        opr_report_log=catalog,
    )
    lines = make_file_pair("REPEATS", old, new) + make_file_pair(
        "RENUMBERED", old, renumbered
    )
    import_table(spark.createDataFrame(lines, LINES_SCHEMA), data_dir, "hot_lines")
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    cli.main(
        f"compare-files --type hot --data {data_dir} --out {tmp_path} --keep-all --compare-all".split()
    )

    _, *rows = read_csv_reports(tmp_path / "reports/hot")["XA", "2024-02-16"]
    assert [[row[0], row[3], *map(str.strip, row[5:8])] for row in rows] == [
        ["RENUMBERED", "BFT99-1", "SQNR", "00000001", "00000099"],
        ["REPEATS", "0000000001 (replaced 1)", "CARF", "FIRST", "WRONG"],
        ["REPEATS", "0000000002 (replaced 1)", "", "N", "Y"],
        ["REPEATS", "0000000002 (replaced 2)", "", "N", "Y"],
    ]


@pytest.mark.parametrize(
    ("keep_all", "outcome"), [(False, ("promoted", 0)), (True, ("held", 1))]
)
def test_difference_in_replaced_section_blocks_baseline_promotion_only_with_keep_all(
    spark, tiny, tmp_path, keep_all, outcome
):
    old, new = (
        hot_file(
            make_ticket_records(1, "TKTT", reference),
            make_ticket_records(1, "TKTT", "LAST"),
        )
        for reference in ("FIRST", "WRONG")
    )
    data_dir = create_data_dir(
        tmp_path,
        layout_files=read_table_rows(tiny, "layout_files"),
        hot_lines=make_file_pair("H", old, new),
    )
    (decision,) = JOBS["baseline_promotion"](
        spark, data_dir, keep_all=keep_all
    ).collect()
    assert (decision.action, decision.unexplained) == outcome
