"""Tests for daily imports of synthetic deliveries: storage, reports and streaming, including failures and reruns."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from tests.helpers import (
    format_rows,
    read_csv_reports,
    make_line_rows,
    make_hot_record,
    stopping,
    unreadable,
    with_task_row_limit,
)
from twinledger.jobs import JOBS
from twinledger.plans.files import quarantine
from twinledger.plans.files.catalog import select_candidate_folders, select_hot_outputs
from twinledger.plans.hot.report import hot_diff_report
from twinledger.plans.hot.sections import hot_sections
from twinledger.plans.imports.catalog import (
    DELIVERY_MANIFEST,
    Delivery,
    apply_catalog_corrections,
    import_catalog,
    get_listing_changes,
)
from twinledger.plans.imports.deliveries import summarise_deliveries, import_deliveries
from twinledger.plans.imports.tables import import_table
from twinledger.sinks.stored_table import StoredTable
from twinledger.sources import journal
from twinledger.sources.line_store import LineStore
from twinledger.sources.schemas import SCHEMAS
from twinledger.sources.tables import read_table
from twinledger.streaming import comparisons
from twinledger.streaming.comparisons import stream_hot_file_results


@pytest.fixture
def data_dir(spark, tiny, tmp_path):
    for name in ("layout_files", "ref_setup"):
        import_table(read_table(spark, tiny, name), f"{tmp_path}/data", name)
    return f"{tmp_path}/data"


def create_delivery(spark, folder, day, version=None, **places):
    """Write a delivery of files named _H, each listed twice in the catalog, and return its path.

    `places` maps each subfolder to the header times of its old and new copy. None omits that copy.
    """
    entry = "XA", None, "HOT", "COMPLETED", 1, datetime(2024, 2, day)
    catalog = [("_H", f"/data/outbound//Europe/{place}/", *entry) for place in places]
    spark.createDataFrame(catalog * 2, SCHEMAS["opr_report_log"]).coalesce(
        1
    ).write.parquet(str(folder))
    if version:
        (folder / DELIVERY_MANIFEST).write_text(
            json.dumps({"day": f"2024-02-{day}", "version": version})
        )
    for place, copies in places.items():
        for root, times in zip(
            ("old/data/baseline", "new/data/outbound/%2F/Europe"), copies
        ):
            if times is not None:
                (folder / "hot" / root / place).mkdir(parents=True)
                text = "".join(
                    make_hot_record("BFH01", (33, time)) + "\n" for time in times
                )
                (folder / "hot" / root / place / "_H").write_text(text)
    return str(folder)


def import_headers(spark, data_dir, **places):
    """Import files named _H with the given old and new header times. Each copy also has one invalid record."""
    lines = [
        row
        for place, times in places.items()
        for side, root, time in zip(
            ("old", "new"), ("baseline", "outbound//Europe"), times
        )
        for row in make_line_rows(
            "_H",
            side,
            [make_hot_record("BFH01", (33, time)), "short"],
            f"/data/{root}/{place}/",
        )
    ]
    import_table(
        spark.createDataFrame(lines, SCHEMAS["hot_lines"]), data_dir, "hot_lines"
    )


def list_batch_files(data_dir, batch="*"):
    return list(Path(data_dir).glob(f"hot_lines.imports/batches/*/{batch}/part-*"))


def summary(spark, data_dir):
    rows = summarise_deliveries(spark, data_dir).collect()
    return {
        row.path.split("/")[-2]: (
            row.listings,
            row.old_records,
            row.new_records,
            row.differences,
        )
        for row in rows
    }


def test_adding_reimporting_or_correcting_a_day_leaves_other_days_unchanged(
    spark, data_dir, tmp_path
):
    out_dir = f"{tmp_path}/out"
    first = create_delivery(
        spark,
        tmp_path / "16",
        16,
        a=(["0100"], ["0200"]),
        b=(["0300"], ["0300"]),
        c=(None, []),
    )
    import_deliveries(spark, [first], data_dir, out_dir)
    assert stream_hot_file_results(spark, data_dir, out_dir).count() == 3
    existing_files = {
        *Path(data_dir).rglob("part-*"),
        *Path(out_dir, "reports").rglob("part-*"),
    }

    second = create_delivery(spark, tmp_path / "17", 17, d=(["0400"], ["0400", "0500"]))
    days = import_deliveries(spark, [second], data_dir, out_dir)
    assert all(file.exists() for file in existing_files)
    candidate_folders = select_candidate_folders(
        select_hot_outputs(spark, data_dir, days)
    )
    input_files = (
        LineStore(spark, data_dir, "hot_lines").read(candidate_folders).inputFiles()
    )
    assert input_files and not {file.as_uri() for file in existing_files} & set(
        input_files
    )
    reports = {
        day: [row[5:8] for row in rows[1:]]
        for (_, day), rows in read_csv_reports(f"{out_dir}/reports/hot").items()
    }
    assert reports == {
        "2024-02-16": [["", "N", "Y"], ["TIME", "0100", "0200"]],
        "2024-02-17": [["", "N", "Y"]],
    }
    streamed_rows = (
        stream_hot_file_results(spark, data_dir, out_dir).orderBy("path").collect()
    )
    assert [row.differences for row in streamed_rows] == [1, 0, 1, 1]

    corrected = create_delivery(
        spark, tmp_path / "17 again", 17, d=(["0400"], ["0400"])
    )
    import_deliveries(spark, [first, corrected], data_dir, out_dir)
    with unreadable(list_batch_files(data_dir)):
        counts = summary(spark, data_dir)
    assert counts == {
        "a": (2, 1, 1, 1),
        "b": (2, 1, 1, 0),
        "c": (2, None, 0, 1),
        "d": (2, 1, 1, 0),
    }
    assert {row.file_name for row in hot_sections(spark, data_dir).collect()} == {
        "_H@/a/",
        "_H@/b/",
        "_H@/d/",
    }


def test_imports_upsert_into_plain_parquet_table_atomically(
    spark, tmp_path, monkeypatch
):
    def make_lines_df(*files):
        return spark.createDataFrame(
            [(name, "new", "/d/", 1, text) for name, text in files],
            SCHEMAS["hot_lines"],
        )

    def read_stored_lines():
        return sorted(
            (row.file_name, row.line)
            for row in read_table(spark, str(tmp_path), "hot_lines").collect()
        )

    def raise_os_error(*args):
        raise OSError("power cut")

    make_lines_df(("A", "first"), ("B", "first")).write.parquet(
        f"{tmp_path}/hot_lines.parquet"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "upsert", raise_os_error)
        import_table(
            make_lines_df(("B", "second"), ("C", "second")), str(tmp_path), "hot_lines"
        )
    assert read_stored_lines() == [("A", "first"), ("B", "first")]
    import_table(
        make_lines_df(("B", "second"), ("C", "second")), str(tmp_path), "hot_lines"
    )
    import_table(make_lines_df(("C", "third")), str(tmp_path), "hot_lines")
    assert read_stored_lines() == [("A", "first"), ("B", "second"), ("C", "third")]


def test_equal_copies_are_not_read_until_layout_record_types_change(
    spark, data_dir, tmp_path
):
    def run_report():
        report_df = hot_diff_report(spark, data_dir, f"{tmp_path}/out").select(
            "field_name", "comment"
        )
        quarantine_df = StoredTable(
            spark, f"{tmp_path}/out/tables/hot_quarantine"
        ).read()
        return format_rows(report_df), format_rows(
            quarantine_df.groupBy("reason").count()
        )

    def change_layout(old_text, new_text):
        layouts_df = read_table(spark, data_dir, "layout_files")
        updated_df = layouts_df.selectExpr(
            "layout_name", f"replace(xml_text, '{old_text}', '{new_text}') as xml_text"
        )
        import_table(updated_df, data_dir, "layout_files")

    import_headers(spark, data_dir, same=("0100", "0100\r"), other=("0100", "0200"))
    import_catalog(
        spark,
        [Delivery(create_delivery(spark, tmp_path / "16", 16, same=(), other=()))],
        data_dir,
    )
    import_table(spark.createDataFrame([], SCHEMAS["csi_lines"]), data_dir, "csi_lines")
    change_layout('name="TIME"', 'name="CLOCK"')
    with unreadable(list_batch_files(data_dir, "twinned=true")):
        assert run_report() == (["CLOCK|"], ["short|4"])
        assert summary(spark, data_dir) == {"same": (2, 2, 2, 0), "other": (2, 2, 2, 1)}
    change_layout('name="BFH01"', 'name="BFH02"')
    assert run_report() == ([], ["short|4", "unknown_key|4"])


def test_jobs_keyed_by_file_name_disambiguate_same_named_files_across_days(
    spark, data_dir, tmp_path
):
    def run_sections_and_promotion():
        hot_sections(spark, data_dir, str(tmp_path))
        names_df = (
            StoredTable(spark, f"{tmp_path}/tables/hot_sections")
            .read()
            .select("file_name")
            .distinct()
        )
        promotion_df = JOBS["baseline_promotion"](spark, data_dir, str(tmp_path))
        return format_rows(names_df), format_rows(
            promotion_df.select("file_name", "action", "lines")
        )

    import_headers(spark, data_dir, monday=("0100", "0200"))
    assert run_sections_and_promotion() == (["_H"], ["_H|held|2"])
    import_headers(spark, data_dir, tuesday=("0300", "0300"), friday=("0400",))
    expected_names = ["_H@/friday/", "_H@/monday/", "_H@/tuesday/"]
    assert run_sections_and_promotion() == (
        expected_names,
        ["_H@/monday/|held|2", "_H@/tuesday/|promoted|2"],
    )
    diffs_df = JOBS["hot_field_diffs"](spark, data_dir).select(
        "file_name", "old_value", "new_value"
    )
    assert format_rows(diffs_df) == ["_H@/monday/|0100|0200"]


def test_many_same_named_files_are_each_compared_with_their_own_baseline(
    spark, data_dir, tmp_path
):
    times = {
        f"day{number}": (f"{number:04d}", f"{number + 1:04d}") for number in range(600)
    }
    import_headers(spark, data_dir, **times)
    import_catalog(
        spark,
        [
            Delivery(
                create_delivery(spark, tmp_path / "16", 16, **dict.fromkeys(times, ()))
            )
        ],
        data_dir,
    )
    report_df = hot_diff_report(with_task_row_limit(spark, 5000), data_dir)
    assert sorted(
        map(tuple, report_df.select("old_value", "new_value").collect())
    ) == list(times.values())


def test_correction_withdraws_listings_and_compares_only_added_files(
    spark, data_dir, tmp_path
):
    out_dir = f"{tmp_path}/out"

    def collect_changes(since):
        rows = get_listing_changes(spark, out_dir, since).collect()
        return {
            (row.run_date.day, row.path.split("/")[-2]): tuple(row[3:]) for row in rows
        }

    import_headers(spark, data_dir, kept=("0100", "0200"), gone=("0100", "0300"))
    compared_files = list_batch_files(data_dir)
    import_headers(spark, data_dir, late=("0100", "0400"))
    originals = [
        create_delivery(spark, tmp_path / "16.1", 16, version=1, kept=(), gone=()),
        create_delivery(spark, tmp_path / "17.1", 17, version=1, gone=()),
        create_delivery(spark, tmp_path / "18.1", 18, version=1, kept=()),
    ]
    corrections = [
        create_delivery(spark, tmp_path / "16.2", 16, 2, kept=(), late=()),
        create_delivery(spark, tmp_path / "18.2", 18, 2),
    ]
    assert set(
        collect_changes(
            apply_catalog_corrections(spark, originals, data_dir, out_dir)
        ).values()
    ) == {("added", 0, 1)}

    with stopping(journal, "publish_folder"):
        apply_catalog_corrections(spark, corrections, data_dir, out_dir)
    assert read_table(spark, data_dir, "opr_report_log").count() == 8
    versions_before = tuple(
        table.version() for table in comparisons.open_live_hot_tables(spark, out_dir)
    )
    with stopping(comparisons, "file_results"):
        apply_catalog_corrections(spark, corrections, data_dir, out_dir)
    with unreadable(compared_files):
        apply_catalog_corrections(spark, corrections, data_dir, out_dir)
        apply_catalog_corrections(
            spark,
            [*originals, create_delivery(spark, tmp_path / "16", 16, gone=())],
            data_dir,
            out_dir,
        )
    assert collect_changes(versions_before) == {
        (16, "kept"): ("kept", 1, 1),
        (16, "gone"): ("withdrawn", 1, 0),
        (16, "late"): ("added", 0, 1),
        (17, "gone"): ("kept", 1, 1),
        (18, "kept"): ("withdrawn", 1, 0),
    }
    assert read_table(spark, data_dir, "opr_report_log").count() == 6


def test_withdrawn_listing_is_removed_from_csv_report(spark, data_dir, tmp_path):
    def import_and_read_new_values(*deliveries):
        import_deliveries(spark, deliveries, data_dir, f"{tmp_path}/out")
        return [
            row[7]
            for row in read_csv_reports(tmp_path / "out/reports/hot")[
                "XA", "2024-02-16"
            ][1:]
        ]

    first = create_delivery(
        spark,
        tmp_path / "1",
        16,
        version=1,
        a=(["0100"], ["0200"]),
        b=(["0100"], ["0300"]),
    )
    second = create_delivery(
        spark, tmp_path / "2", 16, version=2, a=(["0100"], ["0400"])
    )
    assert sorted(import_and_read_new_values(first)) == ["0200", "0300"]
    assert import_and_read_new_values(second, first) == ["0400"]


def test_rejects_delivery_with_rows_from_another_day(spark, data_dir, tmp_path):
    misdated = Delivery(
        create_delivery(spark, tmp_path / "16", 16, a=()),
        datetime(2024, 2, 17).date(),
        version=1,
    )
    with pytest.raises(ValueError, match="for 2024-02-17 holds rows"):
        import_catalog(spark, [misdated], data_dir)


def test_digests_distinguish_contents_using_integer_sums(spark):
    lines_by_file = {
        "plain": ["one", "two"],
        "padded": ["one ", "two\r", " "],
        "swapped": ["two", "one"],
        "changed": ["one", "twa"],
        "moved": ["one", "", "two"],
        "empty": [""],
    }
    rows = [
        row
        for name in lines_by_file
        for row in make_line_rows(name, "old", lines_by_file[name])
    ]
    with mock.patch.object(
        quarantine, "checkpoint", wraps=quarantine.checkpoint
    ) as checkpoint_spy:
        files_df = quarantine.screen(
            spark.createDataFrame(rows, SCHEMAS["hot_lines"]),
            "HOT",
            None,
            measured=True,
        ).files
    digests = {row.file_name: row.digest for row in files_df.collect()}
    assert digests.pop("padded") == digests["plain"]
    assert len(set(digests.values()) - {None}) == 5
    assert {dtype for _, dtype in checkpoint_spy.call_args.args[0].dtypes} == {
        "string",
        "bigint",
    }
