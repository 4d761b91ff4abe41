"""Tests for file comparison jobs and their stored outputs, using hand-written synthetic records."""

from __future__ import annotations
from datetime import datetime

import pytest

from tests.helpers import (
    read_csv_reports,
    create_data_dir,
    make_line_rows,
    make_fixed_width_record,
    make_hot_record,
    read_table_rows,
)
from twinledger.plans.csi.sections import csi_cap_sections
from twinledger.plans.files.compare import compare_files
from twinledger.plans.files.records import COPY_KEYS
from twinledger.plans.hot.drift import trial_layout_drift
from twinledger.plans.hot.report import hot_diff_report
from twinledger.plans.hot.sections import hot_sections
from twinledger.plans.hot.signoff import baseline_promotion
from twinledger.scope import MARKET_DAY
from twinledger.sinks.stored_table import StoredTable
from twinledger.sources.layout_xml import LayoutError

HEADER = "file_name airline_code agent_code document_number record_key field_name old_value new_value comment".split()


@pytest.fixture
def folder_with(tmp_path_factory, tiny):
    def build(**tables):
        tables.setdefault("layout_files", read_table_rows(tiny, "layout_files"))
        return create_data_dir(tmp_path_factory.mktemp("data"), **tables)

    return build


def make_ticket_records(number, code="TKTT", reference="", *extra_records):
    transaction_header = make_hot_record(
        "BKT06", (25, "101"), (28, reference), (65, "ORBX")
    )
    return [
        transaction_header,
        make_hot_record("BKS24", (26, f"101{number:010d}"), (72, code)),
        *extra_records,
    ]


def hot_file(*tickets):
    body = [record for records in tickets for record in records]
    return [
        make_hot_record("BFH01"),
        make_hot_record("BOH03", (14, "00000042")),
        *body,
        make_hot_record("BFT99"),
    ]


def make_file_pair(name, old, new):
    return make_line_rows(name, "old", old) + make_line_rows(name, "new", new)


def make_listing_entry(name, day):
    entry = {
        "location": "/data/outbound/Europe/XA/",
        "bsp_code": "XA",
        "output_group": "HOT",
        "status": "COMPLETED",
    }
    return {
        **entry,
        "distributed_name": name,
        "file_size": 1,
        "create_date": datetime(2024, 2, day, 12),
    }


def test_writes_report_and_quarantine_and_rerun_overwrites_selected_days(
    spark, folder_with, tmp_path
):
    old = hot_file(
        make_ticket_records(1, "TKTT", "AB1"), make_ticket_records(2, "CANX")
    )
    new = hot_file(
        make_ticket_records(1, "TKTT", "AB12", "BKS", make_hot_record("ZZZ00"))
    )
    catalog = [
        make_listing_entry("H", 16),
        make_listing_entry("H", 16),
        make_listing_entry("H", 17),
        make_listing_entry("ABSENT", 18),
        make_listing_entry("GONE", 19),
    ]
    lines = make_file_pair("H", old, new) + make_line_rows("GONE", "old", old)
    compare_files(
        spark,
        folder_with(hot_lines=lines, opr_report_log=catalog),
        str(tmp_path),
        "Hot",
    )

    def read_reports():
        reports = read_csv_reports(tmp_path / "reports/hot")
        assert all(rows[0] == HEADER for rows in reports.values())
        return {day: rows[1:] for (_, day), rows in reports.items()}

    def read_quarantine():
        quarantine_df = StoredTable(
            spark, f"{tmp_path}/tables/hot_quarantine", key=MARKET_DAY
        ).read()
        return sorted(
            (row.run_date.day, row.record_key, row.reason)
            for row in quarantine_df.collect()
        )

    findings = [
        [
            "H",
            "air:101",
            "00000042",
            "0000000001",
            "BKT06",
            "CARF",
            "AB1       ",
            "AB12      ",
            "D_HOT_69",
        ],
        ["H", "", "00000042", "0000000002", "", "", "Y", "N", "KD-03 voided sale"],
    ]
    missing_file_rows = [["GONE", "", "", "", "", "", "Y", "N", ""]]
    assert read_reports() == {
        "2024-02-16": findings,
        "2024-02-17": findings,
        "2024-02-18": [],
        "2024-02-19": missing_file_rows,
    }
    rejects = [("BKS", "short"), ("ZZZ00", "unknown_key")]
    assert read_quarantine() == [
        (day, *reject) for day in (16, 17) for reject in rejects
    ]

    # The new copy now differs only in sequence numbers, padding and blank lines, which the comparison ignores.
    corrected = [
        text
        for record in old
        for text in (f" {record[:3]}99999999{record[11:]} \r", "")
    ]
    corrected_dir = folder_with(
        hot_lines=make_file_pair("H", old, corrected), opr_report_log=catalog[:3]
    )
    assert compare_files(
        spark, corrected_dir, str(tmp_path), "hot", ["xa"], ["2024-02-17", "2024-02-19"]
    ).isEmpty()
    assert read_reports() == {
        "2024-02-16": findings,
        "2024-02-17": [],
        "2024-02-18": [],
        "2024-02-19": [],
    }
    assert [day for day, *_ in read_quarantine()] == [16, 16]


@pytest.mark.parametrize(
    "arguments",
    [
        ("RET",),
        ("HOT", ["X A"]),
        ("HOT", "XA"),
        ("CSI", None, ["20240216"]),
        ("CSI", None, ["2024-02-30"]),
    ],
)
def test_malformed_arguments_fail_fast(arguments):
    with pytest.raises(ValueError):
        compare_files(None, "data", "out", *arguments)


@pytest.mark.parametrize("file_type", ["hot", "csi"])
def test_invalid_layout_raises_without_writing_output(
    spark, folder_with, tmp_path, file_type
):
    data_dir = folder_with(
        layout_files=[{"layout_name": file_type, "xml_text": "<file/>"}]
    )
    with pytest.raises(LayoutError):
        compare_files(spark, data_dir, str(tmp_path), file_type)
    assert not any(tmp_path.iterdir())


def test_assigns_sections_and_rerun_replaces_them_per_file(
    spark, folder_with, tmp_path
):
    totals = [make_hot_record(key) for key in ("BOT93", "BOT93", "BCT95", "BCT95")]
    records = [
        "banner",
        *hot_file(make_ticket_records(7), [make_hot_record("BKT06")], totals),
        "APPENDIX",
        make_hot_record("BFH01"),
    ]
    lines = [row for name in "ABC" for row in make_line_rows(name, "old", records)]
    sections_df = (
        hot_sections(spark, folder_with(hot_lines=lines), str(tmp_path))
        .filter("file_name = 'A'")
        .orderBy("line_no")
    )
    assert [
        (row.agent_code[-2:], row.section_name, row.first_line_no)
        for row in sections_df.collect()
    ] == [
        ("", "BFH01", 1),
        ("", "BFH01-2", 2),
        ("42", "BOH03", 3),
        *[("42", "0000000007", 4)] * 2,
        ("42", "None", 6),
        *[("42", "BOT93", 7)] * 2,
        *[("", "BCT95-1", 9)] * 2,
        ("", "BFT99-1", 11),
    ]

    rerun_lines = make_line_rows("A", "old", ["only"]) + make_line_rows(
        "B", "old", [" "]
    )
    assert (
        hot_sections(spark, folder_with(hot_lines=rerun_lines), str(tmp_path)).count()
        == 1
    )
    stored_df = StoredTable(
        spark, f"{tmp_path}/tables/hot_sections", key=COPY_KEYS
    ).read()
    assert dict(stored_df.groupBy("file_name").count().collect()) == {"A": 1, "C": 11}


def test_cap_details_are_assigned_to_next_trailer(spark, folder_with):
    trailer = make_fixed_width_record((1, "TBT"), (13, "M1"))
    lines = make_line_rows(
        "Q", "new", ["TFH1", "CBR1", "ZZZ1", trailer, "COR1", trailer, "TFS1", "CBR1"]
    )
    sections_df = csi_cap_sections(spark, folder_with(csi_lines=lines)).orderBy(
        "line_no"
    )
    assert [row.section_path for row in sections_df.collect()] == [
        "TFH",
        "TBTM1/M1Detail",
        "TFH",
        "TBTM1/TBTM1",
        "TBTM1#2/M1Detail",
        "TBTM1#2/TBTM1",
        "TFS",
        "TFS",
    ]


def test_promotion_is_idempotent_and_retains_previous_baseline_version(
    spark, folder_with, tmp_path
):
    old = hot_file(make_ticket_records(1, "TKTT", "AB1"))
    lines = (
        make_file_pair(
            "KNOWN", old, [*hot_file(make_ticket_records(1, "TKTT", "AB12")), ""]
        )
        + make_file_pair("UNKNOWN", old, hot_file(make_ticket_records(1, "TKTT", "XY")))
        + make_line_rows("NEW", "new", ["x"])
        + make_line_rows("OLD", "old", ["x", "y"])
    )
    data_dir = folder_with(hot_lines=lines)
    for _ in range(2):
        promotion_df = baseline_promotion(spark, data_dir, str(tmp_path))
        assert sorted(row[:4] for row in promotion_df.collect()) == [
            ("KNOWN", "promoted", 0, 6),
            ("NEW", "added", 0, 1),
            ("OLD", "retained", 0, 2),
            ("UNKNOWN", "held", 1, 5),
        ]
    previous_df = StoredTable(
        spark, f"{tmp_path}/tables/hot_baseline", key=["file_name"]
    ).read(version=1)
    assert dict(previous_df.groupBy("side").count().collect()) == {"old": 12}


def test_drift_classifies_widened_reformatted_and_changed_fields(spark, folder_with):
    def make_ticket(number, extra_width):
        trailing_fields = (90 + extra_width, f"DATA{number}"), (
            119 + extra_width,
            f"0{number}JAN80ADT",
        )
        name_record = make_hot_record("BAR65", (41, f"NAME{number}"), *trailing_fields)
        currency = "qak" if extra_width else "QAK"
        fare_record = make_hot_record(
            "BAR64",
            (41, f"{currency}12.50"),
            (66, f"QAK{number + extra_width}"),
            (78, "ORBX"),
        )
        return make_ticket_records(number, "TKTT", "", fare_record, name_record)

    old, new = (
        hot_file(*(make_ticket(number, extra_width) for number in range(6)))
        for extra_width in (0, 2)
    )
    drift_df = trial_layout_drift(
        spark, folder_with(hot_trial_lines=make_file_pair("H", old, new))
    )
    assert {
        row.field_name: (row.drift, row.proposed_position, row.proposed_length)
        for row in drift_df.collect()
    } == {
        "FARE": ("case_changed", 41, 12),
        "TOTL": ("values_differ", 66, 12),
        "PXNM": ("widened", 41, 51),
        "PXDA": ("shifted", 92, 29),
        "DOBR": ("shifted", 121, 7),
        "PXTP": ("shifted", 128, 3),
        "RESD": ("shifted", 131, 8),
    }


def test_drift_proposes_no_layout_change_for_a_few_corrupt_lines(spark, folder_with):
    def make_file(num_corrupt):
        records = [
            make_hot_record(
                "BAR65", (41 + 2 * (i < num_corrupt), f"NAME{i}"), (126, "ADT")
            )
            for i in range(500)
        ]
        return hot_file(make_ticket_records(1, "TKTT", "", *records))

    drift_df = trial_layout_drift(
        spark,
        folder_with(hot_trial_lines=make_file_pair("H", make_file(0), make_file(4))),
    )
    assert [
        (row.field_name, row.drift, row.proposed_position) for row in drift_df.collect()
    ] == [("PXNM", "values_differ", 41)]


@pytest.mark.parametrize("wider", [17, 60])
def test_drift_detects_large_field_shifts(spark, folder_with, wider):
    def make_file(shift):
        record_fields = (
            ((41, f"NAME{i}"), (90 + shift, f"DATA{i}"), (119 + shift, f"0{i}JAN80ADT"))
            for i in range(6)
        )
        return hot_file(
            make_ticket_records(
                1,
                "TKTT",
                "",
                *(make_hot_record("BAR65", *fields) for fields in record_fields),
            )
        )

    drift_df = trial_layout_drift(
        spark,
        folder_with(
            hot_trial_lines=make_file_pair("H", make_file(0), make_file(wider))
        ),
    )
    actual = {
        row.field_name: (row.drift, row.proposed_position, row.proposed_length)
        for row in drift_df.collect()
    }
    assert (actual["PXNM"], actual["PXDA"]) == (
        ("widened", 41, 49 + wider),
        ("shifted", 90 + wider, 29),
    )


def test_layout_defines_key_position_and_minimum_record_length(
    spark, folder_with, tmp_path
):
    layout = """<file type="hot" contentnameposition="4" length="3"><formats><format name="default"><contents>
        <content name="BAR640"><elements><element name="FARE" position="7" length="5"/></elements></content>
        </contents></format></formats></file>"""
    data_dir = folder_with(
        hot_lines=make_file_pair("H", ["BAR64012.50", "BAR6401234"], ["BAR64013.50"]),
        opr_report_log=[make_listing_entry("H", 16)],
        layout_files=[{"layout_name": "hot", "xml_text": layout}],
    )
    report_df = compare_files(spark, data_dir, str(tmp_path), "hot")
    assert [row[6:10] for row in report_df.collect()] == [
        ("BAR640", "FARE", "12.50", "13.50")
    ]
    quarantine_df = StoredTable(spark, f"{tmp_path}/tables/hot_quarantine").read()
    assert [(row.record, row.reason) for row in quarantine_df.collect()] == [
        ("BAR6401234", "short")
    ]


def test_report_uses_promoted_baseline_as_old_side(spark, folder_with, tmp_path):
    lines = make_file_pair(
        "H",
        hot_file(make_ticket_records(1, "TKTT", "AB1")),
        hot_file(make_ticket_records(1, "TKTT", "AB12")),
    )
    baseline_promotion(spark, folder_with(hot_lines=lines), str(tmp_path))
    new_lines = make_line_rows(
        "H", "new", hot_file(make_ticket_records(1, "TKTT", "XY"))
    )
    data_dir = folder_with(
        hot_lines=new_lines, opr_report_log=[make_listing_entry("H", 16)]
    )
    report_df = hot_diff_report(
        spark, data_dir, baseline=f"{tmp_path}/tables/hot_baseline"
    )
    assert [
        (row.old_value.strip(), row.new_value.strip()) for row in report_df.collect()
    ] == [("AB12", "XY")]


def test_drift_reports_only_swapped_fields_and_preserves_their_lengths(
    spark, folder_with
):
    def make_file(dobr_position, pxtp_position):
        record_fields = (
            (
                (41, f"NAME{i}"),
                (dobr_position, f"0{i}JAN80"),
                (pxtp_position, "ADT"),
                (129, "END"),
            )
            for i in range(6)
        )
        return hot_file(
            make_ticket_records(
                1,
                "TKTT",
                "",
                *(make_hot_record("BAR65", *fields) for fields in record_fields),
            )
        )

    drift_df = trial_layout_drift(
        spark,
        folder_with(
            hot_trial_lines=make_file_pair(
                "H", make_file(119, 126), make_file(122, 119)
            )
        ),
    )
    assert {
        row.field_name: (row.drift, row.proposed_position, row.proposed_length)
        for row in drift_df.collect()
    } == {
        "DOBR": ("shifted", 122, 7),
        "PXTP": ("shifted", 119, 3),
    }
