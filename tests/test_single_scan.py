"""Test the order-dependent CSI report against a reference merge of plain Python lists."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.helpers import (
    create_data_dir,
    make_line_rows,
    make_fixed_width_record,
    run_sql,
    read_table_rows,
    with_task_row_limit,
)
from twinledger.plans.csi.single_scan import csi_single_scan_parity
from twinledger.statements import load_statement

RECORDS_SQL = f"""
    select file_name, side, section_path, record_key, record, first_line_no, document,
           content['groupend'] is not null as opens,
           [substr(record, starts[name], widths[name]) for name in map_keys(starts) if name <> 'SQNR'] as fields
    from ({load_statement("csi_usable_records")})
    left join ({load_statement("csi_payments")}) using (file_name, side, section_path, first_line_no)
    order by line_no"""
SECTIONS_SQL = f"""
    select distinct file_name, side, section_path
    from (select * from ({load_statement("csi_cap_sections")}) union all select * from ({load_statement("csi_dish_sections")}))"""


def order_by_side(record, own_value, other_value):
    return (
        (own_value, other_value)
        if record["side"] == "old"
        else (other_value, own_value)
    )


def take_current_payment(records):
    return records[
        : sum(
            record["first_line_no"] == records[0]["first_line_no"] for record in records
        )
    ]


def merge_records(old, new, by_payment):
    """Merge two record lists, yielding (record name, document number, old value, new value) for each finding."""
    old_keys = {record["record_key"] for record in old}
    while old and new:
        if old[0]["record_key"] != new[0]["record_key"]:
            yield (old if new[0]["record_key"] in old_keys else new).pop(0)["record"][
                :11
            ], "", "", ""
        elif by_payment and old[0]["document"] is not None:
            old_payment = take_current_payment(old)
            new_payment = take_current_payment(new)
            if old[0]["document"] == new[0]["document"]:
                del old[: len(old_payment)], new[: len(new_payment)]
                yield from merge_records(old_payment, new_payment, by_payment=False)
                continue
            side_records, unmatched_payment = min(
                (old, old_payment),
                (new, new_payment),
                key=lambda pair: pair[1][0]["document"],
            )
            head = side_records[0]
            key_range = (
                f"{old_payment[0]['record_key']}-{old_payment[-1]['record_key']}"
            )
            yield key_range, f":{head['document']}", *order_by_side(
                head, head["record"][:11], ""
            )
            del side_records[: len(unmatched_payment)]
        else:
            old_record, new_record = old.pop(0), new.pop(0)
            document = (
                "" if old_record["document"] is None else f":{old_record['document']}"
            )
            value_pairs = zip(old_record["fields"], new_record["fields"])
            yield from (
                (old_record["record_key"], document, f":{a}", f":{b}")
                for a, b in value_pairs
                if a != b
            )
    remaining = old or new
    if by_payment and remaining and remaining[0]["opens"]:
        yield from to_payment_findings(remaining)
    else:
        yield from (
            (record["record"], "", *order_by_side(record, "Y", "N"))
            for record in remaining
        )


def to_payment_findings(records):
    payments = {
        record["first_line_no"]: record
        for record in records
        if record["document"] is not None
    }
    return [
        ("", f":{record['document']}", *order_by_side(record, "Y", "N"))
        for record in payments.values()
    ]


def expected_findings(data_dir):
    records_by_section = defaultdict(list)
    sides_by_section = defaultdict(set)
    sides_by_file = defaultdict(set)
    for record in run_sql(data_dir, RECORDS_SQL).to_pylist():
        records_by_section[
            record["file_name"], record["section_path"], record["side"]
        ].append(record)
    for section in run_sql(data_dir, SECTIONS_SQL).to_pylist():
        sides_by_section[section["file_name"], section["section_path"]].add(
            section["side"]
        )
        sides_by_file[section["file_name"]].add(section["side"])

    for file_name, sides in sides_by_file.items():
        if len(sides) == 1:
            yield file_name, "", "", *order_by_side({"side": min(sides)}, "Y", "N")
    for (file_name, section_path), sides in sides_by_section.items():
        old, new = (
            records_by_section[file_name, section_path, "old"],
            records_by_section[file_name, section_path, "new"],
        )
        if len(sides) == 2:
            yield from (
                (file_name, *finding)
                for finding in merge_records(old, new, by_payment=True)
            )
        elif len(sides_by_file[file_name]) == 2 and section_path.lower().endswith(
            "detail"
        ):
            yield from (
                (file_name, *finding) for finding in to_payment_findings(old or new)
            )


@pytest.mark.parametrize(
    ("tables", "limit"), [("tiny", 100_000), ("messy", 100_000), ("messy", 100)]
)
def test_single_scan_matches_reference(spark, request, tables, limit):
    data_dir = request.getfixturevalue(tables)
    report_df = csi_single_scan_parity(with_task_row_limit(spark, limit), data_dir)
    actual_rows = report_df.select(
        "file_name", "record_name", "document_number", "old_value", "new_value"
    ).collect()
    assert Counter(map(tuple, actual_rows)) == Counter(expected_findings(data_dir))


def test_all_report_columns_for_synthetic_file(spark, tiny, tmp_path):
    def make_payment(document, card="1"):
        return make_fixed_width_record(
            (1, f"CBR{document:08d}"),
            (12, f"{document:014d}"),
            (26, "240217"),
            (38, card),
        )

    def make_batch(*details):
        return [
            "TFH00000001",
            *details,
            make_fixed_width_record((1, "TBT00000009"), (13, "M1")),
        ]

    old = make_batch(
        make_payment(1),
        make_payment(2, card="4111"),
        make_payment(3),
        "COR00000007" + "3".zfill(14),
    )
    new = make_batch(make_payment(2, card="XXXX"), make_payment(3), make_payment(4))
    lines = (
        make_line_rows("Q", "old", old)
        + make_line_rows("Q", "new", new)
        + make_line_rows("R", "new", new)
    )
    data_dir = create_data_dir(
        tmp_path, csi_lines=lines, layout_files=read_table_rows(tiny, "layout_files")
    )
    file_fields = "Q", ":240217", "AMEX", "", "cap"
    assert sorted(map(tuple, csi_single_scan_parity(spark, data_dir).collect())) == [
        (*file_fields, "D_CSI_pymt", "lack of payment", "", ":4", "N", "Y", ""),
        (
            *file_fields,
            "D_CSI_pymt",
            "lack of payment",
            "CBR-CBR",
            ":1",
            "CBR00000001",
            "",
            "",
        ),
        (
            *file_fields,
            "KC-02",
            "routing record",
            "COR0000000700000000000003",
            "",
            "Y",
            "N",
            "",
        ),
        (
            *file_fields,
            "KC-10",
            "card mask, new style",
            "CBR",
            ":2",
            ":4111",
            ":XXXX",
            "CCAC",
        ),
        ("R", "", "", "", "", "", "", "", "", "N", "Y", ""),
    ]
