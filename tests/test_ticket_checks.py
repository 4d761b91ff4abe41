"""Tests for ticket checks on a synthetic HOT file, using hand-computed expected rows."""

from __future__ import annotations

import pytest

from tests.helpers import (
    format_rows,
    create_data_dir,
    make_line_rows,
    make_fixed_width_record,
    make_hot_record,
    read_table_rows,
)
from twinledger.jobs import JOBS

EXPECTED = {
    "hot_cancellation_changes": ["H|A|0000000001|cancelled|TKTT|CANX|10|10"],
    "hot_moved_tickets": ["0000000002|H|A|H|B|TKTT|agent|-5"],
    "document_families": [
        "1010000000001|1010000000001|2|True|1",
        "1010000000003|1010000000001|2|False|1",
    ],
    "hot_vs_ticket_table": [
        "new|1010000000001|CANX|not_in_table|1|0|0|0",
        "new|1010000000002|TKTT|amount|1|1|25|20",
        "old|1010000000003|RFND|count|1|2|3|6",
        "old|1010000000004|TKTT|not_in_file|0|1|0|9",
    ],
    "card_payments_hot_vs_csi": [
        "new|1010000000002|amount|25|20|5",
        "new|77|not_in_hot|0|1|-1",
        "old|1010000000001|not_in_csi|10|0|10",
    ],
}


def make_sale_records(
    doc_num, transaction_code, amount, payment_type="CC", refers_to=None
):
    cents = f"{amount * 100:011d}"
    return [
        make_hot_record("BKT06"),
        make_hot_record("BKS24", (26, f"101{doc_num:010d}"), (72, transaction_code)),
        make_hot_record("BKS30", (120, cents)),
        make_hot_record("BKP84", (26, payment_type), (36, cents), (98, cents)),
        *(
            [make_hot_record("BKS45", (26, f"101{refers_to:010d}"))]
            if refers_to
            else []
        ),
    ]


def make_payment_records(*payments):
    return [
        "TFH0",
        *(
            make_fixed_width_record(
                (1, "CBR"), (12, str(doc_num)), (147, f"{amount * 100:011d}")
            )
            for doc_num, amount in payments
        ),
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, tiny):
    agent_a, agent_b = (
        make_hot_record("BOH03", (14, agent_code.ljust(8) + "240216"))
        for agent_code in "AB"
    )
    refund = make_sale_records(3, "RFND", 3, "CA", refers_to=1)
    old = [
        agent_a,
        *make_sale_records(1, "TKTT", 10),
        *make_sale_records(2, "TKTT", 20),
        *refund,
    ]
    new = [
        agent_a,
        *make_sale_records(1, "CANX", 0),
        *refund,
        agent_b,
        *make_sale_records(2, "TKTT", 25),
    ]
    loaded_tickets = [
        ("old", 1, "TKTT", 10),
        ("old", 2, "TKTT", 20),
        ("old", 3, "RFND", 3),
        ("old", 3, "RFND", 3),
        ("old", 4, "TKTT", 9),
        ("new", 2, "TKTT", 20),
        ("new", 3, "RFND", 3),
    ]
    load = {
        "inputfile_log_seq": 1,
        "file_type": "RET",
        "file_status": "COMPLETE",
        "air_code": "101",
    }
    return create_data_dir(
        tmp_path_factory.mktemp("data"),
        layout_files=read_table_rows(tiny, "layout_files"),
        hot_lines=make_line_rows("H", "old", old) + make_line_rows("H", "new", new),
        csi_lines=make_line_rows("C", "old", make_payment_records((1010000000002, 20)))
        + make_line_rows(
            "C", "new", make_payment_records((1010000000002, 20), (77, 1))
        ),
        opr_inputfile_log=[{**load, "side": side} for side in ("old", "new")],
        bsd_ticket=[
            {
                **load,
                "side": side,
                "trans_seq": trans_seq,
                "doc_num": f"{doc_num:010d}",
                "trnc": transaction_code,
                "tdam": amount,
            }
            for trans_seq, (side, doc_num, transaction_code, amount) in enumerate(
                loaded_tickets
            )
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_ticket_check_returns_expected_rows(spark, data_dir, name):
    assert format_rows(JOBS[name](spark, data_dir)) == EXPECTED[name]
