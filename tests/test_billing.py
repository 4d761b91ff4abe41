"""Test billing reconciliations and break analyses on synthetic postings against hand-computed expected rows."""

from __future__ import annotations

from tests.helpers import format_rows, create_data_dir
from twinledger.jobs import JOBS

POSTING_DEFAULTS = {
    "bsp_code": "XA",
    "bill_period": "1",
    "curr_code": "EUR",
    "billcateg_code": "A",
    "int_dom": "I",
}


def make_posting(table, side, **values):
    return {"source_table": table, "side": side, **POSTING_DEFAULTS, **values}


def make_settlement_detail(side, airline, agent, billed, **values):
    return make_posting(
        "settle_detail",
        side,
        air_code=airline,
        agent_code=agent,
        billed_amount=billed,
        **values,
    )


def result(spark, job_name, data_dir):
    return format_rows(JOBS[job_name](spark, data_dir), *POSTING_DEFAULTS)


def test_settlement_and_remittance_summary_diffs(spark, tmp_path):
    # Each row is (side, airline or agent code, billed amount, settlement or remittance total).
    rows = [
        ("old", "A ", 4, 1),
        ("old", "A ", 4, None),
        ("new", "A", 8, 1),
        ("old", "B", 5, 2),
        ("old", "B ", 6, 3),
        ("new", "B", 5, 3),
        ("old", "C", 1, 1),
        ("new", "C ", 1, 1),
        ("old", None, None, None),
        ("new", None, None, None),
    ]
    postings = [
        make_posting("settle_summary", s, air_code=c, billed_amount=b, settl_total=t)
        for s, c, b, t in rows
    ]
    postings += [
        make_posting("remit_summary", s, agent_code=c, billed_amount=b, total=t)
        for s, c, b, t in rows
    ]
    data_dir = create_data_dir(
        tmp_path,
        sta_billing=[*postings, *({**row, "bill_period": None} for row in postings)],
    )
    expected = [
        "both|B |B|6|5|1|3|3|0",
        "both|B|B|5|5|0|2|3|-1",
        "new|-|-|-|0|0|-|0|0",
        "new|-|C |-|1|-1|-|1|-1",
        "old|-|-|0|-|0|0|-|0",
        "old|C|-|1|-|1|1|-|1",
    ]
    assert (
        result(spark, "settle_summary_diff", data_dir)
        == result(spark, "remit_summary_diff", data_dir)
        == expected
    )


def test_settlement_detail_diff_compares_only_billed_amount(spark, tmp_path):
    postings = [
        make_settlement_detail("old", "A", "1", 5, settl_total=1),
        make_settlement_detail("new", "A", "1", 5, settl_total=2),
        make_settlement_detail("old", "A ", "2", 5, settl_total=1),
        make_settlement_detail("new", "A", "2", 7, settl_total=2),
        make_settlement_detail("old", "A", "3 ", 5),
        make_settlement_detail("new", "A", "3", 5),
    ]
    assert result(
        spark, "settle_detail_diff", create_data_dir(tmp_path, sta_billing=postings)
    ) == [
        "both|A |A|2|5|7|-2|1|2|-1",
        "new|-|A|3|-|5|-5|-|0|0",
        "old|A|-|3 |5|-|5|0|-|0",
    ]


def test_airline_statistics_diff_trims_new_code_and_ignores_nulls(spark, tmp_path):
    rows = [
        ("old", "A", 2, None),
        ("new", "A ", 2, 9),
        ("old", "B", 2, None),
        ("new", "B", 3, 9),
        ("old", "C ", 1, 1),
    ]
    join_keys = {"trnc": "T", "rpsi": "R", "form_code": "F"}
    postings = [
        make_posting("air_statis", s, air_code=c, scu_issued_count=i, cccf_tc_count=n)
        | join_keys
        for s, c, i, n in rows
    ]
    assert result(
        spark, "air_statistics_diff", create_data_dir(tmp_path, sta_billing=postings)
    ) == [
        "both|B|B|T|R|F|2|3|-1|0|0|0|0|0|0|0|0|0|0|9|-9",
        "old|C |-|T|R|F|1|0|1|0|0|0|0|0|0|0|0|0|1|0|1",
    ]


def test_participant_summary_diffs(spark, tmp_path):
    amount_names = """isu_tax_ca isu_ticket_ca isu_tax_cc isu_ticket_cc adm_tax_ca adm_ticket_ca refd_tax_ca refd_ticket_ca
        acm_tax_ca acm_ticket_ca bal_pay eff_cms toca isu_eff_cms""".split()
    amounts = {
        "all": dict(zip(amount_names, range(1, 15))),
        "tax": {"isu_tax_ca": 5},
        "toca": {"toca": 2},
        "none": {},
    }
    postings = [
        make_posting(
            "parti_summary",
            side,
            parti_type=parti_type,
            code=code,
            **{f"{n}_total": v for n, v in values.items()},
        )
        for parti_type in "GLX"
        for code in amounts
        for side, values in (("old", amounts[code]), ("new", {}))
    ]
    type_mappings = [
        ("G", "AGENT"),
        ("G", "PSEUDO AGENT"),
        ("L", "PSEUDO AIRLINE"),
        ("X", "BANK"),
    ]
    setup_rows = [
        {"source_table": "parti_typ", "parti_type": parti_type, "process_type": process}
        for parti_type, process in type_mappings
    ]
    data_dir = create_data_dir(tmp_path, sta_billing=postings, ref_setup=setup_rows)
    assert result(spark, "agent_summary_diff", data_dir) == [
        "both|all|11|3|7|11|15|19|12|1|3|13|14",
        "both|tax|0|0|0|0|0|0|0|5|0|0|0",
        "both|toca|0|0|0|0|0|0|0|0|0|2|0",
    ]
    assert result(spark, "airline_summary_diff", data_dir) == [
        "both|all|11|3|7|11|15|19|12|14",
        "both|toca|0|0|0|0|0|0|0|0",
    ]


def test_break_analyses_with_offsetting_and_ticket_level_breaks(spark, tmp_path):
    postings = [
        make_settlement_detail("old", "A ", "1", 10),
        make_settlement_detail("new", "A", "2", 4),
        make_settlement_detail("new", "B", "2", 6),
        make_settlement_detail("old", "C", "3", 9),
        make_settlement_detail("new", "C", "3", 2),
        make_settlement_detail("old", "C", "1", 1),
        make_settlement_detail("new", "C", "1", 1),
        make_posting("settle_summary", "old", billed_amount=20),
        make_posting("remit_summary", "old", billed_amount=20),
    ]
    load = {
        "side": "old",
        "inputfile_log_seq": 1,
        "file_type": "RET",
        "file_status": "COMPLETE",
        **POSTING_DEFAULTS,
    }
    sale = {**load, "air_code": "C", "agent_code": "3", "bal_pay": 5}
    tickets = [
        {**sale, "trans_seq": 1},
        {**sale, "trans_seq": 1},
        {**sale, "trans_seq": 2, "reject_flag": "Y"},
    ]
    data_dir = create_data_dir(
        tmp_path, sta_billing=postings, opr_inputfile_log=[load], bsd_ticket=tickets
    )

    assert result(spark, "billing_break_clusters", data_dir) == [
        "A|3|2|2|0|20",
        "C|1|1|1|7|7",
    ]
    assert result(spark, "billing_break_drilldown", data_dir) == [
        "A|1|10|0|10",
        "A|2|-4|0|-4",
        "B|2|-6|0|-6",
        "C|3|7|5|2",
    ]
    assert result(spark, "billing_cross_foot", data_dir) == [
        "new|0|13|0|13|False",
        "old|20|20|20|0|True",
    ]
    assert result(spark, "billing_diff_rollup", data_dir) == [
        *(f"{level}|-|20|13|7|27|5|4" for level in (1, 2, 3)),
        "4|A|10|4|6|14|2|2",
        "4|B|0|6|-6|6|1|1",
        "4|C|10|3|7|7|2|1",
    ]


def test_period_without_break_ends_streak(spark, tmp_path):
    rows = [("old", "1", 3), ("new", "2", 3), ("old", "4", 2), ("old", "9", 1)]
    postings = [
        make_posting("remit_summary", s, agent_code="7", bill_period=p, billed_amount=b)
        for s, p, b in rows
    ]
    periods = [
        {"source_table": "billperiod", "bsp_code": "XA", "bill_period": period}
        for period in "12345"
    ]
    streaks = result(
        spark,
        "billing_break_streaks",
        create_data_dir(tmp_path, sta_billing=postings, ref_setup=periods),
    )
    assert streaks == ["7|1|2|2|0|True", "7|4|4|1|2|False"]
