"""Test the balance report on synthetic tickets against hand-written expected rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests.helpers import read_csv_reports, create_data_dir
from twinledger.plans.balance.analysis import approx_difference_quantiles
from twinledger.plans.balance.report import balance_report

DEFAULT_LOAD = {
    "inputfile_log_seq": 1,
    "bsp_code": "XA",
    "orig_filename": "RET1",
    "bill_period": "1",
    "file_type": "RET",
}
MEASURE_COLUMNS = """agt_markup bal_pay cmfa tax_credit ticket_credit tax_ca ticket_ca eff_cms_a eff_cms_r std_cms_a std_cms_r
    sup_cms_a sup_cms_r comm_tax toca_total air_cc_pymt net_fare""".split()
CODE_COLUMNS = "esac cotp1 nr_method reject_flag carf sptp int_dom".split()


def create_ticket_pair_data(base_dir, *pairs):
    """Create a data directory with one completed load per side and matching tickets for each (old, new) pair."""
    join_keys = {
        "inputfile_log_seq": 1,
        "bsp_code": "XA",
        "trnn": "1",
        "trnc": "TKTT",
        "sequence": 1,
    }
    tickets = [
        {
            **join_keys,
            "side": side,
            "trans_seq": base_seq + i,
            "doc_num": f"D{i}",
            **values,
        }
        for i, pair in enumerate(pairs)
        for side, base_seq, values in zip(("old", "new"), (700, 900), pair)
    ]
    completed_fields = {
        "file_status": "COMPLETE",
        "start_datetime": datetime(2024, 2, 16, 23),
    }
    loads = [
        {**DEFAULT_LOAD, **completed_fields, "side": side} for side in ("old", "new")
    ]
    return create_data_dir(
        base_dir / "data", bsd_ticket=tickets, opr_inputfile_log=loads
    )


def test_csv_row_has_all_74_columns(spark, tmp_path):
    old = {name: Decimal(100 + i) for i, name in enumerate(MEASURE_COLUMNS)} | {
        "daily_hot_date": date(2024, 2, 15)
    }
    old |= zip(CODE_COLUMNS, ["e1 ", "c1", "1", "Y", "r1", "s1", "I"])
    new = {name: Decimal(200 + i) for i, name in enumerate(MEASURE_COLUMNS)} | {
        "cmfa": Decimal(102)
    }
    new |= zip(CODE_COLUMNS, ["e2", "c2", "2", "N", "r2", "s2", "D"])
    new |= {
        "sysprovider_code": "GDS",
        "air_code": "101",
        "agent_code": "42",
        "dais": date(2024, 2, 14),
        "nrid": "NR",
    }
    amount_columns = "aeba apbc tdam tax_total cort1 coam1 cort2 coam2 actual_cc_total actual_ca_total pseudo_cash".split()
    new |= {name: Decimal(i) for i, name in enumerate(amount_columns, start=1)} | {
        "tour_code": "TOUR",
        "cotp2": "c3",
    }

    balance_report(spark, create_ticket_pair_data(tmp_path, (old, new)), str(tmp_path))
    (row,) = read_csv_reports(tmp_path / "reports/balance")["XA", "2024-02-16"]
    assert len(row) == 74
    assert ",".join(row) == (
        "20240216,RET1,GDS,101,42,2024-02-14,D0,TKTT,NR,TOUR,1.00,2.00,3.00,4.00,c2,5.00,6.00,7.00,8.00,c3,9.00,21.00,"
        "100.00,200.00,101.00,201.00,,,103.00,203.00,104.00,204.00,105.00,205.00,106.00,206.00,107.00,207.00,"
        "108.00,208.00,109.00,209.00,110.00,210.00,111.00,211.00,112.00,212.00,113.00,213.00,114.00,214.00,"
        "115.00,215.00,116.00,216.00,e1,e2,c1,c2,1,2,Y,,r1,r2,s1,s2,I,D,700,900,20240215,"
    )


def test_includes_only_pairs_with_reportable_differences(spark, tmp_path):
    reported = [
        ("bal_pay", None, Decimal(1)),
        ("nr_method", "", "1"),
        ("reject_flag", "Y", "N"),
    ]
    unreported = [
        ("bal_pay", None, Decimal(0)),
        ("comm_tax", Decimal(1), Decimal(2)),
        ("toca_total", Decimal(1), None),
        ("carf", "A", "B"),
        ("nr_method", "", None),
        ("nr_method", "0", ""),
        ("reject_flag", "", "N"),
        ("reject_flag", None, "Y"),
    ]
    data_dir = create_ticket_pair_data(
        tmp_path,
        *(({name: old}, {name: new}) for name, old, new in reported + unreported),
    )
    assert sorted(row.doc_num for row in balance_report(spark, data_dir).collect()) == [
        "D0",
        "D1",
        "D2",
    ]


def test_quantiles_stay_exact_beyond_double_precision(spark, tmp_path):
    amounts = [Decimal(f"999999999999999.{cents}") for cents in range(90, 100)]
    data_dir = create_ticket_pair_data(
        tmp_path, *(({"bal_pay": amount}, {}) for amount in amounts)
    )
    (row,) = approx_difference_quantiles(spark, data_dir).collect()
    assert tuple(row) == (
        None,
        "bal_pay",
        10,
        amounts[4],
        amounts[8],
        amounts[9],
        amounts[9],
    )
