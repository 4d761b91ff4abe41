"""Input table schemas. Rows from both systems share a table and are distinguished by ``side``."""

from __future__ import annotations

from twinledger.functions.money import AMOUNT_TYPE

# Ticket amounts calculated by each system.
TICKET_MEASURES = (
    "agt_markup",
    "bal_pay",
    "cmfa",
    "tax_credit",
    "ticket_credit",
    "tax_ca",
    "ticket_ca",
    "eff_cms_a",
    "eff_cms_r",
    "std_cms_a",
    "std_cms_r",
    "sup_cms_a",
    "sup_cms_r",
    "comm_tax",
    "toca_total",
    "air_cc_pymt",
    "net_fare",
)

# Ticket amounts as originally reported.
TICKET_AMOUNTS = (
    "aeba",
    "apbc",
    "tdam",
    "tax_total",
    "cort1",
    "coam1",
    "cort2",
    "coam2",
    "actual_cc_total",
    "actual_ca_total",
    "pseudo_cash",
)

PARTICIPANT_AMOUNTS = (
    "isu_tax_ca_total",
    "isu_ticket_ca_total",
    "isu_tax_cc_total",
    "isu_ticket_cc_total",
    "adm_ticket_ca_total",
    "adm_tax_ca_total",
    "refd_ticket_ca_total",
    "refd_tax_ca_total",
    "acm_ticket_ca_total",
    "acm_tax_ca_total",
    "bal_pay_total",
    "eff_cms_total",
    "toca_total",
    "isu_eff_cms_total",
)


def _amount_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} {AMOUNT_TYPE}" for name in names)


LINES_SCHEMA = (
    "file_name string, side string, folder string, line_no bigint, line string"
)

SCHEMAS = {
    "hot_lines": LINES_SCHEMA,
    "hot_trial_lines": LINES_SCHEMA,
    "csi_lines": LINES_SCHEMA,
    "layout_files": "layout_name string, xml_text string",
    "opr_report_log": """
        distributed_name string, location string, bsp_code string, parti_code string,
        output_group string, status string, file_size bigint, create_date timestamp_ntz""",
    "opr_inputfile_log": """
        inputfile_log_seq bigint, side string, bsp_code string, orig_filename string,
        file_type string, file_status string, bill_period string, start_datetime timestamp_ntz""",
    "bsd_ticket": f"""
        trans_seq bigint, side string, inputfile_log_seq bigint, bsp_code string, trnn string,
        doc_num string, trnc string, sequence int, sysprovider_code string, air_code string,
        agent_code string, curr_code string, dais date, daily_hot_date date, nrid string,
        tour_code string, cotp1 string, cotp2 string, esac string, nr_method string, carf string,
        sptp string, int_dom string, reject_flag string,
        {_amount_columns_ddl(*TICKET_AMOUNTS, *TICKET_MEASURES)}, review_reason string""",
    "sta_billing": f"""
        source_table string, side string, bsp_code string, bill_period string,
        billcateg_code string, int_dom string, curr_code string, air_code string, agent_code string,
        parti_type string, code string, trnc string, rpsi string, form_code string,
        {_amount_columns_ddl("billed_amount", "settl_total", "total")},
        scu_issued_count bigint, std_issued_count bigint, scu_cancelled_count bigint,
        std_cancelled_count bigint, cccf_tc_count bigint, {_amount_columns_ddl(*PARTICIPANT_AMOUNTS)}""",
    "opr_job": """
        job_seq bigint, bsp_code string, job_name string, job_type string, frequency_type string,
        job_status string, quartz_reseted string, expected_starttime timestamp_ntz""",
    "opr_status_change": """
        change_seq bigint, inputfile_log_seq bigint, job_seq bigint, status string, message string,
        changed_at timestamp_ntz, received_at timestamp_ntz""",
    "ref_agent": "agent_seq bigint, agent_code string, bsp_code string, ins_cal_method string",
    "ref_instrustfund_agt": """
        fund_agt_seq bigint, agent_seq bigint, fund_code string, last_act_typ string,
        last_act_user string, last_act_date timestamp_ntz""",
    "ref_setup": """
        source_table string, bsp_code string, bill_period string, start_date date, end_date date,
        parti_type string, process_type string, pca_seq bigint, pca_code string,
        glbpca_fmt_seq bigint, effective_from date, effective_to date, file_format string,
        channel_code string, next_scan_time timestamp_ntz""",
}
