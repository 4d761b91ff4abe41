"""The six billing reconciliations: aggregate each system's postings and report the groups that differ."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinledger.functions.money import TOTAL_TYPE
from twinledger.functions.sides import NEW, OLD, SIDES, any_of
from twinledger.operators.reconcile import BOTH, PaddedKey, match_totals
from twinledger.sources.tables import filter_by_source_table, read_table

MARKET_PERIOD_KEYS = ("bsp_code", "bill_period")


@dataclass(frozen=True)
class BillingReport:
    """Configuration for reconciling one statistics table per market and bill period."""

    name: str
    source_table: str
    keys: tuple[str, ...]
    measures: Mapping[str, str]  # Maps each measure name to the SQL expression to sum
    padded: PaddedKey | None = None
    process_types: tuple[
        str, ...
    ] = ()  # If set, include only participants of these types
    not_compared: tuple[str, ...] = ()
    not_shown: tuple[str, ...] = ()
    shows_sums: bool = True  # Output each side's sum in addition to the difference
    counts: bool = (
        False  # Measures are counts; one that a system never posts is compared as null, not zero
    )

    @property
    def code_columns(self) -> list[str]:
        """The output key columns, with a padded key expanded into one column per side."""
        padded_column = self.padded.column if self.padded else None
        return [
            column
            for key in self.keys
            for column in (
                [f"{side}_{key}" for side in SIDES] if key == padded_column else [key]
            )
        ]


CATEGORY_KEYS = ("curr_code", "billcateg_code", "int_dom")

PARTICIPANT_MEASURES = {
    "balance": "bal_pay_total",
    "cash": "isu_tax_ca_total + isu_ticket_ca_total",
    "card": "isu_tax_cc_total + isu_ticket_cc_total",
    "adm": "adm_tax_ca_total + adm_ticket_ca_total",
    "refund": "refd_tax_ca_total + refd_ticket_ca_total",
    "acm": "acm_tax_ca_total + acm_ticket_ca_total",
    "commission": "eff_cms_total",
}

SETTLE_SUMMARY = BillingReport(
    "settle_summary_diff",
    "settle_summary",
    keys=("air_code", *CATEGORY_KEYS),
    measures={"billed": "billed_amount", "settled": "settl_total"},
    padded=PaddedKey("air_code", OLD),
)
SETTLE_DETAIL = BillingReport(
    "settle_detail_diff",
    "settle_detail",
    keys=("air_code", "agent_code", *CATEGORY_KEYS),
    measures={"billed": "billed_amount", "settled": "settl_total"},
    padded=PaddedKey("air_code", OLD),
    not_compared=("settled",),
)
REMIT_SUMMARY = BillingReport(
    "remit_summary_diff",
    "remit_summary",
    keys=("agent_code", *CATEGORY_KEYS),
    measures={"billed": "billed_amount", "remitted": "total"},
    padded=PaddedKey("agent_code", OLD),
)
AIR_STATISTICS = BillingReport(
    "air_statistics_diff",
    "air_statis",
    keys=("air_code", "trnc", "rpsi", "form_code", "int_dom", "billcateg_code"),
    measures={
        name: f"{name}_count"
        for name in (
            "scu_issued",
            "std_issued",
            "scu_cancelled",
            "std_cancelled",
            "cccf_tc",
        )
    },
    padded=PaddedKey("air_code", NEW),
    counts=True,
)
AGENT_SUMMARY = BillingReport(
    "agent_summary_diff",
    "parti_summary",
    keys=("code", *CATEGORY_KEYS),
    measures={
        **PARTICIPANT_MEASURES,
        "cash_tax": "isu_tax_ca_total",
        "card_tax": "isu_tax_cc_total",
        "toca": "toca_total",
        "issue_commission": "isu_eff_cms_total",
    },
    process_types=("AGENT", "PSEUDO AGENT"),
    shows_sums=False,
)
AIRLINE_SUMMARY = BillingReport(
    "airline_summary_diff",
    "parti_summary",
    keys=("code", *CATEGORY_KEYS),
    measures={
        **PARTICIPANT_MEASURES,
        "toca": "toca_total",
        "issue_commission": "isu_eff_cms_total",
    },
    process_types=("AIRLINE", "PSEUDO AIRLINE"),
    not_shown=("toca",),
    shows_sums=False,
)

REPORTS = (
    AIR_STATISTICS,
    SETTLE_SUMMARY,
    AGENT_SUMMARY,
    AIRLINE_SUMMARY,
    REMIT_SUMMARY,
    SETTLE_DETAIL,
)


def reconcile_billing(
    report: BillingReport, postings: DataFrame, setup: DataFrame
) -> DataFrame:
    """Return the report's groups that exist in only one system or whose compared sums differ."""
    rows = filter_by_source_table(postings, report.source_table).dropna(
        subset=MARKET_PERIOD_KEYS
    )
    if report.process_types:
        participant_types = filter_by_source_table(setup, "parti_typ").filter(
            col("process_type").isin(*report.process_types)
        )
        rows = rows.join(
            participant_types.select("parti_type"), "parti_type", "left_semi"
        )

    sum_template = "sum({})" if report.counts else "coalesce(sum({}), 0)"
    sum_exprs = {
        name: sum_template.format(expr) for name, expr in report.measures.items()
    }
    totals = match_totals(
        rows, [*MARKET_PERIOD_KEYS, *report.keys], sum_exprs, report.padded
    )

    compared_measures = [
        name for name in report.measures if name not in report.not_compared
    ]
    has_diff = any_of(f"old_{name} != new_{name}" for name in compared_measures)
    output_measures = [name for name in report.measures if name not in report.not_shown]
    return totals.filter((col("presence") != BOTH) | has_diff).selectExpr(
        *MARKET_PERIOD_KEYS,
        "presence",
        *report.code_columns,
        *(
            column
            for name in output_measures
            for column in _measure_columns(report, name)
        ),
    )


def _measure_columns(report: BillingReport, measure: str) -> list[str]:
    columns = {}
    if report.shows_sums:
        value_template = "coalesce({}, 0)" if report.counts else "{}"
        columns = {
            f"{side}_{measure}": value_template.format(f"{side}_{measure}")
            for side in SIDES
        }
    columns[f"{measure}_diff"] = (
        f"coalesce(old_{measure}, 0) - coalesce(new_{measure}, 0)"
    )
    data_type = "bigint" if report.counts else TOTAL_TYPE
    return [
        f"cast({expr} as {data_type}) as {alias}" for alias, expr in columns.items()
    ]


def _reconcile_tables(
    report: BillingReport, spark: SparkSession, data_dir: str
) -> DataFrame:
    postings = read_table(spark, data_dir, "sta_billing")
    return reconcile_billing(report, postings, read_table(spark, data_dir, "ref_setup"))


def settle_summary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the airlines whose billed or settled totals differ between the systems."""
    return _reconcile_tables(SETTLE_SUMMARY, spark, data_dir)


def settle_detail_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the airline and agent combinations whose billed totals differ between the systems."""
    return _reconcile_tables(SETTLE_DETAIL, spark, data_dir)


def remit_summary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the agents whose billed totals or remittances differ between the systems."""
    return _reconcile_tables(REMIT_SUMMARY, spark, data_dir)


def air_statistics_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the airlines whose counts of issued, cancelled or card-paid documents differ."""
    return _reconcile_tables(AIR_STATISTICS, spark, data_dir)


def agent_summary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the agents whose totals of sales, memos, refunds, taxes or commission differ."""
    return _reconcile_tables(AGENT_SUMMARY, spark, data_dir)


def airline_summary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the airlines whose totals of sales, memos, refunds or commission differ."""
    return _reconcile_tables(AIRLINE_SUMMARY, spark, data_dir)
