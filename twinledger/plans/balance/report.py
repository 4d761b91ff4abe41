"""Balance report of the ticket pairs for which the two systems calculated different results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format

from twinledger.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from twinledger.functions.sides import NEW, SIDES, is_side
from twinledger.plans.balance.tickets import PAIR_KEYS, read_pairs, filter_ticket_loads
from twinledger.scope import FULL_SCOPE, MARKET_DAY, Scope
from twinledger.sinks.reports import ReportFolder
from twinledger.sinks.workspace import checkpoint, resolve_output_folder
from twinledger.sources.schemas import TICKET_MEASURES
from twinledger.sources.tables import read_table

# Differences in taxes on commission are shown, but do not by themselves cause a pair to be reported.
DECIDING_MEASURES = tuple(
    name for name in TICKET_MEASURES if name not in ("comm_tax", "toca_total")
)

# Columns that `is_reported` requires from both tickets.
COMPARED_COLUMNS = (*TICKET_MEASURES, "nr_method", "reject_flag")

# Old/new column pairs in report order, each with a SQL template that normalizes its value. The reports have no
# header, so downstream consumers depend on this order.
PAIRED_EXPRESSIONS = {
    **dict.fromkeys(TICKET_MEASURES, "coalesce({}, 0)"),
    **dict.fromkeys(["esac", "cotp1", "nr_method"], "nullif(trim({}), '')"),
    "reject_flag": "if({} = 'Y', 'Y', null)",
    "carf": "nullif(trim({}), '')",
    **dict.fromkeys(["sptp", "int_dom"], "nullif({}, '')"),
}
ALWAYS_SHOWN_COLUMNS = ("reject_flag",)

# Formatted as yyyyMMdd.
COMPACT_DATE_COLUMNS = ("process_date", "daily_hot_date")

# Columns from the new ticket, included so that readers can identify the type of sale.
DESCRIPTIVE_COLUMNS = (
    "sysprovider_code",
    "air_code",
    "agent_code",
    "dais",
    "doc_num",
    "trnc",
    "nrid",
    "tour_code",
    "aeba",
    "apbc",
    "tdam",
    "tax_total",
    "cotp1",
    "cort1",
    "coam1",
    "cort2",
    "coam2",
    "cotp2",
    "actual_cc_total",
)


def measure_differs(measure: str) -> str:
    """Return a SQL predicate for a mismatch in ``measure``. The old system stores null where the new one stores 0."""
    return f"coalesce(old_{measure}, 0) != coalesce(new_{measure}, 0)"


def measure_diff(measure: str) -> str:
    """Return a SQL expression for the old value of ``measure`` minus the new value."""
    return (
        f"cast(coalesce(old_{measure}, 0) - coalesce(new_{measure}, 0) as {TOTAL_TYPE})"
    )


def is_reported() -> Column:
    """Return a non-null predicate for pairs that belong in a daily balance report. Empty codes are treated as null."""
    conditions = [
        *map(measure_differs, DECIDING_MEASURES),
        "coalesce(nullif(old_nr_method, ''), '0') != coalesce(nullif(new_nr_method, ''), '0')",
        "coalesce(nullif(old_reject_flag, '') != nullif(new_reject_flag, ''), false)",
    ]
    return col("process_date").isNotNull() & F.expr(" or ".join(conditions))


def _display_expressions(name: str) -> list[str]:
    """Return SQL for a column's old and new values, nulled when equal unless it is in `ALWAYS_SHOWN_COLUMNS`."""
    old_expr, new_expr = (
        PAIRED_EXPRESSIONS[name].format(f"{side}_{name}") for side in SIDES
    )
    is_hidden = (
        "false" if name in ALWAYS_SHOWN_COLUMNS else f"{old_expr} <=> {new_expr}"
    )
    return [
        f"if({is_hidden}, null, {expr}) as {side}_{name}"
        for side, expr in zip(SIDES, (old_expr, new_expr))
    ]


def compute_balance_differences(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the balance report rows, with old and new values populated only where they differ."""
    pairs_df = read_pairs(
        spark,
        data_dir,
        old=[*PAIRED_EXPRESSIONS, "daily_hot_date"],
        new=[
            *PAIRED_EXPRESSIONS,
            *DESCRIPTIVE_COLUMNS,
            "actual_ca_total",
            "pseudo_cash",
        ],
        scope=scope,
    )
    return pairs_df.filter(is_reported()).selectExpr(
        "bsp_code",
        "process_date",
        "orig_filename",
        *(f"new_{name} as {name}" for name in DESCRIPTIVE_COLUMNS),
        f"cast(new_actual_ca_total + new_pseudo_cash as {TOTAL_TYPE}) as cash_total",
        *(expr for name in PAIRED_EXPRESSIONS for expr in _display_expressions(name)),
        *PAIR_KEYS,
        "old_daily_hot_date as daily_hot_date",
        "cast(null as string) as reason",  # Placeholder for the analyst to fill in
    )


def write_balance_reports(
    differences_df: DataFrame, due_df: DataFrame, path: str
) -> None:
    """Write checkpointed `compute_balance_differences` output as one report per market and day in ``due_df``."""
    formatted_dates = {
        name: date_format(name, "yyyyMMdd") for name in COMPACT_DATE_COLUMNS
    }
    report_df = differences_df.withColumns(
        {"run_date": col("process_date"), **formatted_dates}
    )
    ReportFolder(path).write(
        report_df,
        due_df,
        sort_by=["orig_filename", "doc_num", *PAIR_KEYS],
        header=False,
    )


def balance_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Write a report per market and day of the tickets whose amounts, ``nr_method`` or ``reject_flag`` differ."""
    path = f"{resolve_output_folder(spark, out_dir)}/reports/balance"
    differences_df = checkpoint(compute_balance_differences(spark, data_dir, scope))
    loads_df = filter_ticket_loads(
        read_table(spark, data_dir, "opr_inputfile_log", scope.has_day("day"))
    ).filter(is_side(NEW))
    active_days_df = (
        loads_df.select("bsp_code", col("start_datetime").cast("date"))
        .union(differences_df.select("bsp_code", "process_date"))
        .toDF(*MARKET_DAY)
        .dropna()
    )
    write_balance_reports(
        differences_df, ReportFolder(path).due_in(scope, active_days_df), path
    )
    return differences_df


def unpivot_differing_measures(pairs_df: DataFrame) -> DataFrame:
    """Unpivot to one row per pair and differing measure, adding ``measure``, ``old_value``, ``new_value``, ``diff``."""
    stack_args = ", ".join(
        f"'{name}', old_{name}, new_{name}" for name in TICKET_MEASURES
    )
    differing_df = pairs_df.filter(" or ".join(map(measure_differs, TICKET_MEASURES)))
    long_df = differing_df.selectExpr(
        "*",
        f"stack({len(TICKET_MEASURES)}, {stack_args}) as (measure, old_value, new_value)",
    )
    return long_df.filter(measure_differs("value")).withColumns(
        {
            "diff": F.expr(measure_diff("value")),
            **{
                f"{side}_value": F.expr(
                    f"cast(coalesce({side}_value, 0) as {AMOUNT_TYPE})"
                )
                for side in SIDES
            },
        }
    )


def ticket_measure_diffs(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return one row for each amount that differs between paired tickets."""
    pairs_df = read_pairs(spark, data_dir, TICKET_MEASURES, TICKET_MEASURES, scope)
    return unpivot_differing_measures(pairs_df).select(
        *PAIR_KEYS,
        "measure",
        "bsp_code",
        "process_date",
        "old_value",
        "new_value",
        "diff",
    )
