"""Generate all six billing reports for every market and day of a run."""

from __future__ import annotations

from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, count_if, explode, lit

from twinledger.operators.reconcile import BOTH
from twinledger.plans.billing.periods import bill_period_grid
from twinledger.plans.billing.reports import (
    MARKET_PERIOD_KEYS,
    REPORTS,
    BillingReport,
    reconcile_billing,
)
from twinledger.scope import FULL_SCOPE, MARKET_DAY, Scope
from twinledger.sinks.reports import ReportFolder, to_csv_line
from twinledger.sinks.workspace import checkpoint, resolve_output_folder
from twinledger.sources.tables import read_table

SORT_CODE_COLUMNS = [
    f"code_{i}" for i in range(max(len(report.code_columns) for report in REPORTS))
]


def _to_common_schema(report: BillingReport, rows: DataFrame) -> DataFrame:
    """Project a report onto the schema shared by all six, so a single job can compute and write them."""
    return rows.withColumn("line", to_csv_line(rows.columns)).selectExpr(
        *MARKET_PERIOD_KEYS,
        f"'{report.name}' as report",
        "presence",
        "line",
        *(
            f"{column} as {alias}"
            for alias, column in zip_longest(
                SORT_CODE_COLUMNS, report.code_columns, fillvalue="''"
            )
        ),
    )


def write_billing_reports(data_dir: str, grid: DataFrame, path: str) -> DataFrame:
    """Write the reports for each market and day in ``grid`` that has a bill period, and return row counts.

    Each period is reconciled only once, regardless of how many days fall in it.
    """
    grid = checkpoint(
        grid.filter(col("bill_period").isNotNull()).select(*MARKET_DAY, "bill_period")
    )
    markets, periods = grid.agg(*map(collect_set, MARKET_PERIOD_KEYS)).first()
    setup = read_table(grid.sparkSession, data_dir, "ref_setup")
    postings = read_table(
        grid.sparkSession, data_dir, "sta_billing", parts=col("period").isin(periods)
    )
    postings = postings.filter(
        col("bsp_code").isin(markets) & col("bill_period").isin(periods)
    )
    report_dfs = (
        _to_common_schema(report, reconcile_billing(report, postings, setup))
        for report in REPORTS
    )
    csv_lines = checkpoint(reduce(DataFrame.unionByName, report_dfs))

    expected_reports = grid.withColumn(
        "report", explode(lit([report.name for report in REPORTS]))
    )
    folder = ReportFolder(path, (*MARKET_DAY, "report"))
    folder.write_lines(
        csv_lines.join(grid, list(MARKET_PERIOD_KEYS)),
        expected_reports,
        sort_by=[*SORT_CODE_COLUMNS, "presence"],
    )

    row_counts = csv_lines.groupBy(*MARKET_PERIOD_KEYS, "report").agg(
        count("*").alias("difference_rows"),
        count_if(col("presence") != BOTH).alias("one_sided_rows"),
    )
    return (
        expected_reports.join(row_counts, [*MARKET_PERIOD_KEYS, "report"], "left")
        .select(
            *MARKET_DAY, "report", "bill_period", "difference_rows", "one_sided_rows"
        )
        .fillna(0)
    )


def billing_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Write the six billing reports for each market and day, covering the bill period the day falls in."""
    path = f"{resolve_output_folder(spark, out_dir)}/reports/billing"
    return write_billing_reports(
        data_dir, bill_period_grid(spark, data_dir, scope), path
    )
