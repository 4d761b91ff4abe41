"""Orchestrate the regression run: prepare the tables, check each day's readiness, then run all comparisons.

The four comparisons run concurrently, and each processes all of its markets and days in one batch.
A ledger records the outcome per market, day and comparison once the report is written, so a run
restarted with the same output folder resumes with only the unfinished work.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, explode, lit, when

from twinledger.concurrency import run_as_completed
from twinledger.functions.time import start_of_day
from twinledger.plans.balance.report import (
    compute_balance_differences,
    write_balance_reports,
)
from twinledger.plans.billing.periods import bill_period_grid
from twinledger.plans.billing.run import write_billing_reports
from twinledger.plans.csi.report import CSI_REPORT
from twinledger.plans.files.publish import FileReport
from twinledger.plans.hot.report import HOT_REPORT
from twinledger.plans.operations.patches import restore_and_patch_funds
from twinledger.plans.operations.release import WAVES, release_wave, reset_schedule
from twinledger.plans.operations.status import (
    STAGE_TIMEOUT_HOURS,
    DEFAULT_AS_OF,
    READY,
    evaluate_stage,
)
from twinledger.scope import FULL_SCOPE, MARKET_DAY, Scope
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import checkpoint, resolve_output_folder
from twinledger.sources.roots import DEFAULT_ROOTS, Roots
from twinledger.sources.tables import read_table

DONE = "done"
BLOCKED = "blocked"
FAILED = "failed"


@dataclass(frozen=True)
class RunContext:
    """Spark session and settings shared by all steps of a run."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    scope: Scope
    roots: Roots


def open_ledger(spark: SparkSession, out_dir: str) -> StoredTable:
    """Open the run ledger, which holds ``state``, report ``rows`` and ``detail`` per market, day and ``comparison``."""
    return StoredTable(
        spark, f"{out_dir}/tables/run_ledger", key=[*MARKET_DAY, "comparison"]
    )


def _count_rows(report: DataFrame, due: DataFrame) -> DataFrame:
    counts_df = report.groupBy(*MARKET_DAY).agg(count("*").alias("rows"))
    return due.join(counts_df, list(MARKET_DAY), "left").fillna({"rows": 0})


def _compare_balance(run: RunContext, due: DataFrame) -> DataFrame:
    differences_df = compute_balance_differences(
        run.spark, run.data_dir, run.scope
    ).withColumn("run_date", col("process_date"))
    differences_df = checkpoint(differences_df.join(due, list(MARKET_DAY), "left_semi"))
    write_balance_reports(differences_df, due, f"{run.out_dir}/reports/balance")
    return _count_rows(differences_df, due)


def _compare_billing(run: RunContext, due: DataFrame) -> DataFrame:
    path = f"{run.out_dir}/reports/billing"
    reports_df = write_billing_reports(run.data_dir, due, path)
    counts_df = reports_df.groupBy(*MARKET_DAY).agg(
        F.sum("difference_rows").alias("rows")
    )
    return due.join(counts_df, list(MARKET_DAY), "left")


def _compare_files(report: FileReport, run: RunContext, due: DataFrame) -> DataFrame:
    return _count_rows(
        report.publish(run.spark, run.data_dir, run.out_dir, run.scope, run.roots, due),
        due,
    )


# Each function writes reports for the markets and days in ``due`` and returns them with a ``rows`` count.
COMPARISONS: dict[str, Callable[[RunContext, DataFrame], DataFrame]] = {
    "balance": _compare_balance,
    "billing": _compare_billing,
    "csi": partial(_compare_files, CSI_REPORT),
    "hot": partial(_compare_files, HOT_REPORT),
}


def _find_blocking_stages(
    run: RunContext, days_df: DataFrame, as_of: datetime
) -> dict[date, str | None]:
    """Release each stage's jobs for the days that passed the previous stage, then check its readiness.

    Returns a mapping from each calendar day to its first blocking stage, or ``None`` if it is ready.
    """
    schedule_table = reset_schedule(run.spark, run.data_dir, run.out_dir)
    loads_df = read_table(
        run.spark, run.data_dir, "opr_inputfile_log", run.scope.has_day("day")
    )
    blocking_stages: dict[date, str | None] = {}
    for stage in STAGE_TIMEOUT_HOURS:
        if stage in WAVES:
            schedule_table.replace(
                release_wave(
                    schedule_table.read(),
                    stage,
                    _get_unblocked_scope(run.scope, blocking_stages),
                )
            )
        states_df = evaluate_stage(
            stage, days_df, loads_df, schedule_table.read(), as_of
        )
        for day, state in states_df.select("run_date", "state").collect():
            blocking_stages[day] = blocking_stages.get(day) or (
                None if state == READY else stage
            )
    return blocking_stages


def _get_unblocked_scope(
    scope: Scope, blocking_stages: dict[date, str | None]
) -> Scope:
    return replace(
        scope,
        days=tuple(day for day, stage in blocking_stages.items() if stage is None),
    )


def _explode_comparison_names() -> Column:
    return explode(lit(list(COMPARISONS)))


def _build_ledger_entries(
    market_days_df: DataFrame, comparison: Column, state: str, detail: Column
) -> DataFrame:
    row_count = col("rows") if state == DONE else lit(None)
    return market_days_df.select(
        *MARKET_DAY,
        comparison.alias("comparison"),
        lit(state).alias("state"),
        row_count.cast("bigint").alias("rows"),
        detail.cast("string").alias("detail"),
    )


def _run_comparisons(run: RunContext, ready_df: DataFrame, ledger: StoredTable) -> None:
    """Run the comparisons not yet marked done in the ledger. A failed comparison does not stop the others."""
    done_df = ledger.read().filter(col("state") == DONE)
    pending_df = checkpoint(
        ready_df.withColumn("comparison", _explode_comparison_names()).join(
            done_df, list(ledger.key), "left_anti"
        )
    )
    pending_by_comparison = {
        name: pending_df.filter(col("comparison") == name).drop("comparison")
        for name in pending_df.agg(collect_set("comparison")).first()[0]
    }
    tasks = {
        name: partial(COMPARISONS[name], run, market_days_df)
        for name, market_days_df in pending_by_comparison.items()
    }
    errors = []
    for name, future in run_as_completed(run.spark, tasks):
        if error := future.exception():
            errors.append(error)
            ledger.upsert(
                _build_ledger_entries(
                    pending_by_comparison[name],
                    lit(name),
                    FAILED,
                    lit(str(error).partition("\n")[0]),
                )
            )
        else:
            ledger.upsert(
                _build_ledger_entries(future.result(), lit(name), DONE, lit(None))
            )
    if errors:
        raise ExceptionGroup(
            "some comparisons failed; start the run again to repeat only those", errors
        )


def daily_regression_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = FULL_SCOPE,
    as_of: datetime = DEFAULT_AS_OF,
    roots: Roots = DEFAULT_ROOTS,
) -> DataFrame:
    """Write the balance, billing, CSI and HOT reports for every market on each day that has finished processing.

    Returns the report row counts per market and day, with the blocking stage, if any, in ``blocked_by``.
    """
    run = RunContext(
        spark, data_dir, resolve_output_folder(spark, out_dir), scope, roots
    )
    ledger = open_ledger(spark, run.out_dir)
    grid_df = checkpoint(bill_period_grid(spark, data_dir, scope))
    if not ledger.exists():
        start_time = grid_df.agg(F.min(start_of_day("run_date"))).first()[0]
        restore_and_patch_funds(spark, data_dir, run.out_dir, as_of=start_time or as_of)

    blocking_stages = _find_blocking_stages(
        run, grid_df.select("run_date").distinct(), as_of
    )
    blocked_by = coalesce(
        *(
            when(
                col("run_date").isin(
                    [day for day in blocking_stages if blocking_stages[day] == stage]
                ),
                stage,
            )
            for stage in STAGE_TIMEOUT_HOURS
        )
    )
    ledger.upsert(
        _build_ledger_entries(
            grid_df.filter(blocked_by.isNotNull()),
            _explode_comparison_names(),
            BLOCKED,
            blocked_by,
        )
    )

    _run_comparisons(
        replace(run, scope=_get_unblocked_scope(scope, blocking_stages)),
        grid_df.filter(blocked_by.isNull()),
        ledger,
    )

    counts_df = (
        ledger.read()
        .groupBy(*MARKET_DAY)
        .agg(
            *(
                F.max(when(col("comparison") == name, col("rows"))).alias(
                    f"{name}_rows"
                )
                for name in COMPARISONS
            )
        )
    )
    return grid_df.select(*MARKET_DAY, blocked_by.alias("blocked_by")).join(
        counts_df, list(MARKET_DAY), "left"
    )
