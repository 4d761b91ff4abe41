"""Import the two systems' tables incrementally, without losing or duplicating rows or rewriting earlier days.

Identical postings are valid and each one counts, so row content cannot distinguish a replayed import from a new one.
Each import therefore has an idempotency key: the range of arrival numbers it read, or an ID supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit
from pyspark.sql.types import StructType

from twinledger.concurrency import run_concurrently
from twinledger.functions.money import total
from twinledger.operators.increments import compute_changes, exclude_stored_rows
from twinledger.operators.lookup import build_pushdown_filter, join_summary
from twinledger.operators.ranking import top_n_per_group
from twinledger.plans.imports.files import import_lines
from twinledger.sinks.workspace import checkpoint, short_lived_scratch
from twinledger.sources.journal import (
    PARTITION_SPECS,
    LOAD_KEY,
    LOADS,
    POSTINGS,
    TICKETS,
    Journal,
)
from twinledger.sources.schemas import LINES_SCHEMA, SCHEMAS
from twinledger.sources.systems import ARRIVAL, SourceTables, System
from twinledger.sources.tables import read_table, open_snapshot_table

DAILY_TABLES = (LOADS, TICKETS, POSTINGS)

# Marks a table that is imported incrementally by arrival number.
BY_ARRIVAL_MARKER = "by arrival"


def import_from_systems(
    spark: SparkSession,
    old_system: System,
    new_system: System,
    data_dir: str,
    table_names: Sequence[str] = DAILY_TABLES,
) -> None:
    """Sync the input tables from the two source systems. Safe to rerun after an interruption.

    For tables with arrival numbers, only rows past the stored watermark are read. Other tables are read in full and
    passed to `import_table`. A load or job that arrives again replaces its earlier row.
    """

    @short_lived_scratch(spark)
    def import_sequentially(*names: str) -> None:
        for name in names:
            sources = SourceTables(spark, old_system, new_system, name)
            if name in PARTITION_SPECS and sources.are_numbered():
                _import_incremental(spark, sources, data_dir, name)
            else:
                import_table(sources.whole(), data_dir, name)

    # Tickets are partitioned by the day of their load, so loads must be imported first.
    sequential_tables = [name for name in (LOADS, TICKETS) if name in table_names]
    independent_tasks = {
        name: partial(import_sequentially, name)
        for name in table_names
        if name not in sequential_tables
    }
    run_concurrently(
        spark,
        chained=partial(import_sequentially, *sequential_tables),
        **independent_tasks,
    )


def import_table(
    df: DataFrame, data_dir: str, table_name: str, import_id: str | None = None
) -> None:
    """Idempotently import rows into an input table, creating it if needed. Earlier data is never rewritten.

    Lines replace the files with the same side and path. Loads, jobs and reference tables are snapshots that replace the
    table. For other tables, all rows are appended if ``import_id`` has not been used before. Without an ``import_id``,
    rows that are already stored are skipped. That could drop a valid duplicate posting, so postings that cover only
    part of their market and period raise ``ValueError``.
    """
    if SCHEMAS[table_name] == LINES_SCHEMA:
        import_lines(df, data_dir, table_name)
    elif table_name in PARTITION_SPECS:
        with short_lived_scratch(df.sparkSession):
            _import_rows(
                df.to(StructType.fromDDL(SCHEMAS[table_name])),
                data_dir,
                table_name,
                import_id,
            )
    else:
        open_snapshot_table(df.sparkSession, data_dir, table_name).replace(
            df.to(StructType.fromDDL(SCHEMAS[table_name]))
        )


def import_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored loads, tickets and postings by side, market, day and period, for reconciliation with the sources.

    Tickets take the day and period of their load. ``amount`` is the balance payable for tickets and the billed amount
    for postings.
    """
    group_cols = [
        "table_name",
        "source_table",
        "side",
        "bsp_code",
        "load_date",
        "bill_period",
    ]
    loads_df = read_table(spark, data_dir, LOADS).withColumn(
        "load_date", col("start_datetime").cast("date")
    )

    def aggregate_duplicates(
        df: DataFrame, table_name: str, amount_expr: str
    ) -> DataFrame:
        counts_df = df.groupBy(*df.columns).agg(
            count("*").alias("copies"), total(amount_expr).alias("amount")
        )
        return counts_df.withColumn("table_name", lit(table_name))

    tickets_df = aggregate_duplicates(
        read_table(spark, data_dir, TICKETS), TICKETS, "bal_pay"
    )
    table_dfs = (
        aggregate_duplicates(loads_df, LOADS, "0"),
        join_summary(
            tickets_df,
            loads_df.select(*LOAD_KEY, "load_date", "bill_period").distinct(),
            LOAD_KEY,
            "left",
        ),
        aggregate_duplicates(
            read_table(spark, data_dir, POSTINGS), POSTINGS, "billed_amount"
        ),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    return combined_df.groupBy(*group_cols).agg(
        F.sum("copies").alias("stored_rows"),
        count("*").alias("distinct_rows"),
        total("amount").alias("amount"),
    )


def _import_incremental(
    spark: SparkSession, sources: SourceTables, data_dir: str, table_name: str
) -> None:
    journal = Journal(spark, data_dir, table_name)
    table_exists = journal.exists()
    markers = journal.marks()
    key_cols = journal.filing.key
    if table_exists and not (
        BY_ARRIVAL_MARKER in markers
        or key_cols
        or sources.were_copied()
        or journal.read().isEmpty()
    ):
        raise ValueError(
            f"{table_name} would get its rows a second time; say in stored_up_to how far they reach"
        )
    df, new_watermarks = sources.after(markers)
    if table_exists and not new_watermarks:
        return
    df = (top_n_per_group(df, key_cols, [desc(ARRIVAL)], 1) if key_cols else df).drop(
        ARRIVAL, "place"
    )
    if key_cols and table_exists:
        df = checkpoint(df)
        df = compute_changes(
            journal.read()
            .filter(build_pushdown_filter(df, key_cols))
            .join(df, list(key_cols), "left_semi"),
            df,
        )
    journal.append(
        _add_load_day(df, data_dir, table_name),
        {BY_ARRIVAL_MARKER: 1, **new_watermarks},
    )


def _import_rows(
    df: DataFrame, data_dir: str, table_name: str, import_id: str | None
) -> None:
    journal = Journal(df.sparkSession, data_dir, table_name)
    markers = {f"import {import_id}": 1} if import_id else {}
    if BY_ARRIVAL_MARKER in journal.marks():
        raise ValueError(
            f"{table_name} is imported by arrival numbers, and would get these rows a second time"
        )
    if markers.keys() & journal.marks().keys():
        return
    if journal.exists() and (journal.filing.key or not import_id):
        df = checkpoint(_detect_changes_by_content(df, journal, table_name))
        if df.isEmpty() and not markers:
            return
    journal.append(_add_load_day(df, data_dir, table_name), markers)


def _detect_changes_by_content(
    df: DataFrame, journal: Journal, table_name: str
) -> DataFrame:
    stored_df = journal.read()
    sort_cols = journal.filing.order
    if journal.filing.key:
        return compute_changes(stored_df, df)
    if table_name == POSTINGS and (
        missing_row := exclude_stored_rows(
            stored_df.filter(build_pushdown_filter(df, sort_cols)), df, sort_cols[-1]
        ).first()
    ):
        raise ValueError(
            f"the import lacks postings that are stored for {missing_row.bsp_code} in period {missing_row.bill_period}; "
            "import the period whole, or give the import an identity"
        )
    return exclude_stored_rows(df, stored_df, sort_cols[-1])


def _add_load_day(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    """Add the ``day`` of each ticket's load. It stays null if the load has not been logged yet."""
    loads_journal = Journal(df.sparkSession, data_dir, LOADS)
    if table_name != TICKETS or not loads_journal.exists():
        return df
    load_days_df = (
        loads_journal.read()
        .filter(build_pushdown_filter(df, LOAD_KEY))
        .groupBy(*LOAD_KEY)
        .agg(expr("date(min(start_datetime)) as day"))
    )
    return join_summary(df, load_days_df, LOAD_KEY, "left")
