"""Streaming comparisons that detect reconciliation breaks early, while both systems are still processing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from twinledger.functions.money import total
from twinledger.functions.sides import (
    NEW,
    OLD,
    SIDES,
    is_side,
    when_side,
    negate_if_new,
)
from twinledger.operators.increments import WEIGHT
from twinledger.operators.lookup import build_pushdown_filter
from twinledger.plans.balance.report import (
    COMPARED_COLUMNS,
    is_reported,
    measure_diff,
    measure_differs,
)
from twinledger.plans.balance.tickets import (
    FILE_KEYS,
    PAIR_KEYS,
    TICKET_KEYS,
    pair_tickets,
    filter_ticket_loads,
)
from twinledger.plans.billing.breaks import filter_required_codes
from twinledger.plans.billing.reports import MARKET_PERIOD_KEYS
from twinledger.plans.files.catalog import (
    LISTING_KEYS,
    compare_copies,
    select_candidate_folders,
    filter_hot_listings,
)
from twinledger.plans.files.listed import find_listed_files
from twinledger.plans.files.records import HOT
from twinledger.plans.hot.differences import all_findings, is_unexplained
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import (
    checkpoint,
    resolve_output_folder,
    short_lived_scratch,
)
from twinledger.sources.journal import CATALOG, LOAD_KEY, LOADS
from twinledger.sources.layouts import hot_layout
from twinledger.sources.roots import DEFAULT_ROOTS, Roots
from twinledger.sources.schemas import TICKET_MEASURES
from twinledger.sources.tables import filter_by_source_table
from twinledger.streaming.follow import (
    AVAILABLE_NOW,
    Pace,
    stream_log_changes,
    run_foreach_batch,
    open_live_table,
)
from twinledger.streaming.watch import GroupMonitor


def stream_settlement_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain both systems' running totals per airline, period and currency as postings arrive."""
    keys = [*MARKET_PERIOD_KEYS, "air_code", "curr_code"]
    postings = filter_required_codes(
        filter_by_source_table(
            pace.read(spark, data_dir, "sta_billing"), "settle_summary"
        ),
        keys,
    )
    running_totals = postings.groupBy(*keys).agg(
        *(count_if(is_side(side)).alias(f"{side}_postings") for side in SIDES),
        *(
            total(when_side(side, "billed_amount")).alias(f"{side}_billed")
            for side in SIDES
        ),
        total(negate_if_new("billed_amount")).alias("billed_diff"),
    )
    totals_table = open_live_table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/tables/live_settlement_totals",
        keys,
    )
    return run_foreach_batch(totals_table, running_totals, totals_table.upsert, pace)


def ticket_differences(loads: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one summary row per ticket pair in the balance report, with the keys of its input file."""
    diff_count_expr = " + ".join(
        f"int({measure_differs(measure)})" for measure in TICKET_MEASURES
    )
    pairs = pair_tickets(tickets, loads, COMPARED_COLUMNS, COMPARED_COLUMNS).filter(
        is_reported()
    )
    return pairs.selectExpr(
        *PAIR_KEYS,
        "bsp_code",
        "process_date",
        "doc_num",
        f"{diff_count_expr} as measures_differing",
        f"{measure_diff('bal_pay')} as bal_pay_diff",
        *FILE_KEYS,
    )


def stream_ticket_differences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write each balance difference to a table as soon as both versions of the ticket have been loaded.

    Tickets are buffered in a stored table until their counterparts arrive and their loads are logged as complete.
    Each micro-batch rereads only the loads of the input files it affects.
    """
    tables_dir = f"{resolve_output_folder(spark, out_dir)}/tables"
    monitor = GroupMonitor(
        subject=LOAD_KEY,
        locator=["bill_period", "orig_filename"],
        events=open_live_table(
            spark, f"{tables_dir}/live_tickets", [*LOAD_KEY, "trans_seq"]
        ),
        results=open_live_table(
            spark, f"{tables_dir}/live_ticket_differences", FILE_KEYS
        ),
        judge=ticket_differences,
    )
    tickets = pace.read(spark, data_dir, "bsd_ticket").select(
        *monitor.events.key, *TICKET_KEYS, *COMPARED_COLUMNS
    )
    loads = filter_ticket_loads(stream_log_changes(spark, data_dir, LOADS)).dropna(
        subset=FILE_KEYS
    )
    return monitor.follow(tickets, loads, pace).drop(*FILE_KEYS)


def file_results(
    listings: DataFrame, copies: DataFrame, differences: DataFrame
) -> DataFrame:
    """Return the comparison ``state`` and difference counts of each listed file."""
    state = (
        when(~col(NEW), "old_only").when(~col(OLD), "new_only").otherwise("compared")
    )
    diff_counts = differences.groupBy(*LISTING_KEYS).agg(
        count("*").alias("differences"), count_if(is_unexplained()).alias("unexplained")
    )
    return (
        listings.join(
            copies.select(*LISTING_KEYS, state.alias("state")),
            list(LISTING_KEYS),
            "left",
        )
        .join(diff_counts, list(LISTING_KEYS), "left")
        .fillna({"state": "absent", "differences": 0, "unexplained": 0})
    )


def open_live_hot_tables(
    spark: SparkSession, out_dir: str
) -> tuple[StoredTable, StoredTable]:
    """Open the output tables of `stream_hot_file_results`: per-listing results and their report rows."""
    return (
        open_live_table(spark, f"{out_dir}/tables/live_hot_results", LISTING_KEYS),
        open_live_table(spark, f"{out_dir}/tables/live_hot_differences", LISTING_KEYS),
    )


def stream_hot_file_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    roots: Roots = DEFAULT_ROOTS,
) -> DataFrame:
    """Compare each HOT file with its baseline when it first appears in the output catalog.

    The stream counts the catalog rows of each listing. When a correction retracts the last of them, the listing's
    result and report rows are deleted. A new catalog row for an existing listing does not trigger another comparison.
    """
    layout = hot_layout(spark, data_dir)
    results_table, reports_table = open_live_hot_tables(
        spark, resolve_output_folder(spark, out_dir)
    )

    def compare_listings(added: DataFrame) -> None:
        candidate_folders = select_candidate_folders(added, roots)
        copies, _, read_lines = find_listed_files(
            added, data_dir, HOT, layout, LISTING_KEYS, roots, candidate_folders
        )
        findings = compare_copies(
            read_lines(copies),
            copies,
            LISTING_KEYS,
            partial(all_findings, layout=layout),
        )
        results_table.upsert(
            file_results(
                added,
                copies,
                reports_table.upsert(findings.drop("pair"), cleared=added),
            )
        )

    @short_lived_scratch(spark)
    def process_batch(listings: DataFrame) -> None:
        listings = checkpoint(listings, spark)
        added, retracted = (
            listings.filter(col("listed") == is_listed).drop("listed")
            for is_listed in (True, False)
        )
        if results_table.exists():
            added = checkpoint(
                added.join(
                    results_table.read(
                        where=build_pushdown_filter(added, ["run_date"])
                    ),
                    list(LISTING_KEYS),
                    "left_anti",
                )
            )
        if not (results_table.exists() and added.isEmpty()):
            compare_listings(added)
        if not retracted.isEmpty():
            for table in (reports_table, results_table):
                table.upsert(table.read().limit(0), cleared=retracted)

    catalog_rows = filter_hot_listings(pace.read(spark, data_dir, CATALOG))
    return run_foreach_batch(
        results_table,
        catalog_rows.groupBy(*LISTING_KEYS).agg((F.sum(WEIGHT) > 0).alias("listed")),
        process_batch,
        pace,
    )
