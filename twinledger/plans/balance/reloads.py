"""Upserts into the current tickets table, where a file's latest load replaces its earlier loads.

Alongside the tickets, the table stores one marker row (non-null ``receipt``) per applied load. Each batch
therefore updates both in a single write, and late-arriving or duplicate loads can be detected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct

from twinledger.operators.batches import split_into_batches
from twinledger.operators.lookup import build_pushdown_filter, join_summary
from twinledger.plans.balance.completeness import load_recency
from twinledger.plans.balance.tickets import filter_ticket_loads
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import checkpoint, resolve_output_folder
from twinledger.sources.journal import LOAD_KEY
from twinledger.sources.tables import read_table

FILE_KEYS = ("side", "orig_filename")
RECEIPT_COLUMNS = (*FILE_KEYS, "inputfile_log_seq", "start_datetime")


def open_ticket_store(spark: SparkSession, path: str) -> StoredTable:
    """Open the table. A file's tickets share one key; marker rows are also keyed by the load number in ``receipt``."""
    return StoredTable(spark, path, key=[*FILE_KEYS, "receipt"])


def apply_loads(store: StoredTable, loads_df: DataFrame, tickets_df: DataFrame) -> None:
    """Upsert one batch of loads. Tickets are written only for loads that become the latest for their file."""
    incoming_df = (
        filter_ticket_loads(loads_df)
        .dropna(subset="orig_filename")
        .select(*RECEIPT_COLUMNS)
    )
    applied_df = (
        store.read().dropna(subset="receipt").select(*RECEIPT_COLUMNS)
        if store.exists()
        else incoming_df.limit(0)
    )
    unapplied_df = incoming_df.join(applied_df, list(LOAD_KEY), "left_anti")
    latest_loads_df = checkpoint(
        unapplied_df.withColumn("fresh", lit(True))
        .unionByName(
            applied_df.join(incoming_df, list(FILE_KEYS), "left_semi"),
            allowMissingColumns=True,
        )
        .groupBy(*FILE_KEYS)
        .agg(
            max_by(struct("inputfile_log_seq", "fresh"), load_recency()).alias("latest")
        )
        .filter("latest.fresh")
        .select(*FILE_KEYS, "latest.inputfile_log_seq")
    )
    markers_df = unapplied_df.withColumn("receipt", col("inputfile_log_seq"))
    current_df = (
        tickets_df.filter(build_pushdown_filter(latest_loads_df, LOAD_KEY))
        .distinct()
        .join(latest_loads_df, list(LOAD_KEY))
    )
    replaced_keys_df = latest_loads_df.withColumn("receipt", lit(None))
    store.upsert(
        current_df.unionByName(markers_df, allowMissingColumns=True),
        cleared=replaced_keys_df,
    )


def read_current_tickets(store: StoredTable) -> DataFrame:
    """Return the stored tickets, with the number of loads applied for each ticket's file in ``loads``."""
    df = store.read()
    load_counts_df = (
        df.dropna(subset="receipt").groupBy(*FILE_KEYS).agg(count("*").alias("loads"))
    )
    return join_summary(
        df.filter(isnull("receipt")).drop("receipt", "start_datetime"),
        load_counts_df,
        FILE_KEYS,
    )


def ticket_reload_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert all completed loads into the current tickets table, keeping only the latest load of each file."""
    store = open_ticket_store(
        spark, f"{resolve_output_folder(spark, out_dir)}/tables/current_tickets"
    )
    tickets_df = read_table(spark, data_dir, "bsd_ticket")
    for loads_df in split_into_batches(
        read_table(spark, data_dir, "opr_inputfile_log"), "inputfile_log_seq", batches
    ):
        apply_loads(store, loads_df, tickets_df)
    return read_current_tickets(store).select(
        "side",
        "trans_seq",
        "orig_filename",
        "inputfile_log_seq",
        "doc_num",
        "trnc",
        "bal_pay",
        "loads",
    )
