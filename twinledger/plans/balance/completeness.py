"""Completeness checks that both systems contain the same tickets, ahead of any ticket-level comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    trim,
    when,
    xxhash64,
)

from twinledger.functions.money import TOTAL_TYPE, null_to_zero, total
from twinledger.functions.sides import SIDES, when_side
from twinledger.operators.reconcile import reconcile_totals
from twinledger.plans.balance.tickets import read_loaded_tickets
from twinledger.sources.journal import LOAD_KEY
from twinledger.sources.tables import read_table

# HyperLogLog sketches with 2**14 buckets have a standard error of 0.8 percent.
SKETCH_BITS = 14


def load_recency() -> Column:
    """Return the sort key for a file's loads: start time (nulls first), then sequence number."""
    return struct("start_datetime", "inputfile_log_seq")


def ticket_totals_reconcile(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = (
        "bsp_code",
        "daily_hot_date",
        "air_code",
        "trnc",
        "curr_code",
    ),
    amounts: Sequence[str] = ("tdam", "tax_total", "eff_cms_a", "bal_pay"),
) -> DataFrame:
    """Reconcile the counts and sums of loaded tickets by the given keys, without pairing tickets."""
    tickets_df = read_loaded_tickets(spark, data_dir, [*keys, *amounts])
    return reconcile_totals(tickets_df, keys, amounts, counted="tickets")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the documents that a system loaded more than once, and the overbilled amount."""
    document_keys = ["air_code", "doc_num", "trnc"]
    first_payable = min_by(null_to_zero("bal_pay"), "trans_seq")
    return (
        read_loaded_tickets(spark, data_dir, [*document_keys, "bal_pay"])
        .dropna(subset=document_keys)
        .withColumn("doc_num", trim("doc_num"))
        .groupBy("side", *document_keys)
        .agg(
            count("*").alias("tickets"),
            count_distinct("inputfile_log_seq").alias("loads"),
            F.min("trans_seq").alias("first_trans_seq"),
            (total("bal_pay") - first_payable).cast(TOTAL_TYPE).alias("excess_bal_pay"),
        )
        .filter(col("tickets") > 1)
    )


def input_file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input files loaded on only one side, or whose latest loads differ in status, bill period or ticket count."""
    tickets_df = (
        read_table(spark, data_dir, "bsd_ticket")
        .select(*LOAD_KEY, "trans_seq")
        .distinct()
    )
    loads_df = read_table(spark, data_dir, "opr_inputfile_log").dropna(
        subset="orig_filename"
    )
    load_summary = struct(
        col("file_status").alias("status"),
        col("bill_period").alias("period"),
        null_to_zero("count").alias("tickets"),
    )
    files_df = (
        loads_df.join(tickets_df.groupBy(*LOAD_KEY).count(), list(LOAD_KEY), "left")
        .groupBy("orig_filename")
        .agg(
            *(
                max_by(load_summary, when_side(side, load_recency())).alias(side)
                for side in SIDES
            )
        )
    )
    compared_fields = ("status", "period", "tickets")
    outcome = when(isnull("new"), "old_only").when(isnull("old"), "new_only")
    for field in compared_fields:
        outcome = outcome.when(
            ~col(f"old.{field}").eqNullSafe(col(f"new.{field}")), field
        )
    return files_df.select(
        "orig_filename",
        outcome.alias("outcome"),
        *(
            col(f"{side}.{field}").alias(f"{side}_{field}")
            for field in compared_fields
            for side in SIDES
        ),
    ).dropna(subset="outcome")


def approx_document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each system's distinct document and agent counts by market and day, by market and overall.

    HyperLogLog sketches are built once per market and day, then merged for the coarser rollup levels.
    """
    rollup_keys = ["bsp_code", "daily_hot_date"]
    hash_exprs = {
        "documents": when(
            isnotnull("air_code") & isnotnull("doc_num"),
            xxhash64("air_code", "doc_num"),
        ),
        "agents": when(isnotnull("agent_code"), xxhash64("agent_code")),
    }
    sketches = {
        f"{side}_{name}": hll_sketch_agg(when_side(side, expr), SKETCH_BITS)
        for name, expr in hash_exprs.items()
        for side in SIDES
    }
    rollup_df = (
        read_table(spark, data_dir, "bsd_ticket")
        .dropna(subset=rollup_keys)
        .groupBy(*rollup_keys)
        .agg(*(sketch.alias(name) for name, sketch in sketches.items()))
        .rollup(*rollup_keys)
        .agg(
            (len(rollup_keys) - bit_count(grouping_id())).alias("level"),
            *(hll_union_agg(name).alias(name) for name in sketches),
        )
        .withColumn("all_documents", hll_union("old_documents", "new_documents"))
    )
    sketch_columns = (
        "old_documents",
        "new_documents",
        "all_documents",
        "old_agents",
        "new_agents",
    )
    return rollup_df.select(
        "level",
        *rollup_keys,
        *(hll_sketch_estimate(name).alias(name) for name in sketch_columns),
    )
