"""Analysis of reconciliation breaks, where the two systems bill different amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    least,
    row_number,
    to_json,
    trim,
    when,
)

from twinledger.functions.money import TOTAL_TYPE, total
from twinledger.functions.sides import SIDES, when_side, negate_if_new
from twinledger.operators.components import connected_components
from twinledger.plans.balance.tickets import read_loaded_tickets
from twinledger.plans.billing.reports import MARKET_PERIOD_KEYS
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.tables import filter_by_source_table, read_table

BOOK_KEYS = (*MARKET_PERIOD_KEYS, "curr_code")
PARTY_COLUMNS = ("air_code", "agent_code")

# Each of these three statistics tables should sum to the total billed amount.
BILLED_SOURCES = {
    "summary_billed": "settle_summary",
    "detail_billed": "settle_detail",
    "remit_billed": "remit_summary",
}


def filter_required_codes(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column, and trim the required columns that are in `PARTY_COLUMNS`."""
    trimmed_columns = {
        name: trim(name) for name in PARTY_COLUMNS if name in required_columns
    }
    return df.dropna(subset=list(required_columns)).withColumns(trimmed_columns)


def find_breaks(postings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null key combinations whose billed totals differ, with old minus new in ``diff``."""
    diffs_df = (
        filter_required_codes(postings_df, keys)
        .groupBy(*keys)
        .agg(total(negate_if_new("billed_amount")).alias("diff"))
    )
    return diffs_df.filter(col("diff") != 0)


def cluster_breaks(breaks_df: DataFrame) -> DataFrame:
    """Add a ``cluster`` label shared by breaks connected through airlines or agents within the same `BOOK_KEYS`.

    Only airlines are graph nodes: each agent adds edges from its airlines to the one with the lowest code.
    """
    agent_keys = [*BOOK_KEYS, "agent_code"]
    min_airline_df = breaks_df.groupBy(*agent_keys).agg(
        F.min("air_code").alias("first_airline")
    )
    src, dst = (
        to_json(array(*BOOK_KEYS, name)) for name in ("air_code", "first_airline")
    )
    components_df = connected_components(
        breaks_df.join(min_airline_df, agent_keys).select(
            src.alias("src"), dst.alias("dst")
        )
    )
    labelled_df = breaks_df.withColumn("node", src).join(components_df, "node", "left")
    return labelled_df.select(
        *breaks_df.columns, coalesce("component", "node").alias("cluster")
    )


def billing_cross_foot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each system's airline summaries, details and remittances sum to the same billed total."""
    postings_df = filter_by_source_table(
        read_table(spark, data_dir, "sta_billing"), *BILLED_SOURCES.values()
    )
    totals_df = postings_df.groupBy("side", *BOOK_KEYS).agg(
        *(
            total(when(col("source_table") == source, col("billed_amount"))).alias(name)
            for name, source in BILLED_SOURCES.items()
        )
    )
    spread = (greatest(*BILLED_SOURCES) - least(*BILLED_SOURCES)).cast(TOTAL_TYPE)
    return totals_df.withColumns({"spread": spread, "balanced": spread == 0})


def billing_diff_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net and gross differences at each level from currency to airline, so offsetting breaks stay visible."""
    rollup_keys = ("curr_code", *MARKET_PERIOD_KEYS, "air_code")
    postings_df = filter_by_source_table(
        read_table(spark, data_dir, "sta_billing"), "settle_detail"
    )
    agent_totals_df = (
        filter_required_codes(postings_df, rollup_keys)
        .groupBy(*rollup_keys, "agent_code")
        .agg(
            *(
                total(when_side(side, "billed_amount")).alias(f"{side}_billed")
                for side in SIDES
            )
        )
    )
    diff = col("old_billed") - col("new_billed")
    metrics = {
        "old_billed": total("old_billed"),
        "new_billed": total("new_billed"),
        "net_diff": total(diff),
        "gross_diff": total(F.abs(diff)),
        "cells": count("*"),
        "broken_cells": count_if(diff != 0),
    }
    rollup_df = agent_totals_df.groupingSets(
        [rollup_keys[:depth] for depth in range(1, len(rollup_keys) + 1)], *rollup_keys
    ).agg(
        (len(rollup_keys) - bit_count(grouping_id())).alias("level"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    return rollup_df.select("level", *rollup_keys, *metrics)


def billing_break_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive periods in which an agent's remittance differs. A streak netting to 0 is a timing difference."""
    periods_df = (
        filter_by_source_table(read_table(spark, data_dir, "ref_setup"), "billperiod")
        .select(*MARKET_PERIOD_KEYS)
        .dropna()
        .distinct()
        .withColumn(
            "period_no",
            row_number().over(Window.partitionBy("bsp_code").orderBy("bill_period")),
        )
    )
    postings_df = filter_by_source_table(
        read_table(spark, data_dir, "sta_billing"), "remit_summary"
    )
    breaks_df = find_breaks(postings_df, [*BOOK_KEYS, "agent_code"]).join(
        periods_df, list(MARKET_PERIOD_KEYS)
    )

    # An account has at most one break per period, which bounds the size of each window partition.
    account_keys = ["bsp_code", "agent_code", "curr_code"]
    streak_id = col("period_no") - row_number().over(
        Window.partitionBy(*account_keys).orderBy("period_no")
    )
    return (
        breaks_df.withColumn("streak", streak_id)
        .groupBy(*account_keys, "streak")
        .agg(
            F.min("bill_period").alias("first_period"),
            F.max("bill_period").alias("last_period"),
            count("*").alias("periods"),
            total("diff").alias("net_diff"),
        )
        .drop("streak")
        .withColumn("timing_only", col("net_diff") == 0)
    )


def billing_break_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each break into the amount explained by ticket differences and the remainder introduced in billing."""
    group_keys = [*MARKET_PERIOD_KEYS, *PARTY_COLUMNS, "curr_code"]
    postings_df = filter_by_source_table(
        read_table(spark, data_dir, "sta_billing"), "settle_detail"
    )
    tickets_df = read_loaded_tickets(
        spark,
        data_dir,
        ["bsp_code", *PARTY_COLUMNS, "curr_code", "reject_flag", "bal_pay"],
    )
    tickets_df = tickets_df.filter(~col("reject_flag").eqNullSafe("Y"))
    amounts_df = postings_df.select("side", *group_keys, "billed_amount").unionByName(
        tickets_df.select("side", *group_keys, "bal_pay"), allowMissingColumns=True
    )
    return (
        filter_required_codes(amounts_df, group_keys)
        .groupBy(*group_keys)
        .agg(
            total(negate_if_new("billed_amount")).alias("billing_diff"),
            total(negate_if_new("bal_pay")).alias("ticket_diff"),
        )
        .filter((col("billing_diff") != 0) | (col("ticket_diff") != 0))
        .withColumn(
            "unexplained", (col("billing_diff") - col("ticket_diff")).cast(TOTAL_TYPE)
        )
    )


def billing_break_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster breaks that share airlines or agents. A cluster netting to 0 only reallocates amounts between parties."""
    postings_df = filter_by_source_table(
        read_table(spark, data_dir, "sta_billing"), "settle_detail"
    )
    breaks_df = checkpoint(find_breaks(postings_df, [*BOOK_KEYS, *PARTY_COLUMNS]))
    return (
        cluster_breaks(breaks_df)
        .groupBy(*BOOK_KEYS, "cluster")
        .agg(
            F.min("air_code").alias("first_air_code"),
            count("*").alias("breaks"),
            count_distinct("air_code").alias("airlines"),
            count_distinct("agent_code").alias("agents"),
            total("diff").alias("net_diff"),
            total(F.abs("diff")).alias("gross_diff"),
        )
        .drop("cluster")
    )
