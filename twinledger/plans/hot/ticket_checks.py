"""Ticket-level checks on HOT files: cancellations, moved tickets, reconciliations and related documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)

from twinledger.functions.money import TOTAL_TYPE, total
from twinledger.functions.sides import SIDES, when_side, negate_if_new
from twinledger.functions.text import parse_unsigned
from twinledger.operators.components import connected_components
from twinledger.operators.lookup import join_summary
from twinledger.plans.balance.tickets import read_loaded_tickets
from twinledger.plans.csi.payments import csi_payments
from twinledger.plans.hot.sections import SECTION_KEY
from twinledger.plans.hot.tickets import read_file_tickets
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.layouts import CANCELLED


def _pivot_by_side(tickets: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ticket section, with a struct of ``columns`` for each side (null if that side is missing)."""
    values = struct(*columns)
    return tickets.groupBy("file_name", *SECTION_KEY).agg(
        *(F.max(when_side(side, values)).alias(side) for side in SIDES)
    )


def _diff(name: str) -> Column:
    return (
        (col(f"old.{name}") - col(f"new.{name}")).cast(TOTAL_TYPE).alias(f"{name}_diff")
    )


def hot_cancellation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tickets cancelled by only one system, with the resulting amount differences."""
    old_cancelled, new_cancelled = (col(f"{side}.trnc") == CANCELLED for side in SIDES)
    tickets = _pivot_by_side(
        read_file_tickets(spark, data_dir), "trnc", "tdam", "remittance"
    )
    return tickets.filter(old_cancelled != new_cancelled).select(
        "file_name",
        *SECTION_KEY,
        when(new_cancelled, "cancelled").otherwise("revived").alias("change"),
        *(col(f"{side}.trnc").alias(f"{side}_trnc") for side in SIDES),
        _diff("tdam"),
        _diff("remittance"),
    )


def hot_moved_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets that are unmatched on both sides only because they moved to another agent or file."""
    tickets = _pivot_by_side(
        read_file_tickets(spark, data_dir), "file_name", "agent_code", "trnc", "tdam"
    )
    unmatched = checkpoint(
        tickets.filter("section_name != '' and (old is null or new is null)").select(
            "section_name", coalesce("old.trnc", "new.trnc").alias("trnc"), *SIDES
        )
    )
    old_only, new_only = (
        unmatched.select("section_name", "trnc", side).filter(isnotnull(side))
        for side in SIDES
    )
    return old_only.join(new_only, ["section_name", "trnc"]).select(
        "section_name",
        *(
            col(f"{side}.{name}").alias(f"{side}_{name}")
            for side in SIDES
            for name in ("file_name", "agent_code")
        ),
        "trnc",
        when(col("old.file_name") == col("new.file_name"), "agent")
        .otherwise("file")
        .alias("moved"),
        _diff("tdam"),
    )


def hot_vs_ticket_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ticket counts and amounts between each system's HOT files and the tickets it loaded."""
    file_tickets = read_file_tickets(spark, data_dir).selectExpr(
        "side", "document", "trnc", "tdam", "'file' as source"
    )
    table_tickets = (
        read_loaded_tickets(spark, data_dir, ["air_code", "doc_num", "trnc", "tdam"])
        .dropna(subset=["air_code", "doc_num", "trnc"])
        .select(
            "side",
            concat(trim("air_code"), trim("doc_num")),
            "trnc",
            "tdam",
            lit("table"),
        )
    )
    source_conditions = {name: col("source") == name for name in ("file", "table")}
    aggregates = {
        **{
            f"{name}_tickets": count_if(condition)
            for name, condition in source_conditions.items()
        },
        **{
            f"{name}_tdam": total(when(condition, col("tdam")))
            for name, condition in source_conditions.items()
        },
    }
    problem = (
        when(col("file_tickets") == 0, "not_in_file")
        .when(col("table_tickets") == 0, "not_in_table")
        .when(col("file_tickets") != col("table_tickets"), "count")
        .when(col("file_tdam") != col("table_tdam"), "amount")
    )
    return (
        file_tickets.union(table_tickets)
        .groupBy("side", "document", "trnc")
        .agg(*(value.alias(name) for name, value in aggregates.items()))
        .select("side", "document", "trnc", problem.alias("problem"), *aggregates)
        .dropna(subset="problem")
    )


def card_payments_hot_vs_csi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the card amount per document that each system reports to airlines (HOT) and card companies (CSI)."""
    hot_amounts = read_file_tickets(spark, data_dir).select(
        "side",
        parse_unsigned("document").alias("document"),
        col("card_amount").alias("amount"),
        lit("hot").alias("source"),
    )
    csi_amounts = csi_payments(spark, data_dir).select(
        "side", "document", "amount", lit("csi")
    )
    in_hot = col("source") == "hot"
    problem = (
        when(~bool_or(in_hot), "not_in_hot")
        .when(bool_and(in_hot), "not_in_csi")
        .otherwise("amount")
    )
    return (
        hot_amounts.union(csi_amounts)
        .filter(col("document") != 0)
        .groupBy("side", "document")
        .agg(
            problem.alias("problem"),
            total(when(in_hot, col("amount"))).alias("hot_amount"),
            total(when(~in_hot, col("amount"))).alias("csi_amount"),
        )
        .withColumn("diff", (col("hot_amount") - col("csi_amount")).cast(TOTAL_TYPE))
        .filter(col("diff") != 0)
    )


def document_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by exchanges, refunds and memos into connected components, and count changed members."""
    tickets = checkpoint(
        read_file_tickets(spark, data_dir).select(
            "side", "document", "related_document", "tdam", "commission"
        )
    )
    edges = tickets.select(
        col("document").alias("src"), col("related_document").alias("dst")
    ).dropna()
    component_labels = connected_components(edges).withColumnRenamed("node", "document")

    linked_documents = edges.select(
        explode(array("src", "dst")).alias("document"), lit(True).alias("linked")
    )
    changed = (total(negate_if_new("tdam")) != 0) | (
        total(negate_if_new("commission")) != 0
    )
    members = checkpoint(
        tickets.unionByName(linked_documents, allowMissingColumns=True)
        .groupBy("document")
        .agg(bool_or("linked").alias("linked"), changed.alias("changed"))
        .filter("linked")
        .join(component_labels, "document", "left")
        .select(
            "document", "changed", coalesce("component", "document").alias("component")
        )
    )
    families = members.groupBy("component").agg(
        F.min("document").alias("family"),
        count("*").alias("family_size"),
        count_if("changed").alias("family_changed"),
    )
    return join_summary(members, families, ["component"]).select(
        "document", "family", "family_size", "changed", "family_changed"
    )
