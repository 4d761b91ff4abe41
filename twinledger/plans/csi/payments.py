"""Group the detail records of CSI sections into card payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, struct, trim, when

from twinledger.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    parse_amount,
    null_to_zero,
    total,
)
from twinledger.functions.sides import SIDES, other_side_col, own_side_col
from twinledger.functions.text import number, parse_unsigned
from twinledger.operators.line_order import (
    ChunkedWindowFunction,
    LineOrder,
    transform_by_file,
    group_count,
    group_max,
    group_min,
    tally,
    upcoming,
)
from twinledger.plans.csi.sections import (
    CSI_TASK_LINES,
    transform_by_section,
    scan_with_family,
)
from twinledger.plans.files.records import (
    CAP,
    COPY_KEYS,
    DISH,
    parse_csi_records,
    is_usable,
)
from twinledger.sources.layouts import Layout, csi_layout
from twinledger.sources.tables import read_table

# Sentinel payment and document number for records that do not belong to a payment.
OUTSIDE_PAYMENT = -1

BATCH_TRAILERS = {CAP: "TBT", DISH: "CBT"}


def is_in_payment() -> Column:
    """Return whether a record from `with_payments` belongs to a payment."""
    return expr(f"document != {OUTSIDE_PAYMENT}")


def with_payments(rows: DataFrame, order: LineOrder, layout: Layout) -> DataFrame:
    """Add payment-level columns to records that have been assigned to sections.

    Adds ``usable``, ``document``, ``first_line_no``, ``last_key``, ``records`` and ``opens_payment``.
    ``occurrence`` numbers the payments that share a document number within a section, and ``rivals``
    is the count of such payments on the other side.
    """
    rows = rows.withColumn("record_key", expr(layout.record_key)).withColumn(
        "usable", is_usable(layout)
    )
    is_payment_record = col("usable") & layout.type_is("in_group")
    rows = order.scan(
        rows,
        ["side", "section_path"],
        payment=tally(is_payment_record & layout.type_is("group_end")),
    )
    rows = rows.withColumn(
        "payment", when(is_payment_record, col("payment")).otherwise(OUTSIDE_PAYMENT)
    )

    docnum = layout.flagged_field("is_docnum")
    rows = order.scan(
        rows,
        ["side", "section_path", "payment"],
        first_line_no=group_min("line_no"),
        last=group_max("struct(line_no, record_key)"),
        docnum=group_max(
            when(docnum.isNotNull(), struct("line_no", docnum.alias("text")))
        ),
        records=group_count(),
    )
    has_payment = col("payment") != OUTSIDE_PAYMENT
    rows = rows.withColumns(
        {
            "document": when(
                has_payment, null_to_zero(parse_unsigned(trim("docnum.text")))
            ).otherwise(OUTSIDE_PAYMENT),
            "last_key": col("last.record_key"),
            "opens_payment": has_payment & (col("line_no") == col("first_line_no")),
        }
    ).drop("payment", "last", "docnum")

    count_exprs = {
        f"{side}_{suffix}": window_fn(f"opens_payment and side = '{side}'")
        for side in SIDES
        for suffix, window_fn in (("so_far", tally), ("payments", group_count))
    }
    rows = order.scan(rows, ["section_path", "document"], **count_exprs)
    return rows.withColumns(
        {"occurrence": own_side_col("so_far"), "rivals": other_side_col("payments")}
    ).drop(*count_exprs)


def csi_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the card payments in the CSI files, each with its document number and amount."""
    layout = csi_layout(spark, data_dir)

    def extract_payments(rows: DataFrame, order: LineOrder) -> DataFrame:
        return (
            with_payments(rows, order, layout)
            .filter("opens_payment")
            .select(
                *COPY_KEYS,
                "first_line_no",
                "section_path",
                "document",
                "occurrence",
                col("record_key").alias("first_key"),
                "last_key",
                "records",
                parse_amount(layout.field("FPAM"))
                .try_cast(AMOUNT_TYPE)
                .alias("amount"),
            )
        )

    lines = read_table(spark, data_dir, "csi_lines")
    return transform_by_file(
        lines,
        lambda file_lines, order: transform_by_section(
            file_lines, order, extract_payments
        ),
        CSI_TASK_LINES,
    )


def check_batch_totals(lines: DataFrame, order: LineOrder, layout: Layout) -> DataFrame:
    """Return one row per batch trailer, comparing its control totals with the batch's payment records."""

    def next_trailer_line_no(family: str) -> ChunkedWindowFunction:
        is_trailer = is_usable(layout.in_format(family)) & (
            col("record_key") == BATCH_TRAILERS[family]
        )
        return upcoming(when(is_trailer, col("line_no")))

    records = parse_csi_records(order.place(lines))
    rows = scan_with_family(
        records,
        order,
        cap_trailer=next_trailer_line_no(CAP),
        dish_trailer=next_trailer_line_no(DISH),
    )
    rows = rows.selectExpr(
        "*", f"if(family = '{CAP}', cap_trailer, dish_trailer) as trailer"
    )
    is_batch_trailer = expr("line_no = trailer")
    is_payment = expr("record_key = 'CBR'")
    rows = rows.filter(is_batch_trailer | (is_payment & is_usable(layout)))
    batches = (
        rows.dropna(subset="trailer")
        .groupBy(*COPY_KEYS, col("trailer").alias("line_no"))
        .agg(
            count_if(is_payment).alias("payments"),
            total(when(is_payment, parse_amount(layout.field("FPAM")))).alias("amount"),
            F.max(when(is_batch_trailer, number(layout.field("PCNT")))).alias(
                "stated_payments"
            ),
            F.max(when(is_batch_trailer, parse_amount(layout.field("TOTL"))))
            .cast(TOTAL_TYPE)
            .alias("stated_amount"),
        )
    )
    return batches.withColumn(
        "balanced", expr("payments <=> stated_payments and amount <=> stated_amount")
    )


def csi_batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the count and total in every CSI batch trailer against the payments in its batch."""
    layout = csi_layout(spark, data_dir)
    lines = read_table(spark, data_dir, "csi_lines")
    return transform_by_file(
        lines, lambda file_lines, order: check_batch_totals(file_lines, order, layout)
    )
