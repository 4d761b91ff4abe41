"""Parse HOT files into typed data: decoded records, and one row per ticket."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    max_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from twinledger.functions.money import from_cents, null_to_zero, total
from twinledger.functions.sql import build_in_predicate
from twinledger.functions.text import slice_chars, number
from twinledger.operators.line_order import LineOrder, transform_by_file, first_non_null
from twinledger.plans.files.records import COPY_KEYS, parse_hot_records, is_usable
from twinledger.plans.hot.sections import (
    KIND_SQL,
    SECTION_KEY,
    build_chunks,
    summarise_sections,
)
from twinledger.sinks.stored_table import overwrite_table
from twinledger.sinks.workspace import resolve_output_folder
from twinledger.sources.layouts import Layout, hot_layout
from twinledger.sources.tables import read_table

CARD_PAYMENT = "CC"

# Ticket text column -> (record type, field). Each value comes from the first record of that type.
TEXT_FIELDS = {
    "document": ("BKS24", "TDNR"),
    "trnc": ("BKS24", "TRNC"),
    "issued": ("BKS24", "DAIS"),
    "currency": ("BKS30", "CUTP"),
    "refers_to": ("BKS45", "RTDN"),
    "exchanged_for": ("BKS46", "ORIT"),
}

# Ticket amount column -> (record type, fields). Each value is summed over all records of that type.
AMOUNT_FIELDS = {
    "tdam": ("BKS30", ["TDAM"]),
    "tax_total": ("BKS30", ["TMFA1", "TMFA2", "TMFA3"]),
    "commission": ("BKS39", ["EFCO"]),
    "remittance": ("BKP84", ["REMT"]),
    "card_amount": ("BKP84", ["FPAM"]),
}


def _build_ticket_chunks(
    lines: DataFrame, order: LineOrder, layout: Layout
) -> DataFrame:
    """Build chunks with the first non-null `TEXT_FIELDS` values and the `AMOUNT_FIELDS` totals in cents.

    Records that are not needed are filtered out before the shuffle.
    """
    has_ticket_fields = build_in_predicate(
        "record_key", sorted({key for key, _ in (TEXT_FIELDS | AMOUNT_FIELDS).values()})
    )
    records = parse_hot_records(lines, layout).filter(
        f"{has_ticket_fields} or {KIND_SQL} is not null"
    )

    field_exprs = {
        name: layout.field(field, key) for name, (key, field) in TEXT_FIELDS.items()
    }
    for name, (key, fields) in AMOUNT_FIELDS.items():
        field_exprs[name] = reduce(
            add, (null_to_zero(number(layout.field(field, key))) for field in fields)
        )
    field_exprs["card_amount"] = when(
        layout.field("FPTP").startswith(CARD_PAYMENT), field_exprs["card_amount"]
    )
    records = records.withColumn("usable", is_usable(layout))
    records = records.withColumns(
        {name: when(col("usable"), value) for name, value in field_exprs.items()}
    )
    return build_chunks(records, order, list(field_exprs)).selectExpr(
        "*",
        *(f"get(array_compact(items.{name}), 0) as {name}" for name in TEXT_FIELDS),
        *(
            f"aggregate(items.{name}, 0L, (cents, more) -> cents + coalesce(more, 0)) as {name}"
            for name in AMOUNT_FIELDS
        ),
    )


def _parse_yymmdd(yymmdd: Column) -> Column:
    """Parse a YYMMDD string as a date in the years 2000 to 2099. Invalid dates become null."""
    pattern = r"\A([0-9]{2})([0-9]{2})([0-9]{2})\z"
    return when(
        yymmdd.rlike(pattern),
        regexp_replace(yymmdd, pattern, "20$1-$2-$3").try_cast("date"),
    )


def extract_file_tickets(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return one typed row per ticket that has a document record and is not replaced by a later section."""
    columns = [
        trim("document").alias("document"),
        "trnc",
        _parse_yymmdd(col("issued")).alias("issue_date"),
        slice_chars("currency", 1, 3).alias("curr_code"),
        expr(
            "nullif(trim(coalesce(refers_to, exchanged_for)), '') as related_document"
        ),
        *AMOUNT_FIELDS,
    ]

    def extract_tickets(file_lines: DataFrame, order: LineOrder) -> DataFrame:
        sections = summarise_sections(
            _build_ticket_chunks(file_lines, order, layout),
            order,
            *(first_non_null(name).alias(name) for name in TEXT_FIELDS),
            *(total(from_cents(name)).alias(name) for name in AMOUNT_FIELDS),
        )
        ticket = when(isnull("title") & isnotnull("document"), struct(*columns))
        latest_sections = sections.groupBy(*COPY_KEYS, *SECTION_KEY).agg(
            max_by(ticket, "first_line_no").alias("ticket")
        )
        return latest_sections.filter(isnotnull("ticket")).select(
            *COPY_KEYS, *SECTION_KEY, "ticket.*"
        )

    return transform_by_file(lines, extract_tickets)


def read_file_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables and apply `extract_file_tickets`."""
    return extract_file_tickets(
        read_table(spark, data_dir, "hot_lines"), hot_layout(spark, data_dir)
    )


def hot_ticket_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored table of HOT tickets, with typed dates and amounts."""
    return overwrite_table(
        read_file_tickets(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/tables/hot_tickets",
    )


def hot_decode_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every HOT record of a known type into its fields, without a shuffle."""
    layout = hot_layout(spark, data_dir)
    records = parse_hot_records(
        read_table(spark, data_dir, "hot_lines"), layout
    ).filter(layout.knows())
    return records.select(
        *COPY_KEYS, "line_no", "record_key", layout.values().alias("field_values")
    )
