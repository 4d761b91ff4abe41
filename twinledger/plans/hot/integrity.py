"""Integrity checks on individual HOT files, to distinguish corrupt or renamed files from real differences."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    when,
)

from twinledger.functions.money import from_cents, total
from twinledger.functions.sides import any_of
from twinledger.functions.text import (
    slice_chars,
    number,
    parse_unsigned,
    with_trimmed_record,
)
from twinledger.operators.line_order import (
    LineOrder,
    transform_by_file,
    latest,
    previous,
)
from twinledger.operators.similarity import find_similar_sets
from twinledger.plans.files.records import (
    APPENDIX,
    COPY_KEYS,
    HOT,
    summarise_file_presence,
    parse_hot_records,
    is_usable,
    filter_hot_records,
)
from twinledger.plans.hot.sections import AGENT_CODE_SQL
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.layouts import Layout, hot_layout
from twinledger.sources.tables import read_table

TOTALS_RECORD = "BOT94"

# Control total name -> (record type to sum, field to sum, field holding the stated total).
CONTROL_TOTALS = {
    "gross": ("BKS30", "TDAM", "GROS"),
    "remittance": ("BKP84", "REMT", "TREM"),
    "commission": ("BKS39", "EFCO", "TCOM"),
}


def _appendix_flag() -> Column:
    return expr(f"if(startswith(record, '{APPENDIX}'), true, null) as ended")


def check_control_totals(
    lines: DataFrame, order: LineOrder, layout: Layout
) -> DataFrame:
    """Return the agent and currency blocks whose control totals are missing or incorrect."""
    usable = is_usable(layout)
    amount_fields = {
        name: (key, field) for name, (key, field, _) in CONTROL_TOTALS.items()
    }
    amount_fields |= {
        f"stated_{name}": (TOTALS_RECORD, field)
        for name, (_, _, field) in CONTROL_TOTALS.items()
    }
    header = expr(
        f"if({AGENT_CODE_SQL} is null, null, struct(line_no as block_line_no, {AGENT_CODE_SQL} as agent_code))"
    )
    records = parse_hot_records(lines, layout).select(
        *COPY_KEYS,
        "line_no",
        _appendix_flag(),
        when(usable, header).alias("block"),
        when(
            usable, layout.field("CUTP", *(key for key, _ in amount_fields.values()))
        ).alias("cutp"),
        (col("record_key") == TOTALS_RECORD).alias("states"),
        *(
            number(layout.field(field, key)).alias(name)
            for name, (key, field) in amount_fields.items()
        ),
    )
    records = records.dropna(how="all", subset=["ended", "block", "cutp"])
    records = order.scan(
        records, ["side"], ended=latest("ended"), block=latest("block")
    )

    has_mismatch = any_of(f"{name} != stated_{name}" for name in CONTROL_TOTALS)
    block_keys = [*COPY_KEYS, "block_line_no", "cutp", "agent_code"]
    return (
        records.filter(isnull("ended") & isnotnull("block") & isnotnull("cutp"))
        .select("*", "block.*")
        .groupBy(*block_keys)
        .agg(
            bool_or("states").alias("states"),
            *(total(from_cents(name)).alias(name) for name in amount_fields),
        )
        .select(
            *block_keys,
            when(~col("states"), "no_total")
            .when(has_mismatch, "mismatch")
            .alias("problem"),
            *amount_fields,
        )
        .dropna(subset="problem")
    )


def check_integrity(lines: DataFrame, order: LineOrder) -> DataFrame:
    """Check that each copy of a file has a header, a trailer and consecutive sequence numbers."""
    sequence_digits = slice_chars("record", 4, 11)
    records = with_trimmed_record(lines).select(
        *COPY_KEYS,
        "line_no",
        slice_chars("record", 1, 3).alias("prefix"),
        _appendix_flag(),
        when(length(sequence_digits) == 8, parse_unsigned(sequence_digits)).alias(
            "number"
        ),
    )
    records = order.scan(
        records, ["side"], ended=latest("ended"), number_before=previous("number")
    )

    # Flag blank lines and the appendix instead of filtering them out, so a file without records is still listed.
    records = records.selectExpr("*", "ended is null and prefix != '' as counts")
    boundary_check_sql = "coalesce({0}(line_no) filter (where counts) = {0}(line_no) filter (where counts and {1}), false)"
    expected_number_sql = "if(prefix = 'BFH', 1, coalesce(number_before, 0) + 1)"
    file_stats = records.groupBy(*COPY_KEYS).agg(
        count_if("counts").alias("records"),
        expr(boundary_check_sql.format("min", "prefix = 'BFH'")).alias("has_header"),
        expr(boundary_check_sql.format("max", "prefix = 'BFT'")).alias("has_trailer"),
        expr("count_if(counts and number is null)").alias("unnumbered"),
        expr(f"count_if(counts and number != {expected_number_sql})").alias(
            "sequence_breaks"
        ),
    )
    return file_stats.withColumn(
        "sound", expr("has_header and has_trailer and unnumbered + sequence_breaks = 0")
    )


def hot_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the control totals of each agent block against the tickets in that block."""
    layout = hot_layout(spark, data_dir)
    lines = read_table(spark, data_dir, "hot_lines")
    return transform_by_file(
        lines, lambda file_lines, order: check_control_totals(file_lines, order, layout)
    )


def hot_file_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect HOT files that were truncated or lost lines in transfer."""
    return transform_by_file(read_table(spark, data_dir, "hot_lines"), check_integrity)


def renamed_file_candidates(
    spark: SparkSession, data_dir: str, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Match old-only HOT files to new-only files that contain a similar set of documents."""
    lines = read_table(spark, data_dir, "hot_lines")
    unmatched_files = checkpoint(
        summarise_file_presence(lines, HOT).filter("old != new")
    )
    file_documents = (
        filter_hot_records(
            lines.join(unmatched_files, "file_name", "left_semi"),
            col("record_key") == "BKS24",
        )
        .selectExpr(
            "side", "file_name as name", "trim(substr(record, 26, 14)) as member"
        )
        .filter("member != ''")
    )
    return find_similar_sets(file_documents.distinct(), threshold).toDF(
        "old_file_name", "new_file_name", "similarity"
    )
