"""Section, record and field differences between the old and new copies of a HOT file.

A difference is *known* if it has a comment identifying an intentional change.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from twinledger.functions.findings import finding_to_columns, text_struct
from twinledger.functions.sides import NEW, OLD, is_side, to_yn_flag
from twinledger.functions.sql import build_in_predicate
from twinledger.functions.text import null_to_empty
from twinledger.operators.alignment import is_leftover, is_pair
from twinledger.operators.line_order import (
    LineOrder,
    transform_selected_files,
    transform_by_file,
    group_max,
    group_min,
)
from twinledger.plans.files.records import HOT, summarise_file_presence
from twinledger.plans.hot.alignment import (
    USABLE_ITEMS,
    filter_comparable_chunks,
    record_key_from_tag,
    align_sections,
    build_chunks_with_signatures,
)
from twinledger.plans.hot.sections import SECTION_KEY, transform_by_section, is_replaced
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.layouts import Layout, hot_layout
from twinledger.sources.tables import read_table

# Known differences that the layout cannot express, with their codes: fare and name records that the
# new system omits, and an agreement reference that it extends.
DROPPED_RECORDS = ("BAR64", "BAR65")
DROPPED_RECORD_CODE = "D_HOT_3"
EXTENDED_FIELD = "CARF"
EXTENDED_FIELD_CODE = "D_HOT_69"

AIRLINE_PREFIX = "air:"

FINDING_FIELDS = ("record_key", "field_name", "old_value", "new_value", "comment")
finding_struct = partial(text_struct, FINDING_FIELDS)

Comparison = Callable[[DataFrame, LineOrder, Layout], DataFrame]


def is_unexplained() -> Column:
    """Return whether a finding is not explained by any known difference."""
    return expr("comment = ''")


def _one_sided_section_finding(layout: Layout) -> Column:
    return finding_struct(
        old_value=to_yn_flag(is_side(OLD)),
        new_value=to_yn_flag(is_side(NEW)),
        comment=when(col("sign.void"), layout.type_text("record_comment")),
    )


def unmatched_record_finding(layout: Layout) -> Column:
    """Build the finding for an alignment step that is not a pair."""
    removed = finding_struct(
        record_key="record_key",
        old_value="old.record",
        new_value="'N'",
        comment=f"if({build_in_predicate('record_key', DROPPED_RECORDS)}, '{DROPPED_RECORD_CODE}', '')",
    )
    involves_cancellation = col("sign.void") | (
        layout.type_is("check_canx") & col("old.sign.void")
    )
    added = finding_struct(
        record_key="record_key",
        old_value="'N'",
        new_value="new.record",
        comment=when(involves_cancellation, layout.type_text("record_comment")),
    )
    return (
        when(is_leftover(), _one_sided_section_finding(layout))
        .when(is_side(OLD), removed)
        .otherwise(added)
    )


def field_findings(layout: Layout) -> Column:
    """Build an array of findings for the differing fields of a pair; null or empty if there are none."""
    finding_sql = f"""
        struct(record_key, it.rule.field_name, it.old_value, it.new_value,
               case when it.rule.field_name = '{EXTENDED_FIELD}' and contains(it.new_value, trim(it.old_value))
                    then '{EXTENDED_FIELD_CODE}'
                    when it.rule.old_value != it.old_value or it.rule.new_value != it.new_value then ''
                    else coalesce(it.rule.comment, '') end as comment)"""
    return layout.differences(finding_sql)


def _add_representative_item(pieces: DataFrame, order: LineOrder) -> DataFrame:
    """Add the item that represents a one-sided section: its first cancelled record, or else its first record."""
    first_void = "if(matched, null, get(filter(items, item -> item.sign.void), 0))"
    return order.scan(pieces, SECTION_KEY, first_void=group_min(first_void)).selectExpr(
        "*",
        "if(not matched and line_no = first_line_no, coalesce(first_void, items[0]), null) as spokesman",
    )


def get_paired_records(pieces: DataFrame, order: LineOrder) -> DataFrame:
    """Return the record pairs matched by the forward scan."""
    return align_sections(filter_comparable_chunks(pieces), order).filter(is_pair())


def missing_sections(pieces: DataFrame, order: LineOrder, layout: Layout) -> DataFrame:
    """Return one finding for each section that is present on only one side."""
    unmatched = _add_representative_item(pieces.filter("not matched"), order).filter(
        "spokesman is not null"
    )
    unmatched = unmatched.selectExpr(
        "*",
        "spokesman.sign",
        f"{record_key_from_tag('spokesman.sign.tag')} as record_key",
    )
    return unmatched.select(
        *order.keys,
        *SECTION_KEY,
        finding_to_columns(_one_sided_section_finding(layout)),
    )


def extra_records(pieces: DataFrame, order: LineOrder, layout: Layout) -> DataFrame:
    """Return one finding for each record that the forward scan leaves unmatched."""
    extras = align_sections(filter_comparable_chunks(pieces), order, notable="false")
    return extras.select(
        *order.keys,
        *SECTION_KEY,
        "step",
        finding_to_columns(unmatched_record_finding(layout)),
    )


def field_differences(pieces: DataFrame, order: LineOrder, layout: Layout) -> DataFrame:
    """Return one finding for each field that differs between paired records."""
    line_numbers = (expr(f"{side}.line_no as {side}_line_no") for side in (OLD, NEW))
    changed = align_sections(
        filter_comparable_chunks(pieces), order, layout.may_differ()
    ).filter(is_pair())
    return changed.select(
        *order.keys, *SECTION_KEY, *line_numbers, inline(field_findings(layout))
    )


def _airline_claim(layout: Layout) -> Column:
    """Build an airline candidate for a pair that names one, as a struct whose maximum is the agent's last candidate.

    Replaced sections are excluded, so that keeping all sections does not reassign findings to another airline.
    """
    airline = layout.flagged_field("is_airline", "old.record")
    candidate = struct(
        "section_name", "line_no", concat(lit(AIRLINE_PREFIX), airline).alias("code")
    )
    return when(is_pair() & isnotnull(airline) & ~is_replaced(), candidate)


def _align_and_collect_findings(
    pieces: DataFrame, order: LineOrder, layout: Layout
) -> DataFrame:
    """Return the alignment steps with ``findings`` or an ``airline`` candidate, for all finding kinds in one pass.

    A one-sided section is reduced to its representative record before the scan. That record is emitted
    as a leftover, which is reported in the same way as a missing section.
    """
    pieces = _add_representative_item(pieces, order).filter(
        "matched or spokesman is not null"
    )
    pieces = pieces.withColumn(
        "items", expr(f"if(matched, {USABLE_ITEMS}, array(spokesman))")
    )
    pair_filter = f"{layout.may_differ()} or {build_in_predicate(record_key_from_tag('old.sign.tag'), layout.keys_with('is_airline'))}"
    aligned = align_sections(pieces, order, pair_filter).withColumn(
        "airline", _airline_claim(layout)
    )
    findings = when(is_pair(), field_findings(layout)).otherwise(
        array(unmatched_record_finding(layout))
    )
    kind = (
        when(is_pair(), "field")
        .when(col("matched"), "record")
        .otherwise("section")
        .alias("kind")
    )
    return aligned.select(
        *order.keys,
        *SECTION_KEY,
        "line_no",
        "matched",
        kind,
        "airline",
        findings.alias("findings"),
    )


def findings_by_kind(lines: DataFrame, order: LineOrder, layout: Layout) -> DataFrame:
    """Return the findings for files present on both sides, with a ``kind`` of 'section', 'record' or 'field'."""
    return _apply_comparison(lines, order, layout, _align_and_collect_findings).select(
        *order.keys, *SECTION_KEY, "kind", inline("findings")
    )


def all_findings(
    lines: DataFrame, order: LineOrder, layout: Layout, keep_all: bool = False
) -> DataFrame:
    """Return the missing sections, extra records and field differences of files present on both sides.

    Extra records and field differences carry the ``airline_code`` of their agent.
    """
    aligned = order.settle(
        _apply_comparison(lines, order, layout, _align_and_collect_findings, keep_all)
    )
    return order.scan(aligned, ["agent_code"], airline=group_max("airline")).selectExpr(
        *order.keys,
        "if(matched, coalesce(airline.code, ''), '') as airline_code",
        "agent_code",
        "section_name as document_number",
        "inline(findings)",
    )


def _apply_comparison(
    lines: DataFrame,
    order: LineOrder,
    layout: Layout,
    comparison: Comparison,
    keep_all: bool = False,
) -> DataFrame:
    chunks = build_chunks_with_signatures(order.place(lines), order, layout, ["record"])
    return transform_by_section(
        chunks,
        order,
        lambda df, section_order: comparison(df, section_order, layout),
        keep_all,
    )


def compare_sections(
    lines: DataFrame, layout: Layout, comparison: Comparison, keep_all: bool = False
) -> DataFrame:
    """Split all files into sections, keeping each item's ``record``, and apply a comparison to them."""
    return transform_by_file(
        lines,
        lambda df, order: _apply_comparison(df, order, layout, comparison, keep_all),
    )


def _compare_tables(
    comparison: Comparison,
    spark: SparkSession,
    data_dir: str,
    keep_all: bool = False,
    compare_all: bool = False,
) -> DataFrame:
    layout = hot_layout(spark, data_dir).comparing(all_fields=compare_all)
    return compare_sections(
        read_table(spark, data_dir, "hot_lines"), layout, comparison, keep_all
    )


def hot_missing_sections(
    spark: SparkSession, data_dir: str, keep_all: bool = False
) -> DataFrame:
    """Report the tickets and other sections missing from one of the two copies of a HOT file."""
    lines = read_table(spark, data_dir, "hot_lines")
    layout = hot_layout(spark, data_dir)

    def find_missing_sections(df: DataFrame, order: LineOrder) -> DataFrame:
        return transform_by_section(
            build_chunks_with_signatures(df, order, layout),
            order,
            partial(missing_sections, layout=layout),
            keep_all,
        )

    paired_files = checkpoint(summarise_file_presence(lines, HOT).filter("old and new"))
    return transform_selected_files(lines, paired_files, find_missing_sections).drop(
        "record_key", "field_name"
    )


def hot_extra_records(
    spark: SparkSession, data_dir: str, keep_all: bool = False
) -> DataFrame:
    """Report the records missing from one side of a matching section, with their cause if it is known."""
    return _compare_tables(extra_records, spark, data_dir, keep_all).drop("field_name")


def hot_field_diffs(
    spark: SparkSession,
    data_dir: str,
    keep_all: bool = False,
    compare_all: bool = False,
) -> DataFrame:
    """Report the fields that differ between paired records, with their cause if it is known."""
    return _compare_tables(
        field_differences, spark, data_dir, keep_all, compare_all
    ).select(
        "file_name",
        "old_line_no",
        "field_name",
        "new_line_no",
        *SECTION_KEY,
        "record_key",
        "old_value",
        "new_value",
        "comment",
    )


def _get_airline_claims(
    pieces: DataFrame, order: LineOrder, layout: Layout
) -> DataFrame:
    """Return the ``airline`` candidates of the pairs, with at least one row for every matching section.

    A chunk containing only rejected records is scanned separately, solely so that it still produces a row.
    """
    pieces = pieces.filter("matched").selectExpr("*", f"{USABLE_ITEMS} as usable")
    overrides = {
        "matched": expr("size(usable) > 0"),
        "items": expr("if(size(usable) > 0, usable, array(items[0]))"),
    }
    aligned = align_sections(pieces.withColumns(overrides), order).withColumn(
        "airline", _airline_claim(layout)
    )
    return aligned.filter("airline is not null or step = 1").select(
        *order.keys, "agent_code", "airline"
    )


def hot_airline_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine the airline under which each agent's differences in a file are reported."""
    by_agent = _compare_tables(_get_airline_claims, spark, data_dir).groupBy(
        "file_name", "agent_code"
    )
    return by_agent.agg(null_to_empty("max(airline).code").alias("airline_code"))
