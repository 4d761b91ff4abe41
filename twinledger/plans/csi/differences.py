"""Compare the old and new copies of a CSI file at payment, record and field level.

Payments are matched by document number, regardless of their position in the section. Records are then
aligned within each pair of payments, and among the headers and trailers of each pair of sections.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, inline, lit, when

from twinledger.functions.findings import finding_to_columns
from twinledger.functions.sides import SIDES, is_side, when_side, other_side_col
from twinledger.functions.sql import build_in_predicate
from twinledger.operators.alignment import (
    align_lists,
    is_leftover,
    is_pair,
    taken,
    with_item_fields,
)
from twinledger.operators.line_order import LineOrder, transform_by_file, group_max
from twinledger.plans.csi import findings
from twinledger.plans.csi.payments import is_in_payment, with_payments
from twinledger.plans.csi.sections import CSI_TASK_LINES, transform_by_section
from twinledger.plans.files.records import COPY_KEYS, CSI, FAMILY_HEADERS, STANDARD_KEYS
from twinledger.sources.layouts import Layout, csi_layout
from twinledger.sources.tables import read_table

PAYMENT_KEYS = ("section_path", "document", "occurrence")

Comparison = Callable[[DataFrame, LineOrder, Layout], DataFrame]


def match_payments(rows: DataFrame, order: LineOrder) -> DataFrame:
    """Add a ``matched`` flag: whether the record's payment exists on the other side.

    Records outside a payment are matched on their section instead. The first record of each unmatched
    payment gets a missing-payment ``finding``.
    """
    max_document_exprs = {
        f"{side}_greatest": group_max(when_side(side, "document")) for side in SIDES
    }
    is_matched = when(is_in_payment(), col("occurrence") <= col("rivals")).otherwise(
        other_side_col("greatest").isNotNull()
    )
    is_skipped = coalesce(other_side_col("greatest") > col("document"), lit(False))
    missing_finding = findings.missing_payment_finding(
        is_skipped, concat_ws("-", "record_key", "last_key")
    )
    rows = order.scan(rows, ["section_path"], **max_document_exprs)
    return rows.withColumns(
        {
            "matched": is_matched,
            "finding": when(col("opens_payment") & ~is_matched, missing_finding),
        }
    )


def is_comparable() -> Column:
    """Return whether a record from `match_payments` is eligible for alignment."""
    return col("matched") & col("usable")


def align_records(
    rows: DataFrame,
    order: LineOrder,
    group_keys: Sequence[str],
    extra_columns: Sequence[str] = (),
    notable: str | None = None,
) -> DataFrame:
    """Align records by record key using `align_lists`, adding the consumed record's columns to each step."""
    fields = ["line_no", "family", "record_key", "record", *extra_columns]
    item_rows = rows.selectExpr(
        "*",
        f"array(struct({', '.join(fields)}, struct(record_key as tag) as sign)) as items",
    )
    return with_item_fields(align_lists(item_rows, order, group_keys, notable), *fields)


def _build_alignment_steps(
    rows: DataFrame, order: LineOrder, notable: str | None = None
) -> DataFrame:
    steps = align_records(
        match_payments(rows, order).filter(is_comparable()),
        order,
        PAYMENT_KEYS,
        notable=notable,
    )
    return steps.withColumns(
        {f"{side}_line_no": taken(side)["line_no"] for side in SIDES}
    )


def compare_sections(
    lines: DataFrame, order: LineOrder, layout: Layout, comparison: Comparison
) -> DataFrame:
    """Split files into sections and payments, and apply ``comparison`` to their records."""
    return transform_by_section(
        lines,
        order,
        lambda rows, section_order: comparison(
            with_payments(rows, section_order, layout), section_order, layout
        ),
    )


def _compare_tables(
    comparison: Comparison, spark: SparkSession, data_dir: str
) -> DataFrame:
    compare = partial(
        compare_sections, layout=csi_layout(spark, data_dir), comparison=comparison
    )
    return transform_by_file(
        read_table(spark, data_dir, "csi_lines"), compare, CSI_TASK_LINES
    )


def missing_payments(lines: DataFrame, order: LineOrder, layout: Layout) -> DataFrame:
    """Return one finding per payment missing from the other side, for files present on both sides."""

    def select_unmatched_payments_and_headers(
        rows: DataFrame, section_order: LineOrder, _: Layout
    ) -> DataFrame:
        is_header = build_in_predicate(STANDARD_KEYS[CSI], FAMILY_HEADERS.values())
        filtered = match_payments(rows, section_order).filter(
            f"(opens_payment and not matched) or {is_header}"
        )
        return filtered.select(*COPY_KEYS, "line_no", "section_path", "finding")

    # Every copy starts with a header, so this small subset is enough to determine which sides have the file.
    rows = order.settle(
        compare_sections(lines, order, layout, select_unmatched_payments_and_headers)
    )
    rows = order.scan(rows, [], **{side: group_max(is_side(side)) for side in SIDES})
    finding_rows = rows.filter("old and new and finding is not null")
    return finding_rows.selectExpr(
        *COPY_KEYS, "line_no as first_line_no", "section_path", "finding.*"
    ).drop("field_name")


def csi_missing_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the card payments that appear in only one of the two copies of a CSI file."""
    find_missing_payments = partial(
        missing_payments, layout=csi_layout(spark, data_dir)
    )
    return transform_by_file(
        read_table(spark, data_dir, "csi_lines"), find_missing_payments, CSI_TASK_LINES
    )


def csi_align_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the records of matching payments, and the headers and trailers of matching sections."""

    def select_aligned_records(
        rows: DataFrame, order: LineOrder, _: Layout
    ) -> DataFrame:
        document = when(is_in_payment(), col("document")).alias("document")
        return _build_alignment_steps(rows, order).select(
            "file_name",
            "old_line_no",
            "new_line_no",
            "section_path",
            document,
            "status",
            "record_key",
        )

    return _compare_tables(select_aligned_records, spark, data_dir)


def csi_extra_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records that appear on only one side of a matching payment or section."""

    def find_extra_records(
        rows: DataFrame, order: LineOrder, layout: Layout
    ) -> DataFrame:
        finding_columns = finding_to_columns(
            findings.extra_record_finding(layout, is_leftover())
        )
        return _build_alignment_steps(rows, order, notable="false").select(
            *COPY_KEYS, "line_no", "section_path", finding_columns
        )

    return _compare_tables(find_extra_records, spark, data_dir).drop(
        "document_number", "field_name"
    )


def csi_field_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that differ between paired CSI records, with the cause where known."""

    def find_field_diffs(
        rows: DataFrame, order: LineOrder, layout: Layout
    ) -> DataFrame:
        finding_columns = inline(findings.field_diff_findings(layout))
        candidate_pairs = _build_alignment_steps(
            rows, order, layout.may_differ()
        ).filter(is_pair())
        return candidate_pairs.select(
            "file_name", "old_line_no", "new_line_no", "section_path", finding_columns
        )

    return _compare_tables(find_field_diffs, spark, data_dir).select(
        "file_name",
        "old_line_no",
        "field_name",
        "new_line_no",
        "section_path",
        "record_name",
        "document_number",
        "old_value",
        "new_value",
        "error_type",
        "error_description",
    )
