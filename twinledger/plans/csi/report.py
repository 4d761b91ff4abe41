"""Build the CSI difference report, from selecting files in the output catalog to writing the CSVs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    inline,
    isnotnull,
    regexp_extract,
    struct,
    when,
)

from twinledger.functions.text import null_to_empty
from twinledger.operators.alignment import is_leftover, is_pair
from twinledger.operators.line_order import LineOrder, group_max
from twinledger.plans.csi import findings
from twinledger.plans.csi.differences import (
    PAYMENT_KEYS,
    Comparison,
    compare_sections,
    is_comparable,
    match_payments,
    align_records,
)
from twinledger.plans.csi.sections import CSI_TASK_LINES, recipient_columns
from twinledger.plans.files.catalog import select_csi_outputs
from twinledger.plans.files.publish import FileReport
from twinledger.plans.files.records import CSI
from twinledger.scope import FULL_SCOPE, Scope
from twinledger.sinks.workspace import resolve_output_folder
from twinledger.sources.layouts import Layout, csi_layout
from twinledger.sources.roots import DEFAULT_ROOTS, Roots


def collect_findings(
    rows: DataFrame,
    order: LineOrder,
    layout: Layout,
    group_keys: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Align records within each group and keep the steps that have ``findings`` or a CSI date (``dated``).

    Records that already have a ``finding`` pass through the alignment unpaired, so a single pass
    produces every type of finding.
    """
    steps = align_records(
        rows.filter(is_comparable() | isnotnull("finding")),
        order,
        group_keys,
        ["finding", *carry],
    )

    unpaired_findings = array(
        coalesce("finding", findings.extra_record_finding(layout, is_leftover()))
    )
    csi_date = findings.with_text_prefix(
        layout.flagged_field("is_csidate", "new.record")
    )
    step_findings = when(is_pair(), findings.field_diff_findings(layout)).otherwise(
        unpaired_findings
    )
    return (
        steps.withColumn(
            "dated",
            when(
                is_pair() & csi_date.isNotNull(),
                struct("new.line_no", csi_date.alias("date")),
            ),
        )
        .filter(isnotnull("dated") | ~is_pair() | expr(layout.may_differ()))
        .select(
            *order.keys,
            "line_no",
            "family",
            "section_path",
            "dated",
            step_findings.alias("findings"),
        )
    )


def report_rows(
    lines: DataFrame, order: LineOrder, layout: Layout, comparison: Comparison
) -> DataFrame:
    """Return one row per finding, with the file's recipient and the last CSI date under the parent section path."""
    steps = order.settle(compare_sections(lines, order, layout, comparison))
    steps = steps.withColumn(
        "directory", regexp_extract("section_path", r"(?s)\A(.*)/", 1)
    )
    steps = order.scan(steps, ["directory"], dated=group_max("dated"))
    return steps.withColumns(recipient_columns()).select(
        *order.keys,
        null_to_empty("dated.date").alias("csi_date"),
        "pca",
        "airline",
        "family",
        inline("findings"),
    )


def _compare_by_document(
    rows: DataFrame, order: LineOrder, layout: Layout
) -> DataFrame:
    return collect_findings(match_payments(rows, order), order, layout, PAYMENT_KEYS)


CSI_REPORT = FileReport(
    output_group=CSI,
    load_layout=csi_layout,
    select_outputs=select_csi_outputs,
    compare=partial(report_rows, comparison=_compare_by_document),
    sort_by=("file_name", "document_number", "record_name", "field_name"),
    task_lines=CSI_TASK_LINES,
)


def csi_diff_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = FULL_SCOPE,
    roots: Roots = DEFAULT_ROOTS,
    compare_all: bool = False,
) -> DataFrame:
    """Compare the CSI files for each market and day with their baselines, and write the reports.

    Each row reports a missing file, a missing payment, an extra record or a differing field. Records that
    cannot be compared go to the quarantine table, and a file of neither family is treated as missing.
    ``compare_all`` also compares the fields that the layout excludes, such as sequence numbers.
    """
    return CSI_REPORT.publish(
        spark,
        data_dir,
        resolve_output_folder(spark, out_dir),
        scope,
        roots,
        compare_all=compare_all,
    )
