"""The HOT difference report pipeline, from reading the output catalog to writing the CSV files."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from twinledger.plans.files.catalog import select_hot_outputs
from twinledger.plans.files.publish import FileReport
from twinledger.plans.files.records import HOT
from twinledger.plans.hot.differences import all_findings
from twinledger.scope import FULL_SCOPE, Scope
from twinledger.sinks.workspace import resolve_output_folder
from twinledger.sources.layouts import hot_layout
from twinledger.sources.roots import DEFAULT_ROOTS, Roots

HOT_REPORT = FileReport(
    output_group=HOT,
    load_layout=hot_layout,
    select_outputs=select_hot_outputs,
    compare=all_findings,
    sort_by=("file_name", "agent_code", "document_number", "record_key", "field_name"),
)


def hot_diff_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = FULL_SCOPE,
    roots: Roots = DEFAULT_ROOTS,
    baseline: str | None = None,
    keep_all: bool = False,
    compare_all: bool = False,
) -> DataFrame:
    """Compare the HOT files for each market and day with their baselines, and write the reports.

    Each row is a missing file, a missing section, an extra record or a differing field. Records that
    cannot be compared go to the quarantine table, and a listed file missing from both sides is ignored.
    ``baseline`` is a table written by `baseline_promotion`, used in place of the old system's files.

    ``keep_all`` also compares sections replaced by a later one with the same name. ``compare_all`` also
    compares fields that the layout excludes, such as sequence numbers. Both only add rows to the report.
    """
    report = replace(HOT_REPORT, compare=partial(all_findings, keep_all=keep_all))
    out_dir = resolve_output_folder(spark, out_dir)
    return report.publish(
        spark,
        data_dir,
        out_dir,
        scope,
        roots,
        baseline=baseline,
        compare_all=compare_all,
    )
