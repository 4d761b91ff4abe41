"""Entry point for comparing HOT or CSI settlement files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from twinledger.plans.csi.report import csi_diff_report
from twinledger.plans.files.records import CSI, HOT
from twinledger.plans.hot.report import hot_diff_report
from twinledger.scope import Scope
from twinledger.sources.roots import DEFAULT_ROOTS, Roots

REPORTS = {HOT: hot_diff_report, CSI: csi_diff_report}


def parse_file_type(text: str) -> str:
    """Parse a case-insensitive file type into 'HOT' or 'CSI'."""
    if text.upper() not in REPORTS:
        raise ValueError(
            f"{text!r} is not a file type; choose from {', '.join(REPORTS)}"
        )
    return text.upper()


def compare_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    file_type: str,
    markets: Iterable[str] | None = None,
    days: Iterable[str] | None = None,
    roots: Roots = DEFAULT_ROOTS,
) -> DataFrame:
    """Write the HOT or CSI difference reports for the given markets and days (yyyy-mm-dd), defaulting to all.

    Malformed arguments raise ``ValueError`` before any data is read.
    """
    run_report = REPORTS[parse_file_type(file_type)]
    return run_report(spark, data_dir, out_dir, Scope.parse(markets, days), roots)
