"""Quarantine records that cannot be compared instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from twinledger.functions.text import with_trimmed_record
from twinledger.operators.lookup import join_summary
from twinledger.plans.files.records import (
    APPENDIX,
    COPY_KEYS,
    CSI,
    FAMILY_DETECTION_SQL,
    FAMILY_HEADERS,
    HOT,
    NO_FAMILY,
    STANDARD_KEYS,
    first_line_number_columns,
    is_usable,
    reject_reason,
)
from twinledger.sinks.stored_table import overwrite_table
from twinledger.sinks.workspace import checkpoint, resolve_output_folder
from twinledger.sources.layouts import Layout, csi_layout, hot_layout
from twinledger.sources.tables import read_table

# Per-record SQL expressions that are summed into file metrics. Sums are order-independent, so a file of any size can
# be digested without shuffling its lines. Including the line number in each hash keeps the digest order-sensitive.
RECORD_HASH = "if(record = '', null, binary(sha2(line_no || ' ' || record, 256)))"
# Reduce each quarter of the hash to 32 bits so its sum fits in a bigint. Wider values need slow decimal arithmetic.
HASH_WORDS = {
    f"word_{i}": f"if(hash is null, null, hash(substr(hash, {16 * i + 1}, 16)))"
    for i in range(4)
}
FILE_METRICS = {
    "records": "int(record != '')",
    "characters": "length(record)",
    **HASH_WORDS,
}
DIGEST = f"sha2(concat_ws(' ', {', '.join(FILE_METRICS)}), 256)"


class ScreeningResult(NamedTuple):
    """Per-file statistics (``files``) and rejected records (``rejects``).

    Each file has a line ``count`` and an ``is_present`` flag, which is false only for CSI files with no known family.
    When screened with ``measured=True``, it also has ``records`` and ``characters`` counts and a ``digest`` of its
    records and their line numbers.
    """

    files: DataFrame
    rejects: DataFrame

    @property
    def present(self) -> DataFrame:
        """The files that count as present for reporting."""
        return self.files.filter("is_present")


def screen(
    lines: DataFrame,
    output_group: str,
    layout: Layout | None,
    copy: Sequence[str] = (*COPY_KEYS, "folder"),
    measured: bool = False,
) -> ScreeningResult:
    """Collect per-file statistics and find records that are too short or have an unknown key, in a single scan.

    Only records that fail the precheck keep their own row in the aggregation. Whether they are rejected is decided
    afterwards, as it depends on where the HOT file's appendix starts or on the CSI file's family. Without a layout,
    no records are rejected.
    """
    key_sql = layout.record_key if layout else STANDARD_KEYS[output_group]
    records = with_trimmed_record(lines).selectExpr("*", f"{key_sql} as record_key")
    if output_group == HOT:
        min_exprs = {
            "appendix_at": when(col("record").startswith(APPENDIX), col("line_no"))
        }
    else:
        min_exprs = first_line_number_columns(col("record_key"))
    sum_exprs = {"count": "1"}
    if measured:
        records, sum_exprs = (
            records.selectExpr("*", f"{RECORD_HASH} as hash"),
            sum_exprs | FILE_METRICS,
        )
    fails_precheck = (col("record") != "") & ~_passes_precheck(output_group, layout)
    candidate_columns = (
        when(fails_precheck, col(name)).alias(name)
        for name in ("line_no", "record_key", "record")
    )
    summary = checkpoint(
        records.groupBy(*copy, *candidate_columns).agg(
            *(expr(f"sum({value}) as {name}") for name, value in sum_exprs.items()),
            *(F.min(line_no).alias(name) for name, line_no in min_exprs.items()),
        )
    )
    files = summary.groupBy(*copy).agg(
        *(expr(f"sum({name}) as {name}") for name in sum_exprs),
        *(F.min(name).alias(name) for name in min_exprs),
    )
    if output_group == CSI:
        files = files.selectExpr(
            "*",
            f"{FAMILY_DETECTION_SQL} as family",
            f"family != '{NO_FAMILY}' as is_present",
        )
    else:
        files = files.withColumn("is_present", lit(True))

    rejects = join_summary(
        summary.filter("record is not null").drop(*sum_exprs, *min_exprs),
        files.filter("is_present"),
        copy,
    )
    if output_group == HOT:
        rejects = rejects.filter("appendix_at is null or line_no < appendix_at")
    reason = reject_reason(layout) if layout else lit(None).cast("string")
    rejects = rejects.withColumns({"output_group": lit(output_group), "reason": reason})
    rejects = rejects.dropna(subset="reason").select(
        "output_group", *copy, "line_no", "record_key", "reason", "record"
    )
    metric_exprs = (
        ("records", "characters", f"{DIGEST} as digest")
        if measured
        else ("string(null) as digest",)
    )
    return ScreeningResult(
        files.selectExpr(*copy, "count", "is_present", *metric_exprs), rejects
    )


def _passes_precheck(output_group: str, layout: Layout | None) -> Column:
    if not layout:
        return lit(True)
    return (
        is_usable(layout)
        if output_group == HOT
        else layout.knows_in_all(FAMILY_HEADERS) & ~layout.is_short()
    )


def reject_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the quarantine table with all HOT and CSI records that cannot be compared."""
    hot = screen(
        read_table(spark, data_dir, "hot_lines"),
        HOT,
        hot_layout(spark, data_dir),
        COPY_KEYS,
    )
    csi = screen(
        read_table(spark, data_dir, "csi_lines"),
        CSI,
        csi_layout(spark, data_dir),
        COPY_KEYS,
    )
    return overwrite_table(
        hot.rejects.unionByName(csi.rejects),
        f"{resolve_output_folder(spark, out_dir)}/tables/quarantine",
    )
