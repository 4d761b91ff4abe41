"""Import and compare the two systems' daily output incrementally, without reprocessing earlier days.

In addition to its `catalog` rows, a delivery has up to four directory trees of text files: ``hot/old``, ``hot/new``,
``csi/old`` and ``csi/new``. Within its tree, each file is stored under the full path it had on the source system. A
folder named ``%2F`` encodes a double slash in that path.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, regexp_replace

from twinledger.concurrency import run_concurrently
from twinledger.functions.sides import NEW, OLD, SIDES, is_side
from twinledger.operators.ranking import top_n_per_group
from twinledger.plans.csi.report import CSI_REPORT
from twinledger.plans.files.catalog import (
    LISTING_KEYS,
    select_candidate_folders,
    with_listing,
)
from twinledger.plans.files.listed import find_listed_files
from twinledger.plans.files.publish import FileReport, with_difference_counts
from twinledger.plans.files.records import LINE_TABLES
from twinledger.plans.hot.report import HOT_REPORT
from twinledger.plans.imports.catalog import (
    Delivery,
    get_delivery_scope,
    import_catalog,
    select_latest_deliveries,
)
from twinledger.plans.imports.files import import_lines
from twinledger.scope import FULL_SCOPE, Scope
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import checkpoint, exists, short_lived_scratch
from twinledger.sources.charsets import UTF8, Charset
from twinledger.sources.journal import CATALOG
from twinledger.sources.line_store import FILE_KEY, LineStore
from twinledger.sources.roots import DEFAULT_ROOTS, Roots
from twinledger.sources.tables import read_table
from twinledger.sources.text_files import Tree, list_trees, read_text_files

ENCODED_SLASH = "%2F"
FILE_REPORTS = {"hot": HOT_REPORT, "csi": CSI_REPORT}


def import_deliveries(
    spark: SparkSession,
    folders: Sequence[str],
    data_dir: str,
    out_dir: str,
    roots: Roots = DEFAULT_ROOTS,
    charset: Charset = UTF8,
) -> Scope:
    """Import deliveries into ``data_dir``, write the HOT and CSI reports for their days, and return those days.

    ``data_dir`` must contain ``layout_files`` and ``ref_setup``. Files are stored before the catalog rows that
    reference them, so a stream reading the catalog can find them. Superseded versions of a day are skipped, and listings
    withdrawn by a correction are removed from the reports. An interrupted import is safe to rerun.
    """
    for report in FILE_REPORTS.values():
        report.load_layout(spark, data_dir)
    deliveries = [Delivery.at(spark, folder) for folder in folders]
    scope = get_delivery_scope(spark, deliveries)
    latest_deliveries = select_latest_deliveries(spark, deliveries, data_dir)

    @short_lived_scratch(spark)
    def import_files(file_type: str) -> None:
        lines_df = read_text_files(
            _list_delivered_files(spark, latest_deliveries, file_type), charset
        )
        import_lines(
            lines_df, data_dir, LINE_TABLES[FILE_REPORTS[file_type].output_group], roots
        )

    @short_lived_scratch(spark)
    def publish_report(report: FileReport) -> None:
        report.publish(
            spark,
            data_dir,
            out_dir,
            scope,
            roots,
            counts=_open_counts_table(report, spark, data_dir),
        )

    run_concurrently(
        spark,
        **{file_type: partial(import_files, file_type) for file_type in FILE_REPORTS},
    )
    import_catalog(spark, latest_deliveries, data_dir)
    run_concurrently(
        spark,
        **{
            file_type: partial(publish_report, report)
            for file_type, report in FILE_REPORTS.items()
        },
    )
    return scope


def summarise_deliveries(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    roots: Roots = DEFAULT_ROOTS,
) -> DataFrame:
    """Return the catalog row count, old and new sizes, and difference count for each listed HOT and CSI file.

    Sizes are null for a missing copy. All metrics are precomputed at import time; a file is read only if its current
    contents have not been compared under the current layout.
    """
    tasks = {
        file_type: partial(_summarise_report, report, spark, data_dir, scope, roots)
        for file_type, report in FILE_REPORTS.items()
    }
    files_df = DataFrame.unionByName(*run_concurrently(spark, **tasks).values())
    join_keys = ["output_group", *LISTING_KEYS]
    catalog_df = read_table(spark, data_dir, CATALOG, scope.has_day("day")).filter(
        scope.covers(moment="create_date")
    )
    listing_counts_df = (
        with_listing(catalog_df).groupBy(*join_keys).agg(count("*").alias("listings"))
    )
    size_cols = (
        f"{side}_{metric}" for metric in ("records", "characters") for side in SIDES
    )
    return files_df.join(listing_counts_df, join_keys).select(
        *join_keys, "listings", *size_cols, "differences"
    )


def _list_delivered_files(
    spark: SparkSession, deliveries: Sequence[Delivery], file_type: str
) -> DataFrame:
    """List the delivered files of one type, deduplicated by keeping each file from the last delivery that has it."""
    trees = (
        Tree(f"{delivery.folder}/{file_type}/{side}", side, stands_for="")
        for delivery in deliveries
        for side in SIDES
    )
    files_df = list_trees(spark, [tree for tree in trees if exists(spark, tree.root)])
    files_df = files_df.withColumn(
        "folder", regexp_replace("folder", f"(?<=/){ENCODED_SLASH}(?=/)", "")
    )
    return checkpoint(top_n_per_group(files_df, FILE_KEY, [desc("tree")], 1))


def _open_counts_table(
    report: FileReport, spark: SparkSession, data_dir: str
) -> StoredTable:
    store = LineStore(spark, data_dir, LINE_TABLES[report.output_group])
    return StoredTable(spark, f"{store.path}/differences", key=["layout", "contents"])


def _summarise_report(
    report: FileReport, spark: SparkSession, data_dir: str, scope: Scope, roots: Roots
) -> DataFrame:
    outputs_df = checkpoint(report.select_outputs(spark, data_dir, scope))
    layout = report.load_layout(spark, data_dir)
    candidate_folders = select_candidate_folders(outputs_df, roots)
    listed_files = find_listed_files(
        outputs_df,
        data_dir,
        report.output_group,
        layout,
        LISTING_KEYS,
        roots,
        candidate_folders,
        measured=True,
    )

    copies_df = listed_files.copies
    counts_table = _open_counts_table(report, spark, data_dir)
    if counts_table.exists():
        copies_df = copies_df.join(
            counts_table.read(where=col("layout") == layout.digest).drop("layout"),
            "contents",
            "left",
        )
    else:
        copies_df = copies_df.withColumn("differences", lit(None).cast("long"))
    copies_df = checkpoint(
        copies_df.withColumn(
            "differences", expr("if(unequal, differences, int(old != new))")
        )
    )
    counts_df = copies_df.select(*LISTING_KEYS, "differences")
    uncounted_df = copies_df.filter("differences is null").drop("differences")
    if not uncounted_df.isEmpty():
        differences_df = report.differences(
            listed_files.lines_of(uncounted_df), uncounted_df, LISTING_KEYS, layout
        )
        counts_df = counts_df.union(
            with_difference_counts(differences_df, uncounted_df, LISTING_KEYS).select(
                *counts_df.columns
            )
        )
    counts_df = counts_df.groupBy(*LISTING_KEYS).agg(
        F.sum("differences").alias("differences")
    )
    summary_df = outputs_df.join(counts_df, list(LISTING_KEYS), "left").fillna(0)

    for side, path in ((OLD, roots.baseline_path("path")), (NEW, col("path"))):
        sizes_df = (
            listed_files.screening()
            .files.filter(is_side(side))
            .selectExpr(
                "folder || file_name as copy_path",
                f"records as {side}_records",
                f"characters as {side}_characters",
            )
        )
        summary_df = summary_df.withColumn("copy_path", path).join(
            sizes_df, "copy_path", "left"
        )
    return summary_df.withColumn("output_group", lit(report.output_group))
