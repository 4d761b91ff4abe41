"""Import settlement files. The file-level metadata that reports need is computed once, at import time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from twinledger.functions.sides import NEW, OLD
from twinledger.plans.files.quarantine import screen
from twinledger.plans.files.records import CSI, HOT, LINE_TABLES
from twinledger.sinks.workspace import exists, short_lived_scratch
from twinledger.sources.charsets import UTF8, Charset
from twinledger.sources.layout_xml import LayoutError
from twinledger.sources.layouts import Layout, csi_layout, hot_layout
from twinledger.sources.line_store import LineStore
from twinledger.sources.roots import DEFAULT_ROOTS, Roots
from twinledger.sources.schemas import LINES_SCHEMA
from twinledger.sources.tables import open_snapshot_table
from twinledger.sources.text_files import Tree, list_trees, read_text_files


def import_lines(
    lines_df: DataFrame, data_dir: str, table_name: str, roots: Roots = DEFAULT_ROOTS
) -> None:
    """Upsert complete files into a lines table, keyed by side and path. The input is scanned twice.

    Each file is stored with its size, its digest and the records rejected under the current layout. If no layout exists
    yet, or its record types change later, the reports validate the file themselves.
    """
    spark = lines_df.sparkSession
    output_group = CSI if table_name == LINE_TABLES[CSI] else HOT
    lines_df = lines_df.to(StructType.fromDDL(f"{LINES_SCHEMA}, undecodable binary"))
    layout = _try_load_layout(spark, data_dir, output_group)
    with short_lived_scratch(spark):
        validation_result = screen(lines_df, output_group, layout, measured=True)
        rules = lit(layout.screening_rules if layout else "")
        files_df = validation_result.files.withColumns(
            {"place": roots.place(), "rules": rules}
        )
        LineStore(spark, data_dir, table_name).add(
            lines_df, files_df, validation_result.rejects
        )


def import_trees(
    spark: SparkSession,
    old_root: str,
    new_root: str,
    data_dir: str,
    output_group: str,
    charset: Charset = UTF8,
) -> None:
    """Import the HOT or CSI files under the old and new roots. Raises ``FileNotFoundError`` if either is missing."""
    old_tree = Tree(old_root, OLD)
    new_tree = Tree(new_root, NEW)
    with short_lived_scratch(spark):
        lines_df = read_text_files(list_trees(spark, [old_tree, new_tree]), charset)
        import_lines(
            lines_df,
            data_dir,
            LINE_TABLES[output_group],
            Roots(new_tree.stored_root(spark), old_tree.stored_root(spark)),
        )


def _try_load_layout(
    spark: SparkSession, data_dir: str, output_group: str
) -> Layout | None:
    if not (
        open_snapshot_table(spark, data_dir, "layout_files").exists()
        or exists(spark, f"{data_dir}/layout_files.parquet")
    ):
        return None
    try:
        return (hot_layout if output_group == HOT else csi_layout)(spark, data_dir)
    except LayoutError:
        return None
