"""Build the daily difference report for one file type, from catalog outputs to CSV files."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from twinledger.concurrency import run_concurrently
from twinledger.functions.sides import NEW, OLD, is_side
from twinledger.operators.line_order import LineOrder
from twinledger.plans.files.catalog import (
    COPY_PAIR_KEYS,
    compare_copies,
    each_copy,
    select_candidate_folders,
)
from twinledger.plans.files.listed import find_in_lines, find_listed_files
from twinledger.plans.files.records import LINE_TABLES
from twinledger.scope import FULL_SCOPE, MARKET_DAY, Scope
from twinledger.sinks.reports import ReportFolder
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import ScratchTable, short_lived_scratch
from twinledger.sources.layouts import Layout
from twinledger.sources.line_store import FILE_KEY, LineStore, everywhere
from twinledger.sources.roots import BARE_NAME_SQL, Roots


def with_difference_counts(
    differences: DataFrame, copies: DataFrame, listing_keys: Sequence[str]
) -> DataFrame:
    """Add a ``differences`` column to `find_copies` rows, counting their rows in `FileReport.differences`."""
    counts = differences.groupBy(*listing_keys, *COPY_PAIR_KEYS).agg(
        count("*").alias("differences")
    )
    return copies.join(counts, [*listing_keys, *COPY_PAIR_KEYS], "left").fillna(
        {"differences": 0}
    )


@dataclass(frozen=True)
class FileReport:
    """The report pipeline shared by HOT and CSI files, configured with the steps specific to each type."""

    output_group: str
    load_layout: Callable[[SparkSession, str], Layout]
    select_outputs: Callable[[SparkSession, str, Scope], DataFrame]
    compare: Callable[[DataFrame, LineOrder, Layout], DataFrame]
    sort_by: tuple[str, ...]
    task_lines: float = math.inf

    def differences(
        self,
        lines: DataFrame,
        copies: DataFrame,
        listing_keys: Sequence[str],
        layout: Layout,
    ) -> DataFrame:
        """Run `compare_copies` and materialise the result, releasing intermediate scratch tables immediately."""
        result_table = ScratchTable(lines.sparkSession)
        compare = partial(self.compare, layout=layout)
        with short_lived_scratch(lines.sparkSession):
            return result_table.append(
                compare_copies(lines, copies, listing_keys, compare, self.task_lines)
            )

    def publish(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        scope: Scope,
        roots: Roots,
        market_days: DataFrame | None = None,
        baseline: str | None = None,
        counts: StoredTable | None = None,
        compare_all: bool = False,
    ) -> DataFrame:
        """Overwrite the reports and quarantined records for ``market_days`` and return the report rows.

        ``market_days`` defaults to every market and day in scope that has outputs or an existing report. If
        ``baseline`` is given, the stored table at that path is used instead of the old files. If ``counts`` is given,
        the difference count for each compared ``contents`` value is upserted into it. ``compare_all`` also compares
        the fields that the layout excludes. An invalid layout raises `LayoutError` before anything is written.
        """
        layout = self.load_layout(spark, data_dir).comparing(all_fields=compare_all)
        file_type = self.output_group.lower()
        report_folder = ReportFolder(f"{out_dir}/reports/{file_type}")
        outputs = self.select_outputs(spark, data_dir, scope)
        if market_days is None:
            market_days = report_folder.due_in(scope, outputs)
        else:
            outputs = outputs.join(market_days, list(MARKET_DAY), "left_semi")
        folder_filter = (
            everywhere
            if scope == FULL_SCOPE
            else select_candidate_folders(outputs, roots)
        )
        if baseline:
            old_side_columns = {
                "side": lit(OLD),
                "folder": roots.baseline_path("folder"),
                "file_name": expr(BARE_NAME_SQL),
            }
            new_lines = (
                LineStore(spark, data_dir, LINE_TABLES[self.output_group])
                .read(folder_filter)
                .filter(is_side(NEW))
            )
            lines = new_lines.unionByName(
                StoredTable(spark, baseline).read().withColumns(old_side_columns)
            )
            listed_files = find_in_lines(
                outputs, lines, self.output_group, layout, MARKET_DAY, roots
            )
        else:
            listed_files = find_listed_files(
                outputs,
                data_dir,
                self.output_group,
                layout,
                MARKET_DAY,
                roots,
                folder_filter,
            )
        copies = listed_files.copies

        def write_quarantine() -> None:
            rejects = listed_files.screening().rejects.join(
                each_copy(copies).select(*FILE_KEY, *MARKET_DAY), list(FILE_KEY)
            )
            StoredTable(
                spark, f"{out_dir}/tables/{file_type}_quarantine", key=MARKET_DAY
            ).upsert(rejects, cleared=market_days)

        def write_report() -> DataFrame:
            differences = self.differences(
                listed_files.lines_of(copies), copies, MARKET_DAY, layout
            )
            report_folder.write(
                differences.drop("pair"), market_days, self.sort_by, header=True
            )
            if counts:
                pair_counts = with_difference_counts(
                    differences,
                    copies.filter("compared and contents is not null"),
                    MARKET_DAY,
                )
                counts.upsert(
                    pair_counts.selectExpr(
                        f"'{layout.digest}' as layout", "contents", "differences"
                    ).distinct()
                )
            return differences.drop("pair")

        return run_concurrently(
            spark, report=write_report, quarantine=write_quarantine
        )["report"]
