"""Comparison of two replays, to identify the fixes and regressions in a new build of the system."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from twinledger.concurrency import run_concurrently
from twinledger.operators.line_order import transform_selected_files
from twinledger.operators.lookup import join_summary
from twinledger.plans.files.records import HOT, summarise_file_presence
from twinledger.plans.hot.differences import findings_by_kind, is_unexplained
from twinledger.plans.hot.sections import SECTION_KEY
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.layouts import Layout, hot_layout
from twinledger.sources.line_store import LineStore

# Identifies a difference across replays. Values and line numbers are excluded because they vary between runs.
DIFFERENCE_KEY = ("file_name", *SECTION_KEY, "kind", "record_key", "field_name")


def compare_replays(earlier: DataFrame, later: DataFrame, layout: Layout) -> DataFrame:
    """Return the finding counts in each replay and a ``status`` for each `DIFFERENCE_KEY` in their HOT lines.

    The status is 'fixed', 'introduced' or 'persisting', or 'not_compared' if a replay lacks a copy of the file.
    """

    def analyse_replay(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        paired_files = checkpoint(
            summarise_file_presence(lines, HOT)
            .filter("old and new")
            .select("file_name", "count")
        )
        return paired_files.select("file_name"), transform_selected_files(
            lines, paired_files, partial(findings_by_kind, layout=layout)
        )

    results = run_concurrently(
        earlier.sparkSession,
        earlier=partial(analyse_replay, earlier),
        later=partial(analyse_replay, later),
    )
    replay_names = sorted(results)
    common_files = DataFrame.intersect(
        *(files for files, _ in results.values())
    ).withColumn("in_both", lit(True))
    findings = DataFrame.union(
        *(df.withColumn("replay", lit(name)) for name, (_, df) in results.items())
    )
    counts = findings.groupBy(*DIFFERENCE_KEY).agg(
        *(
            count_if(col("replay") == name).alias(f"{name}_rows")
            for name in replay_names
        ),
        *(
            count_if((col("replay") == name) & is_unexplained()).alias(
                f"{name}_unexplained"
            )
            for name in replay_names
        ),
    )
    status_sql = """case when in_both is null then 'not_compared' when later_rows = 0 then 'fixed'
                     when earlier_rows = 0 then 'introduced' else 'persisting' end as status"""
    flagged_counts = join_summary(counts, common_files, ["file_name"], "left")
    return flagged_counts.selectExpr(
        *DIFFERENCE_KEY, status_sql, *counts.columns[len(DIFFERENCE_KEY) :]
    )


def replay_difference_delta(
    spark: SparkSession,
    data_dir: str,
    earlier: str = "hot_lines",
    later: str = "hot_trial_lines",
) -> DataFrame:
    """Classify HOT differences as fixed, introduced or persisting in a later replay.

    ``earlier`` and ``later`` can name any two line tables in the data folder.
    """
    replays = (
        LineStore(spark, data_dir, table).read_by_name() for table in (earlier, later)
    )
    return compare_replays(*replays, hot_layout(spark, data_dir))
