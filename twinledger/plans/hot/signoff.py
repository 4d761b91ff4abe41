"""Release sign-off: summarise and sample HOT differences, and promote files to the baseline."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    least,
    length,
    lit,
    try_divide,
    when,
    xxhash64,
)

from twinledger.functions.sides import NEW, OLD, is_side
from twinledger.operators.line_order import LineOrder, transform_selected_files
from twinledger.operators.ranking import top_n_per_group
from twinledger.plans.files.records import HOT, summarise_file_presence
from twinledger.plans.hot.differences import (
    all_findings,
    compare_sections,
    field_findings,
    hot_field_diffs,
    is_unexplained,
    get_paired_records,
)
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import checkpoint, resolve_output_folder
from twinledger.sources.layouts import Layout, hot_layout
from twinledger.sources.roots import BARE_NAME_SQL
from twinledger.sources.tables import read_table

FIELD_KEY = ("record_key", "field_name")


def _pairs_and_findings(rows: DataFrame, order: LineOrder, layout: Layout) -> DataFrame:
    """Return one row per field finding, plus one row with a null field name per record pair."""
    entries = array_append(coalesce(field_findings(layout), array()), lit(None))
    pairs = get_paired_records(rows, order).select(
        "file_name", "record_key", explode(entries).alias("entry")
    )
    return pairs.select("file_name", "record_key", "entry.field_name", "entry.comment")


def hot_difference_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference rate and the number of unexplained differences for every compared field."""
    layout = hot_layout(spark, data_dir)
    counts = checkpoint(
        compare_sections(
            read_table(spark, data_dir, "hot_lines"), layout, _pairs_and_findings
        )
        .groupBy("file_name", *FIELD_KEY)
        .agg(count("*").alias("rows"), count_if(is_unexplained()).alias("unexplained"))
        .groupBy(*FIELD_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("unexplained").alias("unexplained"),
            count("*").alias("files"),
        )
    )
    pair_counts = counts.filter(isnull("field_name")).select(
        "record_key", col("rows").alias("pairs")
    )
    return (
        layout.compared_fields(spark)
        .join(pair_counts, "record_key", "left")
        .join(counts, list(FIELD_KEY), "left")
        .select(
            *FIELD_KEY,
            "pairs",
            col("rows").alias("differences"),
            "unexplained",
            "files",
        )
        .fillna(0)
        .withColumn("difference_rate", try_divide("differences", "pairs"))
    )


def known_difference_candidates(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Find each field's most frequent unexplained value changes, as candidates for known-difference rules."""
    value_columns = ["old_value", "new_value"]
    change_counts = checkpoint(
        hot_field_diffs(spark, data_dir)
        .filter(is_unexplained())
        .groupBy(*FIELD_KEY, *value_columns)
        .agg(
            count("*").alias("differences"), count_distinct("file_name").alias("files")
        )
    )
    field_totals = change_counts.groupBy(*FIELD_KEY).agg(
        F.sum("differences").alias("total")
    )
    top_changes = top_n_per_group(
        change_counts, FIELD_KEY, [desc("differences"), *value_columns], places
    ).join(field_totals, list(FIELD_KEY))
    share = col("differences") / col("total")
    return top_changes.select(
        *FIELD_KEY,
        "place",
        *value_columns,
        "differences",
        "files",
        share.alias("share"),
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of unexplained differences, stratified by field, with sampling weights.

    Rows with the smallest seeded hashes are selected, so the sample does not depend on row order.
    """
    columns = [
        "file_name",
        "old_line_no",
        "field_name",
        "record_key",
        "old_value",
        "new_value",
    ]
    unexplained = checkpoint(
        hot_field_diffs(spark, data_dir).filter(is_unexplained()).select(*columns)
    )
    strata = unexplained.groupBy(*FIELD_KEY).agg(count("*").alias("stratum_rows"))
    sort_keys = [
        xxhash64(lit(seed), "file_name", "old_line_no", "field_name"),
        "file_name",
        "old_line_no",
    ]
    sample = top_n_per_group(unexplained, FIELD_KEY, sort_keys, size).join(
        strata, list(FIELD_KEY)
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    return sample.select(*columns, "stratum_rows", weight.alias("weight"))


def decide_promotions(
    lines: DataFrame, layout: Layout, keep_all: bool = False
) -> DataFrame:
    """Return the promotion ``action`` and the number of ``unexplained`` differences for each file name.

    With ``keep_all``, an unexplained difference in a replaced section also blocks promotion.
    """
    files = checkpoint(summarise_file_presence(lines, HOT))
    compare = partial(all_findings, layout=layout, keep_all=keep_all)
    findings = transform_selected_files(lines, files.filter("old and new"), compare)
    counts = (
        findings.filter(is_unexplained())
        .groupBy("file_name")
        .agg(count("*").alias("unexplained"))
    )
    action = (
        when(~col(OLD), "added")
        .when(~col(NEW), "retained")
        .when(col("unexplained") == 0, "promoted")
        .otherwise("held")
    )
    return (
        files.join(counts, "file_name", "left")
        .fillna(0)
        .select("file_name", action.alias("action"), "unexplained")
    )


def _rename_colliding_baseline_files(
    baseline: StoredTable, lines: DataFrame, files: DataFrame
) -> None:
    """Rename baseline files whose names now collide with another file's to the qualified names used in ``lines``."""
    if files.filter(f"file_name != {BARE_NAME_SQL}").isEmpty():
        return
    name_mapping = lines.selectExpr(
        "folder", f"{BARE_NAME_SQL} as file_name", "file_name as placed"
    ).filter("placed != file_name")
    lines_to_rename = checkpoint(
        baseline.read().join(name_mapping.distinct(), ["folder", "file_name"])
    )
    if not lines_to_rename.isEmpty():
        baseline.upsert(
            lines_to_rename.drop("file_name").withColumnRenamed("placed", "file_name"),
            cleared=lines_to_rename,
        )


def baseline_promotion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_all: bool = False,
) -> DataFrame:
    """Upsert the new HOT files that have no unexplained differences into the stored baseline.

    Version 1 of the table is the original baseline. Each promotion adds a version that upserts whole files.
    """
    lines = read_table(spark, data_dir, "hot_lines")
    decisions = checkpoint(
        decide_promotions(lines, hot_layout(spark, data_dir), keep_all)
    )
    baseline = StoredTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/tables/hot_baseline",
        key=["file_name"],
    )
    if not baseline.exists():
        baseline.replace(lines.filter(is_side(OLD)))
    accepted_files = decisions.filter(col("action").isin("promoted", "added"))
    _rename_colliding_baseline_files(baseline, lines, decisions)
    baseline.upsert(
        lines.filter(is_side(NEW)).join(accepted_files, "file_name", "left_semi")
    )
    baseline_stats = (
        baseline.read()
        .groupBy("file_name")
        .agg(count("*").alias("lines"), F.sum(length("line")).alias("characters"))
    )
    return decisions.join(baseline_stats, "file_name", "right").fillna(
        {"action": "retained", "unexplained": 0}
    )
