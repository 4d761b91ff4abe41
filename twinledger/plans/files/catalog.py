"""Select the files to compare from the new system's output catalog and match them to their baselines."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    isnotnull,
    lit,
    struct,
)

from twinledger.functions.sides import (
    NEW,
    OLD,
    SIDES,
    is_side,
    when_side,
    own_side_col,
    to_yn_flag,
)
from twinledger.operators.line_order import (
    LineOrder,
    Transform,
    transform_selected_files,
)
from twinledger.plans.files.records import (
    CSI,
    HOT,
    LINE_TABLES,
    summarise_file_presence,
)
from twinledger.scope import FULL_SCOPE, MARKET_DAY, Scope
from twinledger.sources.journal import CATALOG
from twinledger.sources.line_store import LineStore, Selection, in_folders
from twinledger.sources.roots import DEFAULT_ROOTS, Roots
from twinledger.sources.tables import filter_by_source_table, read_table

# Catalog entries in the HOT output group that are not HOT files: text copies and one fixed file name.
TEXT_COPY_PATTERN = r"(?i)\.txt"
NON_HOT_FILE_MARKER = "MIAGTXNASD"

LISTING_KEYS = (*MARKET_DAY, "path")
COPY_PAIR_KEYS = ("file_name", "pair")

# Joining on file name fans each line out to every pair with that name. This many matches cost as much as one line.
PAIRS_PER_LINE = 16


def with_listing(catalog: DataFrame) -> DataFrame:
    """Add ``run_date`` and ``path`` columns to the output catalog."""
    path = concat_ws("", "location", "distributed_name")
    return catalog.withColumns(
        {"run_date": col("create_date").cast("date"), "path": path}
    )


def _filter_delivered(catalog: DataFrame, output_group: str, scope: Scope) -> DataFrame:
    is_completed = (col("output_group") == output_group) & (
        col("status") == "COMPLETED"
    )
    in_scope = (
        isnotnull("bsp_code")
        & isnotnull("create_date")
        & scope.covers(moment="create_date")
    )
    return with_listing(
        catalog.filter(is_completed & (col("file_size") > 0) & in_scope)
    )


def filter_hot_listings(catalog: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Filter the catalog to delivered HOT files. Also accepts a streaming DataFrame."""
    name = col("distributed_name")
    return _filter_delivered(catalog, HOT, scope).filter(
        ~name.rlike(TEXT_COPY_PATTERN) & (name != NON_HOT_FILE_MARKER)
    )


def get_hot_outputs(catalog: DataFrame, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Return the distinct paths of delivered HOT files per market and day."""
    return filter_hot_listings(catalog, scope).select(*LISTING_KEYS).distinct()


def get_csi_outputs(
    catalog: DataFrame, setup: DataFrame, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the paths of delivered CSI files whose card company was set up for the CSI format on the run date."""
    formats = (
        filter_by_source_table(setup, "glbpca_fmt")
        .filter(col("file_format") == CSI)
        .select("glbpca_fmt_seq")
    )
    periods = filter_by_source_table(setup, "pca_fmt").select(
        "pca_seq", "glbpca_fmt_seq", "effective_from", "effective_to"
    )
    companies = filter_by_source_table(setup, "pca").select(
        "pca_seq", col("bsp_code").alias("market"), "pca_code"
    )
    recipients = companies.join(
        periods.join(formats, "glbpca_fmt_seq", "left_semi"), "pca_seq"
    )
    join_condition = (
        (col("bsp_code") == col("market"))
        & (col("parti_code") == col("pca_code"))
        & col("run_date").between(
            col("effective_from"), coalesce("effective_to", "run_date")
        )
    )
    delivered = _filter_delivered(catalog, CSI, scope).join(
        recipients, join_condition, "left_semi"
    )
    return delivered.select(*MARKET_DAY, "path").distinct()


def select_candidate_folders(
    outputs: DataFrame, roots: Roots = DEFAULT_ROOTS
) -> Selection:
    """Build a filter for the folders of ``outputs`` and their baselines, to avoid scanning other days' files."""
    paths = outputs.select(
        explode(array("path", roots.baseline_path("path"))).alias("path")
    )
    ancestors_sql = "explode(transform(split(path, '/'), (part, depth) -> substring_index(path, '/', depth) || '/'))"
    return in_folders(paths.selectExpr(f"{ancestors_sql} as folder").distinct())


def find_copies(
    outputs: DataFrame,
    present_files: DataFrame,
    keys: Sequence[str],
    roots: Roots = DEFAULT_ROOTS,
) -> DataFrame:
    """Match output and baseline paths to ``present_files``, and pair old and new copies within each ``keys`` group.

    Copies are paired by file name, or by path when one side has several files with that name. The result includes:

    - ``old``, ``new``: whether each copy was found.
    - ``old_folder``, ``new_folder``: where each copy was found.
    - ``pair``: a hash of the two folders.
    - ``contents``: the two digests concatenated.
    - ``unequal``: true if both copies exist and their digests differ or are unknown.
    - ``compared``: true for exactly one listing of each unequal pair.
    - ``count``: the estimated cost, in lines, of comparing all unequal pairs with this file name.
    """
    path_by_side = create_map(lit(OLD), roots.baseline_path("path"), lit(NEW), "path")
    expected = outputs.select(
        *LISTING_KEYS, explode(path_by_side).alias("side", "copy_path")
    )
    matched = expected.join(
        present_files.withColumn("copy_path", concat("folder", "file_name")),
        ["side", "copy_path"],
    )
    copies = (
        F.max(when_side(side, struct("folder", "count", "digest"))).alias(side)
        for side in SIDES
    )
    by_path = (
        matched.repartition("file_name")
        .groupBy(*LISTING_KEYS, "file_name")
        .agg(*copies)
    )

    name_window = f"partition by {', '.join(keys)}, file_name"
    is_unambiguous = " and ".join(
        f"min({side}) over ({name_window}) <=> max({side}) over ({name_window})"
        for side in SIDES
    )
    # Two spellings of a path can share a baseline. Don't report it as unmatched if either has a new copy.
    fallback_new_copy = f"if(old is null, null, max(new) over ({name_window}, old))"
    paired = by_path.selectExpr(
        *keys,
        "file_name",
        f"if({is_unambiguous}, max(old) over ({name_window}), old) as old_copy",
        f"if({is_unambiguous}, max(new) over ({name_window}), coalesce(new, {fallback_new_copy})) as new_copy",
    ).distinct()

    is_first_listing = f"row_number() over (partition by file_name, old_copy, new_copy order by {', '.join(keys)}) = 1"
    is_unequal = "old_copy is not null and new_copy is not null and (old_copy.digest = new_copy.digest) is not true"
    line_count, pair_count = (
        f"sum(if(compared, {size}, 0)) over (partition by file_name)"
        for size in ("old_copy.count + new_copy.count", 1)
    )
    return paired.selectExpr(
        "*",
        f"{is_unequal} as unequal",
        f"{is_unequal} and {is_first_listing} as compared",
    ).selectExpr(
        *keys,
        "file_name",
        *(f"{side}_copy is not null as {side}" for side in SIDES),
        *(f"{side}_copy.folder as {side}_folder" for side in SIDES),
        "xxhash64(old_copy.folder, new_copy.folder) as pair",
        "old_copy.digest || new_copy.digest as contents",
        "unequal",
        "compared",
        f"{line_count} * ({pair_count} div {PAIRS_PER_LINE} + 1) as count",
    )


def each_copy(copies: DataFrame) -> DataFrame:
    """Explode the output of `find_copies` to one row per ``side``, with that copy's ``folder``."""
    folder_by_side = create_map(lit(OLD), "old_folder", lit(NEW), "new_folder")
    return copies.select("*", explode(folder_by_side).alias("side", "folder"))


def compare_copies(
    lines: DataFrame,
    copies: DataFrame,
    listing_keys: Sequence[str],
    compare: Transform,
    task_lines: float = math.inf,
) -> DataFrame:
    """Compare the paired files and return the report rows, including their ``pair``.

    ``copies`` is the checkpointed output of `find_copies`. Each pair is compared once and reported for each of its
    listings. See `transform_by_file` for ``task_lines``.
    """

    def compare_pairs(pair_lines: DataFrame, order: LineOrder) -> DataFrame:
        return compare(
            pair_lines.filter(own_side_col("folder") == col("folder")).select(
                *lines.columns, "pair"
            ),
            order,
        )

    pairs = copies.filter("compared").select(
        *COPY_PAIR_KEYS, "old_folder", "new_folder", "count"
    )
    diffs = transform_selected_files(
        lines,
        pairs,
        compare_pairs,
        COPY_PAIR_KEYS,
        narrow=each_copy,
        task_lines=task_lines,
    )
    listing_diffs = diffs.join(
        copies.select(*listing_keys, *COPY_PAIR_KEYS), list(COPY_PAIR_KEYS)
    )
    return with_missing_files(
        listing_diffs.select(*listing_keys, *diffs.columns),
        copies,
        [*listing_keys, *COPY_PAIR_KEYS],
    )


def presence_flags() -> list[Column]:
    """Return ``old_value`` and ``new_value`` columns with 'Y' or 'N' for whether each side has the file."""
    return [to_yn_flag(side).alias(f"{side}_value") for side in SIDES]


def with_missing_files(
    report: DataFrame, files: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append a report row for each file that exists on only one side, with only its keys and presence flags set."""
    missing = files.filter("old != new").select(*keys, *presence_flags())
    blank_columns = {
        name: lit("") for name in report.columns if name not in missing.columns
    }
    return report.unionByName(missing.withColumns(blank_columns))


def select_hot_outputs(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """List the HOT files that the new system delivered, by market and day."""
    return get_hot_outputs(
        read_table(spark, data_dir, CATALOG, scope.has_day("day")), scope
    )


def select_csi_outputs(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """List the files that the new system delivered to card companies in the CSI format."""
    catalog = read_table(spark, data_dir, CATALOG, scope.has_day("day"))
    return get_csi_outputs(catalog, read_table(spark, data_dir, "ref_setup"), scope)


def pair_with_baseline(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = FULL_SCOPE,
    roots: Roots = DEFAULT_ROOTS,
) -> DataFrame:
    """Return each selected output with its baseline path and flags for whether the old and new copies exist."""
    listing_keys = [*MARKET_DAY, "path"]

    def pair_outputs(output_group: str, outputs: DataFrame) -> DataFrame:
        lines = LineStore(spark, data_dir, LINE_TABLES[output_group]).read()
        paired = outputs.withColumn("baseline_path", roots.baseline_path("path"))
        for side, path_col in ((OLD, "baseline_path"), (NEW, "path")):
            existing_paths = (
                lines.filter(is_side(side))
                .select(concat("folder", "file_name").alias(path_col))
                .distinct()
            )
            paired = paired.join(
                existing_paths.withColumn(f"has_{side}", lit(True)), path_col, "left"
            )
        group_col = lit(output_group).alias("output_group")
        return paired.select(
            group_col, *listing_keys, "baseline_path", "has_old", "has_new"
        ).fillna(False)

    hot = pair_outputs(HOT, select_hot_outputs(spark, data_dir, scope))
    return hot.unionByName(
        pair_outputs(CSI, select_csi_outputs(spark, data_dir, scope))
    )


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files that only one system produced. CSI files with no known family are treated as absent."""
    hot, csi = (
        summarise_file_presence(read_table(spark, data_dir, table), output_group)
        .filter("old != new")
        .select(lit(output_group).alias("output_group"), "file_name", *presence_flags())
        for output_group, table in LINE_TABLES.items()
    )
    return hot.union(csi)
