"""Detect the family of each CSI file and split the file into sections.

A *cap* file is a series of merchant batches, whose detail records precede the trailer that identifies
the merchant. A *dish* file is a hierarchy of transmissions, airline invoices and agent batches.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from twinledger.functions.sql import build_in_predicate
from twinledger.operators.line_order import (
    ChunkedWindowFunction,
    LineOrder,
    Transform,
    transform_by_file,
    running_first,
    latest,
    tally,
    upcoming,
)
from twinledger.operators.lookup import join_summary
from twinledger.plans.files.records import (
    CAP,
    COPY_KEYS,
    DISH,
    FAMILY_HEADERS,
    NO_FAMILY,
    detect_csi_families,
    parse_csi_records,
    detect_family,
    store_sections,
)
from twinledger.sinks.workspace import resolve_output_folder
from twinledger.sources.layouts import csi_layout
from twinledger.sources.roots import BARE_NAME_SQL
from twinledger.sources.tables import read_table

DETAIL_KEYS = ("CBR", "COR", "COT", "COA")

# Header and trailer record keys at each level of a dish file.
TRANSMISSION_KEYS = ("CFH", "CFT")
INVOICE_KEYS = ("CIH", "CIT")
BATCH_KEYS = ("CBH", "CBT", "CAT")

CAP_COMPANY = "AMEX"

# Assigning sections and payments sorts every line six times, and a task holds all of these sorts at once. Files with
# more lines than this are therefore partitioned by section, and sections with more lines than this by chunk.
CSI_TASK_LINES = 50_000


def recipient_columns() -> dict[str, Column]:
    """Derive the card company (``pca``) and ``airline`` from a file's family and name, defaulting to ''."""
    pca_sql = f"""
        case when family = '{CAP}' then '{CAP_COMPANY}'
             when family != '{DISH}' or startswith({BARE_NAME_SQL}, 'c') then ''
             when length({BARE_NAME_SQL}) = 12 and right({BARE_NAME_SQL}, 1) in ('1', '2') then substr({BARE_NAME_SQL}, 5, 4)
             when length({BARE_NAME_SQL}) in (7, 8, 12, 13) then substr({BARE_NAME_SQL}, 1, 2)
             else '' end"""
    airline_sql = f"if(family = '{DISH}' and startswith({BARE_NAME_SQL}, 'c'), right({BARE_NAME_SQL}, 3), '')"
    return {"pca": expr(pca_sql), "airline": expr(airline_sql)}


def _cap_section_expressions() -> (
    tuple[dict[str, ChunkedWindowFunction], dict[str, str]]
):
    """Return the window expressions for cap files and the SQL for the columns derived from them.

    For merchant M, ``branch`` is TBTM and ``leaf`` is either MDetail or TBTM. ``ahead`` flags a detail
    record that precedes the trailer identifying its merchant.
    """
    merchant_sql = "if(record_key = 'TBT', 'TBT' || trim(substr(record, 13, 15)), null)"
    window_exprs = {
        "open_branch": latest(f"if(record_key = 'TFS', 'TFS', {merchant_sql})"),
        "next_branch": upcoming(merchant_sql),
    }
    precedes_trailer = (
        f"{build_in_predicate('record_key', DETAIL_KEYS)} and next_branch is not null"
    )
    return window_exprs, {
        "ahead": precedes_trailer,
        "branch": f"if({precedes_trailer}, next_branch, coalesce(open_branch, 'TFH'))",
        "leaf": f"if({precedes_trailer}, substr(next_branch, 4) || 'Detail', nullif(open_branch, 'TFS'))",
    }


def _dish_section_expressions() -> tuple[dict[str, ChunkedWindowFunction], str]:
    """Return the window expressions and section path SQL for dish files. A header resets all lower levels."""
    leaf_names = {
        key: key.lower() for key in (*TRANSMISSION_KEYS, *INVOICE_KEYS, *BATCH_KEYS)
    }
    window_exprs = {
        "transmission": tally("record_key = 'CFH'"),
        "invoice": latest(
            "case record_key when 'CIH' then substr(record, 12, 5) when 'CFH' then '' end"
        ),
        "batch": latest(
            "if(record_key = 'CBH', substr(record, 55, 8), if(record_key in ('CFH', 'CIH'), '', null))"
        ),
        "place": latest(
            f"if({build_in_predicate('record_key', [*leaf_names, *DETAIL_KEYS])}, record_key, null)"
        ),
    }
    path_sql = f"""
        concat_ws('/',
            'CFH-' || transmission,
            if({build_in_predicate("place", TRANSMISSION_KEYS)}, null, 'CIH-' || invoice),
            if({build_in_predicate("place", [*BATCH_KEYS, *DETAIL_KEYS])}, 'CBH-' || batch, null),
            case place {" ".join(f"when '{key}' then '{leaf}'" for key, leaf in leaf_names.items())} else 'detail' end)"""
    return window_exprs, path_sql


def scan_with_family(
    records: DataFrame, order: LineOrder, **window_exprs: ChunkedWindowFunction
) -> DataFrame:
    """Evaluate window expressions over each side of a file and add ``family``. Drop files of neither family."""
    rows = order.scan(
        records, ["side"], first_key=running_first("record_key"), **window_exprs
    )
    return rows.withColumn("family", detect_family("first_key")).filter(
        f"family != '{NO_FAMILY}'"
    )


def transform_by_section(
    lines: DataFrame, order: LineOrder, transform: Transform, family: str | None = None
) -> DataFrame:
    """Apply a transformation that processes each pair of old and new sections independently.

    ``transform`` receives the records of both families, or only the requested one, with ``family`` and
    ``section_path`` columns. A single scan of the file computes each record's ``branch``: its merchant in
    cap files, or its full path in dish files. A merchant's batches are then numbered within that branch.
    """
    (cap_window_exprs, cap_sql), (dish_window_exprs, dish_path_sql) = (
        _cap_section_expressions(),
        _dish_section_expressions(),
    )
    record_columns = ["side", "line_no", "record_key", "record"]
    # For a single family this predicate is constant, so Spark prunes the other family's window expressions.
    is_cap = f"'{family}' = '{CAP}'" if family else f"family = '{CAP}'"
    records = parse_csi_records(order.place(lines)).select(*order.keys, *record_columns)
    rows = scan_with_family(records, order, **cap_window_exprs, **dish_window_exprs)
    rows = rows.filter(
        build_in_predicate("family", [family] if family else FAMILY_HEADERS)
    ).selectExpr(
        *order.keys,
        *record_columns,
        "family",
        f"if({is_cap}, {cap_sql['branch']}, {dish_path_sql}) as branch",
        f"if({is_cap}, {cap_sql['leaf']}, null) as leaf",
        f"{is_cap} and {cap_sql['ahead']} as ahead",
    )

    def transform_branches(
        branch_rows: DataFrame, branch_order: LineOrder
    ) -> DataFrame:
        batch_no_sql = "(trailers + int(ahead))"
        path_sql = f"if(leaf is null, branch, branch || if({batch_no_sql} > 1, '#' || {batch_no_sql}, '') || '/' || leaf)"
        numbered_rows = branch_order.scan(
            branch_rows, ["side", "branch"], trailers=tally("record_key = 'TBT'")
        )
        # If rows were repartitioned by branch, downstream grouping keys must include it to avoid another shuffle.
        branch_order = (
            replace(branch_order, keys=branch_order.placed_by)
            if "branch" in branch_order.placed_by
            else branch_order
        )
        section_rows = numbered_rows.selectExpr(
            *branch_order.keys, *record_columns, "family", f"{path_sql} as section_path"
        )
        return transform(section_rows, branch_order).drop("branch")

    return order.divide(rows, ["branch"], transform_branches)


def _split_family(
    family: str, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    def select_output_columns(rows: DataFrame, _: LineOrder) -> DataFrame:
        return rows.select(
            *COPY_KEYS, "line_no", "record_key", "section_path", "record"
        )

    lines = read_table(spark, data_dir, "csi_lines")
    section_rows = transform_by_file(
        lines,
        lambda file_lines, order: transform_by_section(
            file_lines, order, select_output_columns, family
        ),
        CSI_TASK_LINES,
    )
    path = f"{resolve_output_folder(spark, out_dir)}/tables/csi_{family}_sections"
    return store_sections(section_rows, lines, path).drop("record")


def csi_file_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each CSI file's family from its first record, and its recipient from its file name."""
    return (
        detect_csi_families(read_table(spark, data_dir, "csi_lines"))
        .drop("count")
        .withColumns(recipient_columns())
    )


def csi_decode_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fields of every CSI record whose type is defined for its file's family."""
    layout = csi_layout(spark, data_dir)
    lines = read_table(spark, data_dir, "csi_lines")
    records = join_summary(
        parse_csi_records(lines, layout), detect_csi_families(lines), COPY_KEYS
    ).filter(layout.knows())
    return records.select(
        *COPY_KEYS,
        "line_no",
        "family",
        "record_key",
        layout.values().alias("field_values"),
    )


def csi_cap_sections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign every record in the cap files to its merchant batch, and write the result."""
    return _split_family(CAP, spark, data_dir, out_dir)


def csi_dish_sections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign every record in the dish files its path in the section hierarchy, and write the result."""
    return _split_family(DISH, spark, data_dir, out_dir)
