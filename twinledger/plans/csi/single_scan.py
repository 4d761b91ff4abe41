"""Legacy-compatible CSI report, built with a single forward scan of each section.

Before payments were matched by document number, reports merged the two sides in file order and
assumed the payments were sorted. An out-of-order payment is then reported as missing on both
sides. This variant reproduces that behaviour so its output can be compared with those reports.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from twinledger.functions.sides import NEW, OLD, SIDES, is_side, other_side_col
from twinledger.operators.alignment import align_lists, is_leftover, is_pair, taken
from twinledger.operators.line_order import (
    LineOrder,
    transform_selected_files,
    group_max,
    group_min,
    latest,
    tally,
)
from twinledger.plans.csi import findings
from twinledger.plans.csi.payments import OUTSIDE_PAYMENT
from twinledger.plans.csi.report import collect_findings, report_rows
from twinledger.plans.csi.sections import CSI_TASK_LINES
from twinledger.plans.files.catalog import with_missing_files
from twinledger.plans.files.records import CSI, summarise_file_presence
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.layouts import Layout, csi_layout
from twinledger.sources.tables import read_table


def _merge_sections(records: DataFrame, order: LineOrder) -> DataFrame:
    """Align whole sections and annotate each record with the alignment step that consumed it.

    When the next records on both sides are payment records with the same key, each is consumed with the rest
    of its payment, and the lower document number determines which payment is missing from the other side.
    """
    records = order.scan(
        records, ["side", "section_path", "first_line_no"], position=tally()
    )
    remaining_records_sql = (
        f"int(if(document = {OUTSIDE_PAYMENT}, 1, records - position + 1))"
    )
    match_key_sql = (
        f"struct(record_key as tag, document as rank, {remaining_records_sql} as span)"
    )
    item_rows = records.selectExpr(
        "*", f"array(struct(line_no, {match_key_sql} as sign, last_key)) as items"
    )
    steps = align_lists(item_rows, order, ["section_path"])

    step_struct = expr("""struct(step, status, old.sign.tag <=> new.sign.tag as alike,
                  old.sign.tag || '-' || old.last_key as old_key_range)""")
    line_no_by_side = create_map(
        lit(OLD), taken(OLD)["line_no"], lit(NEW), taken(NEW)["line_no"]
    )
    steps = steps.select(
        *order.keys,
        explode(line_no_by_side).alias("side", "line_no"),
        step_struct.alias("take"),
    )
    join_keys = [*order.keys, "side", "line_no"]
    joined = order.spread(records, join_keys).join(
        order.spread(steps, join_keys), join_keys, "left"
    )
    joined = joined.withColumn("heads", isnotnull("take"))
    return order.scan(joined, ["side", "section_path"], take=latest("take")).select(
        "*", "take.*"
    )


def _compare_in_file_order(
    rows: DataFrame, order: LineOrder, layout: Layout
) -> DataFrame:
    presence_exprs = {f"{side}_present": group_max(is_side(side)) for side in SIDES}
    rows = order.scan(rows, ["section_path"], **presence_exprs)
    rows = _merge_sections(rows.filter("usable"), order)

    # Report leftover records as payments if the first one starts a payment, or if they form a one-sided detail section.
    first_leftover = when(
        is_leftover(), struct("line_no", layout.type_is("group_end").alias("pays"))
    )
    rows = order.scan(
        rows, ["side", "section_path"], first_leftover=group_min(first_leftover)
    )
    report_as_payments = when(
        other_side_col("present"), col("first_leftover.pays")
    ).otherwise(col("section_path").rlike(r"[Dd]etail\z"))
    payment_finding = findings.missing_payment_finding(
        ~is_leftover(), col("old_key_range")
    )
    record_finding = findings.extra_record_finding(layout, is_leftover())
    finding = (
        when(is_pair(), None)
        .when(
            ~is_leftover(),
            when(~col("alike"), record_finding).when(col("heads"), payment_finding),
        )
        .when(report_as_payments, when(col("opens_payment"), payment_finding))
        .when(other_side_col("present"), record_finding)
    )
    rows = rows.withColumns(
        {"matched": is_pair(), "finding": finding, "unit": col("step")}
    )
    return collect_findings(
        rows, order, layout, ["section_path", "unit"], carry=["document"]
    )


def csi_single_scan_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the differences in all CSI files using a single-pass merge in file order."""
    layout = csi_layout(spark, data_dir)
    lines = read_table(spark, data_dir, "csi_lines")
    file_presence = checkpoint(summarise_file_presence(lines, CSI))
    compare = partial(report_rows, layout=layout, comparison=_compare_in_file_order)
    finding_rows = transform_selected_files(
        lines, file_presence.filter("old and new"), compare, task_lines=CSI_TASK_LINES
    )
    return with_missing_files(finding_rows, file_presence, ["file_name"])
