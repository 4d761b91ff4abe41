"""Impact analysis of a proposed layout against the current one."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, expr, inline, lit, when

from twinledger.functions.sides import any_of
from twinledger.operators.line_order import LineOrder, transform_by_file
from twinledger.plans.files.records import parse_hot_records
from twinledger.plans.hot.alignment import record_signature
from twinledger.plans.hot.differences import (
    field_findings,
    is_unexplained,
    get_paired_records,
)
from twinledger.plans.hot.sections import (
    SECTION_KEY,
    transform_by_section,
    build_chunks,
)
from twinledger.plans.hot.signoff import FIELD_KEY
from twinledger.sources.layouts import Layout, hot_layout
from twinledger.sources.tables import read_table


def differences_by_layout(
    lines: DataFrame, order: LineOrder, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Return the field findings for each named ``layout``. Sections are derived once, from the first layout's keys."""
    layout_items_sql = ", ".join(
        f"'{name}', transform(items, item -> struct(item.line_no, item.{name}_sign as sign, item.record))"
        for name in layouts
    )
    findings = coalesce(
        *(
            when(col("layout") == name, field_findings(layout))
            for name, layout in layouts.items()
        )
    )

    def compare_chunks(chunks: DataFrame, section_order: LineOrder) -> DataFrame:
        section_columns = [*section_order.keys, *SECTION_KEY, "side", "matched"]
        layout_chunks = chunks.selectExpr(
            *section_columns, f"explode(map({layout_items_sql})) as (layout, items)"
        )
        return get_paired_records(
            layout_chunks, replace(section_order, keys=(*section_order.keys, "layout"))
        ).select("layout", inline(findings))

    records = parse_hot_records(order.place(lines))
    for name, layout in reversed(layouts.items()):
        keyed_records = records.withColumn("record_key", expr(layout.record_key))
        records = keyed_records.withColumn(f"{name}_sign", record_signature(layout))
    return transform_by_section(
        build_chunks(records, order, ["record", *(f"{name}_sign" for name in layouts)]),
        order,
        compare_chunks,
    )


def layout_change_impact(
    spark: SparkSession, data_dir: str, proposal: str = "hot_next"
) -> DataFrame:
    """Show how the differences reported for each field would change under a proposed layout."""
    layouts = {
        "current": hot_layout(spark, data_dir),
        "proposed": hot_layout(spark, data_dir, proposal),
    }
    findings = transform_by_file(
        read_table(spark, data_dir, "hot_lines"),
        partial(differences_by_layout, layouts=layouts),
    )
    metric_conditions = {"differences": lit(True), "unexplained": is_unexplained()}
    field_counts = findings.groupBy(*FIELD_KEY).agg(
        *(
            count_if((col("layout") == name) & condition).alias(f"{name}_{metric}")
            for name in layouts
            for metric, condition in metric_conditions.items()
        )
    )
    return field_counts.withColumn(
        "changed",
        any_of(
            f"current_{metric} != proposed_{metric}" for metric in metric_conditions
        ),
    )
