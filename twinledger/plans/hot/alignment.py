"""Three strategies for aligning the old and new records of a HOT section."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    create_map,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from twinledger.functions.sides import NEW, OLD, SIDES, when_side
from twinledger.operators.alignment import (
    NEW_EXTRA,
    OLD_EXTRA,
    PAIR,
    align_lists,
    is_pair,
    taken,
    with_item_fields,
)
from twinledger.operators.line_order import (
    LineOrder,
    Transform,
    transform_by_file,
    group_count,
    tally,
)
from twinledger.operators.subsequence import compute_lcs_length
from twinledger.plans.files.records import parse_hot_records, is_usable
from twinledger.plans.hot.sections import (
    SECTION_KEY,
    transform_by_section,
    build_chunks,
)
from twinledger.sources.layouts import Layout, hot_layout
from twinledger.sources.tables import read_table

# Separates the record key from the transaction code in a tag. It is invalid in XML, so no layout key contains it.
TAG_SEPARATOR = "\x1f"

USABLE_ITEMS = "filter(items, item -> item.sign is not null)"


def record_signature(layout: Layout) -> Column:
    """Return the signature used to align a record, or null for a rejected record.

    Records match if they have the same key and, where their type has one, the same transaction code.
    """
    tag = concat_ws(TAG_SEPARATOR, "record_key", layout.field("TRNC"))
    return when(
        is_usable(layout), struct(tag.alias("tag"), layout.cancelled().alias("void"))
    )


def record_key_from_tag(tag: str) -> str:
    """Return SQL that extracts the record key from the tag of a `record_signature`."""
    return f"substring_index({tag}, '{TAG_SEPARATOR}', 1)"


def build_chunks_with_signatures(
    lines: DataFrame,
    order: LineOrder,
    layout: Layout,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build section chunks whose items carry their `record_signature` as ``sign``."""
    return build_chunks(
        parse_hot_records(lines, layout).withColumn("sign", record_signature(layout)),
        order,
        ["sign", *extra_columns],
    )


def filter_comparable_chunks(pieces: DataFrame) -> DataFrame:
    """Keep the chunks of sections present on both sides and drop their rejected records."""
    return pieces.filter("matched").withColumn("items", expr(USABLE_ITEMS))


def align_sections(
    pieces: DataFrame, order: LineOrder, notable: str | None = None
) -> DataFrame:
    """Run `align_lists` on each section, adding the ``line_no``, ``sign`` and ``record_key`` of each step."""
    aligned = with_item_fields(
        align_lists(pieces, order, [*SECTION_KEY, "matched"], notable),
        "line_no",
        "sign",
    )
    return aligned.selectExpr("*", f"{record_key_from_tag('sign.tag')} as record_key")


def align_sequential(pieces: DataFrame, order: LineOrder) -> DataFrame:
    """Return the steps of the forward scan, with the line numbers of the records each step consumes."""
    line_numbers = (taken(side)["line_no"].alias(f"{side}_line_no") for side in SIDES)
    aligned = align_sections(filter_comparable_chunks(pieces), order)
    return aligned.select(
        *order.keys, *SECTION_KEY, "step", "status", "record_key", *line_numbers
    )


def align_keyed(pieces: DataFrame, order: LineOrder) -> DataFrame:
    """Pair the n-th old with the n-th new record of each key and transaction code."""
    section_columns = [*order.keys, *SECTION_KEY]
    items = filter_comparable_chunks(pieces).select(
        *section_columns, "side", inline("items")
    )
    records = items.select(*section_columns, "side", "line_no", "sign.tag")
    return (
        order.scan(records, [*SECTION_KEY, "tag", "side"], occurrence=tally())
        .groupBy(*section_columns, "tag", "occurrence")
        .agg(
            *(
                F.max(when_side(side, "line_no")).alias(f"{side}_line_no")
                for side in SIDES
            )
        )
        .selectExpr(
            *section_columns,
            f"{record_key_from_tag('tag')} as record_key",
            f"substr(tag, length({record_key_from_tag('tag')}) + 2) as trnc",
            "occurrence",
            f"""case when new_line_no is null then '{OLD_EXTRA}' when old_line_no is null then '{NEW_EXTRA}'
                else '{PAIR}' end as status""",
            "old_line_no",
            "new_line_no",
        )
    )


def align_minimal(pieces: DataFrame, order: LineOrder) -> DataFrame:
    """Compute the minimum number of unmatched records for each section in which the forward scan finds any."""
    aligned = order.scan(
        align_sections(filter_comparable_chunks(pieces), order),
        SECTION_KEY,
        scan_extras=group_count(~is_pair()),
    )
    section_columns = [*SECTION_KEY, "old_size", "new_size", "scan_extras"]
    items_by_side = create_map(lit(OLD), taken(OLD), lit(NEW), taken(NEW))
    tags = (
        aligned.filter("scan_extras > 0")
        .select(
            *order.keys, *section_columns, explode(items_by_side).alias("side", "item")
        )
        .filter("item is not null")
        .select(*order.keys, *section_columns, "side", "item.line_no", "item.sign.tag")
    )
    return compute_lcs_length(tags, order, section_columns).selectExpr(
        *order.keys,
        *SECTION_KEY,
        "old_size as old_records",
        "new_size as new_records",
        "common",
        "old_size + new_size - 2 * common as minimal_extras",
        "scan_extras",
    )


def _align_tables(align: Transform, spark: SparkSession, data_dir: str) -> DataFrame:
    layout = hot_layout(spark, data_dir)
    lines = read_table(spark, data_dir, "hot_lines")
    return transform_by_file(
        lines,
        lambda df, order: transform_by_section(
            build_chunks_with_signatures(df, order, layout), order, align
        ),
    )


def hot_align_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align matching sections with a single forward scan, as the difference report does."""
    return _align_tables(align_sequential, spark, data_dir)


def hot_align_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align matching sections by record type and occurrence, which is robust to reordering."""
    return _align_tables(align_keyed, spark, data_dir)


def hot_align_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much the forward scan overcounts added and removed records in each changed section."""
    return _align_tables(align_minimal, spark, data_dir)
