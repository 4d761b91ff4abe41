"""Split HOT files into sections: headers, each agent's tickets, and totals.

The two systems may write sections in different orders, so a section is keyed by agent and name
rather than by position. If a name repeats within a file, only the last section with that name is
compared, unless ``keep_all`` is set.

Records are first grouped into chunks: a record that can start a section, plus the records that follow it.
All later steps operate on chunks. Most sections consist of a single chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, inline, isnotnull, lit

from twinledger.functions.sides import (
    SIDES,
    is_side,
    when_side,
    other_side_col,
    own_side_col,
)
from twinledger.functions.sql import build_in_predicate
from twinledger.operators.alignment import assemble_lists
from twinledger.operators.line_order import (
    LineOrder,
    Transform,
    transform_by_file,
    group_max,
    last_non_null,
    latest,
    previous,
    tally,
    count_following,
)
from twinledger.plans.files.records import (
    APPENDIX,
    COPY_KEYS,
    parse_hot_records,
    store_sections,
)
from twinledger.sinks.workspace import resolve_output_folder
from twinledger.sources.tables import read_table

SECTION_KEY = ("agent_code", "section_name")

# File-level sections: record prefix -> (section name, starting number).
# File headers are numbered from 2, because any records before the first header also form a section.
FILE_SECTIONS = {
    "BFH": ("BFH01", 2),
    "BCH": ("BCH02", 1),
    "BCT": ("BCT95", 1),
    "BFT": ("BFT99", 1),
}
LEADING_SECTION = "BFH01"

# Agent-level sections.
AGENT_HEADER = "BOH"
TICKET = "BKT"
AGENT_TOTALS = ("BOT93", "BOT94")

# Consecutive totals records of the same kind (one per currency or transaction type) share a section.
RUNNING_KINDS = ("BCT", *AGENT_TOTALS)

UNNAMED_TICKET = "None"

# Added to the name of a replaced section. It is longer than a ticket number, so it cannot occur in a real name.
REPLACED_MARKER = " (replaced "

# SQL expressions for the kind of section a record can start, the agent code and the ticket number.
KIND_SQL = f"""
    case when startswith(record, '{APPENDIX}') then '{APPENDIX}'
         when {build_in_predicate("substr(record, 1, 3)", [*FILE_SECTIONS, AGENT_HEADER, TICKET])} then substr(record, 1, 3)
         when {build_in_predicate("record_key", AGENT_TOTALS)} then record_key end"""
AGENT_CODE_SQL = (
    f"if(startswith(record, '{AGENT_HEADER}'), trim(substr(record, 14, 8)), null)"
)
TICKET_NUMBER_SQL = "if(record_key = 'BKS24', trim(substr(record, 29, 10)), null)"


def build_chunks(
    records: DataFrame, order: LineOrder, item_columns: Sequence[str] = ()
) -> DataFrame:
    """Group HOT records into chunks, collecting each record's ``item_columns`` in the ``items`` array."""
    tagged_records = records.selectExpr(
        "*",
        f"{KIND_SQL} as kind",
        f"coalesce({AGENT_CODE_SQL}, {TICKET_NUMBER_SQL}) as code",
    )
    return order.gather(
        tagged_records, ["kind", "code", *item_columns], marker="kind"
    ).selectExpr(
        "*",
        "size(items) as records",
        "items[0].kind as kind",
        f"if(items[0].kind = '{AGENT_HEADER}', items[0].code, null) as agent",
        "try_element_at(array_compact(items.code), -1) as ticket_no",
    )


def assign_chunks_to_sections(pieces: DataFrame, order: LineOrder) -> DataFrame:
    """Assign each chunk before the appendix to a section, without looking ahead to later chunks.

    Adds ``agent_code`` and the section's ``first_line_no`` and ``title``. Ticket sections have a null
    title; they are named after the last ``ticket_no`` among their chunks.
    """
    chunks = order.scan(
        pieces,
        ["side"],
        appendices=tally(f"kind = '{APPENDIX}'"),
        agent=latest("agent"),
        kind_before=previous("kind"),
        line_before=previous("line_no"),
    ).filter("appendices = 0")

    starts_section = f"kind is not null and not ({build_in_predicate('kind', RUNNING_KINDS)} and kind <=> kind_before)"
    chunks = order.scan(
        chunks,
        ["side"],
        first_line_no=latest(
            f"if({starts_section} or line_before is null, line_no, null)"
        ),
        **{
            f"count_{prefix}": tally(f"kind = '{prefix}' and {starts_section}")
            for prefix in FILE_SECTIONS
        },
    )

    section_kind = f"coalesce(kind, kind_before, '{LEADING_SECTION}')"
    is_agent_section = build_in_predicate(
        section_kind, [AGENT_HEADER, TICKET, *AGENT_TOTALS]
    )
    file_title_cases = " ".join(
        f"when '{prefix}' then '{name}-' || (count_{prefix} + {start_number - 1})"
        for prefix, (name, start_number) in FILE_SECTIONS.items()
    )
    return chunks.selectExpr(
        *(name for name in pieces.columns if name not in ("kind", "agent")),
        f"if({is_agent_section}, coalesce(agent, ''), '') as agent_code",
        "first_line_no",
        f"""case {section_kind} {file_title_cases} when '{AGENT_HEADER}' then 'BOH03' when '{TICKET}' then null
            else {section_kind} end as title""",
    )


def _section_name(ticket_no: Column) -> Column:
    return coalesce("title", ticket_no, lit(UNNAMED_TICKET))


def summarise_sections(
    pieces: DataFrame, order: LineOrder, *aggregates: Column
) -> DataFrame:
    """Return one row per section, with its ``section_name``, ``title`` and the given aggregates over its chunks."""
    assigned_chunks = assign_chunks_to_sections(pieces.drop("items"), order)
    sections = assigned_chunks.groupBy(
        *order.keys, "side", "first_line_no", "agent_code", "title"
    )
    return sections.agg(
        _section_name(last_non_null("ticket_no")).alias("section_name"), *aggregates
    )


def is_replaced() -> Column:
    """Return a predicate matching replaced sections, which are only compared when ``keep_all`` is set."""
    return col("section_name").contains(REPLACED_MARKER)


def _rename_replaced_sections(pieces: DataFrame, order: LineOrder) -> DataFrame:
    pieces = order.scan(
        pieces, ["side", *SECTION_KEY], later=count_following("line_no = first_line_no")
    )
    unique_name = expr(
        f"if(later > 0, section_name || '{REPLACED_MARKER}' || later || ')', section_name)"
    )
    return pieces.withColumn("section_name", unique_name).drop("later")


def add_section_names(
    pieces: DataFrame, order: LineOrder, keep_all: bool = False
) -> DataFrame:
    """Apply `assign_chunks_to_sections` and add ``section_name`` to every chunk.

    With ``keep_all``, names are made unique: a section followed by two with the same name becomes ``NAME (replaced 2)``.
    Numbering from the end leaves the last section's name unchanged, so it still matches its counterpart.
    """

    def assign_names(chunks: DataFrame) -> DataFrame:
        last_ticket = group_max(
            "if(ticket_no is null, null, struct(line_no, ticket_no))"
        )
        chunks = order.scan(
            assign_chunks_to_sections(chunks, order),
            ["side", "first_line_no"],
            naming=last_ticket,
        )
        named_chunks = chunks.withColumn(
            "section_name", _section_name(col("naming.ticket_no"))
        )
        named_chunks = named_chunks.drop("title", "ticket_no", "naming")
        return (
            _rename_replaced_sections(named_chunks, order) if keep_all else named_chunks
        )

    return order.without_items(pieces, assign_names)


def transform_by_section(
    pieces: DataFrame, order: LineOrder, transform: Transform, keep_all: bool = False
) -> DataFrame:
    """Apply a transformation that processes each pair of old and new sections independently.

    ``transform`` receives the chunks of the last section with each name, or of all sections with
    ``keep_all``. The ``matched`` column indicates whether the section also exists on the other side.
    """

    def transform_latest_sections(
        chunks: DataFrame, section_order: LineOrder
    ) -> DataFrame:
        latest_starts = {
            f"{side}_start": group_max(when_side(side, "first_line_no"))
            for side in SIDES
        }
        latest_chunks = section_order.scan(chunks, SECTION_KEY, **latest_starts).filter(
            col("first_line_no") == own_side_col("start")
        )
        return transform(
            latest_chunks.withColumn(
                "matched", isnotnull(other_side_col("start"))
            ).drop(*latest_starts),
            section_order,
        )

    return order.divide(
        add_section_names(pieces, order, keep_all),
        SECTION_KEY,
        transform_latest_sections,
        lines="records",
    )


def sectioned_records(lines: DataFrame, order: LineOrder) -> DataFrame:
    """Return one row per record before the appendix, labelled with its section."""
    chunks = add_section_names(
        build_chunks(parse_hot_records(order.place(lines)), order, ["record"]), order
    )
    records = chunks.select(*COPY_KEYS, *SECTION_KEY, "first_line_no", inline("items"))
    return records.select(
        *COPY_KEYS, "line_no", *SECTION_KEY, "first_line_no", "record"
    )


def index_sections(lines: DataFrame, order: LineOrder) -> DataFrame:
    """Return one row per section, with its line range and whether it is ``kept`` for comparison."""
    chunks = build_chunks(parse_hot_records(lines), order).selectExpr(
        "*", "items[records - 1].line_no as ends_at"
    )
    sections = summarise_sections(
        chunks,
        order,
        F.max("ends_at").alias("line_no"),
        F.sum("records").alias("records"),
    )
    return order.scan(
        sections, ["side", *SECTION_KEY], last_start=group_max("first_line_no")
    ).selectExpr(
        *COPY_KEYS,
        "first_line_no",
        *SECTION_KEY,
        "line_no as last_line_no",
        "records",
        "first_line_no = last_start as kept",
    )


def _compare_contents(pieces: DataFrame, order: LineOrder) -> DataFrame:
    """Return one row per section key, showing which sides have it and whether its ``content`` is ``unchanged``."""
    section_keys = [*order.keys, *SECTION_KEY]
    if not order.chunked:
        return assemble_lists(pieces, section_keys).selectExpr(
            *section_keys,
            "size(old) > 0 as old",
            "size(new) > 0 as new",
            "old.content = new.content as unchanged",
        )
    content_presence = (
        order.scan(
            pieces.select(*section_keys, "side", inline("items")),
            [*SECTION_KEY, "side"],
            position=tally(),
        )
        .groupBy(*section_keys, "position", "content")
        .agg(*(bool_or(is_side(side)).alias(side) for side in SIDES))
    )
    return content_presence.groupBy(*section_keys).agg(
        *(bool_or(side).alias(side) for side in SIDES),
        expr("bool_and(old and new) as unchanged"),
    )


def match_sections(
    lines: DataFrame, order: LineOrder, keep_all: bool = False
) -> DataFrame:
    """Count the matched, unchanged and unmatched sections per file, ignoring changes in sequence numbers."""
    records = parse_hot_records(order.place(lines)).selectExpr(
        "*", "substr(record, 1, 3) || substr(record, 12) as content"
    )
    return (
        transform_by_section(
            build_chunks(records, order, ["content"]),
            order,
            _compare_contents,
            keep_all,
        )
        .groupBy(*order.keys)
        .agg(
            expr("count_if(old and new) as matched"),
            expr("count_if(unchanged) as unchanged"),
            expr("count_if(not new) as old_only"),
            expr("count_if(not old) as new_only"),
        )
    )


def hot_sections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign every HOT record to its section and store the labelled records."""
    lines = read_table(spark, data_dir, "hot_lines")
    path = f"{resolve_output_folder(spark, out_dir)}/tables/hot_sections"
    return store_sections(
        transform_by_file(lines, sectioned_records), lines, path
    ).drop("record")


def hot_section_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sections of the HOT files, flagging those replaced by a later section with the same name."""
    return transform_by_file(read_table(spark, data_dir, "hot_lines"), index_sections)


def hot_section_matches(
    spark: SparkSession, data_dir: str, keep_all: bool = False
) -> DataFrame:
    """Count the matched, unchanged, old-only and new-only sections in each HOT file."""
    return transform_by_file(
        read_table(spark, data_dir, "hot_lines"),
        partial(match_sections, keep_all=keep_all),
    )
