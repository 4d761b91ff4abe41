"""Parse the lines of settlement files into records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when

from twinledger.functions.sides import SIDES, is_side
from twinledger.functions.text import leading_chars, with_trimmed_record
from twinledger.operators.lookup import join_summary
from twinledger.sinks.stored_table import StoredTable
from twinledger.sinks.workspace import checkpoint
from twinledger.sources.layouts import Layout, record_key
from twinledger.sources.roots import BARE_NAME_SQL

HOT = "HOT"
CSI = "CSI"
LINE_TABLES = {HOT: "hot_lines", CSI: "csi_lines"}

COPY_KEYS = ("file_name", "side")

# Default record key SQL expressions, for jobs that don't need a layout.
STANDARD_KEYS = {HOT: record_key(12, 2), CSI: record_key(0, 0)}

# The first HOT record with this prefix starts the appendix, which is not part of the file's content.
APPENDIX = "A"

CAP = "cap"
DISH = "dish"
NO_FAMILY = "other"

# Key of the header record for each CSI file family.
FAMILY_HEADERS = {CAP: "TFH", DISH: "CFH"}

# SQL that derives a file's family from the minimum of each column in `first_line_number_columns`. Comparing line
# numbers allows a hash aggregation, whereas selecting the first record's text would require a sort.
FAMILY_DETECTION_SQL = f"case first_record when {CAP} then '{CAP}' when {DISH} then '{DISH}' else '{NO_FAMILY}' end"


def _parse_records(
    lines: DataFrame, output_group: str, layout: Layout | None
) -> DataFrame:
    key_sql = layout.record_key if layout else STANDARD_KEYS[output_group]
    return (
        with_trimmed_record(lines)
        .filter("record != ''")
        .selectExpr("*", f"{key_sql} as record_key")
    )


def parse_hot_records(lines: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Parse non-blank HOT lines into trimmed ``record`` text and a ``record_key`` such as BKS24."""
    return _parse_records(lines, HOT, layout)


def parse_csi_records(lines: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Parse non-blank CSI lines into trimmed ``record`` text and a ``record_key`` such as CBR."""
    return _parse_records(lines, CSI, layout)


def filter_hot_records(lines: DataFrame, condition: Column) -> DataFrame:
    """Return the HOT records that match ``condition`` and precede their file's appendix, in a single scan.

    Intended for conditions that match only a few records.
    """
    is_appendix = col("record").startswith(APPENDIX)
    candidates = checkpoint(parse_hot_records(lines).filter(condition | is_appendix))
    appendix_starts = (
        candidates.filter(is_appendix)
        .groupBy(*COPY_KEYS)
        .agg(F.min("line_no").alias("appendix_at"))
    )
    joined = join_summary(candidates, appendix_starts, COPY_KEYS, "left")
    return joined.filter("appendix_at is null or line_no < appendix_at").drop(
        "appendix_at"
    )


def detect_family(first_key_col: str) -> Column:
    """Derive a CSI file's family from the column that holds the key of its first record."""
    when_clauses = " ".join(
        f"when '{header}' then '{family}'" for family, header in FAMILY_HEADERS.items()
    )
    return expr(f"case {first_key_col} {when_clauses} else '{NO_FAMILY}' end")


def first_line_number_columns(key: Column) -> dict[str, Column]:
    """Build the columns whose minimums locate a CSI file's first record and its first header of each family.

    Each column holds the line number on matching lines and null otherwise.
    """
    conditions = {
        "first_record": key != "",
        **{family: key.startswith(header) for family, header in FAMILY_HEADERS.items()},
    }
    return {
        name: when(condition, col("line_no")) for name, condition in conditions.items()
    }


def detect_csi_families(lines: DataFrame) -> DataFrame:
    """Return the ``family`` and line ``count`` of each CSI file copy, including those with only blank lines."""
    min_line_numbers = (
        F.min(line_no).alias(name)
        for name, line_no in first_line_number_columns(leading_chars("line", 3)).items()
    )
    copies = lines.groupBy(*COPY_KEYS).agg(count("*").alias("count"), *min_line_numbers)
    return copies.selectExpr(*COPY_KEYS, f"{FAMILY_DETECTION_SQL} as family", "count")


def summarise_file_presence(lines: DataFrame, output_group: str) -> DataFrame:
    """Return one row per file name with ``old`` and ``new`` presence flags and the total line ``count``.

    CSI files with no known family are treated as absent.
    """
    side_flags = (bool_or(is_side(side)).alias(side) for side in SIDES)
    if output_group == CSI:
        copies = detect_csi_families(lines).filter(f"family != '{NO_FAMILY}'")
    else:
        copies = lines.groupBy(*COPY_KEYS).count()
    return copies.groupBy("file_name").agg(*side_flags, F.sum("count").alias("count"))


def reject_reason(layout: Layout) -> Column:
    """Return why a record cannot be compared ('short' or 'unknown_key'), or null if it is valid."""
    return when(layout.is_short(), "short").when(~layout.knows(), "unknown_key")


def is_usable(layout: Layout) -> Column:
    """Return whether a record has no `reject_reason`."""
    return layout.knows() & ~layout.is_short()


def store_sections(
    sectioned_records: DataFrame, lines: DataFrame, path: str
) -> DataFrame:
    """Upsert sectioned records, replacing all existing rows for the files in ``lines``.

    Returns the stored records of those files.
    """
    table = StoredTable(lines.sparkSession, path, key=COPY_KEYS)
    if not table.exists():
        table.replace(sectioned_records)
        return table.read()
    # A file stored before another file with the same name arrived is still keyed by its unqualified name.
    file_keys = (
        lines.select(*COPY_KEYS)
        .distinct()
        .selectExpr(f"explode(array(file_name, {BARE_NAME_SQL})) as file_name", "side")
    )
    return table.upsert(sectioned_records, cleared=file_keys.distinct())
