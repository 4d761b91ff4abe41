"""Helpers for parsing fixed-width text. Positions are 1-based and measured in code points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from twinledger.functions.sql import Expression, column, literal

CONTROL_WHITESPACE = "\t\r\n\v\f"
WHITESPACE = literal(" " + CONTROL_WHITESPACE)


def with_trimmed_record(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with ``record``: the line trimmed of ASCII whitespace at both ends, possibly empty."""
    # Most lines are padded with spaces only, which a plain trim removes several times faster.
    needs_full_trim = " or ".join(
        [
            "line < ' '",
            *(f"endswith(line, {literal(char)})" for char in CONTROL_WHITESPACE),
        ]
    )
    record_expr = f"if({needs_full_trim}, btrim(line, {WHITESPACE}), line)"
    # The explode acts as an optimiser barrier, so the trim is not re-evaluated in every filter on the record.
    other_cols = [name for name in lines_df.columns if name != "line"]
    trimmed_df = lines_df.selectExpr(*other_cols, "trim(line) as line")
    return trimmed_df.selectExpr(
        *other_cols, f"explode(array({record_expr})) as record"
    )


def leading_chars(line: str, length: int) -> Column:
    """Return the first ``length`` characters after any leading whitespace, or '' for a blank line."""
    return expr(f"substr(trim(leading {WHITESPACE} from {line}), 1, {length})")


def slice_chars(text: str, start: int, end: int) -> Column:
    """Return characters ``start`` to ``end`` inclusive. The result is shorter or empty past the end of the text."""
    return expr(f"substr({text}, {start}, {end - start + 1})")


def null_to_empty(text: Expression) -> Column:
    """Replace null with an empty string."""
    return coalesce(column(text), lit(""))


def parse_unsigned(text: Expression) -> Column:
    """Parse ASCII digits as a bigint, returning null on invalid input or overflow."""
    return when(column(text).rlike(r"\A[0-9]+\z"), column(text).try_cast("bigint"))


def number(text: Expression) -> Column:
    """Parse ASCII digits with an optional leading minus as a bigint, returning null on invalid input or overflow."""
    return when(column(text).rlike(r"\A-?[0-9]+\z"), column(text).try_cast("bigint"))
