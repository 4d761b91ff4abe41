"""Helpers for findings: structs of string fields that become the rows of a file report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, named_struct

from twinledger.functions.sql import Expression
from twinledger.functions.text import null_to_empty


def text_struct(names: Sequence[str], **values: Expression) -> Column:
    """Build a struct with the given field names, defaulting missing or null values to ''."""
    empty_string = lit("")
    return named_struct(
        *(
            arg
            for name in names
            for arg in (
                lit(name),
                null_to_empty(values[name]) if name in values else empty_string,
            )
        )
    )


def finding_to_columns(finding: Column) -> Column:
    """Expand a finding struct into one column per field."""
    return inline(array(finding))
