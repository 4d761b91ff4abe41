"""Helpers for writing expressions as SQL strings.

Every Column API call is a round trip to the JVM, which adds up to seconds for the wider plans in this project.
Long expressions are therefore written in SQL, and the helpers in this package accept either form.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def column(value: Expression) -> Column:
    """Convert a SQL string to a Column, passing Columns through unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def literal(text: str) -> str:
    """Quote text as a SQL string literal. Braces are escaped to prevent variable substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def build_in_predicate(expr: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate over string values, or ``false`` if there are none."""
    in_list = ", ".join(map(literal, values))
    return f"{expr} in ({in_list})" if in_list else "false"
