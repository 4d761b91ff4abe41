"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from twinledger.functions.sql import Expression, column
from twinledger.functions.text import number

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"


def null_to_zero(value: Expression) -> Column:
    """Replace null with 0."""
    return coalesce(column(value), lit(0))


def total(value: Expression) -> Column:
    """Sum an amount, returning 0 if there are no non-null values."""
    return null_to_zero(F.sum(column(value))).cast(TOTAL_TYPE)


def from_cents(cents: Expression) -> Column:
    """Convert integer cents to currency units."""
    return column(cents) * expr("0.01")


def parse_amount(field: Expression) -> Column:
    """Parse a string field of cents into currency units, returning null if it is malformed."""
    return from_cents(number(field))
