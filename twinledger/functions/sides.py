"""Expressions for rows whose ``side`` column identifies the source system (old or new)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from twinledger.functions.sql import Expression, column

OLD = "old"
NEW = "new"
SIDES = (OLD, NEW)


def is_side(side: str) -> Column:
    """Return whether the row belongs to the given side."""
    return expr(f"side = '{side}'")


def when_side(side: str, value: Expression) -> Column:
    """Return the value for rows of the given side and null otherwise, so that aggregates skip the other rows."""
    return when(is_side(side), column(value))


def own_side_col(name: str) -> Column:
    """Select ``old_<name>`` for old rows and ``new_<name>`` for new rows."""
    return expr(f"if(side = '{OLD}', old_{name}, new_{name})")


def other_side_col(name: str) -> Column:
    """Select ``new_<name>`` for old rows and ``old_<name>`` for new rows."""
    return expr(f"if(side = '{OLD}', new_{name}, old_{name})")


def negate_if_new(name: str) -> Column:
    """Negate the column for new rows, so that summing it gives old minus new."""
    return expr(f"case side when '{OLD}' then {name} when '{NEW}' then -{name} end")


def to_yn_flag(condition: Expression) -> Column:
    """Convert a condition to the 'Y'/'N' flag that reports use to mark presence or absence on a side."""
    return when(column(condition), "Y").otherwise("N")


def any_of(conditions: Iterable[str]) -> Column:
    """Combine SQL conditions with ``OR``, returning false if there are none."""
    return expr(" or ".join(f"({condition})" for condition in conditions) or "false")
