"""Helpers for joining a large table to a small one: skew handling and predicate pushdown."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import DataType, IntegralType, StringType

from twinledger.functions.sides import any_of
from twinledger.functions.sql import literal

# Maximum number of listed values and of numeric ranges in a pushdown filter.
MAX_LISTED_VALUES = 4096
MAX_RANGES = 64


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a DataFrame that has just been aggregated by the join keys.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides of a join come directly
    from a shuffle. An aggregate on the same keys would be joined with its existing partitioning, sending all
    rows of a hot key to one task. Rebalancing it first prevents that and also provides size statistics, so
    Spark broadcasts it instead if it turns out to be small.
    """
    return rows.join(summary.hint("rebalance"), list(on), how)


def build_pushdown_filter(rows: DataFrame, key: Sequence[str]) -> Column:
    """Build a filter on the ``key`` values of ``rows``, including null, to push down to the scan of another table.

    All key columns except the last must have low cardinality. Integers are covered by ranges that exclude the widest
    gaps, so that Parquet can skip the row groups and pages in those gaps. The filter is exact for up to
    `MAX_LISTED_VALUES` distinct keys. Beyond that, it may also match nearby values and must be followed by a join.
    """
    *prefix_cols, last = key
    col_types = {field.name: field.dataType for field in rows.schema}
    # Collect the values as strings, so that timezone-naive timestamps do not gain a time zone in Python.
    key_values = (
        rows.select(*(col(name).cast("string") for name in key))
        .distinct()
        .take(MAX_LISTED_VALUES + 1)
    )
    is_exact = len(key_values) <= MAX_LISTED_VALUES
    ranges_by_prefix = defaultdict(list)
    for *prefix, low, high in (
        ((*row, row[-1]) for row in key_values)
        if is_exact
        else _collect_key_ranges(rows, prefix_cols, last)
    ):
        predicates = (
            f"{name} <=> {_typed_literal_sql(value, col_types[name])}"
            for name, value in zip(prefix_cols, prefix)
        )
        ranges_by_prefix[" and ".join(predicates) or "true"].append((low, high))
    return any_of(
        f"{prefix} and ({_range_predicate_sql(last, col_types[last], ranges_by_prefix[prefix], is_exact)})"
        for prefix in ranges_by_prefix
    )


def _collect_key_ranges(rows: DataFrame, prefix_cols: Sequence[str], last: str) -> list:
    """Collect the min and max of ``last`` per key prefix, splitting integers into `MAX_LISTED_VALUES` equal buckets."""
    bucket = isnull(last)
    if isinstance(rows.schema[last].dataType, IntegralType):
        low, high = rows.agg(F.min(last), F.max(last)).first()
        bucket = expr(
            f"{last} div {((high or 0) - (low or 0)) // MAX_LISTED_VALUES + 1}"
        )
    bucket_bounds = rows.groupBy(*prefix_cols, bucket).agg(
        F.min(last).alias("_low"), F.max(last).alias("_high")
    )
    return bucket_bounds.select(
        *(col(name).cast("string") for name in (*prefix_cols, "_low", "_high"))
    ).collect()


def _range_predicate_sql(
    name: str, data_type: DataType, key_ranges: list[tuple], is_exact: bool
) -> str:
    ranges = [key_range for key_range in key_ranges if key_range[0] is not None]
    null_clause = f" or {name} is null" if len(ranges) < len(key_ranges) else ""
    predicates = (
        [
            f"{name} in ({', '.join(_typed_literal_sql(value, data_type) for value, _ in ranges)})"
        ]
        if is_exact
        else []
    )
    if is_integral := isinstance(data_type, IntegralType):
        ranges = _coalesce_ranges(sorted((int(low), int(high)) for low, high in ranges))
    if is_integral or not is_exact:
        bounds = (
            (_typed_literal_sql(str(bound), data_type) for bound in key_range)
            for key_range in ranges
        )
        predicates.append(
            " or ".join(f"{name} >= {low} and {name} <= {high}" for low, high in bounds)
        )
    return (
        " and ".join(f"({predicate})" for predicate in predicates)
        if ranges
        else "false"
    ) + null_clause


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The at most `MAX_RANGES` ranges that cover some ascending ones with the fewest other numbers."""
    gaps = [(high, low) for (_, high), (low, _) in pairwise(ranges) if low > high + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    bounds = (
        [ranges[0][0], *(bound for gap in widest_gaps for bound in gap), ranges[-1][1]]
        if ranges
        else []
    )
    return list(zip(bounds[::2], bounds[1::2]))


def _typed_literal_sql(value: str | None, data_type: DataType) -> str:
    if value is None or isinstance(data_type, IntegralType):
        return value or "null"
    string_literal = literal(value)
    return (
        string_literal
        if isinstance(data_type, StringType)
        else f"cast({string_literal} as {data_type.simpleString()})"
    )
