"""Aggregate-level reconciliation of the old and new sides of a table, without row-level joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode_outer

from twinledger.functions.money import total
from twinledger.functions.sides import NEW, OLD, SIDES, any_of, is_side, negate_if_new

BOTH = "both"


class PaddedKey(NamedTuple):
    """A key column whose values are space-padded on one side."""

    column: str
    side: str


def match_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    padded_key: PaddedKey | None = None,
) -> DataFrame:
    """Aggregate each side by ``keys`` and full outer join the results. Null keys never match.

    Returns the keys, ``presence`` ('both', 'old' or 'new') and ``old_<name>`` and ``new_<name>`` for
    each SQL expression in ``aggregates``. A padded key is grouped by its raw value and trimmed only for
    matching, so several padding variants can match one group on the other side. Its raw value is
    returned for each side.
    """
    totals_df = df.groupBy("side", *keys).agg(
        *(F.expr(f"{expr} as {name}") for name, expr in aggregates.items())
    )

    # Use a second groupBy instead of an outer join so the input is scanned only once. Groups with a null key
    # are also keyed by side so they never match. Each collected list is bounded by one key's padding variants.
    side_columns = [*aggregates, *([padded_key.column] if padded_key else [])]
    has_null_key = " or ".join(f"{key} is null" for key in keys)
    key_exprs = {key: key for key in keys} | {"apart": f"if({has_null_key}, side, '')"}
    if padded_key:
        key_exprs[padded_key.column] = (
            f"if(side = '{padded_key.side}', trim({padded_key.column}), {padded_key.column})"
        )
    struct_expr = f"struct({', '.join(side_columns)})"
    collect_exprs = (
        f"collect_list(if(side = '{side}', {struct_expr}, null)) as {side}"
        for side in SIDES
    )
    grouped = totals_df.groupBy(
        *(F.expr(f"{expr} as {name}") for name, expr in key_exprs.items())
    )
    return (
        grouped.agg(*map(F.expr, collect_exprs))
        .withColumn(OLD, explode_outer(OLD))
        .withColumn(NEW, explode_outer(NEW))
        .selectExpr(
            *keys,
            f"case when old is null then '{NEW}' when new is null then '{OLD}' else '{BOTH}' end as presence",
            *(
                f"{side}.{name} as {side}_{name}"
                for side in SIDES
                for name in side_columns
            ),
        )
    )


def reconcile_totals(
    df: DataFrame,
    keys: Sequence[str],
    amount_columns: Sequence[str],
    counted: str = "rows",
) -> DataFrame:
    """Return the groups whose row counts or sums differ between the sides, using a single aggregation.

    Null keys match each other. Returns the keys, ``old_<counted>``, ``new_<counted>`` and
    ``<amount>_diff`` (old minus new) for each amount column.
    """
    totals_df = df.groupBy(*keys).agg(
        *(count_if(is_side(side)).alias(f"{side}_{counted}") for side in SIDES),
        *(total(negate_if_new(name)).alias(f"{name}_diff") for name in amount_columns),
    )
    return totals_df.filter(
        any_of(
            [
                f"old_{counted} != new_{counted}",
                *(f"{name}_diff != 0" for name in amount_columns),
            ]
        )
    )
