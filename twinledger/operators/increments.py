"""Compute the incremental changes that an import makes to a table, so that imports are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json, xxhash64

from twinledger.operators.lookup import build_pushdown_filter, join_summary
from twinledger.sinks.workspace import checkpoint

# Change weight column: 1 for an inserted row, -1 for a retracted row.
WEIGHT = "weight"


def net_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that remain after cancelling identical rows of opposite `WEIGHT`."""
    data_cols = [name for name in changes.columns if name != WEIGHT]
    net_weights = changes.groupBy(*data_cols).agg(F.sum(WEIGHT).alias("net"))
    return net_weights.selectExpr(
        *data_cols,
        f"explode(array_repeat(if(net > 0, 1, -1), int(abs(net)))) as {WEIGHT}",
    )


def compute_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the minimal changes that turn ``before`` into ``after``. Duplicate rows are counted individually."""
    return net_changes(
        before.withColumn(WEIGHT, lit(-1)).unionByName(after.withColumn(WEIGHT, lit(1)))
    )


def exclude_stored_rows(
    incoming: DataFrame, stored: DataFrame, partition_col: str
) -> DataFrame:
    """Return the incoming rows not yet stored. A row that occurs three times and is stored once is returned twice.

    ``partition_col`` increases over time, such as a period. Stored partitions that are absent from the incoming data
    are pruned, and only partitions whose checksums differ between the two sides are compared row by row.
    """
    stored = stored.select(*incoming.columns).filter(
        build_pushdown_filter(incoming, [partition_col])
    )
    if stored.isEmpty():
        return incoming
    checksum = F.sum(
        xxhash64(to_json(struct(*incoming.columns))).cast("decimal(20,0)")
    ).alias("checksum")
    incoming, stored = (
        df.withColumn("_part", struct(partition_col)) for df in (incoming, stored)
    )
    changed_partitions = checkpoint(
        incoming.groupBy("_part")
        .agg(checksum)
        .subtract(stored.groupBy("_part").agg(checksum))
    )
    incoming, stored = (
        join_summary(df, changed_partitions, ["_part"], "left_semi").drop("_part")
        for df in (incoming, stored)
    )
    return incoming.exceptAll(stored)
