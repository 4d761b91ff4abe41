"""Range-partition a corpus by document id into shards whose boundaries depend only on the data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    isnull,
    length,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from twinledger.llm.corpus import identity, utf8
from twinledger.llm.tasks import MIN_TASK_BYTES, materialize
from twinledger.session import task_bytes

# Even a small corpus gets this many shards, regardless of cluster size.
MIN_SHARDS = 8


def shard_by_doc_id(docs_df: DataFrame, num_shards: int | None = None) -> DataFrame:
    """Return ``doc_id`` and ``utf8`` sorted by ascending id, across and within partitions.

    Null ids sort last, and texts with the same id are ordered by hash. Each row is assigned a shard by the cumulative
    byte size of all preceding rows, so even identical rows are spread across shards. By default, ``num_shards`` is
    derived from the corpus size and ``spark.sql.files.maxPartitionBytes``.
    """
    keyed_df = docs_df.select(
        struct(isnull("doc_id").alias("unnamed"), *identity()).alias("key"), utf8()
    )
    sizes_df = materialize(
        keyed_df.groupBy("key", (length("utf8") + 1).alias("bytes")).agg(
            count("*").alias("copies")
        )
    )
    total_bytes = sizes_df.agg(F.sum(col("bytes") * col("copies"))).first()[0] or 1
    num_shards = num_shards or max(
        min(MIN_SHARDS, total_bytes // MIN_TASK_BYTES),
        math.ceil(total_bytes / task_bytes(docs_df.sparkSession)),
    )
    shard_bytes = -(-total_bytes // num_shards)
    shard_ranges_df = _with_byte_offsets(sizes_df).selectExpr(
        "*",
        f"int(offset div {shard_bytes}) as shard",
        f"int((offset + bytes * (copies - 1)) div {shard_bytes}) as last_shard",
    )
    # Each of these keys reaches the end of a shard, so there are at most num_shards of them.
    boundary_keys_df = materialize(
        shard_ranges_df.filter(f"(offset + bytes * copies) div {shard_bytes} > shard")
    )

    boundaries_df = boundary_keys_df.selectExpr(
        "key", f"int((offset + bytes * copies) div {shard_bytes}) as shard"
    )
    assigned_df = keyed_df.select(
        "*",
        _lookup_shard(boundaries_df, num_shards).alias("shard"),
        lit(1).alias("copies"),
    )
    if not (
        spanning_keys_df := boundary_keys_df.filter("last_shard > shard")
    ).isEmpty():
        assigned_df = assigned_df.join(
            broadcast(spanning_keys_df), "key", "left_anti"
        ).unionByName(_distribute_duplicates(keyed_df, spanning_keys_df, shard_bytes))
    sorted_df = assigned_df.repartitionById(
        num_shards, col("shard")
    ).sortWithinPartitions("key")
    return sorted_df.selectExpr(
        "key.doc_id", "utf8", "explode(sequence(1, copies)) as copy"
    ).drop("copy")


def _with_byte_offsets(sizes_df: DataFrame) -> DataFrame:
    """Add each key's cumulative byte offset. Sums run per range partition, so only the totals go to a single task."""
    ranges_df = materialize(
        sizes_df.repartitionByRange("key").withColumn("range", spark_partition_id())
    )
    key_bytes = col("bytes") * col("copies")
    range_starts_df = ranges_df.groupBy("range").agg(F.sum(key_bytes).alias("total"))
    range_starts_df = range_starts_df.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - col("total")).alias("start"),
    )
    offset = (
        col("start")
        + F.sum(key_bytes).over(Window.partitionBy("range").orderBy("key"))
        - key_bytes
    )
    return ranges_df.join(broadcast(range_starts_df), "range").select(
        *sizes_df.columns, offset.alias("offset")
    )


def _lookup_shard(boundaries_df: DataFrame, num_shards: int) -> Column:
    """Look up the ``shard`` of the last boundary before a row's ``key``, by binary search over a literal in the plan."""
    boundaries_json = boundaries_df.agg(
        to_json(sort_array(collect_list(struct("*"))))
    ).first()[0]
    boundaries = from_json(lit(boundaries_json), ArrayType(boundaries_df.schema))

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundaries, index + step)["key"] < col("key"), index + step
        ).otherwise(index)

    steps = lit([1 << bit for bit in reversed(range(num_shards.bit_length()))])
    return coalesce(
        get(boundaries, aggregate(steps, lit(-1), advance))["shard"], lit(0)
    )


def _distribute_duplicates(
    keyed_df: DataFrame, spanning_keys_df: DataFrame, shard_bytes: int
) -> DataFrame:
    """For each set of identical rows, return one row per shard it spans, with the number of ``copies`` in that shard."""

    def copies_before(shard_expr: str) -> str:
        return f"least(copies, greatest(0, (bigint({shard_expr}) * {shard_bytes} - offset + bytes - 1) div bytes))"

    distinct_df = keyed_df.join(broadcast(spanning_keys_df), "key").distinct()
    exploded_df = distinct_df.withColumn(
        "shard", explode(sequence("shard", "last_shard"))
    )
    copies_expr = (
        f"int({copies_before('shard + 1')} - {copies_before('shard')}) as copies"
    )
    return exploded_df.selectExpr("key", "utf8", "shard", copies_expr).filter(
        "copies > 0"
    )
