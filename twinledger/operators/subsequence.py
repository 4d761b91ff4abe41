"""Longest common subsequence (LCS) length between old and new tag sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from twinledger.functions.sides import NEW, OLD, SIDES, when_side
from twinledger.operators import kernels
from twinledger.operators.line_order import LineOrder, tally
from twinledger.sinks.workspace import checkpoint


def compute_lcs_length(
    tags_df: DataFrame, order: LineOrder, group_keys: Sequence[str]
) -> DataFrame:
    """Return each group's LCS length in ``common``, given rows of ``side``, ``line_no`` and ``tag``."""
    keys = [*order.keys, *group_keys]

    def compute_lengths(df: DataFrame, subset_order: LineOrder) -> DataFrame:
        if subset_order.chunked:
            numbered_df = subset_order.scan(df, [*group_keys, "side"], place=tally())
            return _compute_tiled_lcs(
                numbered_df, keys, block_size=max(subset_order.limit // 2, 1)
            )
        tag_lists_df = subset_order.place(df).groupBy(*keys).agg(*_collect_tag_lists())
        return tag_lists_df.select(
            *keys, _lcs_tile_column(OLD, NEW)["common"].alias("common")
        )

    return order.divide(tags_df, group_keys, compute_lengths)


def _lcs_tile_column(*columns: Column | str) -> Column:
    return arrow_udf(
        kernels.subsequence_tiles, "matched binary, carries binary, common bigint"
    )(*columns)


def _collect_tag_lists() -> list[Column]:
    entry = struct("line_no", "tag")
    return [
        sort_array(collect_list(when_side(side, entry)))["tag"].alias(side)
        for side in SIDES
    ]


def _compute_tiled_lcs(
    tags_df: DataFrame, keys: list[str], block_size: int
) -> DataFrame:
    """Compute the LCS table of long sequences as a wavefront of tiles, with one job per anti-diagonal.

    Each block of old tags keeps its own state and processes the blocks of new tags in order. It runs one
    step behind the preceding old block and takes that block's carries as input.
    """
    block_index = expr(f"(place - 1) div {block_size}").alias("block")
    blocks_df = checkpoint(
        tags_df.groupBy(*keys, block_index).agg(*_collect_tag_lists())
    )
    max_block_indexes = blocks_df.agg(
        *(F.max(when(size(side) > 0, col("block"))) for side in SIDES)
    ).first()
    num_diagonals = 0 if None in max_block_indexes else sum(max_block_indexes) + 1
    null_binary = lit(None).cast("binary")
    state_df = blocks_df.select(*keys, "block").withColumns(
        {
            "matched": null_binary,
            "carries": null_binary,
            "common": lit(0).cast("bigint"),
        }
    )
    join_keys = [*keys, "block"]
    for diagonal in range(num_diagonals):
        new_blocks_df = blocks_df.select(
            *keys, (diagonal - col("block")).alias("block"), NEW
        )
        carries_df = state_df.select(
            *keys, (col("block") + 1).alias("block"), "carries"
        )
        tiles_df = (
            state_df.drop("carries")
            .join(blocks_df.drop(NEW), join_keys)
            .join(new_blocks_df, join_keys, "left")
            .join(carries_df, join_keys, "left")
            .repartition(max_block_indexes[0] + 1, *join_keys)
        )
        tile_result = _lcs_tile_column(
            OLD, coalesce(NEW, array()), "matched", "carries"
        )
        state_df = checkpoint(
            tiles_df.select(*join_keys, tile_result.alias("tile")).select(
                *join_keys, "tile.*"
            )
        )
    return state_df.groupBy(*keys).agg(F.sum("common").alias("common"))
