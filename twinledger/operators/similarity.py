"""Exact set similarity join using prefix filtering (Xiao, Wang, Lin and Yu, 2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least

from twinledger.functions.sides import NEW, OLD, is_side
from twinledger.operators.lookup import join_summary
from twinledger.sinks.workspace import checkpoint


def find_similar_sets(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs of old and new sets whose Jaccard similarity is at least ``threshold``.

    Expects distinct rows of ``side``, ``name`` and ``member``; returns ``old_name``, ``new_name`` and
    ``similarity``.

    With members ordered by ascending frequency, the overlap of two sets cannot exceed the length of
    either set's suffix starting at their rarest shared member. Candidates are therefore generated only
    from prefix members, whose suffix is long enough to meet the threshold. This keeps a very frequent
    member from producing a Cartesian product of all the sets that contain it.
    """
    members_df = checkpoint(members_df)
    frequencies_df = members_df.groupBy("member").agg(count("*").alias("frequency"))
    members_df = checkpoint(join_summary(members_df, frequencies_df, ["member"]))

    # Pre-aggregate to one row per set and frequency, so the window partition stays small even for a huge set.
    set_window = Window.partitionBy("side", "name")
    suffix_sizes_df = (
        members_df.groupBy("side", "name", "frequency")
        .count()
        .select(
            "side",
            "name",
            "frequency",
            F.sum("count").over(set_window).alias("size"),
            F.sum("count").over(set_window.orderBy(desc("frequency"))).alias("room"),
        )
    )

    def meets_threshold(overlap: Column, size_sum: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    def select_side(df: DataFrame, side: str) -> DataFrame:
        side_columns = [name for name in ("name", "size", "room") if name in df.columns]
        return df.filter(is_side(side)).select(
            "member", *(col(c).alias(f"{side}_{c}") for c in side_columns)
        )

    suffix_size, size = col("room"), col("size")
    probe_prefix_df = members_df.join(
        suffix_sizes_df.filter(meets_threshold(suffix_size, size + suffix_size)),
        ["side", "name", "frequency"],
    )
    index_prefix_df = probe_prefix_df.filter(meets_threshold(suffix_size, size + size))
    combined_size = col("old_size") + col("new_size")
    candidates_df = (
        select_side(index_prefix_df, OLD)
        .join(select_side(probe_prefix_df, NEW), "member")
        .unionByName(
            select_side(probe_prefix_df, OLD).join(
                select_side(index_prefix_df, NEW), "member"
            )
        )
        .filter(meets_threshold(least("old_room", "new_room"), combined_size))
        .select("old_name", "new_name", combined_size.alias("sizes"))
        .distinct()
    )
    overlaps_df = (
        candidates_df.join(select_side(members_df, OLD), "old_name")
        .join(select_side(members_df, NEW), ["new_name", "member"])
        .groupBy("old_name", "new_name", "sizes")
        .agg(count("*").alias("shared"))
    )
    overlap = col("shared")
    size_sum = col("sizes")
    return overlaps_df.filter(meets_threshold(overlap, size_sum)).select(
        "old_name", "new_name", (overlap / (size_sum - overlap)).alias("similarity")
    )
