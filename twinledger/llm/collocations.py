"""Collocation extraction: find phrases whose words are strongly associated.

All statistics come from a single table of `stripes` (next-word counts per prefix). Stripe entries give the phrases and
their counts, stripe totals give the counts of sub-phrases, and the largest entries identify phrases that are subsumed
by a longer one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    size,
    split,
    xxhash64,
)

from twinledger.llm.corpus import utf8
from twinledger.llm.stripes import OTHER, frequent_stripes
from twinledger.llm.tasks import materialize
from twinledger.operators.lookup import join_summary
from twinledger.operators.ranking import top_n_per_group

DEFAULT_GROUP = "und"
MAX_SCORE = 1_000_000
# Each top-k pass reduces the number of phrases by this factor.
TOP_K_REDUCTION_RATIO = 8

_EXACT_DECIMAL_TYPE = "decimal(28,0)"


@dataclass(frozen=True)
class PhraseConfig:
    """Thresholds for candidate phrases, which have 2 to ``max_words`` words and at least ``min_count`` occurrences.

    A candidate is dropped if a longer candidate contains it and has at least ``subsumed_percent`` percent of its count.
    """

    max_words: int = 4
    min_count: int = 30
    subsumed_percent: int = 80

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1 or self.subsumed_percent < 1:
            raise ValueError(
                "a phrase has at least two words, and its count and share must be positive"
            )


def find_collocations(
    docs_df: DataFrame, by: str = "lang", phrases: PhraseConfig = PhraseConfig()
) -> DataFrame:
    """Score all candidate phrases, grouped by the ``by`` column.

    ASCII letters are lowercased and text is tokenised on spaces and tabs. Phrases never span a line break or any of
    ``.,;:!?``. Returns the ``group``, its total word count (``words``), the ``phrase``, its ``count`` and its
    ``score``: the minimum Dice coefficient over all two-way splits of the phrase, in integer parts per million.
    ``left_count`` and ``right_count`` are the counts of the two parts of that split. Ties go to the earliest split.

    Null groups default to 'und'. Null and empty texts contribute no words, long texts are not truncated, and duplicate
    rows all count. Ids and other columns are ignored, and empty input gives an empty result.
    """
    group_col = (
        coalesce(col(by).cast("string"), lit(DEFAULT_GROUP))
        .cast("binary")
        .alias("group")
    )
    stripes_df = frequent_stripes(
        docs_df.select(group_col, utf8()), phrases.max_words, phrases.min_count
    )
    entries_df = stripes_df.select(
        "group", "prefix", explode("next").alias("word", "count")
    )
    candidates_df = entries_df.filter((col("prefix") != "") & (col("word") != OTHER))
    candidates_df = candidates_df.selectExpr(
        "group", "prefix || ' ' || word as phrase", "count"
    )

    def build_lookup(split_pos: str, role: str, prefix_expr: str) -> str:
        return f"named_struct('cut', {split_pos}, 'role', '{role}', 'prefix', {prefix_expr})"

    splits_expr = f"""flatten(transform(sequence(1, length - 1), cut -> array(
        {build_lookup("cut", "left", "substring_index(phrase, ' ', cut)")},
        {build_lookup("cut", "right", "substring_index(phrase, ' ', cut - length)")})))"""
    lookups_df = candidates_df.withColumn("length", size(split("phrase", " ")))
    lookups_df = lookups_df.selectExpr(
        *candidates_df.columns,
        f"inline(array_append({splits_expr}, {build_lookup('0', 'whole', 'phrase')}))",
    )
    prefix_stats_df = materialize(_aggregate_prefix_stats(stripes_df, candidates_df))
    joined_df = join_summary(
        lookups_df, prefix_stats_df, ["group", "prefix"]
    ).repartition("group", "phrase")

    split_counts_df = joined_df.groupBy(*candidates_df.columns, "cut").agg(
        *(
            expr(f"max(if(role = '{role}', total, null)) as {role}_count")
            for role in ("left", "right")
        ),
        expr("max(if(role = 'whole', longer, 0)) as longer"),
    )
    score_expr = f"cast(count as {_EXACT_DECIMAL_TYPE}) * {2 * MAX_SCORE} div (cast(left_count as {_EXACT_DECIMAL_TYPE}) + right_count)"
    scored_df = split_counts_df.groupBy(*candidates_df.columns).agg(
        expr(
            f"min(if(cut > 0, struct({score_expr} as score, cut, left_count, right_count), null)) as weakest"
        ),
        F.max("longer").alias("longer"),
    )
    unsubsumed_df = scored_df.filter(
        f"cast(longer as {_EXACT_DECIMAL_TYPE}) * 100 < cast(count as {_EXACT_DECIMAL_TYPE}) * {phrases.subsumed_percent}"
    )
    word_totals_df = prefix_stats_df.filter("prefix = ''").selectExpr(
        "group", "total as words"
    )
    return join_summary(unsubsumed_df, word_totals_df, ["group"]).select(
        "group",
        "words",
        "phrase",
        "count",
        "weakest.score",
        "weakest.left_count",
        "weakest.right_count",
    )


def rank_collocations(collocations_df: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` phrases per group with a 1-based ``rank``.

    Phrases are ordered by descending score, descending count and ascending phrase bytes. The top-k is computed in
    multiple passes over hash buckets of bounded size, so that no task has to sort an entire group.
    """
    sort_order = desc("score"), desc("count"), "phrase"
    df = materialize(collocations_df)
    num_buckets = (
        df.groupBy("group").agg(count("*").alias("size")).agg(F.max("size")).first()[0]
        or 0
    ) / places
    while (num_buckets := math.ceil(num_buckets / TOP_K_REDUCTION_RATIO)) > 1:
        bucketed_df = df.withColumn("heat", pmod(xxhash64("phrase"), lit(num_buckets)))
        df = top_n_per_group(bucketed_df, ["group", "heat"], sort_order, places).drop(
            "heat", "place"
        )
    return (
        top_n_per_group(df, ["group"], sort_order, places)
        .withColumn("rank", col("place").cast("long"))
        .drop("place")
    )


def _aggregate_prefix_stats(
    stripes_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return each prefix's ``total`` count and the count of its most frequent one-word extension (``longer``)."""
    right_extensions_df = stripes_df.selectExpr(
        "group",
        "prefix",
        "aggregate(map_values(next), 0L, (total, count) -> total + count) as total",
        f"coalesce(array_max(map_values(map_filter(next, (word, count) -> word != '{OTHER}'))), 0) as longer",
    )
    left_extensions_df = candidates_df.selectExpr(
        "group", "substr(phrase, instr(phrase, ' ') + 1)", "0L", "count"
    )
    return (
        right_extensions_df.union(left_extensions_df)
        .groupBy("group", "prefix")
        .agg(F.sum("total").alias("total"), F.max("longer").alias("longer"))
    )
