"""Resample the sources of a corpus to target weights without splitting documents.

Each source is repeated for as many full epochs as fit in its target. To fill the remainder, its documents are
stratified by exact length, a knapsack solver sets a quota per stratum, and seeded sampling selects the documents.
Planning reads the texts once and never shuffles them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from twinledger.llm.corpus import DOCUMENT_KEY, identity, text_or_empty
from twinledger.llm.subset_sum import fit_budget
from twinledger.llm.tasks import materialize
from twinledger.operators.lookup import join_summary
from twinledger.operators.python_tasks import map_rows

# The source is wrapped in the `origin` struct to make joins on it null-safe.
_STRATUM_KEY = ["origin", "size"]


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mixture ``share`` times the corpus size, with at most ``max_epochs`` copies of any document.

    ``weights`` is either a mapping by source name, where unlisted sources get weight 0, or a sequence assigned
    round-robin to the sources in code point order, nulls last. The knapsack solver fills the last ``fitted_tokens``
    of each target.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    fitted_tokens: int = 1 << 18

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.share, self.fitted_tokens) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "a mixture needs weights and at least one epoch, and nothing in it may be negative"
            )


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"\S+"))


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Compute how many ``copies`` of each row to include. ``size`` is the row's token count, by default its word count.

    Returns ``doc_id``, ``text_hash``, ``source``, ``size``, ``source_size``, the source's ``target``, ``copies``, and
    the resulting token count ``taken``. A target that would exceed ``max_epochs`` is capped, and the excess is
    redistributed to the other sources by weight. Each source usually meets its rounded target exactly, and deviates by
    at most half the size of its longest document.

    The result depends on the seed, but not on row order or partitioning. Null is treated as a regular source. Null and
    empty texts have size 0 and are never selected; long texts count in full. IDs may be null, and duplicate rows are
    counted and sampled individually. Other columns are ignored, and empty input produces empty output.
    """
    copies = _copy_count(col("place") <= col("quota"))
    return _rank_within_strata(docs, config, size).select(
        *DOCUMENT_KEY,
        "origin.source",
        "size",
        "source_size",
        "target",
        copies,
        (copies * col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame, config: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Build the mixture by repeating each row, with all its columns, as many times as `plan_mixture` specifies.

    The plan is reduced to one cutoff per stratum (the last sampling key selected), and rows are compared with it
    map-side. Texts are shuffled only if the cutoffs are too large for Spark to broadcast, or if rows with the same ID,
    text and source tie at a cutoff and only some of them are selected. Their remaining columns then break the tie.
    """
    cutoffs = _find_sampling_cutoffs(
        _rank_within_strata(docs, config, size), config.seed
    )
    rows = join_summary(
        docs.select(*_sampling_columns(size), struct("*").alias("row")),
        cutoffs,
        _STRATUM_KEY,
    )
    sampling_key = _sampling_key(config.seed)
    cutoff = col("border")
    num_selected = col("winners")
    is_partially_selected = num_selected.between(1, col("holders") - 1)
    needs_tiebreak = (sampling_key == cutoff) & is_partially_selected

    mixture = rows.filter(~needs_tiebreak).select(
        "row", _copy_count((sampling_key <= cutoff) & (num_selected > 0))
    )
    if not cutoffs.filter(is_partially_selected).isEmpty():
        tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
        tied_rows = _with_row_numbers(
            _stored(rows.filter(needs_tiebreak)), _STRATUM_KEY, tiebreaker
        )
        mixture = mixture.union(
            tied_rows.select("row", _copy_count(col("place") <= num_selected))
        )
    return mixture.select(inline(array_repeat("row", "copies")))


def _sampling_columns(size: Column | None) -> list[Column]:
    """Return the columns needed for sampling: the document key and the stratum key."""
    size = greatest((word_count() if size is None else size).cast("long"), lit(0))
    return [
        *identity(),
        struct(col("source").cast("string").alias("source")).alias("origin"),
        size.alias("size"),
    ]


def _sampling_key(seed: int) -> Column:
    """Return the seeded sort key that determines the sampling order within a stratum."""
    return struct(xxhash64(lit(seed), *DOCUMENT_KEY).alias("draw"), *DOCUMENT_KEY)


def _copy_count(is_sampled: Column) -> Column:
    return (col("epochs") + is_sampled.cast("int")).alias("copies")


def _rank_within_strata(
    docs: DataFrame, config: MixtureConfig, size: Column | None
) -> DataFrame:
    """Add each row's sampling rank (``place``) within its stratum and join the quotas from `_compute_quotas`."""
    doc_sizes = _stored(docs.select(*_sampling_columns(size)))
    strata = materialize(doc_sizes.groupBy(_STRATUM_KEY).count())
    sources = strata.groupBy("origin").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    targets = _with_targets(materialize(_with_weights(sources, config.weights)), config)
    quotas = materialize(
        _compute_quotas(join_summary(strata, targets, ["origin"]), config)
    )
    return join_summary(
        _with_row_numbers(doc_sizes, _STRATUM_KEY, _sampling_key(config.seed)),
        quotas,
        _STRATUM_KEY,
    )


def _find_sampling_cutoffs(ranked: DataFrame, seed: int) -> DataFrame:
    """Return each stratum's cutoff key (``border``) and the total (``holders``) and selected (``winners``) rows at it.

    The cutoff is the last sampling key selected, or the stratum's first key if no rows are selected.
    """
    ranked = ranked.withColumn("border", _sampling_key(seed))
    join_keys = [*_STRATUM_KEY, "border"]
    cutoffs = materialize(ranked.filter("place = greatest(quota, 1)").select(join_keys))
    cutoff_groups = join_summary(ranked, cutoffs, join_keys).groupBy(
        *join_keys, "epochs"
    )
    return materialize(
        cutoff_groups.agg(
            F.count("*").alias("holders"), expr("count_if(place <= quota) as winners")
        )
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [((name,), float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "origin struct<source: string>, weight double"
        )
        return sources.join(weights_df, "origin", "left").fillna(0, ["weight"])
    # Sources can have high cardinality (e.g. one per website), so number them using range partitioning.
    numbered = _with_row_numbers(_stored(sources), [], asc_nulls_last("origin.source"))
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn("weight", lit(list(map(float, weights)))[weight_index])


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate token targets by weight, iteratively redistributing the excess from capped sources to uncapped ones."""
    cap = (col("source_size") * config.max_epochs).cast("double")
    weight = col("weight")
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        aggs = (
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        total_tokens, num_capped, capped_tokens, uncapped_weight = (
            value or 0 for value in sources.agg(*aggs).first()
        )
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "origin", "source_size", least(allocation, cap).alias("target")
            )
        allocation = (
            weight * (total_tokens * config.share - capped_tokens) / uncapped_weight
        )
        prev_num_capped = num_capped


def _compute_quotas(strata: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each stratum's number of full ``epochs`` and the ``quota`` of documents that get one extra copy.

    A task holds the strata of one source in memory at a time. There are at most ``sqrt(2 * source_size)`` of them.
    """
    fitted_tokens = config.fitted_tokens

    def allocate_quotas(rows):
        for (source, source_size, target), source_rows in groupby(
            rows, lambda row: row[:3]
        ):
            counts = dict(row[3:] for row in source_rows)
            if num_empty := counts.pop(0, 0):
                yield source, source_size, target, 0, num_empty, 0, 0
            epochs, remainder = divmod(round(target), source_size or 1)
            quotas = fit_budget(
                list(counts), list(counts.values()), remainder, fitted_tokens
            )
            for (size, count), quota in zip(counts.items(), quotas):
                yield source, source_size, target, size, count, epochs, quota

    # The knapsack solver favors the lengths that come first, so randomize their order with a seeded hash.
    lengths = strata.select(
        "origin.source", "source_size", "target", "size", "count"
    ).repartition("source")
    lengths = lengths.sortWithinPartitions(
        "source", xxhash64(lit(config.seed), "source", "size"), "size"
    )
    schema = "source string, source_size long, target double, size long, count long, epochs int, quota long"
    return (
        map_rows(lengths, allocate_quotas, schema)
        .withColumn("origin", struct("source"))
        .drop("source")
    )


def _stored(rows: DataFrame) -> DataFrame:
    """Materialize rows with a unique ``serial`` ID that distinguishes duplicates and is stable across task retries."""
    return materialize(rows.withColumn("serial", monotonically_increasing_id()))


def _with_row_numbers(
    materialized: DataFrame, group: list[str], order_by: Column
) -> DataFrame:
    """Add a 1-based row number (``place``) within each group to the output of `_stored`.

    Rows are range-partitioned, so a large group can span multiple tasks even if all its rows are identical. Only the
    row counts per group and partition (``lot``) are brought together to compute the offsets.
    """
    rows = _stored(
        materialized.orderBy(*group, order_by, "serial").withColumn(
            "lot", spark_partition_id()
        )
    )
    partition_keys = [*group, "lot"]
    preceding_window = (
        Window.partitionBy(*group)
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_stats = rows.groupBy(partition_keys).agg(
        F.count("*").alias("rows"), F.min("serial").alias("first")
    )
    offset = coalesce(F.sum("rows").over(preceding_window), lit(0)) - col("first") + 1
    with_offsets = join_summary(
        rows,
        materialize(partition_stats.select(*partition_keys, offset.alias("shift"))),
        partition_keys,
    )
    return with_offsets.withColumn("place", col("serial") + col("shift")).drop(
        "lot", "serial", "shift"
    )
