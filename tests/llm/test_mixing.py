"""Test source mixing against exact targets and a brute-force subset-sum search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.made_up import create_documents_df, make_edge_case_rows, read_rows
from twinledger.llm import mixing
from twinledger.llm.mixing import MixtureConfig, mix_documents, plan_mixture
from twinledger.llm.queries import source_mixture
from twinledger.llm.subset_sum import fit_budget, nearest_sum

SCHEMA = "doc_id long, text string, source string"


def count_words(text):
    return len((text or "").encode().split())


def total(lengths, counts):
    return sum(length * count for length, count in zip(lengths, counts))


def reference_targets(sizes, weights, max_epochs=3):
    """Allocate the budget by weight, capping each source at `max_epochs` and redistributing the excess."""
    targets, remaining_budget = {}, Fraction(sum(sizes.values()))
    while pending_sources := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining_budget
            * weights[source]
            / (sum(map(weights.get, pending_sources)) or 1)
            for source in pending_sources
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in pending_sources
            if shares[source] > max_epochs * sizes[source]
        }
        targets |= capped or shares
        remaining_budget -= sum(capped.values())
    return targets


def assert_optimal_plan(plan, rows, weights=None):
    lengths = defaultdict(list)
    for _, text, source in rows:
        lengths[source].append(count_words(text))
    sorted_sources = sorted(lengths, key=lambda source: (source is None, source))
    sizes = {source: sum(source_lengths) for source, source_lengths in lengths.items()}
    targets = reference_targets(
        sizes, weights or dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    plan_rows = plan.collect()
    assert Counter((row.doc_id, row.size, row.source) for row in plan_rows) == Counter(
        (doc_id, count_words(text), source) for doc_id, text, source in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        remainder, subset_sums = round(target) % (sizes[source] or 1), {0}
        for length in lengths[source]:
            subset_sums |= {subset_sum + length for subset_sum in subset_sums}
        assert abs(sum(row.taken for row in source_rows) - round(target)) == min(
            abs(subset_sum - remainder) for subset_sum in subset_sums
        )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(0, 5), max_size=5),
    st.integers(0, 400),
)
def test_nearest_sum_matches_brute_force(counts, budget):
    selected_counts = nearest_sum(list(counts), list(counts.values()), budget)
    subset_sums = {
        total(counts, choice)
        for choice in product(*(range(count + 1) for count in counts.values()))
    }
    assert all(
        0 <= selected <= count
        for selected, count in zip(selected_counts, counts.values())
    )
    assert total(counts, selected_counts) == min(
        sorted(subset_sums), key=lambda subset_sum: abs(subset_sum - budget)
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 500), st.integers(1, 10**9), min_size=1),
    st.floats(0, 1),
    st.integers(0, 999),
)
def test_fit_budget_error_is_at_most_half_the_longest_document(
    counts, fraction, reserve
):
    budget = int(total(counts, counts.values()) * fraction)
    selected_counts = fit_budget(list(counts), list(counts.values()), budget, reserve)
    assert all(
        0 <= selected <= count
        for selected, count in zip(selected_counts, counts.values())
    )
    assert abs(total(counts, selected_counts) - budget) <= max(counts) / 2


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = random.Random(1).sample(range(1, 20_000), 5000)
    counts = [10**10 // length for length in lengths]
    budget = total(lengths, counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, MixtureConfig.fitted_tokens)
    assert total(lengths, selected_counts) == budget
    assert all(
        selected / count == pytest.approx(1 / 3, abs=1e-3)
        for selected, count in zip(selected_counts, counts)
    )


def make_multi_source_rows():
    sources = cycle([None, "", "b", "B", "é", "￿", "😀"])
    rows = [(*row, source) for row, source in zip(make_edge_case_rows(), sources)]
    return [
        *rows,
        *[rows[-1]] * 4,
        (90, "", "all empty"),
        (91, "just three words", "A"),
    ]


def test_plan_is_optimal_for_edge_case_rows(spark):
    assert_optimal_plan(
        plan_mixture(
            create_documents_df(spark, make_multi_source_rows(), SCHEMA),
            MixtureConfig([5, 2, 1]),
        ),
        make_multi_source_rows(),
    )


def test_mixes_documents_with_weights_keyed_by_source(spark):
    rows = make_multi_source_rows()
    config = MixtureConfig({None: 2, "b": 1, "é": 4, "absent": 9})
    docs = create_documents_df(spark, rows, SCHEMA)
    plan = plan_mixture(docs, config)
    assert_optimal_plan(
        plan, rows, {source: config.weights.get(source, 0) for *_, source in rows}
    )
    mixed_df = mix_documents(docs, config)
    assert mixed_df.columns == docs.columns
    assert Counter(
        (row.doc_id, count_words(row.text), row.source) for row in mixed_df.collect()
    ) == Counter(
        (row.doc_id, row.size, row.source)
        for row in plan.collect()
        for _ in range(row.copies)
    )


@pytest.fixture
def many_tasks(spark):
    """Return a session with AQE partition coalescing disabled, so even small sorts run as multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_equal_length_sampling_is_uniform_and_depends_only_on_seed(many_tasks):
    docs = many_tasks.range(3000).selectExpr(
        "id as doc_id", "'copy' as text", "'web' as source", "7 as tokens"
    )

    def sample_doc_ids(df, seed):
        plan = plan_mixture(
            df, MixtureConfig([1], share=0.25, seed=seed), size=col("tokens")
        )
        return {row.doc_id for row in plan.filter("taken = 7").collect()}

    sampled_ids = sample_doc_ids(docs, 1)
    assert (
        len(sampled_ids) == 750
        and 320 < sum(doc_id < 1500 for doc_id in sampled_ids) < 430
    )
    assert sample_doc_ids(docs.repartition(5), 1) == sampled_ids
    assert len(sample_doc_ids(docs, 2) & sampled_ids) < 300


def test_mixed_output_matches_plan_without_shuffling_text(spark):
    docs = spark.range(600).selectExpr(
        "id as doc_id", "repeat('word ', id % 7) as text", "string(id % 4) as source"
    )
    config = MixtureConfig([5, 2, 1], seed=3)
    mixed_df = mix_documents(docs, config)
    expected_copies = Counter(
        {row.doc_id: row.copies for row in plan_mixture(docs, config).collect()}
    )
    physical_plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "BroadcastHashJoin" in physical_plan
        and "hashpartitioning" not in physical_plan
        and "rangepartitioning" not in physical_plan
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_duplicate_rows_are_split_across_tasks_and_sampled_individually(
    many_tasks, monkeypatch
):
    materialized_dfs = []
    original_materialize = mixing.materialize
    monkeypatch.setattr(
        mixing,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    many_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = many_tasks.range(4000).selectExpr(
        "bigint(null) as doc_id", "'copy' as text", "'a' as source", "id as place"
    )

    def count_mixed_copies(df):
        return Counter(
            row.place
            for row in mix_documents(df, MixtureConfig({"a": 1}, share=1.25)).collect()
        )

    copies = count_mixed_copies(docs)
    assert Counter(copies.values()) == {1: 3000, 2: 1000}
    bucket_sizes = [
        size
        for df in materialized_dfs
        if "lot" in df.columns
        for _, size in df.groupBy("lot").count().collect()
    ]
    assert 400 < max(bucket_sizes) < 1000
    assert count_mixed_copies(docs.repartition(3)) == copies


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert plan_mixture(
        create_documents_df(spark, [], SCHEMA), MixtureConfig([1])
    ).isEmpty()
    assert mix_documents(
        create_documents_df(spark, [], SCHEMA), MixtureConfig({"a": 1})
    ).isEmpty()
    for weights in ([], [1, -1]):
        with pytest.raises(ValueError):
            MixtureConfig(weights)


def test_job_produces_optimal_plan_on_sample_dataset(spark, tiny):
    assert_optimal_plan(
        source_mixture(spark, tiny),
        read_rows(tiny, "documents", "doc_id", "text", "source"),
    )
