"""Test SimHash fingerprints against a reference implementation, and the trie join against all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.helpers import with_task_row_limit
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_multiset,
)
from twinledger.llm import corpus
from twinledger.llm.hamming_join import find_hamming_edges
from twinledger.llm.queries import simhash_components
from twinledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(values, edges):
    """Map each value to the set of values in its connected component."""
    components = {value: frozenset([value]) for value in values}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(values, max_distance):
    pairs = combinations(set(values), 2)
    return reference_components(
        values,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= max_distance
        ),
    )


def expected_components(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = group_by_hamming_distance([value for _, value in fingerprints], 3)
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in components[value] and other_id is not None
        ]
        yield doc_id, value, min(member_ids, default=None)


def make_clustered_values():
    """Generate isolated pairs at Hamming distances 0-6, a long chain, and a dense cluster sharing a long prefix."""
    rng, values = random.Random(5), [0, UINT64_MASK, 1 << 63]

    def flip_bits(value, num_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_bits))

    for i in range(500):
        values += [value := rng.getrandbits(64), flip_bits(value, i % 7)]
    for _ in range(100):
        values.append(flip_bits(values[-1], 3))
    values += [
        flip_bits(values[-1], rng.randint(3, 8), bit_width=20) for _ in range(200)
    ]
    return [value - (value >> 63 << 64) for value in values]


@pytest.mark.parametrize("passage", [2, 1000])
def test_fingerprint_matches_reference_regardless_of_passage_length(
    monkeypatch, passage
):
    monkeypatch.setattr(corpus, "PASSAGE_LENGTH", passage)
    for text in [
        *EDGE_CASE_TEXTS,
        "Two  Words",
        "one two three",
        "a b a b a b a",
        "tie of two shingles",
        generate_text(1, 99),
    ]:
        assert fingerprint(
            (text or "").encode()
        ) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "task_rows"),
    [(3, 100_000), (3, 12), (0, 100_000), (1, 40), (4, 100_000)],
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, task_rows):
    values = make_clustered_values()
    df = with_task_row_limit(spark, task_rows).createDataFrame(
        [(value,) for value in values], "value long"
    )
    edges = find_hamming_edges(df, distance).collect()
    assert reference_components(values, edges) == group_by_hamming_distance(
        values, distance
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    assert find_hamming_edges(spark.range(4096), 3).count() < 10 * 4096


def test_groups_edge_case_rows_and_near_duplicates(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (100 + i, generate_text(7, 2000).replace(" ", " changed ", i))
            for i in range(4)
        ),
    ]
    actual = find_near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id) for row in actual
    ) == Counter(expected_components(rows))
    assert {row.component_id for row in actual if row.doc_id in (0, 1, 2, 101)} == {
        0,
        100,
    }


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    docs = create_documents_df(
        spark,
        [
            (None, text_a),
            (4, text_a),
            (3, f" {text_a}"),
            *[(7, text_b), (None, text_c)] * 2,
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(3, f" {text_a}"), (7, text_b), (None, text_c)]
    )


def test_job_matches_reference_on_sample_dataset(spark, tiny):
    expected = expected_components(read_rows(tiny, "documents", "doc_id", "text"))
    expected = Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )
    assert collect_multiset(simhash_components(spark, tiny)) == expected


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
