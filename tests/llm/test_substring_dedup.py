"""Test substring deduplication against a brute-force reference that tracks every window in a set."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_rows,
    collect_multiset,
)
from twinledger.llm import substring_dedup
from twinledger.llm.queries import repeated_substrings
from twinledger.llm.stretches import split_into_spans
from twinledger.llm.substring_dedup import remove_repeated_substrings
from twinledger.llm.suffix_sort import find_equal_prefixes


def reference_substring_dedup(rows, width):
    """Return the byte size, removed ranges and retained bytes of each document, keyed by ID."""
    seen, expected = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        expected[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            retained,
        )
    return expected


def results(spark, rows, width, **options):
    output_rows = remove_repeated_substrings(
        create_documents_df(spark, rows), width, **options
    ).collect()
    assert len(output_rows) == len(rows)
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in output_rows
    }


def make_repetitive_rows():
    """Build rows with shared substrings of varying length, repeats of varying period, and exact duplicates."""
    rng = random.Random(1)
    source = generate_text(0, 400)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 70_000,
        generate_text(9, 15_000) * 2,
        *["a copy of a whole text, " + source[:200]] * 40,
    ]
    for seed in range(1, 130):
        start = rng.randrange(len(source))
        texts.append(
            generate_text(seed, 10)
            + source[start : start + rng.randint(5, 220)]
            + generate_text(-seed, 10)
        )
        texts.append(
            (generate_text(1000 + seed, 40)[:seed] * 300)[: rng.randint(90, 300)]
        )
    rng.shuffle(texts)
    return [*zip(rng.sample(range(-500, 500), len(texts)), texts), (None, source)]


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=12, max_size=200), st.integers(4, 11))
def test_radix_sort_groups_only_equal_prefixes(text, depth):
    starts = np.arange(len(text) - depth + 1)
    duplicates, originals = find_equal_prefixes(
        text.encode(), starts, np.full_like(starts, depth), np.zeros_like(starts)
    )
    first_occurrences = {
        start: text.index(text[start : start + depth]) for start in starts
    }
    assert dict(zip(duplicates, originals)) == {
        start: first for start, first in first_occurrences.items() if first < start
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab", max_size=30), st.integers(1, 9)), min_size=1, max_size=5
    ),
    st.integers(8, 60),
)
def test_spans_cover_each_window_once_and_separate_duplicates_under_same_anchor(
    patterns, width
):
    texts = [(pattern * repeats).encode() for pattern, repeats in patterns]
    batch = pa.record_batch(
        {"doc": range(len(texts)), "tie": [0] * len(texts), "utf8": texts}
    )
    positions, anchor_by_window = [], {}
    for pass_index in range(2):
        for spans in split_into_spans(batch, width, pass_index, 2):
            for anchor, doc, _, start, count, content in zip(*spans.columns()):
                windows = [content[offset : offset + width] for offset in range(count)]
                assert (
                    content == texts[doc][start : start + count + width - 1]
                    and len(set(windows)) == count
                )
                assert all(
                    anchor_by_window.setdefault(window, anchor) == anchor
                    for window in windows
                )
                positions += [(doc, start + offset) for offset in range(count)]
    assert sorted(positions) == [
        (doc, pos)
        for doc, text in enumerate(texts)
        for pos in range(len(text) - width + 1)
    ]


@pytest.mark.parametrize(
    ("width", "passes", "batch_rows"),
    [(100, 3, 10_000), (100, 1, 7), (8, 1, 500), (37, 2, 50)],
)
def test_matches_reference_across_pass_counts_and_batch_sizes(
    spark, width, passes, batch_rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert results(
        session, make_repetitive_rows(), width, passes=passes
    ) == reference_substring_dedup(make_repetitive_rows(), width)


def test_skewed_anchors_are_partitioned_by_window(spark, monkeypatch):
    skewed = []
    find_skewed = substring_dedup._crowded_anchors
    monkeypatch.setattr(substring_dedup, "CROWD_LIMITS", (64, 64))
    monkeypatch.setattr(
        substring_dedup,
        "_crowded_anchors",
        lambda *args: skewed.append(find_skewed(*args)) or skewed[0],
    )
    rows = [
        (
            i,
            f"{generate_text(i, 20)} {generate_text(0, 15 + i % 2 * 20)} {generate_text(i + 900, 20)}",
        )
        for i in range(1, 400)
    ]
    assert results(spark, rows, 100) == reference_substring_dedup(rows, 100)
    assert len(skewed[0])


def test_documents_are_identified_by_both_id_and_text(spark):
    text = generate_text(1, 40)
    rows = [
        (1, text),
        (1, text),
        (2, f"{generate_text(2, 40)}1"),
        (2, f"{generate_text(2, 40)}2"),
    ]
    retained_sizes = sorted(
        (row.doc_id, len(row.kept))
        for row in remove_repeated_substrings(
            create_documents_df(spark, rows)
        ).collect()
    )
    assert retained_sizes == [
        (1, len(text.encode())),
        (1, len(text.encode())),
        (2, 1),
        (2, len(rows[2][1].encode())),
    ]


def test_sample_documents_match_reference(spark, tiny):
    expected = reference_substring_dedup(
        read_rows(tiny, "documents", "doc_id", "text"), 100
    )
    assert collect_multiset(repeated_substrings(spark, tiny)) == Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, (size, spans, retained) in expected.items()
    )


def test_empty_input(spark):
    assert results(spark, [], 100) == {}
