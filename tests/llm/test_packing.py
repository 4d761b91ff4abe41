"""Test that cut points match a brute-force search and that packed pieces reconstruct the token stream."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    create_documents_df,
    make_edge_case_rows,
    read_rows,
    collect_multiset,
)
from twinledger.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
    find_candidate_cuts,
)
from twinledger.llm.queries import packed_pieces
from twinledger.llm.shards import shard_by_doc_id
from twinledger.llm.tokenization import TOKEN_ID_DTYPE


def unpack_token_ids(ids):
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


def padded(length, capacity):
    return length if length.bit_count() == 1 else capacity


def check_sequence_lengths(pieces):
    """Assert that the sorted pieces are contiguous within each sequence, and return the sequence lengths."""
    lengths = Counter()
    for piece in pieces:
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), st.sampled_from([0, 2, 15])),
        min_size=1,
        max_size=10,
    )
)
def test_optimal_cuts_match_brute_force_cost(segments):
    positions = [0, *accumulate(gap for gap, _ in segments)]
    penalties = [0, *(penalty for _, penalty in segments)]

    def compute_cost(cuts):
        fits_capacity = all(end - start <= 10 for start, end in pairwise(cuts))
        padding = sum(
            padded(end - start, 10) - (end - start) for start, end in pairwise(cuts)
        )
        return (
            padding + sum(penalties[positions.index(end)] for end in cuts)
            if fits_capacity
            else 1e9
        )

    candidates = (
        [0, *inner, positions[-1]]
        for size in range(len(positions))
        for inner in combinations(positions[1:-1], size)
    )
    optimal_cuts = find_optimal_cuts(positions, penalties, 10)
    assert (optimal_cuts[0], optimal_cuts[-1], compute_cost(optimal_cuts)) == (
        0,
        positions[-1],
        min(map(compute_cost, candidates)),
    )


def test_power_of_two_length_documents_need_no_padding():
    assert find_optimal_cuts([0, 1024, 1152, 3200], [0] * 4, 2048) == [
        0,
        1024,
        1152,
        3200,
    ]


def test_allows_mid_sentence_cuts_only_in_long_sentences():
    positions, penalties = find_candidate_cuts(
        np.array([0, 10, 60]), np.array([4, 10, 20]), PackingConfig(32, 1, 100)
    )
    assert dict(zip(positions, penalties)) == {
        0: 0,
        4: 1,
        10: 0,
        20: 1,
        36: 100,
        52: 100,
        60: 0,
    }


@pytest.mark.parametrize(
    ("penalty", "expected"),
    [
        (1, [(1, 5, 0), (2, 3, 0), (2, 3, 1), (3, 5, 1)]),
        (9, [(1, 5, 0), (2, 6, 1), (3, 5, 2)]),
    ],
)
def test_splits_at_sentence_boundary_when_padding_saved_exceeds_penalty(
    spark, word_bpe, penalty, expected
):
    docs = create_documents_df(spark, [(3, "e f g h"), (2, "a b. c d"), (1, "a b c d")])
    pieces = pack_documents(docs, word_bpe, 1, PackingConfig(8, penalty, 50))
    assert (
        list(map(tuple, pieces.select("doc_id", "length", "sequence_id").collect()))
        == expected
    )


@pytest.mark.parametrize(
    ("packing", "shards"),
    [(PackingConfig(), 1), (PackingConfig(7, 2, 5, run_tokens=500), 3)],
)
def test_sorted_pieces_reconstruct_documents_in_id_order(
    spark, word_bpe, library_ids, packing, shards
):
    pieces = pack_documents(
        create_documents_df(spark, make_edge_case_rows()), word_bpe, 1, packing, shards
    ).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    assert max(check_sequence_lengths(pieces)) <= packing.capacity
    reconstructed = []
    for piece in pieces:
        reconstructed += [(piece.doc_id, [])] * (piece.start == 0)
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][1]),
        )
        reconstructed[-1][1].extend(unpack_token_ids(piece.ids))
    expected = sorted(make_edge_case_rows(), key=lambda row: (row[0] is None, row[0]))
    assert [doc_id for doc_id, _ in reconstructed] == [doc_id for doc_id, _ in expected]
    assert sorted(reconstructed, key=str) == sorted(
        ((i, [*library_ids(word_bpe, text), 1]) for i, text in expected), key=str
    )


def test_job_packs_sample_dataset_with_low_padding_overhead(
    spark, tiny, word_bpe, library_ids
):
    pieces = sorted(
        packed_pieces(spark, tiny).collect(),
        key=lambda piece: (piece.sequence_id, piece.offset),
    )
    lengths = check_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.97 * sum(
        padded(length, 2048) for length in lengths
    )
    texts = dict(read_rows(tiny, "documents", "doc_id", "text"))
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        token_ids = np.array(
            [*library_ids(word_bpe, texts.pop(doc_id)), 1], TOKEN_ID_DTYPE
        )
        position = 0
        for piece in doc_pieces:
            assert (piece.start, piece.doc_tokens) == (position, len(token_ids))
            assert piece.ids_crc32 == zlib.crc32(
                token_ids[position : (position := position + piece.length)]
            )
        assert position == len(token_ids)
    assert not texts


def test_pads_sequences_unless_length_is_power_of_two(spark, word_bpe, library_ids):
    docs = create_documents_df(spark, [(1, "a b"), (2, "c d"), (3, "e f g")])
    sequences = assemble_sequences(
        pack_documents(docs, word_bpe, 1, PackingConfig(6)), pad_id=9, capacity=8
    )
    a, b, c, d, e, f, g = library_ids(word_bpe, "a b c d e f g")
    assert [unpack_token_ids(row.ids) for row in sorted(sequences.collect())] == [
        [a, b, 1, c, d, 1, 9, 9],
        [e, f, g, 1],
    ]


def test_packing_is_independent_of_input_partitioning(spark, tiny, word_bpe):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    baseline, repartitioned = (
        collect_multiset(pack_documents(df, word_bpe, 1, shards=5))
        for df in (docs, docs.repartition(7))
    )
    assert baseline == repartitioned


@pytest.mark.parametrize("shards", [3, 40])
def test_assigns_shards_by_cumulative_byte_offset_including_duplicates(spark, shards):
    rows = [
        (-3, ""),
        *[(1, "copy")] * 300,
        (2, "long" * 200),
        *((i, "x" * i) for i in range(3, 40)),
        (None, "end"),
    ]
    offsets = [0, *accumulate(len(text) + 1 for _, text in rows)]
    bytes_per_shard = -(-offsets[-1] // shards)
    sharded_df = shard_by_doc_id(
        create_documents_df(spark, rows[::-1]), shards
    ).selectExpr("spark_partition_id()", "doc_id")
    assert list(map(tuple, sharded_df.collect())) == [
        (offset // bytes_per_shard, row[0]) for offset, row in zip(offsets, rows)
    ]


def test_handles_empty_input(spark, word_bpe):
    pieces = pack_documents(create_documents_df(spark, []), word_bpe, 1)
    assert pieces.isEmpty() and assemble_sequences(pieces, pad_id=0).isEmpty()
