"""Test the word cache and token counts against full-text encoding by the tokenizers library."""

from __future__ import annotations

from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_multiset,
)
from twinledger.llm import corpus, word_cache
from twinledger.llm.queries import document_token_counts
from twinledger.llm.token_counts import (
    _get_pre_tokenizer,
    count_tokens,
    build_pre_token_vocabulary,
)
from twinledger.llm.tokenization import (
    encode_documents,
    load_tokenizer,
    broadcast_tokenizer,
)

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", "'", ".", "!?", "Word", "éß", "7", "<|endoftext|>", "́"]
)
TEXTS = st.lists(
    FRAGMENTS
    | st.text(max_size=3)
    | st.text(st.characters(max_codepoint=255), max_size=4)
).map("".join)


def encode_texts(path, *texts):
    rows = [(None, (text or "").encode()) for text in texts]
    return [ids[:-1].tolist() for _, ids in encode_documents(rows, definition(path), 1)]


@cache
def definition(path):
    return Path(path).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encode(word_bpe):
    return lambda text: encode_texts(word_bpe, text)[0]


@pytest.fixture(scope="module")
def count(byte_bpe):
    pre_tokenizer = _get_pre_tokenizer(definition(byte_bpe))
    return lambda text: sum(
        sum(pre_tokenizer.count_pieces(part))
        for part in pre_tokenizer.split(text.encode())
    )


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXTS)
def test_token_ids_and_counts_match_library(
    encode, count, library_ids, word_bpe, byte_bpe, text
):
    assert encode(text) == library_ids(word_bpe, text)
    assert count(text) == len(library_ids(byte_bpe, text))


def test_fast_paths_match_library_for_latin_characters(
    encode, count, library_ids, word_bpe, byte_bpe
):
    for character in map(chr, range(0x250)):
        text = f"a{character} {character}b{character}. 1{character}!{character}"
        assert encode(text) == library_ids(word_bpe, text)
        assert count(text) == len(library_ids(byte_bpe, text))


def test_cache_eviction_does_not_affect_token_ids(word_bpe, library_ids, monkeypatch):
    monkeypatch.setattr(word_cache, "SLOT_BITS", 3)
    small_cache = word_cache.WordCache(load_tokenizer(definition(word_bpe)))
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(1, 200),
        "a\0",
        "a\0\0",
        *("xé" * size for size in range(9)),
    ]
    for batch in [texts, texts, *([text] for text in texts)]:
        encoded = small_cache.encode([text.encode() for text in batch])
        assert [ids.tolist() for ids in encoded] == [
            library_ids(word_bpe, text) for text in batch
        ]


def test_short_passage_length_does_not_affect_results(
    encode, count, library_ids, word_bpe, byte_bpe, monkeypatch
):
    monkeypatch.setattr(corpus, "PASSAGE_LENGTH", 3)
    text = "  ".join([generate_text(1, 300), *filter(None, EDGE_CASE_TEXTS)])
    assert encode(text) == library_ids(word_bpe, text)
    assert count(text) == len(library_ids(byte_bpe, text))


def test_other_tokenizers_fall_back_to_full_text_encoding(byte_bpe, library_ids):
    assert encode_texts(byte_bpe, "two  words\n", None) == [
        library_ids(byte_bpe, "two  words\n"),
        [],
    ]


@pytest.mark.parametrize("common", [0, 30, 100_000])
def test_counts_are_independent_of_broadcast_size(spark, byte_bpe, library_ids, common):
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(byte_bpe, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_multiset(
        count_tokens(
            create_documents_df(spark, make_edge_case_rows()), byte_bpe, common
        )
    ) == Counter(expected)


def test_vocabulary_has_one_row_per_pre_token(spark, byte_bpe):
    docs_df = create_documents_df(
        spark, [(1, "a cat a catzzq"), (2, " cat<|endoftext|>")]
    )
    assert collect_multiset(
        build_pre_token_vocabulary(docs_df, broadcast_tokenizer(spark, byte_bpe))
    ) == Counter(
        [
            ("a", 1, 1),
            (" cat", 2, 1),
            (" a", 1, 1),
            (" catzzq", 1, 3),
            ("<|endoftext|>", 1, 1),
        ]
    )


def test_sample_document_counts_match_library(spark, tiny, byte_bpe, library_ids):
    rows = read_rows(tiny, "documents", "doc_id", "text")
    sizes = [
        (doc_id, len(text.encode()), len(library_ids(byte_bpe, text)))
        for doc_id, text in rows
    ]
    assert collect_multiset(document_token_counts(spark, tiny)) == Counter(
        (*row, row[2] > 512) for row in sizes
    )


def test_count_tokens_handles_empty_input_and_rejects_unsupported_tokenizer(
    spark, byte_bpe, word_bpe
):
    assert count_tokens(create_documents_df(spark, []), byte_bpe).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(create_documents_df(spark, []), word_bpe)
