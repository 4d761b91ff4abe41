"""Fixtures for the corpus tests."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from twinledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from twinledger.llm.tokenization import resolve_tokenizer_path


@pytest.fixture(scope="session")
def word_bpe():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_bpe():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(word_bpe, byte_bpe):
    """Reference encoder that maps a tokenizer path and a full text to token ids using the ``tokenizers`` library."""
    tokenizers_by_path = {
        path: Tokenizer.from_file(path) for path in (word_bpe, byte_bpe)
    }
    return (
        lambda path, text: tokenizers_by_path[path]
        .encode(text or "", add_special_tokens=False)
        .ids
    )
