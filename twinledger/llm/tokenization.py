"""Encode documents to token ids that exactly match the output of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from twinledger.llm.corpus import passages, runs
from twinledger.llm.word_cache import WordCache, is_word_level

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODE_BATCH_BYTES = 1 << 17


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition so that executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. It is single-threaded by default, as each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_documents(
    rows: Iterable[tuple[int | None, bytes]], definition: str, eos_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield ``(doc_id, token_ids)`` for each ``(doc_id, utf8)`` row. ``eos_id`` is the only special token added."""
    encoder = _get_encoder(definition)
    eos = np.array([eos_id], TOKEN_ID_DTYPE)
    if isinstance(encoder, Tokenizer):
        for doc_id, text in rows:
            ids = encoder.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            yield doc_id, np.array([*ids, eos_id], TOKEN_ID_DTYPE)
        return
    chunks = (
        (index, doc_id, passage)
        for index, (doc_id, text) in enumerate(rows)
        for passage in passages(text)
    )
    encoded = (
        pair
        for batch in runs(chunks, ENCODE_BATCH_BYTES)
        for pair in zip(batch, encoder.encode([row[2] for row in batch]))
    )
    for (_, doc_id), doc_chunks in groupby(encoded, lambda pair: pair[0][:2]):
        yield doc_id, np.concatenate(
            [*(ids for _, ids in doc_chunks), eos], dtype=TOKEN_ID_DTYPE
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> WordCache | Tokenizer:
    """Return the encoder, cached per worker across tasks. Encoding is about 10x slower without a word cache."""
    tokenizer = load_tokenizer(definition)
    return WordCache(tokenizer) if is_word_level(json.loads(definition)) else tokenizer
