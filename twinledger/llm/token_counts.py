"""Compute exact token counts without generating token ids for each document.

A byte-level BPE first splits text into pre-tokens and never merges across them. Each distinct pre-token is therefore
encoded only once, and a document's token count is the sum of frequency times subword count over its pre-tokens.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from tokenizers import pre_tokenizers

from twinledger.llm.corpus import document_id, passages, utf8
from twinledger.llm.tasks import materialize
from twinledger.llm.tokenization import load_tokenizer, broadcast_tokenizer
from twinledger.operators.python_tasks import map_rows

MAX_COMMON_PRE_TOKENS = 1 << 18
MAX_COMMON_PRE_TOKEN_BYTES = 64
MAX_BUFFERED_PRE_TOKENS = 500_000
ENCODE_BATCH_SIZE = 2048

# The byte-level BPE pre-tokenization regex and the characters it treats as whitespace.
_PRE_TOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f]")


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_common: int = MAX_COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using a byte-level BPE without adding special tokens.

    The vocabulary join has two parts. Up to ``max_common`` frequent pre-tokens are broadcast and joined map-side,
    which also removes all hot keys. Only the frequencies of the remaining rare pre-tokens are shuffled.

    Null and empty texts have zero tokens, long texts are not truncated, and a special token's string counts as one
    token. Each input row yields one output row regardless of its id. Extra columns are ignored, and empty input
    returns an empty DataFrame.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    _require_byte_level(json.loads(tokenizer.value))
    vocabulary = materialize(build_pre_token_vocabulary(docs, tokenizer))
    common_piece_counts = spark.sparkContext.broadcast(
        _collect_most_frequent(vocabulary, max_common)
    )

    def count_common_tokens(rows):
        pre_tokenizer = _get_pre_tokenizer(tokenizer.value)
        get_piece_count = common_piece_counts.value.get
        for doc_id, text in rows:
            frequencies = Counter()
            common_tokens = 0
            rare_frequencies = {}
            for pre_tokens in pre_tokenizer.split(text):
                frequencies.update(pre_tokens)
            for pre_token, frequency in frequencies.items():
                if piece_count := get_piece_count(pre_token):
                    common_tokens += piece_count * frequency
                else:
                    rare_frequencies[pre_token] = frequency
            yield doc_id, len(text), common_tokens, list(rare_frequencies), list(
                rare_frequencies.values()
            )

    schema = "doc_id long, n_bytes long, common_tokens long, pre_token array<string>, frequency array<int>"
    doc_counts = map_rows(
        docs.select(document_id(), utf8()), count_common_tokens, schema
    )
    doc_counts = materialize(
        doc_counts.withColumn("row", monotonically_increasing_id())
    )  # stable once materialized
    rare_counts = doc_counts.select("row", inline(arrays_zip("pre_token", "frequency")))
    rare_counts = rare_counts.join(
        vocabulary.select("pre_token", "pieces"), "pre_token"
    )
    rare_counts = rare_counts.groupBy("row").agg(
        F.sum(col("frequency") * col("pieces")).alias("rare_tokens")
    )
    n_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return doc_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def build_pre_token_vocabulary(docs: DataFrame, tokenizer: Broadcast[str]) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and subword count (``pieces``)."""

    def count_occurrences(rows):
        pre_tokenizer = _get_pre_tokenizer(tokenizer.value)
        counts = Counter()
        for (text,) in rows:
            for pre_tokens in pre_tokenizer.split(text):
                counts.update(pre_tokens)
                if len(counts) >= MAX_BUFFERED_PRE_TOKENS:
                    yield from _batch_counts(counts)
                    counts.clear()
        yield from _batch_counts(counts)

    def count_pieces(rows):
        for batch in batched(rows, ENCODE_BATCH_SIZE):
            piece_counts = _get_pre_tokenizer(tokenizer.value).count_pieces(
                [pre_token for pre_token, _ in batch]
            )
            yield from ((*row, count) for row, count in zip(batch, piece_counts))

    frequencies = map_rows(
        docs.select(utf8()),
        count_occurrences,
        "pre_token array<string>, occurrences array<long>",
    )
    frequencies = (
        frequencies.select(inline(arrays_zip("pre_token", "occurrences")))
        .groupBy("pre_token")
        .sum("occurrences")
    )
    return map_rows(
        frequencies, count_pieces, "pre_token string, occurrences long, pieces long"
    )


def _batch_counts(counts: Counter[str]) -> Iterator[tuple[list[str], list[int]]]:
    return zip(
        *(
            map(list, batched(column, ENCODE_BATCH_SIZE))
            for column in (counts.keys(), counts.values())
        )
    )


def _collect_most_frequent(vocabulary: DataFrame, limit: int) -> dict[str, int]:
    """Collect subword counts for at most ``limit`` short pre-tokens, using a frequency cutoff from a histogram."""
    candidates = vocabulary.filter(
        octet_length("pre_token") <= MAX_COMMON_PRE_TOKEN_BYTES
    )
    candidates = candidates.withColumn("level", floor(log2("occurrences") * 4))
    buckets, cumulative_count = [], 0
    for bucket, count in sorted(
        candidates.groupBy("level").count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + count) <= limit:
            buckets.append(bucket)
    selected = (
        candidates.filter(col("level").isin(buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )
    return dict(zip(selected["pre_token"].to_pylist(), selected["pieces"].to_pylist()))


def _require_byte_level(config: dict) -> None:
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    is_standard_split = (
        expected.items()
        <= {"use_regex": True, **(config["pre_tokenizer"] or {})}.items()
    )
    has_boundary_flags = any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    if config["normalizer"] or not is_standard_split or has_boundary_flags:
        raise ValueError(
            "counting by pre-tokens needs a byte-level BPE with the standard split and no normalizer"
        )


class _PreTokenizer:
    """Split text into pre-tokens, using a regex fast path wherever it is guaranteed to match the library's output."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self._pattern = re.compile(
            _PRE_TOKEN_PATTERN.format(
                L=_chars_in_category("L"), N=_chars_in_category("N"), S=_WHITE_SPACE
            )
        )
        self._agrees_on = lru_cache(maxsize=1 << 16)(self._classifies_alike)

    def split(self, text: bytes) -> Iterator[list[str]]:
        """Yield the pre-tokens of a text, one passage at a time."""
        for index, segment in enumerate(
            self._special.split(text.decode(errors="replace"))
        ):
            if index % 2:
                yield [segment]
                continue
            for passage in passages(segment):
                can_use_regex = passage.isascii() or all(
                    map(self._agrees_on, set(_NON_LATIN_PATTERN.findall(passage)))
                )
                yield (
                    self._pattern.findall(passage)
                    if can_use_regex
                    else self._split_slowly(passage)
                )

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of subword tokens that each pre-token encodes to."""
        return list(
            map(
                len,
                self._tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False),
            )
        )

    def _split_slowly(self, text: str) -> list[str]:
        return [
            text[start:end] for _, (start, end) in self._library.pre_tokenize_str(text)
        ]

    def _classifies_alike(self, character: str) -> bool:
        """Return whether the regex and the library classify a character the same way.

        The regex covers only the Basic Multilingual Plane and may use a different Unicode version than the library.
        """
        probe = f"a{character}1{character}!{character}"
        return self._pattern.findall(probe) == self._split_slowly(probe)


def _chars_in_category(category: str) -> str:
    return "".join(
        chr(code)
        for code in range(1 << 16)
        if unicodedata.category(chr(code))[0] == category
    )


@lru_cache(maxsize=1)
def _get_pre_tokenizer(definition: str) -> _PreTokenizer:
    return _PreTokenizer(definition)
