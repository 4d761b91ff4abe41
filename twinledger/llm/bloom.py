"""A Bloom filter, built with Spark and probed with NumPy, for pre-filtering the large side of a hash join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

# 0.5 to 32 MB. An undersized filter passes more false positives to the join, but never drops a match.
MIN_WORDS, MAX_WORDS = 1 << 16, 1 << 22
# Three 6-bit groups of the hash select the bits within a word, and the higher bits select the word.
BIT_SHIFTS = 0, 6, 12
WORD_SHIFT = 18


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes, with rare false positives. Each hash sets bits in a single word."""

    words: np.ndarray

    @classmethod
    def of(
        cls, hashes_df: DataFrame, count: int, bits_per_key: int = 128
    ) -> BloomFilter:
        """Build a filter from a single-column DataFrame of ``count`` hashes."""
        num_words = min(
            MAX_WORDS, max(MIN_WORDS, 1 << (count * bits_per_key // 64).bit_length())
        )
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in BIT_SHIFTS
        )
        word_index = (
            shiftright("hash", WORD_SHIFT).bitwiseAND(num_words - 1).alias("word")
        )
        nonzero_words = (
            hashes_df.toDF("hash")
            .groupBy(word_index)
            .agg(bit_or(expr(bitmask_expr)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def candidates(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        words = self.words[hashes >> WORD_SHIFT & len(self.words) - 1]
        maybe_present = 1
        for shift in BIT_SHIFTS:
            maybe_present = maybe_present & words >> (hashes >> shift & 63)
        return np.flatnonzero(maybe_present)
