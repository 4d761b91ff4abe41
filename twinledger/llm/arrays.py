"""NumPy helpers shared by several operators."""

from __future__ import annotations

import numpy as np

# Odd multiplier for rolling hashes: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for rows that differ from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the 0-based offset of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge and deduplicate two ascending arrays. A stable sort merges them in linear time."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return merged[is_run_start(merged)]


def view_unaligned_uint64(data: bytes) -> np.ndarray:
    """Return a view of the little-endian uint64 starting at each byte offset."""
    return np.ndarray(max(0, len(data) - 7), "<u8", data, strides=1)
