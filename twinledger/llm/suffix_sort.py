"""Most-significant-digit (MSD) radix sort of suffixes, limited in depth to the required match length."""

from __future__ import annotations

import numpy as np

from twinledger.llm.arrays import is_run_start

DIGIT_BYTES = 4


def find_equal_prefixes(
    data: bytes, starts: np.ndarray, depths: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the suffixes of ``data`` whose first ``depths`` bytes match a suffix listed earlier in the same bucket.

    Returns two parallel arrays: the indices of these duplicates, and the index of the first suffix in each one's
    group. All suffixes in a bucket must have the same depth, which must be at least `DIGIT_BYTES`.

    Each pass sorts every group by its next digit and splits it where the digits differ. Singleton groups cannot
    contain a match and are dropped, so passes quickly become cheap on text without duplicates.
    """
    digits = np.ndarray(max(0, len(data) - DIGIT_BYTES + 1), ">u4", data, strides=1)
    candidates = np.arange(len(starts))
    keys = buckets
    depth = 0
    while True:
        order = np.argsort(keys, kind="stable")
        is_group_start = is_run_start(keys[order])
        has_match = ~(is_group_start & np.roll(is_group_start, -1))
        candidates = candidates[order[has_match]]
        is_group_start = is_group_start[has_match]
        group_ids = np.cumsum(is_group_start) - 1
        max_depths = depths[candidates]
        if depth >= max_depths.max(initial=0):
            return (
                candidates[~is_group_start],
                candidates[is_group_start][group_ids[~is_group_start]],
            )
        # A digit that would extend past the depth limit is shifted back to overlap bytes already known to be equal.
        keys = (
            group_ids << 32
            | digits[starts[candidates] + np.minimum(depth, max_depths - DIGIT_BYTES)]
        )
        depth += DIGIT_BYTES
