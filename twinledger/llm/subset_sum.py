"""Choose how many documents of each length to select to fill a token budget."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np


def fit_budget(
    lengths: Sequence[int], counts: Sequence[int], budget: int, reserve: int
) -> list[int]:
    """Return how many documents of each positive length to select, up to its count, to approximate the budget.

    All but ``reserve`` tokens are allocated proportionally, which preserves the length distribution. `nearest_sum`
    fills only the remainder, so its dynamic programming table stays small regardless of the budget.
    """
    total = sum(length * count for length, count in zip(lengths, counts))
    proportional_budget = max(0, budget - reserve)
    selected, carry = (
        [],
        0,
    )  # The carry is in units of 1 / total to keep the arithmetic exact.
    for length, count in zip(lengths, counts):
        carry += length * count * proportional_budget
        selected.append(min(count, carry // (length * total)))
        carry -= selected[-1] * length * total
    remaining = budget - sum(length * count for length, count in zip(lengths, selected))
    extra_counts = nearest_sum(
        lengths, [count - used for count, used in zip(counts, selected)], remaining
    )
    return [used + extra for used, extra in zip(selected, extra_counts)]


def nearest_sum(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Solve the bounded knapsack: return the counts whose total length is closest to the budget, or the lower on a tie.

    Earlier lengths are preferred. For backtracking, the table records the item that first made each sum reachable.
    """
    length_gcd = (
        math.gcd(*(length for length, count in zip(lengths, counts) if count)) or 1
    )
    target = (2 * budget + length_gcd - 1) // (2 * length_gcd) * length_gcd
    table_size = budget + min(budget, max(lengths, default=0)) + 1
    reachable = np.zeros(table_size, bool)
    last_item = np.zeros(table_size, np.int32)
    reachable[0] = True
    items, frontier = [], 1
    for index, count in _binary_split_counts(lengths, counts, table_size):
        if reachable[target]:
            break
        weight = lengths[index] * count
        frontier = min(table_size, frontier + weight)
        new_sums = (
            np.flatnonzero(reachable[: frontier - weight] & ~reachable[weight:frontier])
            + weight
        )
        reachable[new_sums], last_item[new_sums] = True, len(items)
        items.append((index, count))

    sums = np.flatnonzero(reachable)
    selected = [0] * len(lengths)
    remaining = int(sums[np.argmin(np.abs(sums - budget))])
    while remaining:
        index, count = items[last_item[remaining]]
        selected[index] += count
        remaining -= lengths[index] * count
    return selected


def _binary_split_counts(
    lengths: Sequence[int], counts: Sequence[int], table_size: int
) -> Iterator[tuple[int, int]]:
    """Yield (length index, count) items with counts of 1, 2, 4, ..., which combine to form any feasible count."""
    for index, (length, count) in enumerate(zip(lengths, counts)):
        remaining = min(count, (table_size - 1) // length)
        item_count = 1
        while remaining > 0:
            yield index, min(item_count, remaining)
            remaining = remaining - item_count
            item_count = 2 * item_count
