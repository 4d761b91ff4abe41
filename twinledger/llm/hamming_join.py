"""Hamming-distance self-join of 64-bit values, implemented by traversing node pairs in a binary trie.

Each node pair tracks the Hamming distance between its prefixes and is pruned when that exceeds the distance budget.
Spark expands the top levels one byte at a time until a pair's values fit in one task, which traverses the rest locally.

For any two values within the maximum distance, one of their 32-bit halves contains at most half of the differing bits.
The join therefore uses two tries, one over the values with their halves swapped, and each allows only half the budget
in its upper 32 levels. No matches are lost, and at a distance of 3 each value belongs to ``2 * (1 + depth)`` node pairs
instead of ``depth**3 / 6``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from twinledger.llm.arrays import is_run_start
from twinledger.llm.tasks import materialize
from twinledger.operators.python_tasks import map_batches
from twinledger.session import task_rows

HASH_BITS = 64
LEVELS_PER_SHUFFLE = 8
MAX_FRONTIER_SIZE = 1 << 16
# ``node`` is the smaller of the two prefixes, and ``flips`` is their XOR mask.
NODE_PAIR_KEY = ["swapped", "node", "flips"]


def find_hamming_edges(values: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connected components as all pairs within ``max_distance`` bits.

    ``values`` must have a single long column. Each task reduces its matching pairs to a spanning forest, so the number
    of edges for a dense cluster is linear in its size rather than quadratic.
    """
    if not 0 <= max_distance <= HASH_BITS:
        raise ValueError(
            f"the distance must be between 0 and {HASH_BITS}, not {max_distance}"
        )
    max_task_rows = max(2, task_rows(values.sparkSession))
    members = (
        values.toDF("value")
        .dropna()
        .distinct()
        .withColumn("swapped", explode(lit([False, True])))
    )
    members = members.select(
        "swapped",
        _swap_halves_if_flagged(col("value")).alias("key"),
        lit(0).cast("long").alias("flips"),
    )
    edge_dfs = []
    for depth in range(LEVELS_PER_SHUFFLE, HASH_BITS + 1, LEVELS_PER_SHUFFLE):
        members = _expand_node_pairs(members, depth, max_distance)
        has_both_sides = (col("flips") == 0) | (
            F.max(_key_prefix(depth)) != F.min(_key_prefix(depth))
        )
        pair_sizes = members.groupBy(NODE_PAIR_KEY).agg(
            count("*").alias("members"), has_both_sides.alias("both_sides")
        )
        oversized_pairs = materialize(pair_sizes.filter(col("members") > max_task_rows))
        if oversized_pairs.isEmpty():
            edge_dfs.append(_search_partitions(members, depth, max_distance))
            break
        edge_dfs.append(
            _search_partitions(
                members.join(oversized_pairs, NODE_PAIR_KEY, "left_anti"),
                depth,
                max_distance,
            )
        )
        members = materialize(
            members.join(
                oversized_pairs.filter("both_sides"), NODE_PAIR_KEY, "left_semi"
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def _max_distance_at_depth(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= HASH_BITS // 2 else max_distance


def _swap_halves_if_flagged(value: Column) -> Column:
    swapped = shiftleft(value, HASH_BITS // 2).bitwiseOR(
        shiftrightunsigned(value, HASH_BITS // 2)
    )
    return when(col("swapped"), swapped).otherwise(value)


def _key_prefix(depth: int) -> Column:
    return shiftleft(shiftright("key", HASH_BITS - depth), HASH_BITS - depth)


def _expand_node_pairs(members: DataFrame, depth: int, max_distance: int) -> DataFrame:
    """Explode each node-pair member into the descendant pairs at ``depth`` that contain it and are within budget."""
    budget = _max_distance_at_depth(depth, max_distance)
    flip_masks = [
        mask for mask in range(1 << LEVELS_PER_SHUFFLE) if mask.bit_count() <= budget
    ]
    members = members.withColumn("step", explode(lit(flip_masks).cast("array<long>")))
    members = members.withColumn(
        "flips", col("flips").bitwiseOR(shiftleft("step", HASH_BITS - depth))
    )
    node = least(_key_prefix(depth), _key_prefix(depth).bitwiseXOR(col("flips")))
    return members.filter(bit_count("flips") <= budget).select(
        "swapped", node.alias("node"), "flips", "key"
    )


def _search_partitions(members: DataFrame, depth: int, max_distance: int) -> DataFrame:
    def find_partition_edges(batches):
        for swapped, node, flips, keys in _rebatch_by_node_pair(batches):
            roots = np.arange(len(keys))
            pairs = _build_node_pair_ranges(
                is_run_start(swapped, node, flips), flips, keys >> HASH_BITS - depth
            )
            for left, right in _find_close_leaves(
                keys.view(np.uint64), pairs, depth, max_distance
            ):
                _union_sets(roots, left, right)
            has_parent = roots != np.arange(len(keys))
            yield swapped[has_parent], keys[has_parent], keys[roots[has_parent]]

    pair_hash = xxhash64(
        *NODE_PAIR_KEY
    )  # Differs from the preceding join keys, so Spark can split that join's skewed partitions
    members = (
        members.select(*NODE_PAIR_KEY, "key")
        .repartition(pair_hash)
        .sortWithinPartitions(pair_hash, *NODE_PAIR_KEY, "key")
    )
    edges = map_batches(
        members, find_partition_edges, "swapped boolean, src long, dst long"
    )
    return edges.select(
        *(
            _swap_halves_if_flagged(col(endpoint)).alias(endpoint)
            for endpoint in ("src", "dst")
        )
    )


def _rebatch_by_node_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield the sorted members as column arrays, rebatched so that no node pair is split across batches."""
    buffered = []
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if last_pair_start := np.flatnonzero(is_run_start(*columns[:-1]))[-1]:
            yield [
                np.concatenate(parts)
                for parts in zip(
                    *buffered, [column[:last_pair_start] for column in columns]
                )
            ]
            buffered = []
        buffered.append([column[last_pair_start:] for column in columns])
    if buffered:
        yield [np.concatenate(parts) for parts in zip(*buffered)]


def _build_node_pair_ranges(
    is_pair_start: np.ndarray, flips: np.ndarray, prefixes: np.ndarray
) -> np.ndarray:
    """Encode node pairs as five rows: each node's start and exclusive end index, then the prefix Hamming distance."""
    start = np.flatnonzero(is_pair_start)
    end = np.append(start[1:], len(is_pair_start))
    split = start + np.add.reduceat(
        prefixes == np.repeat(prefixes[start], end - start), start
    )
    distances = np.bitwise_count(flips[start].view(np.uint64))
    return np.stack(
        [start, split, np.where(distances == 0, start, split), end, distances]
    )


def _find_close_leaves(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of keys within ``max_distance`` under the node pairs. The trie is implicit in the key order."""
    stack = [(pairs, depth)]
    while stack:
        pairs, depth = stack.pop()
        left, left_end, right, right_end, distances = pairs
        is_active = (
            (left < left_end)
            & (right < right_end)
            & (distances <= _max_distance_at_depth(depth, max_distance))
        )
        # If both nodes have a single key, only one path remains, so compute the full distance in one step.
        is_leaf_pair = is_active & (left_end - left == 1) & (right_end - right == 1)
        left = left[is_leaf_pair]
        right = right[is_leaf_pair]
        is_match = np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        yield left[is_match], right[is_match]
        if (is_active := is_active & ~is_leaf_pair).any():
            children = _expand_child_pairs(keys, pairs[:, is_active], depth)
            chunks = np.array_split(
                children, children.shape[1] // MAX_FRONTIER_SIZE + 1, axis=1
            )
            stack.extend((chunk, depth + 1) for chunk in chunks)


def _expand_child_pairs(keys: np.ndarray, pairs: np.ndarray, depth: int) -> np.ndarray:
    left, left_end, right, right_end, distances = pairs
    cumulative_ones = np.concatenate(
        [[0], np.cumsum(keys.view(np.int64) >> HASH_BITS - 1 - depth & 1)]
    )
    left_split = left_end - (cumulative_ones[left_end] - cumulative_ones[left])
    right_split = right_end - (cumulative_ones[right_end] - cumulative_ones[right])
    children = [
        np.stack([left, left_split, right, right_split, distances]),
        np.stack([left_split, left_end, right_split, right_end, distances]),
        np.stack([left, left_split, right_split, right_end, distances + 1]),
        # Skip nodes paired with themselves, where this would be a symmetric duplicate of the pair above.
        np.stack([left_split, left_end, right, right_split, distances + 1])[
            :, left != right
        ],
    ]
    return np.concatenate(children, axis=1)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each ``left`` and ``right`` pair in place, in a union-find forest with full path compression."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
