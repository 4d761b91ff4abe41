"""Python kernels for the two algorithms that SQL cannot express. Each runs in a task on bounded input.

This module is pickled by value and sent to the executors, so it must not import the rest of the package.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_TYPE = pa.struct(
    [("matched", pa.binary()), ("carries", pa.binary()), ("common", pa.int64())]
)


def subsequence_tiles(*columns: pa.Array) -> pa.Array:
    """Apply `compute_lcs_tile` to each row of an Arrow batch."""
    rows = zip(*(column.to_pylist() for column in columns))
    return pa.array([compute_lcs_tile(*row) for row in rows], TILE_TYPE)


def compute_lcs_tile(old_tags, new_tags, matched=None, carries=None):
    """Compute one tile of the longest-common-subsequence table with the bit-vector method of Crochemore et al.

    ``matched`` comes from the tile for the preceding new tags and has a bit set for each old tag at which
    the subsequence grows. ``carries`` has one byte per new tag: the carry out of the tile for the
    preceding old tags. Returns both, updated for the next tiles, and the number of matched bits.
    """
    width = len(old_tags)
    all_ones = (1 << width) - 1
    bitmaps = {tag: bytearray(width // 8 + 1) for tag in set(old_tags) & set(new_tags)}
    for i, tag in enumerate(old_tags):
        if tag in bitmaps:
            bitmaps[tag][i // 8] |= 1 << i % 8
    match_masks = {
        tag: int.from_bytes(bitmap, "little") for tag, bitmap in bitmaps.items()
    }
    unmatched = all_ones ^ int.from_bytes(matched or b"", "little")
    carries = bytearray(carries or len(new_tags))
    for i, tag in enumerate(new_tags):
        matches = unmatched & match_masks.get(tag, 0)
        total = unmatched + matches + carries[i]
        carries[i] = total >> width
        unmatched = (total | unmatched ^ matches) & all_ones
    return (
        (all_ones ^ unmatched).to_bytes(width // 8 + 1, "little"),
        bytes(carries),
        width - unmatched.bit_count(),
    )


def merge_edges(batches):
    """Run union-find over batches of ``(src, dst)`` edges and yield every node with the root of its set."""
    parents = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for src, dst in zip(batch["src"].to_pylist(), batch["dst"].to_pylist()):
            parents[find_root(src)] = find_root(dst)
    nodes = list(parents)
    columns = [
        pa.array(nodes, pa.string()),
        pa.array(map(find_root, nodes), pa.string()),
    ]
    yield pa.RecordBatch.from_arrays(columns, ["node", "component"])
