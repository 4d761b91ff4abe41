"""Lossless dictionary encoding of integer vectors by subvector.

The dimensions are split into blocks. Each block has a dictionary of its distinct subvectors, and a vector is stored as
one code per block. Distances to the centroids are computed once per distinct subvector, however many vectors share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from twinledger.llm.arrays import is_run_start

CODE_DTYPE = np.dtype("<u2")
COMPONENT_DTYPE = np.dtype("<i8")
# Number of vectors that share a set of dictionaries. Small enough that codes cannot overflow CODE_DTYPE.
VECTORS_PER_PAGE = 1 << 14
# A page's distances are computed for this many centroids at a time.
CENTROID_BATCH_SIZE = 64


@dataclass(frozen=True)
class EncodedPage:
    """A page of encoded vectors. Each block has a dictionary (one subvector per row) and a row of per-vector codes."""

    dictionaries: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def encode(cls, vectors: np.ndarray, block_size: int) -> EncodedPage:
        """Encode the rows of a matrix in blocks of ``block_size`` dimensions. The last block may be narrower."""
        dictionaries = []
        codes = np.empty((-(-vectors.shape[1] // block_size), len(vectors)), CODE_DTYPE)
        for block_codes, start in zip(codes, range(0, vectors.shape[1], block_size)):
            order = np.lexsort(vectors[:, start : start + block_size].T)
            subvectors = vectors[order, start : start + block_size]
            is_first = is_run_start(*subvectors.T)
            block_codes[order] = np.cumsum(is_first) - 1
            dictionaries.append(subvectors[is_first].astype(COMPONENT_DTYPE))
        return cls(dictionaries, codes)

    @classmethod
    def load(
        cls, widths: list[int], dictionaries: list[bytes], codes: bytes
    ) -> EncodedPage:
        """Deserialize a page from the output of `dump`."""
        tables = [
            np.frombuffer(table, COMPONENT_DTYPE).reshape(-1, width)
            for width, table in zip(widths, dictionaries)
        ]
        return cls(tables, np.frombuffer(codes, CODE_DTYPE).reshape(len(tables), -1))

    def dump(self) -> tuple[list[int], list[bytes], bytes]:
        """Serialize the page as block widths, dictionary bytes and code bytes."""
        tables = self.dictionaries
        return (
            [table.shape[1] for table in tables],
            [table.tobytes() for table in tables],
            self.codes.tobytes(),
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index and exact squared distance. Ties go to the lowest index."""
        max_diff = self._magnitude() + _magnitude(centroids)
        dtype = _fastest_exact_dtype(max_diff**2 * centroids.shape[1])
        clusters, distances = [], []
        for offset in range(0, len(centroids), CENTROID_BATCH_SIZE):
            batch, batch_distances = (
                centroids[offset : offset + CENTROID_BATCH_SIZE].astype(dtype),
                0,
            )
            for table, codes, dimensions in self._blocks(dtype):
                block_distances = sum(
                    (column[:, None] - coords) ** 2
                    for column, coords in zip(table.T, batch.T[dimensions])
                )
                batch_distances += block_distances[codes]
            clusters.append(offset + batch_distances.argmin(axis=1))
            distances.append(batch_distances.min(axis=1))
        best = np.argmin(distances, axis=0), np.arange(self.codes.shape[1])
        return np.array(clusters)[best], np.array(distances)[best]

    def sums(self, clusters: np.ndarray, num_clusters: int) -> np.ndarray:
        """Return the exact sum of the vectors in each cluster, as Python integers."""
        dtype = _fastest_exact_dtype(self._magnitude() * len(clusters))
        order = np.argsort(clusters, kind="stable")
        run_starts = np.flatnonzero(is_run_start(clusters[order]))
        sums = np.zeros(
            (num_clusters, sum(table.shape[1] for table in self.dictionaries)), dtype
        )
        for table, codes, dimensions in self._blocks(dtype):
            sums[clusters[order[run_starts]], dimensions] = np.add.reduceat(
                table[codes[order]], run_starts
            )
        return sums.astype(object)

    def _blocks(self, dtype: type) -> Iterator[tuple[np.ndarray, np.ndarray, slice]]:
        start = 0
        for table, codes in zip(self.dictionaries, self.codes):
            yield table.astype(dtype), codes, slice(
                start, start := start + table.shape[1]
            )

    def _magnitude(self) -> int:
        return max(map(_magnitude, self.dictionaries))


def _magnitude(values: np.ndarray) -> int:
    return max(-int(values.min()), int(values.max()))


def _fastest_exact_dtype(bound: int) -> type:
    """Return the fastest dtype that holds integers up to ``bound`` without overflow."""
    return np.int64 if bound < 1 << 63 else object
