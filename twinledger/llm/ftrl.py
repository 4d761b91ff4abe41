"""Sparse multinomial logistic regression using FTRL-Proximal (McMahan et al., 2013), with temperature calibration.

Each task trains online on one shard of the examples. After every epoch, Spark averages the shard updates and the next
epoch starts from the averaged state (iterative parameter mixing, McDonald et al., 2010). A label has weights only for
the features that occur in its own examples, which avoids a dense features-by-labels matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from twinledger.llm.arrays import expand_counts
from twinledger.llm.corpus import runs
from twinledger.operators.python_tasks import map_rows

# ``draw`` is a random number used to order and shard the examples. The vectors are packed int32 and float32 arrays.
EXAMPLE_SCHEMA = "draw long, label int, features binary, values binary"
SHARD_EXAMPLES_PER_LABEL = 250
# Cross-task sums use fixed-point integers, so the model does not depend on task completion order.
FIXED_POINT_SCALE = 1 << 30
TEMPERATURES = np.geomspace(0.05, 20, 121)
FEATURE_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class SparseWeights:
    """CSR weight matrix. A feature's ``labels`` and ``values`` are at ``starts[feature]:starts[feature + 1]``."""

    label_count: int
    starts: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    @classmethod
    def zeros(cls, features: int, labels: int, cells: np.ndarray) -> SparseWeights:
        """Allocate a zero matrix for the ascending flat indices ``cells``, each given as ``feature * labels + label``."""
        starts = np.searchsorted(cells, np.arange(features + 1) * labels)
        return cls(
            labels,
            starts,
            (cells % labels).astype(np.int32),
            np.zeros(len(cells), np.float32),
        )

    def cells(
        self, features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the stored weights for a sparse vector's features, and the feature value for each."""
        row_starts = self.starts.take(features)
        row_indices, offsets = expand_counts(
            self.starts.take(features + 1) - row_starts
        )
        return row_starts.take(row_indices) + offsets, values.take(row_indices)

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Multiply a sparse feature vector by the matrix to get one logit per label."""
        indices, values = self.cells(features, values)
        return np.bincount(
            self.labels.take(indices),
            values * self.values.take(indices),
            self.label_count,
        )

    def without_zeros(self) -> SparseWeights:
        """Return an equivalent matrix with the explicit zeros removed."""
        nonzero = np.flatnonzero(self.values)
        return SparseWeights(
            self.label_count,
            np.searchsorted(nonzero, self.starts),
            self.labels[nonzero],
            self.values[nonzero],
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal trainer with per-coordinate learning rate ``alpha / (beta + sqrt(n))`` and elastic-net penalties.

    Training broadcasts 12 bytes per weight to every task. If the model needs more than ``max_weights``, `fit` raises
    ``ValueError`` before training starts. The default is enough for a few thousand languages.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 3
    max_weights: int = 1 << 26

    def fit(self, examples: DataFrame, features: int, labels: int) -> SparseWeights:
        """Train on a materialised table with `EXAMPLE_SCHEMA` and return the weights not zeroed by the L1 penalty."""
        layout = SparseWeights.zeros(
            features, labels, self._occurring_cells(examples, labels)
        )
        num_shards = max(
            1, math.ceil(examples.count() / (SHARD_EXAMPLES_PER_LABEL * labels))
        )
        examples = examples.select(
            pmod(xxhash64("draw"), lit(num_shards)).alias("shard"), "*"
        )
        examples = examples.repartitionById(
            num_shards, col("shard").cast("int")
        ).sortWithinPartitions("shard", "draw")
        state = np.zeros((2, len(layout.labels)), np.float32)
        for _ in range(self.epochs):
            broadcast_state = examples.sparkSession.sparkContext.broadcast(
                (layout, state)
            )
            updates = self._epoch(examples, broadcast_state).toArrow()
            broadcast_state.destroy()
            state.flat[updates["cell"].to_numpy()] += updates["change"].to_numpy() / (
                FIXED_POINT_SCALE * num_shards
            )
        return replace(layout, values=self.weights(*state)).without_zeros()

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        layout: SparseWeights,
        state: np.ndarray,
        examples: Iterable[tuple[int, np.ndarray, np.ndarray]],
    ) -> None:
        """Update ``z`` and ``n``, the two rows of ``state``, in place for each (label, features, values) example."""
        z, n = state
        for label, *vector in examples:
            indices, values = layout.cells(*vector)
            z_old = z[indices]
            n_old = n[indices]
            labels = layout.labels[indices]
            weights = self.weights(z_old, n_old)
            error = softmax(np.bincount(labels, values * weights, layout.label_count))
            error[label] -= 1
            gradient = values * error[labels]
            n[indices] = n_new = n_old + gradient**2
            z[indices] = (
                z_old
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )

    def _occurring_cells(self, examples: DataFrame, labels: int) -> np.ndarray:
        def extract_distinct_cells(rows):
            for batch in runs(rows, FEATURE_BATCH_BYTES):
                cells = [
                    np.frombuffer(features, np.int32) * np.int64(labels) + label
                    for label, features in batch
                ]
                yield (np.unique(np.concatenate(cells)),)

        cells = map_rows(
            examples.select("label", "features"),
            extract_distinct_cells,
            "cells array<long>",
        )
        cells = (
            cells.select(explode("cells"))
            .distinct()
            .limit(self.max_weights + 1)
            .toArrow()
        )
        if len(cells) > self.max_weights:
            raise ValueError(
                f"{labels} labels need more than {self.max_weights} weights; raise max_weights"
            )
        return np.sort(cells[0].to_numpy())

    def _epoch(self, examples: DataFrame, broadcast_state: Broadcast) -> DataFrame:
        def train_shards(rows):
            layout, state = broadcast_state.value
            for _, shard in groupby(rows, lambda row: row[0]):
                local_state = state.copy()
                self.learn(
                    layout, local_state, (_unpack_example(*row[2:]) for row in shard)
                )
                local_state -= state
                updated_indices = np.flatnonzero(local_state)
                yield updated_indices, (
                    local_state.flat[updated_indices] * FIXED_POINT_SCALE
                ).astype(np.int64)

        updates = map_rows(
            examples, train_shards, "cell array<long>, change array<long>"
        )
        updates = updates.select(inline(arrays_zip("cell", "change")))
        return updates.groupBy("cell").agg(F.sum("change").alias("change"))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def calibrate_temperature(examples: DataFrame, weights: SparseWeights) -> float:
    """Return the temperature that minimises cross-entropy on held-out `EXAMPLE_SCHEMA` rows (Guo et al., 2017).

    Labels are smoothed with a pseudo-count of one misclassification, as in Platt scaling. Otherwise a perfectly
    classified held-out set would drive the temperature to zero.
    """
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)
    smoothing = 1 / (examples.count() + 2)

    def compute_cross_entropies(rows):
        for _, *packed in rows:
            label, *vector = _unpack_example(*packed)
            logits = broadcast_weights.value.logits(*vector)
            scaled = (logits - logits.max()) / TEMPERATURES[:, None]
            target_logit = (1 - smoothing) * scaled[:, label] + smoothing * scaled.mean(
                axis=1
            )
            yield (
                (
                    (np.log(np.exp(scaled).sum(axis=1)) - target_logit)
                    * FIXED_POINT_SCALE
                ).astype(np.int64),
            )

    losses = map_rows(
        examples, compute_cross_entropies, "entropies array<long>"
    ).select(posexplode("entropies"))
    best = (
        losses.groupBy("pos")
        .agg(F.sum("col").alias("entropy"))
        .orderBy("entropy", "pos")
        .first()
    )
    return float(TEMPERATURES[best.pos]) if best else 1.0


def _unpack_example(
    label: int, features: bytes, values: bytes
) -> tuple[int, np.ndarray, np.ndarray]:
    return label, np.frombuffer(features, np.int32), np.frombuffer(values, np.float32)
