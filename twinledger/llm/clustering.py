"""K-means clustering of embeddings in exact integer arithmetic.

Vectors are quantised and materialised once as dictionary-encoded pages (see `subvectors`). Each iteration scans the
pages, looks up distances by code and emits one partial sum per task and cluster. Vectors are never shuffled, and the
result is independent of row order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    forall,
    lit,
    posexplode,
    sha2,
    size,
)

from twinledger.llm.subvectors import COMPONENT_DTYPE, VECTORS_PER_PAGE, EncodedPage
from twinledger.llm.tasks import materialize
from twinledger.operators.python_tasks import map_batches, map_rows

# Centroids are broadcast to every task, so their total number of components is capped (128 MB).
MAX_CENTROID_COMPONENTS = 1 << 24

_PAGE_SCHEMA = (
    "ids array<long>, widths array<int>, dictionaries array<binary>, codes binary"
)
_EXACT_SUM_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class KMeansConfig:
    """K-means settings for vectors of length ``dimensions``, with components quantised as ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. ``block`` is the subvector
    width and only affects performance: narrow blocks deduplicate better, while wide ones need fewer lookups.
    """

    dimensions: int
    clusters: int = 16
    rounds: int = 3
    scale: float = 64
    seed: int = 1
    block: int = 2

    def __post_init__(self):
        if min(self.dimensions, self.clusters, self.block) < 1 or self.rounds < 0:
            raise ValueError(
                "dimensions, clusters and block must be positive, and rounds not negative"
            )
        if self.clusters * self.dimensions > MAX_CENTROID_COMPONENTS:
            raise ValueError(
                f"the centroids may have at most {MAX_CENTROID_COMPONENTS} components together"
            )


class ClusteringResult(NamedTuple):
    """Assignments (``vec_id``, ``cluster``, squared ``distance``) and centroids (``cluster``, ``centroid``)."""

    assignments: DataFrame
    centroids: DataFrame


def cluster_embeddings(
    embeddings_df: DataFrame, config: KMeansConfig
) -> ClusteringResult:
    """Run k-means on a DataFrame with ``vec_id`` and ``embedding`` columns.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and updates each
    centroid to the floor of its cluster's mean. Empty clusters keep their centroid. A final assignment pass follows
    the last iteration.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. Duplicate rows
    all count and can produce identical initial centroids. During initialisation, vectors that share an id are ordered
    by value, and null ids sort last. With fewer vectors than clusters, fewer clusters are returned (none for empty
    input). Components that overflow 64 bits are clamped, and distances that overflow are null. Other columns are
    ignored.
    """
    spark = embeddings_df.sparkSession
    vectors_df = _filter_valid_vectors(embeddings_df, config.dimensions)
    sample_key = sha2(concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256)
    initial_vectors = (
        vectors_df.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(config.clusters)
        .toArrow()
    )
    centroids = _quantise(initial_vectors, config)
    pages_df = materialize(
        map_batches(
            vectors_df, lambda batches: _encode_pages(batches, config), _PAGE_SCHEMA
        )
    )
    for _ in range(config.rounds):
        updated_centroids = _update_centroids(pages_df, centroids)
        if np.array_equal(updated_centroids, centroids):
            break
        centroids = updated_centroids
    centroid_array = pa.array(list(centroids), pa.list_(pa.int64()))
    centroid_table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": centroid_array,
        }
    )
    return ClusteringResult(
        materialize(_assign_clusters(pages_df, centroids)),
        spark.createDataFrame(centroid_table),
    )


def assign_embeddings(
    embeddings_df: DataFrame, centroids_df: DataFrame, config: KMeansConfig
) -> ClusteringResult:
    """Assign embeddings to previously fitted centroids in a single pass, without updating the centroids.

    Input rows and ties are handled as in `cluster_embeddings`. Raises ``ValueError`` unless there are between 1 and
    ``config.clusters`` centroids, numbered consecutively from 0, each with ``config.dimensions`` non-null components.
    """
    centroid_table = (
        centroids_df.select("cluster", "centroid")
        .orderBy("cluster")
        .limit(config.clusters + 1)
        .toArrow()
    )
    centroid_array = centroid_table["centroid"].combine_chunks()
    if not 0 < len(centroid_table) <= config.clusters or centroid_table[
        "cluster"
    ].to_pylist() != list(range(len(centroid_table))):
        raise ValueError(
            f"there must be 1 to {config.clusters} centroids, numbered from 0"
        )
    if (
        set(centroid_array.value_lengths().to_pylist()) != {config.dimensions}
        or centroid_array.flatten().null_count
    ):
        raise ValueError(f"each centroid must have {config.dimensions} components")
    centroids = (
        centroid_array.flatten()
        .cast(pa.int64())
        .to_numpy()
        .reshape(-1, config.dimensions)
    )
    pages_df = map_batches(
        _filter_valid_vectors(embeddings_df, config.dimensions),
        lambda batches: _encode_pages(batches, config),
        _PAGE_SCHEMA,
    )
    return ClusteringResult(
        materialize(_assign_clusters(pages_df, centroids)),
        centroids_df.sparkSession.createDataFrame(centroid_table),
    )


def describe_clusters(clustering: ClusteringResult) -> DataFrame:
    """Return each cluster's ``centroid``, size (``vectors``) and sum of squared distances (``cluster_inertia``).

    ``inertia`` is the total across all clusters. Sums that overflow 64 bits are null.
    """
    overflow_sentinel = lit(1 << 62).cast(_EXACT_SUM_TYPE) * 2
    distance_sum = F.sum(
        coalesce(col("distance").cast(_EXACT_SUM_TYPE), overflow_sentinel)
    ).alias("summed")
    totals_df = materialize(
        clustering.assignments.groupBy("cluster").agg(
            count("*").alias("vectors"), distance_sum
        )
    )
    return (
        clustering.centroids.join(totals_df, "cluster", "left")
        .fillna(0)
        .select(
            "cluster",
            "centroid",
            "vectors",
            col("summed").try_cast("long").alias("cluster_inertia"),
            totals_df.agg(F.sum("summed").try_cast("long")).scalar().alias("inertia"),
        )
    )


def _filter_valid_vectors(embeddings_df: DataFrame, dimensions: int) -> DataFrame:
    vectors_df = embeddings_df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return vectors_df.filter((size("vector") == dimensions) & is_finite)


def _quantise(vectors: pa.Table, config: KMeansConfig) -> np.ndarray:
    limits = np.iinfo(COMPONENT_DTYPE)
    components = vectors["vector"].combine_chunks().flatten().to_numpy()
    with np.errstate(over="ignore"):
        scaled = np.floor(components.reshape(-1, config.dimensions) * config.scale)
    clipped = np.clip(scaled, limits.min, np.nextafter(float(limits.max), 0)).astype(
        COMPONENT_DTYPE
    )
    return np.where(scaled >= limits.max, limits.max, clipped)


def _encode_pages(
    batches: Iterator[pa.RecordBatch], config: KMeansConfig
) -> Iterator[list]:
    def encode_page(vectors: pa.Table) -> list:
        page = EncodedPage.encode(_quantise(vectors, config), config.block)
        return [[value] for value in (vectors["vec_id"].to_pylist(), *page.dump())]

    buffered_batches = []
    for batch in batches:
        vectors = pa.Table.from_batches([*buffered_batches, batch])
        while len(vectors) >= VECTORS_PER_PAGE:
            yield encode_page(vectors[:VECTORS_PER_PAGE])
            vectors = vectors[VECTORS_PER_PAGE:]
        buffered_batches = vectors.to_batches() if len(vectors) else []
    if buffered_batches:
        yield encode_page(pa.Table.from_batches(buffered_batches))


def _update_centroids(pages_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    centroids_bc = pages_df.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_sums(rows):
        counts = np.zeros(len(centroids_bc.value), np.int64)
        sums = 0
        for row in rows:
            page = EncodedPage.load(*row)
            clusters, _ = page.nearest(centroids_bc.value)
            counts += np.bincount(clusters, minlength=len(counts))
            sums += page.sums(clusters, len(counts))
        for cluster in np.flatnonzero(counts).tolist():
            yield cluster, int(counts[cluster]), sums[cluster].tolist()

    partial_sums_df = map_rows(
        pages_df.drop("ids"),
        compute_partial_sums,
        f"cluster int, count long, sums array<{_EXACT_SUM_TYPE}>",
    )
    totals_df = partial_sums_df.select(
        "cluster", "count", posexplode("sums").alias("dimension", "sum")
    )
    totals_df = totals_df.groupBy("cluster", "dimension").agg(
        F.sum("sum").alias("sum"), F.sum("count").alias("count")
    )
    means = totals_df.selectExpr(
        "cluster", "dimension", "(sum - pmod(sum, count)) div count as mean"
    ).toArrow()
    centroids_bc.destroy()
    updated_centroids = centroids.copy()
    updated_centroids[means["cluster"].to_numpy(), means["dimension"].to_numpy()] = (
        means["mean"].to_numpy()
    )
    return updated_centroids


def _assign_clusters(pages_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = pages_df.sparkSession.sparkContext.broadcast(centroids)

    def assign_batches(batches):
        for batch in batches:
            for ids, *page_fields in zip(*batch.columns):
                clusters, distances = EncodedPage.load(
                    *(value.as_py() for value in page_fields)
                ).nearest(centroids_bc.value)
                overflow_mask = distances > np.iinfo(np.int64).max
                yield ids.values, clusters, pa.array(
                    np.where(overflow_mask, 0, distances).astype(np.int64),
                    mask=overflow_mask,
                )

    return map_batches(
        pages_df, assign_batches, "vec_id long, cluster int, distance long"
    )
