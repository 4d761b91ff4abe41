"""Test k-means clustering against a pure-Python integer implementation of Lloyd's algorithm."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.made_up import create_documents_df, read_rows, collect_multiset
from twinledger.llm.clustering import (
    KMeansConfig,
    assign_embeddings,
    cluster_embeddings,
    describe_clusters,
)
from twinledger.llm.queries import embedding_clusters
from twinledger.llm.subvectors import VECTORS_PER_PAGE, EncodedPage

SCHEMA = "vec_id long, embedding array<double>"


def reference_kmeans(rows, config):
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], vector)
        for vec_id, vector in rows
        if vector
        and len(vector) == config.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def sampling_key(row):
        return (
            "z"
            if row[0] is None
            else sha256(f"{config.seed}:{row[0]}".encode()).hexdigest()
        ), row[2]

    def find_nearest_centroid(vector):
        return min(
            (sum((x - c) ** 2 for x, c in zip(vector, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    centroids = [
        vector
        for _, vector, _ in sorted(valid_rows, key=sampling_key)[: config.clusters]
    ]
    for _ in range(config.rounds):
        clusters = [[] for _ in centroids]
        for _, vector, _ in valid_rows:
            clusters[find_nearest_centroid(vector)[1]].append(vector)
        centroids = [
            [sum(axis) // len(members) for axis in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]
    return [
        (vec_id, *find_nearest_centroid(vector)[::-1])
        for vec_id, vector, _ in valid_rows
    ], centroids


def null_on_overflow(value):
    return value if value < 1 << 63 else None


def assert_matches_reference(spark, rows, config):
    assignments, centroids = reference_kmeans(rows, config)
    clustering = cluster_embeddings(
        create_documents_df(spark, rows, SCHEMA).selectExpr("*", "1 as vector"), config
    )
    assert collect_multiset(clustering.assignments) == Counter(
        (*row[:2], null_on_overflow(row[2])) for row in assignments
    )
    distances_by_cluster = [
        [row[2] for row in assignments if row[1] == cluster_id]
        for cluster_id in range(len(centroids))
    ]
    assert sorted(map(tuple, describe_clusters(clustering).collect())) == [
        (
            cluster_id,
            centroids[cluster_id],
            len(distances),
            null_on_overflow(sum(distances)),
            null_on_overflow(sum(map(sum, distances_by_cluster))),
        )
        for cluster_id, distances in enumerate(distances_by_cluster)
    ]


@pytest.mark.parametrize("block", [1, 2, 3, 9])
def test_page_encoding_is_lossless_and_distances_are_exact(block):
    rng = np.random.default_rng(block)
    vectors = rng.integers(-2, 3, (500, 7))
    centroids = rng.integers(-2, 3, (150, 7))
    page = EncodedPage.load(*EncodedPage.encode(vectors, block).dump())
    assert np.array_equal(
        np.hstack(
            [
                dictionary[codes]
                for dictionary, codes in zip(page.dictionaries, page.codes)
            ]
        ),
        vectors,
    )
    assert all(
        len(np.unique(dictionary, axis=0)) == len(dictionary)
        for dictionary in page.dictionaries
    )
    squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    clusters, distances = page.nearest(centroids)
    assert np.array_equal(
        clusters, squared_distances.argmin(axis=1)
    ) and np.array_equal(distances, squared_distances.min(axis=1))


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    rng = random.Random(5)
    rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(5)]) for vec_id in range(-20, 200)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [0.0] * 6,
        *([0.0] * 4 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows += [
        *rows[:60],
        *((vec_id, [0.3] * 5) for vec_id in (None, *range(90))),
        *enumerate(invalid_vectors, start=500),
    ]
    assert_matches_reference(spark, rows, KMeansConfig(5, clusters=12, scale=2))


def test_large_components_are_compared_exactly(spark):
    rows = list(
        enumerate(
            [
                [1e7, 0.0],
                [1e7, 1.0],
                [-3e15, 2.0],
                [-3e15, 5.0],
                [4e16, -4e16],
                [0.0, 0.0],
                [2e7, 0.0],
            ]
        )
    )
    assert_matches_reference(spark, rows, KMeansConfig(2, clusters=2))


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, [0.5, -0.5]), (3, [0.1, 0.2])]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert_matches_reference(spark, rows, KMeansConfig(2))


def test_multiple_pages_in_one_partition(spark):
    rows = [
        (vec_id, [vec_id % 97 / 9, -vec_id % 13 / 5])
        for vec_id in range(2 * VECTORS_PER_PAGE + 5)
    ]
    config = KMeansConfig(2, clusters=3, rounds=1)
    clustering = cluster_embeddings(
        spark.createDataFrame(rows, SCHEMA).coalesce(1), config
    )
    assert collect_multiset(clustering.assignments) == Counter(
        reference_kmeans(rows, config)[0]
    )


def test_job_matches_reference_on_sample_data(spark, tiny):
    assignments, centroids = reference_kmeans(
        read_rows(tiny, "embeddings", "vec_id", "embedding"), KMeansConfig(64)
    )
    inertias = [
        sum(row[2] for row in assignments if row[1] == cluster_id)
        for cluster_id in range(16)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = Counter(
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    )
    assert collect_multiset(embedding_clusters(spark, tiny)) == expected


def test_assigns_new_embeddings_to_stored_centroids(spark, tmp_path):
    rng = random.Random(5)
    config = KMeansConfig(3, clusters=4, scale=2)
    rows = [
        (vec_id, [float(rng.randint(-2, 2)) for _ in range(3)]) for vec_id in range(300)
    ]
    describe_clusters(
        cluster_embeddings(create_documents_df(spark, rows[:50], SCHEMA), config)
    ).write.parquet(f"{tmp_path}/c")
    centroids_df, (_, centroids) = spark.read.parquet(
        f"{tmp_path}/c"
    ), reference_kmeans(rows[:50], config)

    def find_nearest_centroid(vector):
        distances = [
            sum((int(2 * x) - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    new_rows = [*rows[50:], rows[50], (None, rows[0][1])]
    invalid_rows = [(1, None), (2, [1.0]), (3, [0.0, math.nan, 0.0])]
    clustering = assign_embeddings(
        create_documents_df(spark, new_rows + invalid_rows, SCHEMA),
        centroids_df,
        config,
    )
    assert collect_multiset(clustering.assignments) == Counter(
        (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in new_rows
    )
    assert describe_clusters(clustering).first().inertia == sum(
        find_nearest_centroid(vector)[1] for _, vector in new_rows
    )
    assert assign_embeddings(
        create_documents_df(spark, [], SCHEMA), centroids_df, config
    ).assignments.isEmpty()


@pytest.mark.parametrize(
    "centroids",
    [
        [],
        [(1, [0, 0])],
        [(0, [0])],
        [(0, None)],
        [(0, [0, None])],
        [(cluster_id, [0, 0]) for cluster_id in range(3)],
    ],
)
def test_rejects_invalid_centroids(spark, centroids):
    centroids_df = create_documents_df(
        spark, centroids, "cluster int, centroid array<long>"
    )
    with pytest.raises(ValueError, match="centroid"):
        assign_embeddings(
            create_documents_df(spark, [], SCHEMA),
            centroids_df,
            KMeansConfig(2, clusters=2),
        )
