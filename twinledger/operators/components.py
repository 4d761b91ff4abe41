"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from twinledger.operators import kernels
from twinledger.session import task_rows
from twinledger.sinks.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with string columns ``src`` and ``dst``.

    Returns ``node`` and ``component``, which is an arbitrary member of the node's component. Nodes that
    have only self-loops are omitted.

    Each contraction merges every node into the neighbour with the smallest hash, which removes a constant
    fraction of the nodes even from a long chain. High-degree nodes cause no skew, because the minimum is
    partially aggregated before the shuffle. Once the edges fit in one task, union-find merges the rest.
    """
    max_task_rows = task_rows(edges.sparkSession)
    edges = _deduplicate_edges(edges)
    contractions = []
    while edges.count() > max_task_rows:
        node_mapping = checkpoint(
            _select_min_hash_neighbours(edges, seed=len(contractions))
        )
        contractions.append(node_mapping)
        for endpoint in ("src", "dst"):
            edges = edges.join(
                node_mapping.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges.drop(endpoint).withColumnRenamed("into", endpoint)
        edges = _deduplicate_edges(edges)

    labels = edges.coalesce(1).mapInArrow(
        kernels.merge_edges, "node string, component string"
    )
    for node_mapping in reversed(contractions):
        labels = node_mapping.join(
            labels.withColumnRenamed("node", "into"), "into", "left"
        )
        labels = checkpoint(
            labels.select("node", coalesce("component", "into").alias("component"))
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loop_edges = edges.filter(col("src") != col("dst"))
    sorted_endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
        "dst"
    )
    return checkpoint(non_loop_edges.select(*sorted_endpoints).distinct())


def _select_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    min_hash_endpoint = least(
        *(
            struct(xxhash64(name, lit(seed)).alias("hash"), col(name).alias("node"))
            for name in edges.columns
        )
    )
    candidates = edges.select(
        explode(array("src", "dst")).alias("node"), min_hash_endpoint.alias("lower")
    )
    return candidates.groupBy("node").agg(F.min("lower")["node"].alias("into"))
