"""Distributed connected components using randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.arrays import mix64
from foldsmith.operators.joins import SkewedKeys
from foldsmith.workspace import materialize

BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Label each `node` in a bigint edge list with its `component`, identified by one of the member nodes.

    Each task contracts its edges to local roots. A node assigned several roots connects them, and
    those edges form the smaller graph for the next level. Because edges are partitioned by node, each
    level removes a constant fraction of the nodes on average, and star graphs collapse in one step. A
    node's edges need not all reach the same task, so Spark can split the partition of a high-degree node.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_PER_CONTRACTION):
            nodes, roots = _find_local_roots(
                np.array([col.to_numpy() for col in pa.Table.from_batches(chunk)]),
                level,
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    pairs = edges.toDF("node", "other")
    # Sort so that a retried task contracts the same groups of edges.
    shuffled = (
        pairs.union(pairs.select("other", "node"))
        .hint("rebalance", "node")
        .sortWithinPartitions("node", "other")
    )
    contracted = shuffled.mapInArrow(
        contract_partition, "node long, root long"
    ).groupBy("node")
    roots = materialize(
        contracted.agg(
            F.min("root").alias("root"), F.collect_set("root").alias("roots")
        )
    )
    root_edges = roots.select("root", F.explode("roots").alias("other")).filter(
        "root != other"
    )
    if root_edges.isEmpty():
        return roots.select("node", F.col("root").alias("component"))
    root_components = connected_components(
        root_edges.distinct(), level + 1
    ).withColumnRenamed("node", "root")
    labelled = SkewedKeys.of(roots, ["root"]).join(
        roots.drop("roots"), root_components, ["root"], "left"
    )
    return labelled.select("node", F.coalesce("component", "root").alias("component"))


def _find_local_roots(edges: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and their roots. A component's root is its node with the lowest seeded hash."""
    hashes = mix64(mix64(edges.ravel().astype(np.uint64)) + np.uint64(seed))
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    links = inverse.reshape(edges.shape)
    parents = np.arange(len(first_indices))
    while links.size:
        np.minimum.at(parents, links.max(axis=0), links.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        links = parents[links]
        links = links[:, links[0] != links[1]]
    return nodes, nodes[parents]
