"""Distributed connected components for graphs too large for a single machine.

Each iteration contracts edges locally within each task, then runs a small-star and a large-star step
across tasks (Kiveris et al., SoCC 2014). The algorithm converges when every component is a single star.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import stage
from touchline.operators.skew import join_lookup

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def _build_star_forest(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        endpoints = np.sort(roots[endpoints], axis=0)
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        np.minimum.at(roots, endpoints[1], endpoints[0])
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch([nodes[is_leaf], nodes[roots[is_leaf]]], ["node", "root"])


def contract_edges(
    edge_chunks: Iterable[np.ndarray], batch_size: int = EDGES_PER_TASK
) -> Iterator[pa.RecordBatch]:
    """Contract (2, n) edge arrays into stars with the same connectivity, about `batch_size` edges at a time."""
    buffer, count = [], 0
    for edges in edge_chunks:
        buffer.append(edges)
        count += 1 + edges.shape[1]
        if count >= batch_size:
            yield _build_star_forest(np.hstack(buffer))
            buffer, count = [], 0
    if buffer:
        yield _build_star_forest(np.hstack(buffer))


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (`node`, `root`) edges, return each `node` with its component's minimum node id as `root`.

    The root node itself is omitted from the output.
    """

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edges(
            (np.array([col.to_numpy() for col in batch.columns]) for batch in batches),
            links_per_task,
        )

    while True:
        edges = stage(edges.select("node", "root"), "links")
        num_partitions = max(1, -(-edges.count() // links_per_task))
        edges = stage(
            edges.coalesce(num_partitions).mapInArrow(contract_batches, EDGE_SCHEMA),
            "stars",
        )
        node_roles = edges.selectExpr(
            "stack(2, node, 1, root, 0) AS (node, is_leaf)"
        ).groupBy("node")
        if (
            node_roles.agg(F.expr("max(is_leaf) = 1 AND count(*) > 1 AS is_inner"))
            .filter("is_inner")
            .isEmpty()
        ):
            return edges
        min_roots = stage(
            edges.groupBy("node").agg(F.min("root").alias("least")), "least"
        )
        small_star = join_lookup(edges, min_roots, ["node"]).selectExpr(
            "IF(root = least, node, root) AS node", "least AS root"
        )
        small_star = stage(small_star.distinct(), "small-star")
        large_star = join_lookup(
            small_star, min_roots.withColumnRenamed("node", "root"), ["root"], "left"
        )
        edges = large_star.selectExpr(
            "node", "coalesce(least, root) AS root"
        ).distinct()
