"""Distributed connected components for graphs that need not fit on one machine.

Each task runs union-find on a bounded number of edges and replaces them with edges to its local
roots. Joins then merge each node's parents (hooking) and redirect each edge to its grandparent
(pointer jumping). These steps alternate until every component is a star. No step collects all of a
node's edges in one place, so a giant component does not become a bottleneck.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadrank.llm.staging import stage, stage_with_metric
from leadrank.session import ship_package
from leadrank.sources.scratch import drop_materialized

EDGES_PER_TASK = 1_000_000
_BATCHES_PER_CHUNK = 100


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. The root is the component's smallest id.

    ``edges`` has two columns of non-null node ids. Direction is ignored and duplicates are allowed.
    """
    ship_package(edges.sparkSession)
    edges, n_edges = stage_with_metric(edges.toDF("node", "root"))
    while n_edges:
        coalesced = edges.select("node", "root").coalesce(
            math.ceil(n_edges / edges_per_task)
        )
        forest, n_edges = stage_with_metric(
            coalesced.mapInArrow(_find_local_components, "node long, root long")
        )
        parents = stage(forest.groupBy("node").agg(F.min("root").alias("parent")))
        # Keep each node's smallest parent and attach its other parents to that one.
        hooked = forest.join(parents, "node").selectExpr(
            "if(root = parent, node, root) AS node", "parent", "root != parent AS moved"
        )
        compressed = hooked.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        ).selectExpr(
            "node",
            "coalesce(grandparent, parent) AS root",
            "moved OR grandparent IS NOT NULL AS moved",
        )
        prev_edges, (edges, n_changed) = edges, stage_with_metric(
            compressed, "count_if(moved)"
        )
        drop_materialized(prev_edges, forest, parents)
        if not n_changed:
            break
    return edges.select("node", "root").distinct()


def union_find(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's component, using vectorized union-find."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, local_ids = np.unique(
            endpoints.ravel().astype(np.int64), return_inverse=True
        )
        roots = nodes[union_find(*local_ids.reshape(2, -1), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )
