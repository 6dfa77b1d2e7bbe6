"""Distributed connected components using iterative union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from pairmargin.sources.folders import Keep, materialize, scratch_tables

_EDGE_SCHEMA = "node long, parent long"


def connected_components(
    links: DataFrame, materialize_result: Keep = materialize
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable id.

    ``links`` has two columns of integer ids, in any order. Self-loops and edges with a null
    endpoint are ignored.

    In each iteration, every task runs union-find on its partition and replaces the edges with
    edges to their roots; pointer jumping then moves each edge to its grandparent. Edges are
    partitioned by their larger endpoint, which has at most one edge per task, so high-degree nodes
    and large components do not cause skew.
    """
    endpoints = [links[name].cast("long") for name in links.columns]
    edges = links.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    edges = edges.where("node != parent").mapInArrow(_contract_edges, _EDGE_SCHEMA)
    with scratch_tables() as materialize_temp:
        while True:
            forest = materialize_temp(
                edges.repartition("node").mapInArrow(_contract_edges, _EDGE_SCHEMA)
            )
            parents = materialize_temp(
                forest.select(explode(array("node", "parent")).alias("id"), "parent")
                .groupBy("id")
                .agg(F.min("parent").alias("lowest"), F.max("parent").alias("highest"))
            )
            if parents.where("lowest != highest").isEmpty():
                return materialize_result(
                    parents.selectExpr("id AS node", "lowest AS component")
                )
            edges = forest.join(parents, col("parent") == col("id")).selectExpr(
                "node", "lowest AS parent"
            )


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(n_nodes)`` via the edges."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return parent


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with equivalent node-to-root edges, regardless of input order."""
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        ids, node_indices = np.unique(np.hstack(endpoints).ravel(), return_inverse=True)
        roots = ids[union_find(len(ids), *node_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": ids[ids != roots], "parent": roots[ids != roots]}
        )
