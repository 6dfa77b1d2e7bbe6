"""Entity resolution: group the entities that a pair model matches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from pairmargin.model import Model
from pairmargin.operators.components import connected_components, union_find
from pairmargin.operators.matching import Entities, over_tiles
from pairmargin.sources.folders import scratch_tables, write_table

_MAX_SCORES_PER_BATCH = 2**20


def resolve(
    entities: DataFrame, model: Model, output_path: str, threshold: float = 0.0
) -> DataFrame:
    """Write each valid entity's ``group_id``, ``group_size`` and ``n_matches`` to ``output_path``.

    Two entities in the same block match if they score at least ``threshold`` in both directions.
    A group is a connected component of the match graph, identified by its smallest entity id.
    Every pair in a block is scored, but pairs are never materialized as rows: each tile emits only
    its match counts and a spanning forest.
    """
    matrix = np.ascontiguousarray(model.matrix)
    intercept = model.intercept

    def resolve_tile(queries: Entities, candidates: Entities) -> pa.Table:
        ids = np.union1d(queries.ids, candidates.ids)
        left = ids.searchsorted(queries.ids)
        right = ids.searchsorted(candidates.ids)
        nodes = np.arange(len(ids))
        n_matches = np.zeros(len(ids), np.int64)
        forward = matrix @ candidates.vectors.T
        backward = matrix.T @ candidates.vectors.T
        roots = nodes
        n_batches = len(left) * len(right) // _MAX_SCORES_PER_BATCH + 1
        for batch in np.array_split(np.arange(len(left)), n_batches):
            vectors = queries.vectors[batch]
            batch_nodes = left[batch]
            matches = (
                np.minimum(vectors @ forward, vectors @ backward) + intercept
                >= threshold
            )
            matches &= batch_nodes[:, None] != right
            n_matches[batch_nodes] = matches.sum(axis=1)
            src, dst = np.nonzero(matches & (roots[batch_nodes, None] != roots[right]))
            roots = union_find(
                len(ids),
                np.append(nodes, batch_nodes[src]),
                np.append(roots, right[dst]),
            )
        return pa.table({"entity_id": ids, "root": ids[roots], "n_matches": n_matches})

    blocked = entities.where("block_id IS NOT NULL").withColumnRenamed(
        "block_id", "cell"
    )
    unblocked = entities.where("block_id IS NULL").selectExpr(
        "entity_id", "0L AS n_matches"
    )
    with scratch_tables() as checkpoint:
        schema = "entity_id bigint, root bigint, n_matches bigint"
        forests = checkpoint(over_tiles(blocked, blocked, resolve_tile, schema))
        groups = connected_components(forests.select("entity_id", "root"), checkpoint)
        counts = (
            forests.groupBy("entity_id")
            .agg(F.sum("n_matches").alias("n_matches"))
            .union(unblocked)
        )
        assignments = checkpoint(
            counts.join(groups, col("entity_id") == col("node"), "left").select(
                "entity_id",
                coalesce("component", "entity_id").alias("group_id"),
                "n_matches",
            )
        )
        sizes = checkpoint(
            assignments.groupBy("group_id").agg(count("*").alias("group_size"))
        )
        resolved = assignments.join(sizes, "group_id")
        return write_table(
            resolved.select("entity_id", *sizes.columns, "n_matches"), output_path
        )
