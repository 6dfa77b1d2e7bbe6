"""Approximate top-k search for every entity in a table, without scoring all pairs.

The same two-level cluster pruning applies at every table size. Entities are clustered into coarse
cells, and those within a task into fine cells. A cell's centroid and spread predict its members'
scores. Each query estimates its k-th best score from its best cell, and probes only the cells whose
mean score is within ``reach`` standard deviations of that estimate, so the number of probes varies.

Queries probe more cells as the table grows, so neighbouring cells are grouped into regions, which
grow with the table up to what fits in a task. A query is shuffled once to each region it probes and
gets one top-k list back, regardless of how many cells it probes there.

``reach`` is calibrated on the data: a sample of queries is matched exactly, and ``reach`` is the
smallest value that achieves the target recall for them. Data without cluster structure makes the
search slower, but not less accurate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from pairmargin.frames import cached, create_local_df
from pairmargin.functions.blocks import as_matrix
from pairmargin.functions.draws import DEFAULT_SEED, uniform
from pairmargin.model import Model
from pairmargin.operators.matching import (
    SHORTLIST,
    Entities,
    top_matches_in_cells,
    best_in_tile,
    highest_products,
    merge_top_matches,
)
from pairmargin.operators.tree_sum import tree_sum
from pairmargin.sources.folders import materialize

_PANEL_SIZE, _TILE_PANEL_SIZE = 512, 32
_SAMPLE_PER_CELL = 64
_CLUSTERING_PASSES = 3
_SCORES_AT_ONCE = 2**20
_LEAST_REGIONS, _REGION_BYTES = 32, 100 * 2**20


class _ClusterIndex(NamedTuple):
    """Candidates clustered into cells, using a ``metric`` in which nearby vectors score similarly.

    ``spreads`` holds the standard deviation of each cell's scores per unit of query norm.
    """

    centres: np.ndarray
    metric: np.ndarray
    spreads: np.ndarray | None = None
    sizes: np.ndarray | None = None

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the cell with the nearest centroid."""
        projected = self.centres @ self.metric
        offsets = (projected * self.centres).sum(axis=1) / 2
        return np.concatenate(
            [(v @ projected.T - offsets).argmax(axis=1) for v in self._cut(vectors)]
        )

    def totals(self, vectors: np.ndarray) -> np.ndarray:
        """Return each cell's vector sum, sum of squared norms and member count."""
        sq_norms = (vectors @ self.metric * vectors).sum(axis=1)
        totals = np.zeros((len(self.centres), vectors.shape[1] + 2))
        np.add.at(
            totals, self.home(vectors), np.c_[vectors, sq_norms, np.ones(len(vectors))]
        )
        return totals

    def shortfalls(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return the z-score of each query's expected ``count``-th best score in each cell."""
        means = queries @ self.centres.T
        stds = np.outer(np.linalg.norm(queries, axis=1), self.spreads)
        expected_scores = means + stds * np.sqrt(
            np.log(np.maximum(self.sizes / count, 1))
        )
        gaps = expected_scores.max(axis=1, keepdims=True) - means
        z_scores = np.full_like(means, np.inf)
        np.divide(gaps, stds, out=z_scores, where=stds > 0)
        z_scores[np.arange(len(queries)), expected_scores.argmax(axis=1)] = -np.inf
        return z_scores

    def reach(
        self, queries: np.ndarray, true_cells: np.ndarray, count: int, recall: float
    ) -> float:
        """Return the lowest z-score cutoff at which queries probe ``recall`` of ``true_cells``."""
        z_scores = np.take_along_axis(
            self.shortfalls(queries, count), true_cells, axis=1
        )
        # Ignore all-zero queries, for which every candidate has the same score.
        z_scores = z_scores[queries.any(axis=1)]
        return (
            np.quantile(z_scores, recall, method="higher")
            if z_scores.size
            else np.finfo(float).max
        )

    def visits(
        self, queries: np.ndarray, count: int, reach: float
    ) -> Iterator[np.ndarray]:
        """Yield masks of the cells each query probes, in query batches of bounded size."""
        return (self.shortfalls(batch, count) <= reach for batch in self._cut(queries))

    def visits_among(
        self,
        cell_ids: np.ndarray,
        seekers: np.ndarray,
        matrix: np.ndarray,
        count: int,
        reach: float,
    ) -> np.ndarray:
        """Return a mask of the ``cell_ids`` each query probes, always including the closest."""
        z_batches = (
            self.shortfalls(batch @ matrix, count)[:, cell_ids]
            for batch in self._cut(seekers)
        )
        return np.vstack(
            [z <= np.maximum(reach, z.min(axis=1, keepdims=True)) for z in z_batches]
        )

    def regions(self, n_regions: int) -> np.ndarray:
        """Assign cells to size-balanced regions by recursive bisection on the principal axis."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.metric)
        coords = self.centres @ eigenvectors * np.sqrt(np.abs(eigenvalues))
        regions = np.zeros(len(coords), np.int64)

        def bisect_cells(cells: np.ndarray, n: int) -> None:
            if n > 1 and len(cells) > 1:
                centred = coords[cells] - coords[cells].mean(axis=0)
                cells = cells[
                    np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1])
                ]
                cum_fractions = self.sizes[cells].cumsum() / self.sizes[cells].sum()
                split_idx = np.abs(cum_fractions[:-1] - n // 2 / n).argmin() + 1
                regions[cells[split_idx:]] += n // 2
                bisect_cells(cells[:split_idx], n // 2)
                bisect_cells(cells[split_idx:], n - n // 2)

        bisect_cells(np.arange(len(coords)), n_regions)
        return regions

    def _cut(self, vectors: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            vectors, len(vectors) * len(self.centres) // _SCORES_AT_ONCE + 1
        )


def find_approx_top_matches(
    entities: DataFrame,
    model: Model,
    top: int,
    recall: float = 0.95,
    seed: int = DEFAULT_SEED,
    pairs_scored: Accumulator | None = None,
) -> DataFrame:
    """Return the approximate ``top`` matches of each valid entity, targeting the given ``recall``.

    Args:
        pairs_scored: accumulates the number of pairs scored in tiles as the result is computed.
    """
    entities = entities.select("entity_id", "features")
    spark = entities.sparkSession
    n_rows = entities.count()
    matrix = np.array(model.matrix)
    if not n_rows:
        return merge_top_matches(create_local_df(spark, [], SHORTLIST), top)
    n_cells = math.isqrt(n_rows) // 4 + 1
    count = top + 1
    level_recall = math.sqrt(recall)

    random_key = uniform(seed, col("entity_id"))
    sampled = entities.orderBy(random_key).limit(n_cells + _PANEL_SIZE).toArrow()
    calibration = _to_sorted_entities(sampled[-_PANEL_SIZE:])
    initial_centres = as_matrix(sampled["features"])[:n_cells]
    fraction = min(1.0, _SAMPLE_PER_CELL * n_cells / n_rows)
    partitions = min(spark.sparkContext.defaultParallelism, n_cells // 32 + 1)
    with cached(
        entities.where(random_key < fraction).repartition(partitions, "entity_id")
    ) as sample:
        compute_totals = partial(_compute_cluster_totals, sample, partitions)
        cells = _fit_kmeans(
            compute_totals, initial_centres, calibration.vectors @ matrix, count
        )
    cells = cells._replace(sizes=cells.sizes / fraction)
    true_cells = _find_true_match_clusters(entities, cells, calibration, matrix, top)
    reach = cells.reach(calibration.vectors @ matrix, true_cells, count, level_recall)
    # A task holds each row's vector, plus the ids and scores of its top matches.
    row_bytes = calibration.vectors[0].nbytes + 16 * top
    n_regions = max(_LEAST_REGIONS, math.ceil(n_rows * row_bytes / _REGION_BYTES))
    regions = cells.regions(n_regions)

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["features"])
            masks = cells.visits(vectors @ matrix, count, reach)
            probed_regions = pa.array(
                [np.unique(regions[probed]) for mask in masks for probed in mask]
            )
            batch = batch.append_column("home", pa.array(regions[cells.home(vectors)]))
            yield batch.append_column("visits", probed_regions)

    schema = f"{entities.schema.toDDL()}, home bigint, visits array<bigint>"
    assigned = materialize(entities.mapInArrow(assign_regions, schema))
    queries = assigned.withColumn("cell", explode("visits"))
    candidates = assigned.withColumnRenamed("home", "cell")
    selector = partial(_search_tile, recall=level_recall, pairs_scored=pairs_scored)
    splitter = partial(
        _partition_region, cells=cells, matrix=matrix, count=count, reach=reach
    )
    # Candidates are replicated for each query tile, so tile size must scale with region size.
    tile_rows = 2 * n_rows // n_regions
    return top_matches_in_cells(
        queries, candidates, model, top, selector, splitter, tile_rows
    )


def _to_sorted_entities(rows: pa.Table | pa.RecordBatch) -> Entities:
    ids = rows["entity_id"].to_numpy()
    order = np.argsort(ids)
    return Entities(ids[order], as_matrix(rows["features"])[order])


def _fit_kmeans(
    compute_totals: Callable[[_ClusterIndex], np.ndarray],
    initial_centres: np.ndarray,
    queries: np.ndarray,
    count: int,
) -> _ClusterIndex:
    """Run a few k-means iterations. Each cell has at least ``count`` vectors, or all of them."""
    metric = queries.T @ queries
    cells = _ClusterIndex(
        initial_centres.astype(np.float64), metric / (metric.trace() or 1.0)
    )
    for _ in range(_CLUSTERING_PASSES):
        totals = compute_totals(cells)
        totals = totals[totals[:, -1] > 0]
        cells = cells._replace(centres=totals[:, :-2] / totals[:, -1:])
    totals = compute_totals(cells)
    # Members of dropped cells are reassigned, so the remaining cells can only grow.
    keep_mask = (totals[:, -1] >= count) | (
        np.arange(len(totals)) == totals[:, -1].argmax()
    )
    centres = cells.centres[keep_mask]
    totals = totals[keep_mask]
    means = totals / totals[:, -1:]
    sizes = totals[:, -1]
    variances = means[:, -2] + (
        centres @ cells.metric * (centres - 2 * means[:, :-2])
    ).sum(axis=1)
    # Add a fraction of the mean variance so that a cell of duplicates has a finite z-score.
    spreads = np.sqrt(np.abs(variances) + np.abs(variances).mean() / 16)
    return _ClusterIndex(centres, cells.metric, spreads, sizes)


def _compute_cluster_totals(
    sample: DataFrame, partitions: int, cells: _ClusterIndex
) -> np.ndarray:
    shape = (len(cells.centres), cells.centres.shape[1] + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (cells.totals(as_matrix(b["features"])) for b in batches), np.zeros(shape)
        )

    return tree_sum(sample, sum_partition, shape, partitions)


def _find_true_match_clusters(
    entities: DataFrame,
    cells: _ClusterIndex,
    calibration: Entities,
    matrix: np.ndarray,
    top: int,
) -> np.ndarray:
    """Return the cells of each calibration query's exact top matches in the whole table."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = _to_sorted_entities(batch)
            batch_matches = best_in_tile(calibration, candidates, matrix, 0.0, top)
            match_ids = batch_matches["right_id"].combine_chunks()
            cell_ids = cells.home(
                candidates.vectors[candidates.ids.searchsorted(match_ids.values)]
            )
            cell_ids = pa.ListArray.from_arrays(match_ids.offsets, cell_ids)
            yield from batch_matches.append_column("home", cell_ids).to_batches()

    partial_matches = entities.mapInArrow(
        match_partition, f"{SHORTLIST}, home array<bigint>"
    )
    matches = (
        merge_top_matches(partial_matches, top).select("left_id", "home").toArrow()
    )
    return (
        matches.sort_by("left_id")["home"].to_numpy().reshape(len(calibration.ids), -1)
    )


def _partition_region(
    seekers: np.ndarray,
    candidates: np.ndarray,
    cells: _ClusterIndex,
    matrix: np.ndarray,
    count: int,
    reach: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each coarse cell in a region, yield the indices of its probing queries and members."""
    if not len(seekers) or not len(candidates):
        return
    cell_ids, assignments = np.unique(cells.home(candidates), return_inverse=True)
    for cell, probed in enumerate(
        cells.visits_among(cell_ids, seekers, matrix, count, reach).T
    ):
        yield np.flatnonzero(probed), np.flatnonzero(assignments == cell)


def _search_tile(
    queries: np.ndarray,
    vectors: np.ndarray,
    count: int,
    recall: float,
    pairs_scored: Accumulator | None,
) -> np.ndarray:
    """Approximate ``highest_products`` by scoring each query only in the fine cells it probes."""
    top_indices = np.zeros((len(queries), count), np.intp)
    scores = np.full((len(queries), count), -np.inf)
    if not top_indices.size:
        return top_indices
    rng = np.random.default_rng(0)
    calibration_idx, remaining_idx = np.split(
        rng.permutation(len(queries)), [_TILE_PANEL_SIZE]
    )
    top_indices[calibration_idx] = highest_products(
        queries[calibration_idx], vectors, count
    )
    n_scored = len(calibration_idx) * len(vectors)

    initial_centres = rng.choice(
        vectors, math.isqrt(len(vectors)) // 2 + 1, replace=False
    )
    cells = _fit_kmeans(
        lambda cells: cells.totals(vectors), initial_centres, queries, count
    )
    assignments = cells.home(vectors)
    reach = cells.reach(
        queries[calibration_idx],
        assignments[top_indices[calibration_idx]],
        count,
        recall,
    )
    for cell, probed in enumerate(
        np.vstack(list(cells.visits(queries[remaining_idx], count, reach))).T
    ):
        query_idx = remaining_idx[probed]
        member_idx = np.flatnonzero(assignments == cell)
        products = np.hstack(
            [scores[query_idx], queries[query_idx] @ vectors[member_idx].T]
        )
        indices = np.hstack(
            [top_indices[query_idx], np.tile(member_idx, (len(query_idx), 1))]
        )
        selected = np.argpartition(-products, count - 1)[:, :count]
        scores[query_idx] = np.take_along_axis(products, selected, axis=1)
        top_indices[query_idx] = np.take_along_axis(indices, selected, axis=1)
        n_scored += len(query_idx) * len(member_idx)
    if pairs_scored:
        pairs_scored.add(n_scored)
    return np.take_along_axis(top_indices, np.argsort(-scores, kind="stable"), axis=1)
