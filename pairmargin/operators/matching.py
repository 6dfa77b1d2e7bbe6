"""Top-k matching of entities under a pair model.

Pairs are never materialized as rows. Query entities (``seekers``) and candidates are grouped into
tiles of bounded size. Each tile is scored by matrix multiplication, and the task emits only the
top matches for each query.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    arrays_zip,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from pairmargin.functions.blocks import as_matrix, project
from pairmargin.model import Model
from pairmargin.operators.lookup import lookup_join
from pairmargin.session import get_shuffle_partitions
from pairmargin.sources.folders import materialize

TILE_ROWS = 8192
# Schema of per-tile results: one row per query and tile, with its top matches as parallel arrays.
SHORTLIST = "left_id bigint, right_id array<bigint>, score array<double>"

# Maps (queries, vectors, count) to the indices of each query's top vectors, best first.
TopKSelector = Callable[[np.ndarray, np.ndarray, int], np.ndarray]
# Maps query and candidate vectors to parts: the (query indices, candidate indices) to compare.
TileSplitter = Callable[
    [np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]
]

_SCORES_AT_ONCE = 2**17
_MEMBER = ("cell", "entity_id", "features")
_TILE = ("cell", "seeker_tile", "candidate_tile")


class Entities(NamedTuple):
    """Entity ids in ascending order, with their feature vectors."""

    ids: np.ndarray
    vectors: np.ndarray

    def at(self, indices: np.ndarray | slice) -> Entities:
        return Entities(self.ids[indices], self.vectors[indices])


def top_matches_in_blocks(entities: DataFrame, model: Model, top: int) -> DataFrame:
    """Return each valid entity's exact ``top`` matches among the others with its ``block_id``."""
    members = entities.where(col("block_id").isNotNull()).withColumnRenamed(
        "block_id", "cell"
    )
    return top_matches_in_cells(members, members, model, top)


def top_matches_in_cells(
    seekers: DataFrame,
    candidates: DataFrame,
    model: Model,
    top: int,
    choose: TopKSelector | None = None,
    split: TileSplitter | None = None,
    tile_rows: int = 0,
) -> DataFrame:
    """Return each query's ``top`` candidates in its assigned cells, excluding self-matches.

    See ``over_tiles`` for the input requirements. ``choose`` overrides ``highest_products``.

    Args:
        split: restricts which rows of a tile are compared. A candidate may be in one part only.
        tile_rows: approximate limit on queries, and on candidates, per tile. Ignored unless it
            exceeds ``TILE_ROWS``.
    """
    sizes = _compute_cell_sizes(
        _union_queries_and_candidates(seekers, candidates), tile_rows
    )
    if not sizes.where(col("across") > 1).isEmpty():
        candidates = materialize(_drop_excess_duplicates(candidates, top))
        sizes = None
    matrix = np.ascontiguousarray(model.matrix)
    match = partial(
        best_in_tile, matrix=matrix, intercept=model.intercept, top=top, choose=choose
    )
    if split:
        match = partial(_top_matches_in_parts, split=split, match=match, top=top)
    return merge_top_matches(
        over_tiles(seekers, candidates, match, SHORTLIST, sizes), top
    )


def over_tiles(
    seekers: DataFrame,
    candidates: DataFrame,
    tile_fn: Callable[[Entities, Entities], pa.Table],
    schema: str,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``tile_fn`` to tiles that together cover every query-candidate pair in each cell.

    Both inputs need an integer ``cell``, ``entity_id`` and valid ``features``. A query may belong
    to many cells, a candidate to only one. Cells too large for one task are split into a grid of
    tiles, and small cells are bundled to amortize the overhead of each Python call.
    """
    if sizes is None:
        sizes = _compute_cell_sizes(_union_queries_and_candidates(seekers, candidates))
    n_shuffled = (
        sizes.agg(F.sum(col("n_rows") * least("down", "across"))).first()[0] or 0
    )
    n_bundles = 4 * n_shuffled // TILE_ROWS + 1
    tiled = _in_tiles(_union_queries_and_candidates(seekers, candidates), sizes)
    bundled = tiled.withColumn("bundle", pmod(xxhash64(*_TILE), n_bundles))

    def process_bundle(bundle: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [tile_fn(*tile) for tile in _iter_tiles(bundle)]
        ).combine_chunks()

    # This stage is compute-bound, so Spark must not coalesce partitions that are small in bytes.
    n_partitions = min(n_bundles, 4 * get_shuffle_partitions(seekers.sparkSession))
    bundles = bundled.repartition(n_partitions, "bundle").groupBy("bundle")
    return bundles.applyInArrow(process_bundle, schema)


def _union_queries_and_candidates(
    seekers: DataFrame, candidates: DataFrame
) -> DataFrame:
    return seekers.select(*_MEMBER, lit(True).alias("seeks")).unionByName(
        candidates.select(*_MEMBER, lit(False).alias("seeks"))
    )


def _compute_cell_sizes(rows: DataFrame, tile_rows: int = 0) -> DataFrame:
    """Count each cell's rows, query tiles (``down``) and candidate tiles (``across``)."""

    def count_tiles(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) / max(tile_rows, TILE_ROWS)), lit(1))

    grid = count_tiles(col("seeks")).alias("down"), count_tiles(~col("seeks")).alias(
        "across"
    )
    return materialize(rows.groupBy("cell").agg(F.count("*").alias("n_rows"), *grid))


def _drop_excess_duplicates(candidates: DataFrame, top: int) -> DataFrame:
    """Keep the ``top + 1`` smallest ids for each distinct vector in a cell.

    Duplicates tie on score, so only the ``top`` smallest ids besides the query's own can match.
    """
    window = Window.partitionBy("cell", "features").orderBy("entity_id")
    numbered = candidates.select(*_MEMBER, row_number().over(window).alias("copy"))
    return numbered.where(col("copy") <= top + 1).drop("copy")


def _in_tiles(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Hash each row to one strip of its cell's grid and replicate it to every tile in the strip."""
    is_query, down, across, offset = map(col, ("seeks", "down", "across", "along"))
    strip = pmod(xxhash64("entity_id"), when(is_query, down).otherwise(across))
    strip_length = when(is_query, across).otherwise(down)
    return (
        lookup_join(rows, sizes.where(down * across > 1), "cell", how="left")
        .fillna(1, ["down", "across"])
        .withColumn("along", explode(sequence(lit(0), strip_length - 1)))
        .withColumn("seeker_tile", when(is_query, strip).otherwise(offset))
        .withColumn("candidate_tile", when(is_query, offset).otherwise(strip))
        .select(*_TILE, "seeks", "entity_id", "features")
    )


def _iter_tiles(bundle: pa.Table) -> Iterator[tuple[Entities, Entities]]:
    """Yield the query entities and the candidates of each tile in a bundle."""
    ids = bundle["entity_id"].to_numpy()
    is_query = bundle["seeks"].to_numpy()
    keys = np.array([bundle[name].to_numpy() for name in _TILE])
    order = np.lexsort([ids, ~is_query, *keys])
    rows = Entities(ids, as_matrix(bundle["features"])).at(order)
    boundaries = np.flatnonzero(np.diff(keys[:, order]).any(axis=0)) + 1
    for start, end in pairwise([0, *boundaries, len(order)]):
        query_end = start + is_query[order[start:end]].sum()
        yield rows.at(slice(start, query_end)), rows.at(slice(query_end, end))


def merge_top_matches(partial_matches: DataFrame, top: int) -> DataFrame:
    """Merge partial results into each query's overall ``top`` matches, ranked by ``place``.

    Ties are broken by the smaller ``right_id``.
    """
    array_cols = [name for name in partial_matches.columns if name != "left_id"]
    window = Window.partitionBy("left_id")
    # The lowest score in a full top-k list is a lower bound, which prunes most rows before sorting.
    cutoff = F.max(when(array_size("score") == top, array_min("score"))).over(window)
    rank = row_number().over(window.orderBy(desc("score"), "right_id"))
    return (
        partial_matches.withColumn("bar", cutoff)
        .select("left_id", "bar", inline(arrays_zip(*array_cols)))
        .where(col("bar").isNull() | (col("score") >= col("bar")))
        .select("left_id", rank.alias("place"), *array_cols)
        .where(col("place") <= top)
    )


def best_in_tile(
    seekers: Entities,
    candidates: Entities,
    matrix: np.ndarray,
    intercept: float,
    top: int,
    choose: TopKSelector | None = None,
) -> pa.Table:
    """Return each query's ``top`` matches among the candidates, excluding self-matches."""
    queries = project(seekers.vectors.astype(np.float64), matrix)
    vectors = candidates.vectors.astype(np.float64) + 0.0
    top_indices = (choose or highest_products)(
        queries, vectors, min(top + 1, len(vectors))
    )
    # Recompute the scores pair by pair so that they compare exactly across tiles.
    scores = np.empty(top_indices.shape)
    for rank, indices in enumerate(top_indices.T):
        scores[:, rank] = (queries * vectors[indices]).sum(axis=1) + intercept
    is_not_self = candidates.ids[top_indices] != seekers.ids[:, None]
    mask = is_not_self & (is_not_self.cumsum(axis=1) <= top)
    return _build_top_matches_table(
        seekers.ids, candidates.ids[top_indices], scores, mask
    )


def _top_matches_in_parts(
    seekers: Entities,
    candidates: Entities,
    split: TileSplitter,
    match: Callable[[Entities, Entities], pa.Table],
    top: int,
) -> pa.Table:
    """Run ``match`` on each part of a tile and merge the results into one top-k list per query."""
    best = [
        np.zeros((len(seekers.ids), top), dtype)
        for dtype in (np.int64, np.float64, bool)
    ]
    for query_idx, member_idx in split(seekers.vectors, candidates.vectors):
        if len(member_idx) > TILE_ROWS:
            member_idx = np.delete(
                member_idx, _find_excess_duplicates(candidates.vectors[member_idx], top)
            )
        for rows, columns in product(
            _split_into_strips(query_idx), _split_into_strips(member_idx)
        ):
            matches = _pad_top_matches(
                match(seekers.at(rows), candidates.at(columns)), top
            )
            ids, scores, mask = merged = [
                np.hstack([a[rows], b]) for a, b in zip(best, matches)
            ]
            top_indices = np.lexsort([ids, -scores, ~mask])[:, :top]
            for target, values in zip(best, merged):
                target[rows] = np.take_along_axis(values, top_indices, axis=1)
    return _build_top_matches_table(seekers.ids, *best)


def _split_into_strips(indices: np.ndarray) -> list[np.ndarray]:
    n_strips = math.ceil(len(indices) / TILE_ROWS)
    return [indices[start::n_strips] for start in range(n_strips)]


def _find_excess_duplicates(vectors: np.ndarray, top: int) -> np.ndarray:
    """Return the indices of duplicate vectors beyond their first ``top + 1`` occurrences."""
    as_bytes = vectors.view(f"V{vectors.strides[0]}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    later = order[top + 1 :]
    earlier = order[: -top - 1]
    return later[as_bytes[later] == as_bytes[earlier]]


def _pad_top_matches(
    matches: pa.Table, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids and scores padded to ``top`` columns, and a mask of the filled entries."""
    mask = np.arange(top) < pc.list_value_length(matches["score"]).to_numpy()[:, None]
    ids = np.zeros(mask.shape, np.int64)
    scores = np.zeros(mask.shape)
    ids[mask], scores[mask] = (
        pc.list_flatten(matches[name]) for name in ("right_id", "score")
    )
    return ids, scores, mask


def _build_top_matches_table(
    left_ids: np.ndarray, right_ids: np.ndarray, scores: np.ndarray, mask: np.ndarray
) -> pa.Table:
    offsets = np.append(0, mask.sum(axis=1).cumsum())
    return pa.table(
        {
            "left_id": left_ids,
            "right_id": pa.ListArray.from_arrays(offsets, right_ids[mask]),
            "score": pa.ListArray.from_arrays(offsets, scores[mask]),
        }
    )


def highest_products(
    queries: np.ndarray, vectors: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each query's ``count`` largest dot products, lower index on ties."""
    top_indices = np.empty((len(queries), count), np.intp)
    if not top_indices.size:
        return top_indices
    # Deduplicate first: rounding in the matrix kernel could break ties between equal vectors.
    as_bytes = vectors.view(f"V{vectors.strides[0]}").ravel()
    _, unique_idx, inverse = np.unique(as_bytes, return_index=True, return_inverse=True)
    has_duplicates = len(unique_idx) < len(vectors)
    columns = np.ascontiguousarray(
        (vectors[unique_idx] if has_duplicates else vectors).T
    )
    batch_size = max(32, _SCORES_AT_ONCE // len(vectors))
    for start in range(0, len(queries), batch_size):
        products = queries[start : start + batch_size] @ columns
        if has_duplicates:
            products = products.take(inverse, axis=1)
        for rank in range(count):
            top_indices[start : start + batch_size, rank] = max_idx = products.argmax(
                axis=1
            )
            products[np.arange(len(products)), max_idx] = -np.inf
    return top_indices
