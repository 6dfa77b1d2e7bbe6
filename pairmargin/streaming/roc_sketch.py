"""Streaming AUROC from a stateful quantile sketch (Manku, Rajagopalan and Lindsay, 1998).

A sketch is a list of weighted scores, where the sign of the weight encodes the class. When too many
entries share a weight, they are compacted: every second entry in score order is kept at double the
weight. Class counts stay exact, and the AUROC error is typically below ``1 / SKETCH_CAPACITY``,
regardless of the distribution or order of the scores. State size is logarithmic in the row count.

Spark's ``percentile_approx`` is unsuitable here because its summary grows with every merge, and
therefore with every micro-batch.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pairmargin.functions.checks import outcome_sign

SKETCH_CAPACITY = 2048

_MAX_BUFFERED_ROWS_PER_TASK = 2**19


def compact(scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the sketch's weights after compaction. Entries with weight 0 can be dropped."""
    sorted_indices = np.argsort(scores)
    weights = weights.copy()
    while True:
        sorted_indices = sorted_indices[weights[sorted_indices] != 0]
        levels, counts = np.unique(weights[sorted_indices], return_counts=True)
        if not (counts > SKETCH_CAPACITY).any():
            return weights
        level_indices = sorted_indices[
            weights[sorted_indices] == min(levels[counts > SKETCH_CAPACITY], key=abs)
        ]
        index_pairs = level_indices[len(level_indices) % 2 :].reshape(-1, 2)
        # A hash-based offset lets errors cancel out while keeping replays deterministic.
        offset = zlib.crc32(scores[level_indices]) & 1
        weights[index_pairs[:, offset]] *= 2
        weights[index_pairs[:, 1 - offset]] = 0


def summarize(scores: np.ndarray, weights: np.ndarray) -> tuple[int, int, float]:
    """Return the sketch's positive count, negative count and AUROC."""
    n_pos = int(weights[weights > 0].sum())
    n_neg = -int(weights[weights < 0].sum())
    if not n_pos or not n_neg:
        return n_pos, n_neg, float(n_pos > 0)
    _, ranks = np.unique(scores, return_inverse=True)
    positives, negatives = (
        np.bincount(ranks, np.maximum(w, 0)) for w in (weights, -weights)
    )
    negatives_below = np.cumsum(negatives) - negatives / 2
    return n_pos, n_neg, min(1.0, positives @ negatives_below / n_pos / n_neg)


def running_roc_areas(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Return an update-mode stream of the latest ``n_pos``, ``n_neg`` and ``auroc`` per group.

    Each task pre-aggregates its rows into sketches, so a hot key's raw rows are not shuffled.
    """

    def compact_groups(entries: pa.Table) -> pa.Table:
        group_ids = (
            entries[group_col]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        scores = entries["score"].to_numpy()
        weights = entries["weight"].to_numpy().copy()
        for group_id in np.flatnonzero(np.bincount(group_ids) > SKETCH_CAPACITY):
            in_group = group_ids == group_id
            weights[in_group] = compact(scores[in_group], weights[in_group])
        # Preserve the schema's nullability, because later batches are concatenated to the result.
        return pa.table(
            [entries[group_col], scores, weights], schema=entries.schema
        ).filter(weights != 0)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS_PER_TASK:
                buffer = compact_groups(pa.Table.from_batches(buffer)).to_batches()
                if sum(map(len, buffer)) > _MAX_BUFFERED_ROWS_PER_TASK // 2:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from compact_groups(pa.Table.from_batches(buffer)).to_batches()

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        scores, weights = (
            state.get if state.exists else (np.empty(0), np.empty(0, np.int64))
        )
        for entries in batches:
            scores = np.append(scores, entries["score"])
            weights = compact(scores, np.append(weights, entries["weight"]))
            scores = scores[weights != 0]
            weights = weights[weights != 0]
        state.update((scores.tolist(), weights.tolist()))
        result = (*key, *summarize(scores, weights))
        yield pd.DataFrame([result], columns=[group_col, "n_pos", "n_neg", "auroc"])

    weight = outcome_sign(col("label")).cast("bigint")
    entries_df = scored_df.select(group_col, "score", weight.alias("weight"))
    return (
        entries_df.mapInArrow(sketch_partition, entries_df.schema)
        .groupBy(group_col)
        .applyInPandasWithState(
            update_state,
            f"{entries_df.select(group_col).schema.toDDL()}, n_pos bigint, n_neg bigint, auroc double",
            "scores array<double>, weights array<bigint>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
