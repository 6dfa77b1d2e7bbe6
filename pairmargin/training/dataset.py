"""Training rows, serialized once into cached blocks and aggregated on each training pass."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pairmargin.errors import InputError
from pairmargin.frames import cached, collect_at_most
from pairmargin.functions.blocks import split_into_blocks, block_from_arrays
from pairmargin.model import MAX_WIDTH
from pairmargin.operators.tree_sum import tree_sum
from pairmargin.sources.folders import Keep, materialize
from pairmargin.training.probes import (
    HingeSums,
    LabeledBlock,
    ProbeRequest,
    TrainingTarget,
    parse_totals,
    sum_blocks,
    totals_shape,
)

_MAX_STRATA = 100_000
_MIN_VALUES_PER_TASK = 2**17
_COPIES_PER_TASK = 2**16
# When computing moments, clip each row's mean square to this multiple of the typical value.
_MOMENT_CEILING = 8.0

_PACKED = pa.schema(
    {
        "group": pa.int64(),
        "label": pa.float64(),
        "length": pa.int32(),
        "n_rows": pa.int64(),
        "n_nonzero": pa.int64(),
        "log_squares": pa.float64(),
        "rows_in_partition": pa.int64(),
        "payload": pa.binary(),
    }
)


class Moments(NamedTuple):
    """Flattened means of ``uu'``, ``vv'`` and ``uv'`` (large rows clipped), plus outlier stats."""

    left: np.ndarray
    right: np.ndarray
    product: np.ndarray
    outlier_floor: float
    n_outliers: int


def cut_by_label(rows: pa.RecordBatch) -> Iterator[tuple]:
    """Split ``(label, features[, group][, key])`` rows into blocks by group, label and length.

    Yields each block's group, label, row length, arrays and random keys.
    """
    labels = rows["label"].to_numpy()
    groups = (
        rows["group"].to_numpy()
        if "group" in rows.schema.names
        else np.zeros(len(rows), int)
    )
    keys = (
        rows["key"].to_numpy().view(np.uint64) if "key" in rows.schema.names else None
    )
    order = np.lexsort((labels, groups))
    boundaries = np.flatnonzero(
        (np.diff(groups[order]) != 0) | (np.diff(labels[order]) != 0)
    )
    for stratum in np.split(order, boundaries + 1):
        for positions, length, arrays in split_into_blocks(
            rows["features"].take(stratum)
        ):
            block_keys = None if keys is None else keys[stratum[positions]]
            yield int(groups[stratum[0]]), float(
                labels[stratum[0]]
            ), length, arrays, block_keys


def iter_labeled_blocks(
    batches: Iterator[pa.RecordBatch], d: int
) -> Iterator[LabeledBlock]:
    """Yield labeled blocks directly from Arrow batches, for jobs that read the rows only once."""
    for batch in batches:
        for group, label, _, arrays, keys in cut_by_label(batch):
            yield LabeledBlock(group, label, block_from_arrays(d, arrays), keys)


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows_in_partition = 0
    for batch in batches:
        records = []
        for group, label, length, arrays, keys in cut_by_label(batch):
            mean_squares = block_from_arrays(length, arrays).mean_squares()
            rows_in_partition += len(mean_squares)
            records.append(
                {
                    "group": group,
                    "label": label,
                    "length": length,
                    "n_rows": len(mean_squares),
                    "n_nonzero": np.count_nonzero(mean_squares),
                    "log_squares": np.log(mean_squares[mean_squares > 0]).sum(),
                    "rows_in_partition": rows_in_partition,
                    "payload": pickle.dumps((arrays, keys), pickle.HIGHEST_PROTOCOL),
                }
            )
        yield pa.RecordBatch.from_pylist(records, _PACKED)


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch], d: int
) -> Iterator[LabeledBlock]:
    for batch in batches:
        for group, label, payload in zip(
            batch["group"], batch["label"], batch["payload"]
        ):
            arrays, keys = pickle.loads(payload.as_buffer())
            yield LabeledBlock(
                group.as_py(), label.as_py(), block_from_arrays(d, arrays), keys
            )


def with_random_keys(
    rows: DataFrame, seed: int, persist_fn: Keep = materialize
) -> DataFrame:
    """Add a random 64-bit ``key`` column that differs even between duplicate rows.

    Duplicates are counted and then numbered, so the keys do not depend on partitioning. This takes
    one shuffle. Only heavily duplicated rows are repartitioned again, in chunks, to avoid skew.
    The skewed and non-skewed branches both read the counts, which ``persist_fn`` stores.
    """
    row_hash = xxhash64(lit(seed), *rows.columns)
    first_copy = col("first_copy")
    counts_df = persist_fn(rows.groupBy(*rows.columns).count())
    is_skewed = col("count") > _COPIES_PER_TASK
    chunk_starts = sequence(lit(0), col("count") - 1, lit(_COPIES_PER_TASK))
    skewed_df = counts_df.where(is_skewed).withColumn(
        "first_copy", explode(chunk_starts)
    )
    copy_indices = sequence(
        first_copy, least(first_copy + _COPIES_PER_TASK, "count") - 1
    )
    return (
        counts_df.where(~is_skewed)
        .withColumn("first_copy", lit(0))
        .union(skewed_df.repartition(row_hash, first_copy))
        .select(*rows.columns, explode(copy_indices).alias("copy"))
        .select(*rows.columns, xxhash64(row_hash, "copy").alias("key"))
    )


def _compute_outlier_threshold(n_rows: int, typical_square: float) -> float:
    """Return the mean square above which a single row makes the objective noticeably non-smooth."""
    return typical_square * min(max(n_rows / 128, 32), 1024)


def sum_moments(
    blocks: Iterable[LabeledBlock], d: int, n_rows: int, typical_square: float
) -> np.ndarray:
    """Compute the partial sums for ``Moments`` over ``blocks``.

    ``n_rows`` and ``typical_square`` (the typical mean square) describe the full dataset.
    """
    totals = np.zeros(3 * d**2 + 1)
    clip_threshold = _MOMENT_CEILING * typical_square
    for block in blocks:
        mean_squares = block.rows.mean_squares()
        row_weights = clip_threshold / np.maximum(mean_squares, clip_threshold)
        half_moments, (product,) = block.rows.half_moments(
            row_weights
        ), block.rows.outer_sums(row_weights[None, :])
        totals += np.hstack(
            [
                *half_moments,
                product,
                np.sum(
                    mean_squares > _compute_outlier_threshold(n_rows, typical_square)
                ),
            ]
        )
    return totals


def moments_from_totals(
    totals: np.ndarray, n_rows: int, typical_square: float
) -> Moments:
    means = totals[:-1].reshape(3, -1) / n_rows
    return Moments(
        *means, _compute_outlier_threshold(n_rows, typical_square), int(totals[-1])
    )


class TrainingSet:
    """Labeled rows cached on the executors for repeated passes. Use as a context manager.

    The cache keeps its lineage, so blocks lost with an executor are recomputed from the source.

    Args:
        rows: DataFrame with a ``label`` and valid dense or sparse ``features`` in every row.
        d: the model width. Optional if all rows are single vectors of the same length.
        group: integer column that runs can filter on; see ``TrainingTarget``.
        seed: seed for the per-row random keys, which mini-batch training requires.
    """

    def __init__(
        self,
        rows: DataFrame,
        d: int | None = None,
        group: Column | None = None,
        seed: int | None = None,
    ) -> None:
        group_cols = [] if group is None else [group.cast("bigint").alias("group")]
        rows = rows.select(col("label").cast("double"), "features", *group_cols)
        temp_caches = ExitStack()
        if seed is not None:
            rows = with_random_keys(
                rows, seed, lambda rows: temp_caches.enter_context(cached(rows))
            )
        if group_cols:
            rows = rows.sortWithinPartitions("group")
        self.seed = seed
        self._blocks = rows.mapInArrow(
            _serialize_blocks, from_arrow_schema(_PACKED)
        ).persist()
        try:
            self._strata = self._take_census()
            self.d = self._settle_width(d)
            self._partitions = max((s.partition for s in self._strata), default=0) + 1
            self._spread()
        except BaseException:
            self.close()
            raise
        finally:
            temp_caches.close()

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        self._blocks.unpersist()

    @property
    def groups(self) -> list[int]:
        return sorted({stratum.group for stratum in self._strata})

    @property
    def labels(self) -> list[float]:
        return sorted({stratum.label for stratum in self._strata})

    def count(
        self, target: TrainingTarget = TrainingTarget(), label: float | None = None
    ) -> int:
        """Count the rows selected by ``target``, optionally filtered by ``label``."""
        matching = (
            s
            for s in self._strata
            if target.covers(s.group) and label in (None, s.label)
        )
        return sum(stratum.n_rows for stratum in matching)

    def measure(self, requests: Sequence[ProbeRequest]) -> list[list[HingeSums]]:
        """Compute the hinge sums for all probe requests in a single pass."""
        totals = self._sum(
            lambda blocks: sum_blocks(blocks, requests), totals_shape(requests)
        )
        return parse_totals(totals, requests)

    @cached_property
    def moments(self) -> Moments:
        log_typical = sum(s.log_squares for s in self._strata)
        log_typical /= max(sum(s.n_nonzero for s in self._strata), 1)
        d = self.d
        n_rows = self.count()
        typical_square = math.exp(log_typical)
        totals = self._sum(
            lambda blocks: sum_moments(blocks, d, n_rows, typical_square),
            (3 * d**2 + 1,),
        )
        return moments_from_totals(totals, n_rows, typical_square)

    def _sum(
        self,
        partial_sum: Callable[[Iterator[LabeledBlock]], np.ndarray],
        shape: tuple[int, ...],
    ) -> np.ndarray:
        d, blocks_df = self.d, self._blocks
        return tree_sum(
            blocks_df,
            lambda batches: partial_sum(_deserialize_blocks(batches, d)),
            shape,
            self._partitions,
        )

    def _take_census(self) -> list[Row]:
        """Materialize the cache and collect row statistics per group, label and length."""
        blocks_df = self._blocks.withColumn("partition", spark_partition_id())
        strata_df = blocks_df.groupBy("group", "label", "length").agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_nonzero", "log_squares")
            ),
            *(F.max(name).alias(name) for name in ("rows_in_partition", "partition")),
        )
        return collect_at_most(
            strata_df, _MAX_STRATA, "combinations of group, label and row length"
        )

    def _settle_width(self, d: int | None) -> int:
        lengths = sorted({stratum.length for stratum in self._strata})
        if d is None and not lengths:
            raise InputError("there are no usable training rows")
        if d is None and len(lengths) > 1:
            raise InputError(
                f"rows have lengths {lengths}; give the width (number of features)"
            )
        d = lengths[0] if d is None else d
        if not 1 <= d <= MAX_WIDTH:
            raise InputError(f"the width must be between 1 and {MAX_WIDTH}, not {d}")
        if invalid_lengths := [
            length for length in lengths if length not in (d, 2 * d)
        ]:
            raise InputError(f"rows of length {invalid_lengths} do not fit width {d}")
        return d

    def _spread(self) -> None:
        """Repartition the blocks if skew or too many small partitions would slow every pass."""
        n_cores = self._blocks.sparkSession.sparkContext.defaultParallelism
        n_rows = self.count()
        max_useful_tasks = max(1, n_rows * self.d // _MIN_VALUES_PER_TASK)
        max_partition_rows = max(
            (stratum.rows_in_partition for stratum in self._strata), default=0
        )
        is_skewed = max_partition_rows * min(n_cores, max_useful_tasks) > 2 * n_rows
        if not is_skewed and self._partitions <= 2 * max(n_cores, max_useful_tasks):
            return
        old_blocks_df, self._partitions = self._blocks, min(
            max_useful_tasks, max(n_cores, self._partitions)
        )
        self._blocks = old_blocks_df.repartition(self._partitions).persist()
        try:
            self._blocks.count()
        finally:
            old_blocks_df.unpersist()
