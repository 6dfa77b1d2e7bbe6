"""Tree aggregation that sums per-partition arrays with bounded fan-in."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Limits on the number of arrays and values received by any single task or by the driver.
MAX_FAN_IN = 256
MAX_FAN_IN_VALUES = 2**23

_PARTIALS = StructType().add("part", "integer").add("total", "binary")


def tree_sum(
    df: DataFrame,
    partial_sum_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    partitions: int,
) -> np.ndarray:
    """Apply ``partial_sum_fn`` to each partition of ``df`` and sum the resulting arrays.

    Small jobs run in a single stage; each extra stage divides the number of arrays by the fan-in.
    Arrays are summed in partition order, so results are bitwise reproducible.
    """

    def serialize_partial(partition_id: int, total: np.ndarray) -> pa.Table:
        data = np.asarray(total, dtype=np.float64).tobytes()
        return pa.table(
            {"part": pa.array([partition_id], pa.int32()), "total": pa.array([data])}
        )

    def sum_partials(partials: pa.Table) -> np.ndarray:
        total = np.zeros(shape)
        for partial in partials.sort_by("part")["total"]:
            total += np.frombuffer(partial.as_buffer()).reshape(shape)
        return total

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from serialize_partial(
            TaskContext.get().partitionId(), partial_sum_fn(batches)
        ).to_batches()

    def sum_branch(partials: pa.Table) -> pa.Table:
        return serialize_partial(partials["branch"][0].as_py(), sum_partials(partials))

    fan_in = max(2, min(MAX_FAN_IN, MAX_FAN_IN_VALUES // math.prod(shape)))
    partials_df = df.mapInArrow(sum_partition, _PARTIALS)
    while partitions > fan_in:
        partitions = math.ceil(partitions / fan_in)
        branches = partials_df.withColumn("branch", col("part") % partitions).groupBy(
            "branch"
        )
        partials_df = branches.applyInArrow(sum_branch, _PARTIALS)
    return sum_partials(partials_df.toArrow())
