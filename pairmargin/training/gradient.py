"""Compute a model's hinge loss totals and gradient in a single uncached pass over valid rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairmargin.frames import create_local_df
from pairmargin.model import Model
from pairmargin.operators.tree_sum import tree_sum
from pairmargin.training.dataset import iter_labeled_blocks
from pairmargin.training.probes import (
    HingeSums,
    Probes,
    TrainingTarget,
    sum_blocks,
    totals_shape,
)


def compute_hinge_totals(df: DataFrame, model: Model) -> np.ndarray:
    """Return the totals of one training pass as a flat array for ``HingeSums.from_array``."""
    d = model.d
    requests = [(TrainingTarget(), Probes(model.params[None, :]))]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum_blocks(iter_labeled_blocks(batches, d), requests)

    df = df.select("label", "features")
    return tree_sum(
        df, sum_partition, totals_shape(requests), df.rdd.getNumPartitions()
    )[0]


def compute_mean_gradient(df: DataFrame, model: Model) -> DataFrame:
    """Return the mean hinge loss gradient per parameter, with and without violator decay."""
    sums = HingeSums.from_array(compute_hinge_totals(df, model))
    violator_share = sums.violator_share
    gradient = sums.gradient
    decay_gradient = gradient + violator_share * np.append(model.weights, 0.0)
    records = (
        {
            "param": index,
            "gradient": grad,
            "decay_gradient": decay_grad,
            "violator_share": violator_share,
        }
        for index, (grad, decay_grad) in enumerate(zip(gradient, decay_gradient))
    )
    schema = "param int, gradient double, decay_gradient double, violator_share double"
    return create_local_df(df.sparkSession, records if sums.n_rows else [], schema)
