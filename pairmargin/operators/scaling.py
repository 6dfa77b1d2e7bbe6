"""Compute feature statistics and fit a scaler for ``functions.vectors.apply_scaler``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, posexplode, stddev_samp, when

from pairmargin.errors import InputError
from pairmargin.model import Scaler


def compute_feature_statistics(
    df: DataFrame, d: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-feature ``n_rows``, ``mean`` and sample ``std`` over valid vectors.

    Supports batch and streaming input. Both halves of a pair count as vectors, so that they are
    scaled identically. A constant feature gets a standard deviation of exactly 0, which merging
    partial aggregates would not guarantee.
    """
    values = df.select(*group_cols, posexplode("features").alias("position", "value"))
    value = col("value").cast("double")
    is_constant = F.min(value) == F.max(value)
    return values.groupBy(*group_cols, (col("position") % d).alias("feature")).agg(
        count("*").alias("n_rows"),
        when(is_constant, F.min(value)).otherwise(avg(value)).alias("mean"),
        when(is_constant, 0.0).otherwise(stddev_samp(value)).alias("std"),
    )


def fit_scaler(
    df: DataFrame, d: int, with_mean: bool = False, with_std: bool = False
) -> Scaler:
    """Fit a scaler on ``df``, which should contain training rows only."""
    feature_stats = sorted(compute_feature_statistics(df, d).collect())
    if not feature_stats:
        raise InputError("there are no usable training rows")
    means, stds = zip(*((row.mean, row.std) for row in feature_stats))
    return Scaler(means, stds, with_mean, with_std)
