"""Cumulative counts by descending score, without sorting a whole group in a single task.

Rows are first aggregated per distinct score, which collapses ties into one row. The scores are then
range-partitioned into buckets of roughly equal size. Each bucket gets its own window, offset by the
totals of the higher-scoring buckets. Bucket boundaries affect load balance, never the result.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    desc_nulls_first,
    first,
    sort_array,
)

from pairmargin.sources.folders import materialize

ROWS_PER_BUCKET = 8192

_MAX_BUCKETS = 2**17
_SAMPLE_PER_BUCKET = 16


def approx_quantile_edges(
    rows: DataFrame, column: str, n_rows: int, n_edges: int, samples_per_edge: int
) -> list[float]:
    """Return about ``n_edges`` equal-frequency bucket edges for a column with ``n_rows`` values.

    The edges come from a sample whose size scales with the number of edges rather than rows.
    Bucket sizes vary by about ``1 / sqrt(samples_per_edge)``.
    """
    if not n_rows or n_edges < 2:
        return []
    sample_size = min(n_rows, n_edges * samples_per_edge)
    stride = math.ceil(sample_size / n_edges)
    sorted_values = sort_array(collect_list(column))
    edges = F.filter(sorted_values, lambda _, index: index % stride == 0)
    return rows.sample(sample_size / n_rows, seed=0).agg(edges).first()[0]


def with_bucket(rows: DataFrame, column: str, edges: Iterable[float]) -> DataFrame:
    """Add ``bucket``: the number of ``edges`` at or below the value of ``column``."""
    inner_splits = sorted(
        {float(edge) + 0.0 for edge in edges if math.isfinite(edge)}
    ) or [0.0]
    bucketizer = Bucketizer(inputCol=column, outputCol="bucket", handleInvalid="keep")
    # Bypass the public setter, which would make one JVM call per split.
    bucketizer._call_java("setSplits", array("d", [-math.inf, *inner_splits, math.inf]))
    return bucketizer.transform(rows).withColumn("bucket", col("bucket").cast("int"))


def counts_per_score(
    scored_df: DataFrame, conditions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows matching each condition, per group and distinct score (``threshold``).

    Also adds ``bucket``, which is lowest for the highest scores. Scans ``scored_df`` once, eagerly.
    """
    counts = materialize(
        scored_df.groupBy(*by, col("score").alias("threshold")).agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    return with_score_buckets(counts)


def with_score_buckets(counts: DataFrame) -> DataFrame:
    """Add a roughly equal-frequency ``bucket`` by ``threshold`` to a materialized DataFrame."""
    n_rows = counts.count()
    n_edges = min(_MAX_BUCKETS, n_rows // ROWS_PER_BUCKET)
    edges = approx_quantile_edges(
        counts, "threshold", n_rows, n_edges, _SAMPLE_PER_BUCKET
    )
    return with_bucket(counts, "threshold", edges).withColumn("bucket", -col("bucket"))


def repartition_and_sort_buckets(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by group and bucket, and pre-sort by descending score for a subsequent window.

    Spark sorts by a single numeric key much faster than by the window's composite key, and the
    window's own sort is then cheap.
    """
    return counts.repartition(*by, "bucket").sortWithinPartitions(desc("threshold"))


def with_running_totals(
    counts: DataFrame, count_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add running and overall totals per group for count columns from ``counts_per_score``.

    ``running_<name>`` sums over scores at or above the row's, and ``total_<name>`` over all scores.
    """
    group_window = Window.partitionBy(*by).orderBy("bucket")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = counts.groupBy(*by, "bucket").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    # Prepend to each bucket a null-score row holding the totals of the higher-scoring buckets.
    # This avoids a join, so nothing needs broadcasting regardless of the number of groups.
    offsets = bucket_totals.select(
        *by,
        "bucket",
        *(F.sum(name).over(preceding_window).alias(name) for name in count_cols),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in count_cols),
    )
    running_window = (
        Window.partitionBy("bucket", *by)
        .orderBy(desc_nulls_first("threshold"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = repartition_and_sort_buckets(
        counts.unionByName(offsets, allowMissingColumns=True), by
    ).select(
        *counts.columns,
        *(
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in count_cols
        ),
        *(
            first(f"total_{name}").over(running_window).alias(f"total_{name}")
            for name in count_cols
        ),
    )
    return summed.where(col("threshold").isNotNull())
