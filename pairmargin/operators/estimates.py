"""Approximate evaluation metrics that avoid sorting or shuffling the input rows.

All error bounds are on ranks, so they hold for any score distribution, including ties and outliers.
Inputs follow the conventions of ``operators.curves``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
)

from pairmargin.functions import rates
from pairmargin.functions.checks import is_positive
from pairmargin.operators.curves import summarize
from pairmargin.operators.running import approx_quantile_edges, with_bucket

_SAMPLE_PER_EDGE = 100


def _binned_curve_points(
    scored: DataFrame, reference: DataFrame, n_edges: int
) -> DataFrame:
    """Compute exact curve points at each bin's lowest score. Windows run over one row per bin.

    About ``n_edges`` evenly spaced score quantiles of ``reference`` each get their own bin, which
    keeps large ties exact, and the intervals between them form the other bins. The probability that
    an interval holds more than ``2 / n_edges`` of the reference rows is below one in a billion.
    """
    quantiles = approx_quantile_edges(
        reference, "score", reference.count(), n_edges, _SAMPLE_PER_EDGE
    )
    edges = [*quantiles, *(math.nextafter(edge, math.inf) for edge in quantiles)]
    positive = is_positive(col("label"))
    bins = (
        with_bucket(scored.select("score", "label"), "score", edges)
        .groupBy("bucket")
        .agg(
            F.min("score").alias("threshold"),
            count_if(positive).alias("pos"),
            count_if(~positive).alias("neg"),
        )
    )
    running_window = Window.orderBy(desc("bucket"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins.withColumns(
        {
            "tp": F.sum("pos").over(running_window),
            "fp": F.sum("neg").over(running_window),
            "n_pos": F.sum("pos").over(total_window),
            "n_neg": F.sum("neg").over(total_window),
        }
    )


def approx_curve_summary(scored: DataFrame, n_edges: int = 4000) -> DataFrame:
    """Approximate ``curve_summary`` using quantile bins of the positive class's scores.

    With a fraction ``s`` of the positives per bin, the error is at most ``s / 2`` for ROC AUC,
    ``2 * s`` for the best F1 and about ``8 * s`` for PR AUC. Empty input returns no rows.
    """
    points = _binned_curve_points(
        scored, scored.where(is_positive(col("label"))), n_edges
    )
    return summarize(points).where(col("threshold").isNotNull())


def downsample_curve_points(scored: DataFrame, n_points: int = 1000) -> DataFrame:
    """Downsample the ROC and precision-recall curves to ``n_points`` thresholds.

    Thresholds are evenly spaced by rank, to within half a step. Only the choice of thresholds is
    approximate; all metrics are exact at the chosen ones.
    """
    # Each bin emits the points whose ranks fall inside it.
    first_point = expr(f"(tp + fp - pos - neg) * {n_points} div (n_pos + n_neg) + 1")
    last_point = expr(f"(tp + fp) * {n_points} div (n_pos + n_neg)")
    return (
        _binned_curve_points(scored, scored, n_edges=4 * n_points)
        .where(first_point <= last_point)
        .select(
            explode(sequence(first_point, last_point).cast("array<int>")).alias(
                "point_no"
            ),
            "threshold",
            "tp",
            "fp",
            rates.precision().alias("precision"),
            rates.recall().alias("recall"),
            rates.false_positive_rate().alias("fpr"),
        )
    )


def class_quantiles(
    scored: DataFrame,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 500,
) -> DataFrame:
    """Estimate score percentiles per group and class, with a rank error within ``1 / accuracy``.

    Uses a KLL sketch (Karnin et al., 2016), whose size stays bounded however many partial sketches
    are merged. It is randomised, and sized for an error under half that bound with 99% confidence.
    """
    fractions = lit([percentile / 100 for percentile in percentiles])
    sketch = kll_sketch_agg_double("score", 8 * accuracy)
    groups = scored.groupBy(*by, is_positive(col("label")).alias("is_positive")).agg(
        count("*").alias("n_rows"),
        kll_sketch_get_quantile_double(sketch, fractions).alias("score"),
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)).alias("pct"), "score"))
    return groups.select(*by, "is_positive", "n_rows", quantiles).select(
        *by, "is_positive", "pct", "n_rows", "score"
    )
