"""Per-group Platt scaling (Platt, 1999): logistic calibration of raw scores to probabilities.

A scan aggregates each group's classes into a few thousand bins of counts and mean scores, and the
calibration map is fitted to those. The loss is convex, so the binned loss never exceeds the true
loss, and its minimum is a lower bound on the true minimum. The next scan computes the true loss of
the map. If that is not yet close to the lower bound, the map is refitted on that scan's bins, which
are finest around probability 0.5. Two scans are usually enough.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log1p,
    log2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairmargin.errors import TrainingError
from pairmargin.functions.checks import is_positive, outcome_sign
from pairmargin.operators.lookup import lookup_join
from pairmargin.sources.folders import materialize, scratch_tables

_BINS_PER_DOUBLING = 32
# Stop after this many consecutive scans in which no group gets closer to its loss lower bound.
_PATIENCE = 4
_STEP_LENGTHS = 4.0 ** np.arange(-8, 2)
_CALIBRATION_TYPE = "struct<slope: double, bias: double, pivot: double, floor: double>"


class _CalibrationMap(NamedTuple):
    """Logit coefficients, the score where the logit is 0, and a lower bound on any map's loss."""

    slope: float
    bias: float
    pivot: float
    floor: float


def calibrate(scored: DataFrame, by: str, tolerance: float = 1e-4) -> DataFrame:
    """Fit the logit's ``slope`` and ``bias``, with its ``log_loss``, per group with both classes.

    The loss is guaranteed to be within ``tolerance`` of the infimum over all logistic maps. Raises
    ``TrainingError`` if the scans stop making progress before converging.
    """
    scored = scored.select(by, "score", outcome_sign(col("label")).alias("sign"))
    with_params = scored.withColumns(
        {name: lit(0.0) for name in _CalibrationMap._fields}
    )
    excess_loss = greatest(col("log_loss") - col("floor") - tolerance, lit(0.0))
    # Groups that have converged keep their current map.
    next_map = when(excess_loss == 0, struct(*_CalibrationMap._fields)).otherwise(
        col("refit")
    )
    min_excess, stalled_scans = math.inf, 0
    with scratch_tables() as materialize_temp:
        while stalled_scans < _PATIENCE:
            maps = materialize_temp(_evaluate_and_refit(with_params, by))
            if not (total_excess := maps.agg(F.sum(excess_loss)).first()[0]):
                return materialize(
                    maps.select(by, "n_pos", "n_neg", "slope", "bias", "log_loss")
                )
            stalled_scans = (
                0 if total_excess < 0.999 * min_excess else stalled_scans + 1
            )
            min_excess = min(min_excess, total_excess)
            with_params = lookup_join(
                scored, maps.select(by, next_map.alias("map")).select(by, "map.*"), by
            )
    raise TrainingError(f"calibration cannot get within {tolerance:g} of the best loss")


def with_probability(scored: DataFrame, maps: DataFrame, by: str) -> DataFrame:
    """Add each score's calibrated ``probability``, dropping groups without a calibration map."""
    logit = col("slope") * col("score") + col("bias")
    with_params = lookup_join(scored, maps.select(by, "slope", "bias"), by)
    return with_params.withColumn("probability", 1 / (1 + exp(-logit))).drop(
        "slope", "bias"
    )


def reliability_curve(rows: DataFrame, by: str, bands: int = 10) -> DataFrame:
    """Return the mean probability and fraction of positives per group and probability ``band``."""
    band = least(F.floor(col("probability") * bands), lit(bands - 1)).cast("int")
    return rows.groupBy(by, band.alias("band")).agg(
        count("*").alias("n_rows"),
        avg("probability").alias("mean_probability"),
        avg(is_positive(col("label")).cast("double")).alias("positive_share"),
    )


def _evaluate_and_refit(with_params: DataFrame, by: str) -> DataFrame:
    """Compute the exact ``log_loss`` of each group's current map and a ``refit`` in one scan."""
    score = col("score")
    offset = score - col("pivot")
    margin = col("sign") * (col("slope") * score + col("bias"))
    loss = greatest(-margin, lit(0.0)) + log1p(exp(-F.abs(margin)))
    bin_index = F.floor(_BINS_PER_DOUBLING * log2(F.abs(offset)))
    bins = (
        with_params.groupBy(
            by,
            *_CalibrationMap._fields,
            "sign",
            (offset > 0).alias("side"),
            bin_index.alias("level"),
        )
        .agg(
            count("*").alias("n_rows"),
            F.sum(loss).alias("loss"),
            # Clamp the mean to correct rounding error for equal scores and overflow for huge ones.
            least(greatest(avg(score), F.min(score)), F.max(score)).alias("score"),
        )
        .drop("side", "level")
    )
    current_params = with_params.select(by, *_CalibrationMap._fields)
    extra_fields_ddl = (
        f"n_pos bigint, n_neg bigint, log_loss double, refit {_CALIBRATION_TYPE}"
    )
    schema = StructType([*current_params.schema, *StructType.fromDDL(extra_fields_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def refit_group(group: pa.Table) -> pa.Table:
        scores, signs, counts = (
            group[name].to_numpy() for name in ("score", "sign", "n_rows")
        )
        if signs.min() == signs.max():
            return arrow_schema.empty_table()
        with np.errstate(all="ignore"):
            fitted_map = _fit_bins(scores, signs, counts / counts.sum())
        record = {
            **group.slice(0, 1).to_pylist()[0],
            "n_pos": counts[signs > 0].sum(),
            "n_neg": counts[signs < 0].sum(),
            "log_loss": group["loss"].to_numpy().sum() / counts.sum(),
            "refit": fitted_map._asdict(),
        }
        return pa.Table.from_pylist([record], arrow_schema)

    return bins.groupBy(by).applyInArrow(refit_group, schema)


def _fit_bins(
    scores: np.ndarray, signs: np.ndarray, weights: np.ndarray
) -> _CalibrationMap:
    """Fit a calibration map to weighted bins using Newton's method on median-centred scores."""
    order = np.argsort(scores)
    median = scores[order[np.searchsorted(np.cumsum(weights[order]), 0.5)]]
    offsets = scores - median

    def compute_margins(params: np.ndarray) -> np.ndarray:
        return signs * (params[0] * offsets + params[1])

    def compute_loss(params: np.ndarray) -> float:
        value = weights @ np.logaddexp(0, -compute_margins(params))
        return np.inf if np.isnan(value) else value

    # Steps are tiny until an outlier's probability saturates, so initialise the slope at the best
    # order of magnitude.
    prior_log_odds = np.log(weights[signs > 0].sum() / weights[signs < 0].sum())
    magnitudes = np.floor(np.log2(np.abs(offsets[offsets != 0])))
    slopes = 0.5 ** np.unique(np.add.outer(magnitudes, np.arange(6)))
    params = min(
        (np.array([slope, prior_log_odds]) for slope in (0.0, *slopes, *-slopes)),
        key=compute_loss,
    )
    while True:
        error_prob = 1 / (1 + np.exp(compute_margins(params)))
        steps = _newton_steps(
            offsets,
            weights * signs * error_prob,
            weights * error_prob * (1 - error_prob),
        )
        candidate = min(
            (params + length * step for step in steps for length in _STEP_LENGTHS),
            key=compute_loss,
        )
        if not compute_loss(candidate) < compute_loss(params) - 1e-12:
            break
        params = candidate
    slope, intercept = params
    pivot = (
        np.clip(median - intercept / slope, scores.min(), scores.max())
        if slope
        else median
    )
    return _CalibrationMap(
        slope, intercept - slope * median, pivot, compute_loss(params)
    )


def _newton_steps(
    offsets: np.ndarray, neg_gradient: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Return a full Newton step and an intercept-only step, as outliers can stall the slope."""
    centre = curvature @ offsets / curvature.sum()
    # Centring decouples the slope and intercept. hypot sums the squares without overflow.
    weighted_norm = np.hypot.reduce(np.sqrt(curvature) * (offsets - centre))
    slope_step = (
        neg_gradient @ (offsets - centre) / weighted_norm / weighted_norm
        if weighted_norm
        else 0.0
    )
    intercept_step = neg_gradient.sum() / curvature.sum()
    return np.array(
        [[slope_step, intercept_step - slope_step * centre], [0.0, intercept_step]]
    )
