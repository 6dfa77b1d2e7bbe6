"""Scores, predictions and losses as column expressions.

Low-dimensional models compile to native Spark arithmetic. High-dimensional and sparse vectors use
Arrow batches and BLAS, because the generated code would exceed the JVM's compilation limits.
Vectors must be valid or null; a null vector produces a null score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, expr, isnan, when

from pairmargin.functions.blocks import (
    NARROW_WIDTH,
    split_into_blocks,
    block_from_arrays,
)
from pairmargin.functions.sql_text import double, quote_identifier
from pairmargin.model import Model


def dense_score(model: Model, features: str = "features") -> Column:
    """Compute the raw score of a single vector or packed pair, distinguished by array length."""
    if model.d > NARROW_WIDTH:
        return batched_score(model, features)
    bilinear_expr = _bilinear_form(
        model.d, features, lambda index: double(model.weights[index])
    )
    return bilinear_expr + model.intercept


def batched_score(model: Model, features: str = "features") -> Column:
    """Compute the raw score of dense arrays or sparse structs with a vectorized Arrow UDF."""
    d = model.d
    matrix = np.ascontiguousarray(model.matrix)
    intercept = model.intercept

    @arrow_udf("double")
    def bilinear_score(vectors: pa.Array) -> pa.Array:
        scores = np.zeros(len(vectors))
        for positions, _, arrays in split_into_blocks(vectors):
            scores[positions] = (
                block_from_arrays(d, arrays).repeatable_scores(matrix) + intercept
            )
        return pa.array(scores, mask=vectors.is_null().to_numpy(zero_copy_only=False))

    return bilinear_score(col(quote_identifier(features)))


def score_with_row_model(
    d: int,
    features: str = "features",
    weights: str = "weights",
    intercept: str = "intercept",
) -> Column:
    """Compute the raw score of dense vectors using per-row model columns, e.g. after a join."""
    x = quote_identifier(features)
    w = quote_identifier(weights)
    if d <= NARROW_WIDTH:
        bilinear_expr = _bilinear_form(d, features, lambda index: f"get({w}, {index})")
    else:
        term = f"a * get({x}, k % {d}) * get({x}, array_size({x}) - {d} + int(k / {d}))"
        bilinear_expr = expr(
            f"aggregate(transform({w}, (a, k) -> {term}), 0D, (s, t) -> s + t)"
        )
    return bilinear_expr + col(intercept)


def _bilinear_form(d: int, features: str, weight_sql: Callable[[int], str]) -> Column:
    """Expand ``u'Av`` term by term, where u is the first ``d`` elements and v the last ``d``."""
    x = quote_identifier(features)
    terms = []
    for j in range(d):
        column_sum = " + ".join(
            f"{weight_sql(i + d * j)} * get({x}, {i})" for i in range(d)
        )
        terms.append(f"({column_sum}) * try_element_at({x}, {j - d})")
    return expr(" + ".join(terms))


def predicted_class(score: Column, threshold: Column | float | None = 0.0) -> Column:
    """Return 1.0 for a score at or above the threshold, else -1.0; null if either is null."""
    return when(isnan(score) | (score < threshold), -1.0).when(score >= threshold, 1.0)


def violates_margin(margin: Column) -> Column:
    """Check whether the margin (label times score) is strictly less than 1."""
    return margin < 1


def hinge(margin: Column) -> Column:
    return when(margin >= 1, 0.0).otherwise(1 - margin)
