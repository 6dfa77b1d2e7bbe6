"""Column expressions for validating labels and vectors.

These avoid higher-order functions, so filters built from them support whole-stage codegen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    lit,
    sort_array,
    when,
)


def is_finite(value: Column) -> Column:
    """Check that a number is not NaN or infinite; null for null. Spark sorts NaN above +inf."""
    return (value > -math.inf) & (value < math.inf)


def all_finite(values: Column) -> Column:
    """Check that an array is non-null and has no null, NaN or infinite elements. Never null."""

    def does_not_contain(value: float) -> Column:
        # array_contains returns null instead of false if the array is null or contains a null.
        return array_contains(values, lit(value).cast("float")).eqNullSafe(False)

    return (
        does_not_contain(math.nan)
        & does_not_contain(math.inf)
        & does_not_contain(-math.inf)
    )


def is_valid_vector(features: Column, lengths: Sequence[int]) -> Column:
    """Check that a dense vector has an allowed length and only finite elements. Never null."""
    return array_size(features).isin(*lengths) & all_finite(features)


def vector_error(features: Column, lengths: Sequence[int]) -> Column:
    """Return the validation error code for a dense vector, or null if it is valid."""
    return (
        when(features.isNull(), "no_features")
        .when(~array_size(features).isin(*lengths), "bad_length")
        .when(~all_finite(features), "bad_value")
    )


def is_increasing_in_range(values: Column, low: int, high: int) -> Column:
    """Check that an array is strictly increasing and within ``low..high``. True if empty."""
    no_nulls = array_contains(values, low).isNotNull()
    in_range = (array_min(values) >= low) & (array_max(values) <= high)
    is_increasing = values == sort_array(array_distinct(values))
    return no_nulls & coalesce(in_range, lit(True)) & is_increasing


def is_valid_sparse(features: Column, d: int) -> Column:
    """Check that a ``(dim, indices, vals)`` struct is a valid length-``d`` vector. Never null."""
    indices = features["indices"]
    vals = features["vals"]
    return (
        features["dim"].eqNullSafe(d)
        & all_finite(vals)
        & (array_size(indices) == array_size(vals))
        & is_increasing_in_range(indices, 0, d - 1)
    )


def sparse_error(features: Column, d: int) -> Column:
    """Return the validation error code for a sparse vector, or null if it is valid."""
    return (
        when(features.isNull(), "no_features")
        .when(~features["dim"].eqNullSafe(d), "bad_length")
        .when(~all_finite(features["vals"]), "bad_value")
        .when(~is_valid_sparse(features, d).eqNullSafe(True), "bad_index")
    )


def is_class_label(label: Column) -> Column:
    """Check that a label is 1, -1 or 0 (which some producers use for -1); null for null."""
    return F.abs(label.cast("double")).isin(0.0, 1.0)


def signed_label(label: Column) -> Column:
    """Normalize a class label to 1.0 or -1.0. Invalid labels become null."""
    return when(label == 1, 1.0).when(is_class_label(label), -1.0)


def label_error(label: Column) -> Column:
    """Return the validation error code for a label, or null if it is valid."""
    return when(label.isNull(), "no_label").when(~is_class_label(label), "bad_label")


def is_positive(label: Column) -> Column:
    """Check whether a label counts as positive for evaluation."""
    return label > 0.5


def outcome_sign(label: Column) -> Column:
    """Map positive labels to 1.0 and everything else to -1.0."""
    return when(is_positive(label), 1.0).otherwise(-1.0)
