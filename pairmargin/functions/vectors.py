"""Utilities for dense (array) and sparse (struct) vectors. A packed pair is ``concat(u, v)``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    size,
    struct,
    transform,
    unwrap_udt,
    when,
)

from pairmargin.functions.checks import is_valid_sparse
from pairmargin.model import Scaler


def allowed_vector_lengths(d: int, pairs: bool) -> tuple[int, ...]:
    """Return the valid array lengths for dimension ``d``, optionally allowing packed pairs."""
    return (d, 2 * d) if pairs else (d,)


def assemble(columns: Sequence[str]) -> Column:
    """Combine numeric columns into an array, casting each separately to avoid lossy coercion."""
    return array(*(col(name).cast("double") for name in columns))


def sparse_from_spark(vector: Column) -> Column:
    """Convert a dense or sparse Spark ML vector to a ``(dim, indices, vals)`` struct."""
    fields = unwrap_udt(vector)
    sparse = struct(
        coalesce(fields["size"], size(fields["values"])).alias("dim"),
        coalesce(fields["indices"], transform(fields["values"], lambda _, i: i)).alias(
            "indices"
        ),
        fields["values"].alias("vals"),
    )
    return when(vector.isNotNull(), sparse)


def dense_from_sparse(features: Column, lengths: Sequence[int]) -> Column:
    """Convert a sparse struct to a dense array.

    Returns an empty array if the struct is malformed or its dimension is not in ``lengths``.
    """
    is_valid = reduce(or_, (is_valid_sparse(features, length) for length in lengths))

    def zeros_between(start: Column, stop: Column) -> Column:
        return array_repeat(lit(0.0), stop - coalesce(start + 1, lit(0)))

    indices = features["indices"]
    segments = transform(
        indices,
        lambda index, i: array_append(
            zeros_between(get(indices, i - 1), index), features["vals"][i]
        ),
    )
    dense = concat(
        flatten(segments), zeros_between(array_max(indices), features["dim"])
    )
    return when(is_valid, dense).when(features.isNotNull(), array())


def pack_pair(u: Column, v: Column) -> Column:
    return concat(u.cast("array<double>"), v.cast("array<double>"))


def is_pair(features: Column, d: int) -> Column:
    return array_size(features) == 2 * d


def left_half(features: Column, d: int) -> Column:
    """Return ``u`` from a packed pair, or the whole vector if it is not a pair."""
    return F.slice(features, 1, d)


def right_half(features: Column, d: int) -> Column:
    """Return ``v`` from a packed pair, or the whole vector if it is not a pair."""
    return F.slice(features, -d, d)


def is_scaling_enabled(scaler: Scaler | None) -> bool:
    """Return whether the scaler transforms values rather than only storing their statistics."""
    return scaler is not None and (scaler.with_mean or scaler.with_std)


def apply_scaler(features: Column, scaler: Scaler | None) -> Column:
    """Apply a scaler to a vector, or to each half of a pair. A constant feature scales to 0."""
    if not is_scaling_enabled(scaler):
        return features
    means = lit(list(scaler.means) if scaler.with_mean else [0.0] * scaler.d)
    stds = lit(list(scaler.stds) if scaler.with_std else [1.0] * scaler.d)

    def standardize(value: Column, position: Column) -> Column:
        mean = means[position % scaler.d]
        std = stds[position % scaler.d]
        return when(std == 0, 0.0).otherwise((value - mean) / std)

    return transform(features, standardize)
