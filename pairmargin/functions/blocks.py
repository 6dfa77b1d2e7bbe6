"""Matrix products over a block of vectors, for use inside Spark tasks.

A score is linear in the outer product of a row's two vectors, flattened in the same order as the
model weights. Every block type therefore implements the same two operations:

* ``scores(weights)``: maps K flattened matrices to K x n scores, excluding intercepts;
* ``outer_sums(row_weights)``: maps K x n row weights to K weighted sums of outer products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Up to this dimension, it is faster to compute all d * d products of a row explicitly.
NARROW_WIDTH = 8

# Blocks are sized so that their intermediate arrays fit in the CPU cache.
_ROWS_PER_BLOCK = 2560
_VALUES_PER_BLOCK = 2**17


def project(left: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``u'A`` one row at a time, so rounding does not depend on row position."""
    return (np.ascontiguousarray(left)[:, None, :] @ matrix)[:, 0, :]


class DenseBlock:
    """A block of equal-length dense rows, either single vectors or packed pairs."""

    def __init__(self, d: int, values: np.ndarray) -> None:
        values = values.astype(np.float64, copy=False)
        self.d, self.n_rows = d, len(values)
        self._values = values
        self.left = values[:, :d]
        self.right = values[:, -d:]

    def where(self, row_mask: np.ndarray) -> DenseBlock:
        return DenseBlock(self.d, self._values.T.compress(row_mask, axis=1).T)

    @cached_property
    def _products(self) -> np.ndarray:
        left = np.ascontiguousarray(self.left.T)
        right = np.ascontiguousarray(self.right.T)
        return (right[:, None, :] * left[None, :, :]).reshape(-1, self.n_rows)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if self.d <= NARROW_WIDTH:
            return weights @ self._products
        transposes = weights.reshape(-1, self.d, self.d)
        return np.stack(
            [np.einsum("ni,ni->n", self.right @ t, self.left) for t in transposes]
        )

    def repeatable_scores(self, matrix: np.ndarray) -> np.ndarray:
        """Score rows so identical rows tie exactly, as evaluation needs. Slower than ``scores``."""
        terms = np.multiply(project(self.left, matrix), self.right, order="C")
        return terms.sum(axis=1)

    def outer_sums(self, row_weights: np.ndarray) -> np.ndarray:
        if self.d <= NARROW_WIDTH:
            return row_weights @ self._products.T
        sums = []
        for w in row_weights:
            nonzero = np.flatnonzero(w)
            sums.append(
                (
                    (self.right[nonzero] * w[nonzero, None]).T @ self.left[nonzero]
                ).ravel()
            )
        return np.stack(sums)

    def half_moments(self, row_weights: np.ndarray) -> list[np.ndarray]:
        """Return the flattened weighted sums of ``uu'`` and ``vv'``."""
        return [
            ((half * row_weights[:, None]).T @ half).ravel()
            for half in (self.left, self.right)
        ]

    def mean_squares(self) -> np.ndarray:
        return (np.square(self.left) + np.square(self.right)).mean(axis=1) / 2


class SparseBlock:
    """A block of sparse single vectors. Cost is quadratic in stored entries, not in dimension."""

    def __init__(
        self, d: int, values: np.ndarray, indices: np.ndarray, counts: np.ndarray
    ) -> None:
        self.d, self.n_rows = d, len(counts)
        self._values = values.astype(np.float64)
        self._indices = indices
        self._counts = counts
        self._row_of_entry = np.repeat(np.arange(self.n_rows), counts)

    def where(self, row_mask: np.ndarray) -> SparseBlock:
        entry_mask = row_mask[self._row_of_entry]
        return SparseBlock(
            self.d,
            self._values[entry_mask],
            self._indices[entry_mask],
            self._counts[row_mask],
        )

    @cached_property
    def _upper_triangle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Upper triangle of each outer product as (row, flat index, value), diagonal halved."""
        entries = np.arange(len(self._values))
        pair_counts = np.cumsum(self._counts)[self._row_of_entry] - entries
        first = np.repeat(entries, pair_counts)
        second = (
            first
            + np.arange(len(first))
            - (np.cumsum(pair_counts) - pair_counts)[first]
        )
        products = self._values[first] * self._values[second]
        products[first == second] /= 2
        flat_indices = self._indices[first] + np.intp(self.d) * self._indices[second]
        return self._row_of_entry[first], flat_indices, products

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.stack(
            [self.repeatable_scores(w.reshape(self.d, self.d)) for w in weights]
        )

    def repeatable_scores(self, matrix: np.ndarray) -> np.ndarray:
        rows, flat_indices, products = self._upper_triangle
        return (
            np.bincount(
                rows, products * (matrix + matrix.T).ravel()[flat_indices], self.n_rows
            )
            + 0.0
        )

    def outer_sums(self, row_weights: np.ndarray) -> np.ndarray:
        rows, flat_indices, products = self._upper_triangle
        upper = np.stack(
            [
                np.bincount(flat_indices, products * w[rows], self.d**2)
                for w in row_weights
            ]
        )
        upper = upper.reshape(-1, self.d, self.d)
        return (upper + upper.transpose(0, 2, 1)).reshape(len(row_weights), -1)

    def half_moments(self, row_weights: np.ndarray) -> list[np.ndarray]:
        return [self.outer_sums(row_weights[None, :])[0]] * 2

    def mean_squares(self) -> np.ndarray:
        return (
            np.bincount(self._row_of_entry, np.square(self._values), self.n_rows)
            / self.d
        )


Block = DenseBlock | SparseBlock


def block_from_arrays(d: int, arrays: tuple[np.ndarray, ...]) -> Block:
    """Build a dense or sparse block from the arrays yielded by ``split_into_blocks``."""
    return DenseBlock(d, *arrays) if len(arrays) == 1 else SparseBlock(d, *arrays)


def split_into_blocks(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, int, tuple[np.ndarray, ...]]]:
    """Split a column of valid vectors into blocks of bounded size, skipping nulls.

    Yields each block's row positions in the column, its vector length and its arrays.
    """
    is_sparse = pa.types.is_struct(vectors.type)
    lengths = (
        pc.struct_field(vectors, "dim") if is_sparse else pc.list_value_length(vectors)
    )
    lengths = lengths.fill_null(-1).to_numpy()
    for length in np.unique(lengths[lengths >= 0]).tolist():
        split = _split_sparse if is_sparse else _split_dense
        for positions, arrays in split(
            vectors, np.flatnonzero(lengths == length), length
        ):
            yield positions, length, arrays


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per vector."""
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def _split_dense(
    vectors: pa.Array, positions: np.ndarray, length: int
) -> Iterator[tuple]:
    matrix = as_matrix(
        vectors if len(positions) == len(vectors) else vectors.take(positions)
    )
    # Store low-dimensional rows column-major to match the order their products are computed in.
    layout = "F" if length <= NARROW_WIDTH * 2 else "C"
    for chunk in _chunk_positions(
        np.arange(len(positions)), np.full(len(positions), length)
    ):
        yield positions[chunk], (
            np.asarray(matrix[chunk[0] : chunk[-1] + 1], order=layout),
        )


def _split_sparse(
    vectors: pa.Array, positions: np.ndarray, length: int
) -> Iterator[tuple]:
    indices = pc.struct_field(vectors, "indices")
    vals = pc.struct_field(vectors, "vals")
    counts = pc.list_value_length(indices).fill_null(0).to_numpy().astype(np.intp)

    def take_entries(column: pa.Array, chunk: np.ndarray) -> np.ndarray:
        return column.take(chunk).flatten().to_numpy()

    is_low_density = counts[positions] <= length // 4
    sparse_positions = positions[is_low_density]
    dense_positions = positions[~is_low_density]
    for chunk in _chunk_positions(sparse_positions, counts[sparse_positions] ** 2):
        yield chunk, (
            take_entries(vals, chunk),
            take_entries(indices, chunk),
            counts[chunk],
        )
    for chunk in _chunk_positions(
        dense_positions, np.full(len(dense_positions), length)
    ):
        dense = np.zeros((len(chunk), length))
        rows = np.repeat(np.arange(len(chunk)), counts[chunk])
        dense[rows, take_entries(indices, chunk)] = take_entries(vals, chunk)
        yield chunk, (dense,)


def _chunk_positions(positions: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Split positions into consecutive chunks that roughly fit the block row and value limits."""
    if not len(positions):
        return []
    sizes = np.maximum(sizes, _VALUES_PER_BLOCK // _ROWS_PER_BLOCK)
    chunk_ids = (np.cumsum(sizes) - sizes) // _VALUES_PER_BLOCK
    return np.split(positions, np.flatnonzero(np.diff(chunk_ids)) + 1)
