from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairmargin import (
    Classifier,
    Model,
    ModelError,
    Scaler,
    SettingsError,
    TrainingSettings,
)
from pairmargin.functions.blocks import split_into_blocks, block_from_arrays
from tests import awkward


def test_weights_are_stored_in_column_major_order():
    model = Model([1, 2, 3, 4], -1)
    assert model.matrix.tolist() == [[1, 3], [2, 4]]
    assert model.transposed().weights.tolist() == [1, 3, 2, 4]
    assert model.without_feature(0).weights.tolist() == [0, 0, 0, 4]
    assert model.penalty(0.1) == pytest.approx(1.5)


@pytest.mark.parametrize(
    "weights, intercept",
    [
        ([], 0),
        ([1, 2, 3], 0),
        (np.eye(2), 0),
        ([None], 0),
        ([inf], 0),
        ([1], nan),
        (None, None),
    ],
)
def test_model_rejects_invalid_weights_or_intercept(weights, intercept):
    with pytest.raises(ModelError):
        Model(weights, intercept)


def test_classifier_rejects_scaler_dimension_mismatch():
    with pytest.raises(ModelError, match="width"):
        Classifier(Model.zeros(2), Scaler((0.0,), (1.0,)))


@pytest.mark.parametrize(
    "wrong",
    [
        {"solver": "newton"},
        {"max_iter": -1},
        {"reg_param": nan},
        {"step_size": 0},
        {"batch_fraction": 0.5},
        {"solver": "gd", "batch_fraction": 0},
    ],
)
def test_training_settings_reject_invalid_values(wrong):
    with pytest.raises(SettingsError):
        TrainingSettings(**wrong)


def assert_blocks_equal_outer_products(
    vectors: pa.Array, outer_products: np.ndarray, d: int
) -> None:
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(2, d * d))
    row_weights = rng.integers(0, 3, (2, len(outer_products))) / 2
    scores = np.zeros(row_weights.shape)
    deterministic_scores = np.zeros(len(outer_products))
    sums = np.zeros((2, d * d))
    for row_indices, _, arrays in split_into_blocks(vectors):
        block = block_from_arrays(d, arrays)
        scores[:, row_indices] = block.scores(weights)
        deterministic_scores[row_indices] = block.repeatable_scores(
            Model(weights[0], 0).matrix
        )
        sums += block.outer_sums(row_weights[:, row_indices])
    np.testing.assert_allclose(scores, weights @ outer_products.T, atol=1e-9)
    np.testing.assert_allclose(deterministic_scores, scores[0], atol=1e-9)
    np.testing.assert_allclose(sums, row_weights @ outer_products, atol=1e-9)


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.integers(1, 12),
    st.lists(st.sampled_from([0, 1, 2]), min_size=1),
    st.integers(1, 200),
)
def test_dense_blocks_handle_single_vectors_pairs_and_nulls(
    d, vectors_per_row, repeats
):
    rng = np.random.default_rng(1)
    rows = [rng.normal(size=n * d) if n else None for n in vectors_per_row * repeats]
    outer_products = [
        np.zeros(d * d) if x is None else np.outer(x[-d:], x[:d]).ravel() for x in rows
    ]
    assert_blocks_equal_outer_products(
        pa.array(rows, pa.list_(pa.float64())), np.array(outer_products), d
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.sets(st.integers(0, 19)), min_size=1))
def test_sparse_blocks_handle_varying_density_and_empty_rows(index_sets):
    dense = np.zeros((len(index_sets), 20))
    rows = []
    for x, indices in zip(dense, map(sorted, index_sets)):
        x[indices] = np.random.default_rng(len(rows)).normal(size=len(indices))
        rows.append({"dim": 20, "indices": indices, "vals": x[indices]})
    arrow_type = awkward.COLUMNS["sparse_vectors"]["features"]
    outer_products = np.array([np.outer(x, x).ravel() for x in dense])
    assert_blocks_equal_outer_products(pa.array(rows, arrow_type), outer_products, 20)
