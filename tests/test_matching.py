from functools import partial

import numpy as np
import pytest

from pairmargin import Model
from pairmargin.operators import matching, search
from pairmargin.queries import fragments as sql
from pairmargin.queries import inputs, scoring
from tests import brute
from tests.compare import assert_matches_sql, assert_same_rows, run_sql

D = 16
MODEL = Model.from_matrix(
    np.eye(D) + 0.3 * np.random.default_rng(0).normal(size=(D, D)), -0.5
)


def entities(spark, vectors: np.ndarray, block_ids=None):
    rows = zip(range(len(vectors)), block_ids or [0] * len(vectors), vectors.tolist())
    return spark.createDataFrame(
        rows, "entity_id bigint, block_id bigint, features array<double>"
    )


@pytest.mark.parametrize("tile_rows", [13, 8192])
def test_top_matches_in_blocks_are_exact_with_duplicate_and_zero_vectors(
    spark, monkeypatch, tile_rows
):
    monkeypatch.setattr(matching, "TILE_ROWS", tile_rows)
    vectors = np.random.default_rng(1).normal(size=(150, D))
    vectors[10::3], vectors[11::20] = 2 * vectors[0], 0
    block_ids = [7, 8, 8, None, None, *[1] * 100, *[2] * 45]
    expected = []
    for block_id in (1, 2, 7, 8):
        ids = np.flatnonzero(np.equal(block_ids, block_id))
        expected += brute.exact_top_matches(ids, vectors[ids], MODEL, 5)
    matches_df = matching.top_matches_in_blocks(
        entities(spark, vectors, block_ids), MODEL, 5
    )
    assert_same_rows(matches_df.collect(), expected)


def clustered(random, n: int) -> np.ndarray:
    return random.normal(size=(30, D))[random.integers(30, size=n)] + random.normal(
        0, 0.3, (n, D)
    )


VECTOR_DISTRIBUTIONS = {
    "clustered": clustered,
    "formless": lambda random, n: random.normal(size=(n, D)),
    "uneven lengths": lambda random, n: clustered(random, n)
    * random.lognormal(size=(n, 1)),
    "many copies": lambda random, n: clustered(random, n)[
        np.arange(n) * (np.arange(n) % 3 > 0)
    ],
    "all equal": lambda random, n: np.ones((n, D)),
}


def assert_recall_at_least_90_pct(
    matches_df, ids, vectors: np.ndarray, model: Model
) -> None:
    n, k = len(ids), min(10, len(ids) - 1)
    matches = sorted(matches_df.collect())
    left, ranks, right, scores = (
        np.reshape(column, (n, k)) for column in zip(*matches)
    )
    left = np.searchsorted(ids, left)
    right = np.searchsorted(ids, right)

    exact_scores = vectors @ model.matrix @ vectors.T + model.intercept
    np.fill_diagonal(exact_scores, -np.inf)
    assert (left.T == np.arange(n)).all() and (ranks == np.arange(1, k + 1)).all()
    assert (np.diff(np.sort(right)) > 0).all() and (np.diff(scores) <= 0).all()
    np.testing.assert_allclose(scores, exact_scores[left, right], atol=1e-9)
    assert np.mean(scores >= np.sort(exact_scores)[:, [-k]] - 1e-9) >= 0.9


@pytest.mark.parametrize(
    "layout, n", [*((layout, 1500) for layout in VECTOR_DISTRIBUTIONS), ("formless", 2)]
)
def test_approx_search_reaches_90_pct_recall(spark, layout, n):
    vectors = VECTOR_DISTRIBUTIONS[layout](np.random.default_rng(2), n)
    matches_df = search.find_approx_top_matches(entities(spark, vectors), MODEL, 10)
    assert_recall_at_least_90_pct(matches_df, np.arange(n), vectors, MODEL)


def test_approx_top_matches_query_reaches_90_pct_recall(spark, tables):
    _, rows = run_sql(
        tables, f"SELECT entity_id, x FROM {sql.ENTITIES} ORDER BY entity_id"
    )
    model = inputs.load_stored_model(spark, tables, "wide_live", 64)
    matches_df = scoring.approx_top_matches(spark, tables)
    assert_recall_at_least_90_pct(matches_df, *map(np.array, zip(*rows)), model)


def test_single_entity_has_no_matches(spark):
    assert (
        search.find_approx_top_matches(
            entities(spark, np.ones((1, D))), MODEL, 10
        ).collect()
        == []
    )


@pytest.mark.parametrize("layout, most", [("clustered", 0.1), ("formless", 0.35)])
def test_fraction_of_pairs_scored_decreases_with_table_size(spark, layout, most):
    scored_fractions = []
    for n in (1_000, 16_000):
        entities_df = entities(
            spark, VECTOR_DISTRIBUTIONS[layout](np.random.default_rng(2), n)
        )
        pairs_scored = spark.sparkContext.accumulator(0)
        assert (
            search.find_approx_top_matches(
                entities_df, MODEL, 10, pairs_scored=pairs_scored
            ).count()
            == 10 * n
        )
        scored_fractions.append(pairs_scored.value / n**2)
    assert 0 < scored_fractions[1] < min(most, 0.6 * scored_fractions[0])


def test_shuffled_row_count_scales_linearly_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(matching, "TILE_ROWS", 1024)
    shuffled_row_counts = []

    def count_output_rows(func):
        def wrapper(*args):
            df = func(*args)
            shuffled_row_counts[-1] += df.count()
            return df

        return wrapper

    for name in ("_in_tiles", "over_tiles"):
        monkeypatch.setattr(matching, name, count_output_rows(getattr(matching, name)))
    for n in (20_000, 80_000):
        shuffled_row_counts.append(0)
        vectors = VECTOR_DISTRIBUTIONS["formless"](np.random.default_rng(2), n)
        search.find_approx_top_matches(entities(spark, vectors), MODEL, 10)
    assert 0 < shuffled_row_counts[1] < 4.4 * shuffled_row_counts[0]


@pytest.mark.parametrize("layout", ["formless", "many copies", "all equal"])
def test_approx_search_maintains_recall_with_many_large_cells_per_region(
    spark, monkeypatch, layout
):
    monkeypatch.setattr(search, "_LEAST_REGIONS", 3)
    monkeypatch.setattr(matching, "TILE_ROWS", 100)
    vectors = VECTOR_DISTRIBUTIONS[layout](np.random.default_rng(2), 1500)
    matches_df = search.find_approx_top_matches(entities(spark, vectors), MODEL, 10)
    assert_recall_at_least_90_pct(matches_df, np.arange(1500), vectors, MODEL)


@pytest.mark.parametrize("n", [1, 4, 150])
def test_chunked_top_matches_equal_full_tile_result(monkeypatch, n):
    monkeypatch.setattr(matching, "TILE_ROWS", 13)
    vectors = np.random.default_rng(1).normal(size=(n, D))
    vectors[10::3], vectors[11::20] = 2 * vectors[0], 0
    tile = matching.Entities(np.arange(n), vectors)
    match_fn = partial(
        matching.best_in_tile, matrix=MODEL.matrix, intercept=MODEL.intercept, top=5
    )

    def split_candidates(query_vectors: np.ndarray, candidate_vectors: np.ndarray):
        return ((tile.ids, chunk) for chunk in np.split(tile.ids, [2, 12, 90]))

    assert matching._top_matches_in_parts(
        tile, tile, split_candidates, match_fn, 5
    ) == match_fn(tile, tile)


def test_entity_resolution_is_independent_of_tile_size(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(matching, "TILE_ROWS", 7)
    result_df = scoring.resolve_entities(spark, awkward_tables)
    reference_sql = scoring.RESOLVE_ENTITIES_SQL
    assert_matches_sql(
        result_df.columns, result_df.collect(), awkward_tables, reference_sql
    )
