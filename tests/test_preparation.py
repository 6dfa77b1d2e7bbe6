import math

import numpy as np
import pytest
from pyspark.sql.functions import col, concat

from pairmargin.functions.vectors import apply_scaler
from pairmargin.operators import preparation, scaling
from pairmargin.sources import synthetic, text
from tests import awkward


def ids(frame) -> set[int]:
    return {row.id for row in frame.collect()}


def test_split_is_disjoint_complete_and_determined_by_key_and_seed(spark):
    train_ids, test_ids = map(ids, preparation.split(spark.range(10_000), "id"))
    assert not train_ids & test_ids and len(train_ids | test_ids) == 10_000
    assert len(train_ids) == pytest.approx(7000, abs=250)
    subset_df = spark.range(0, 10_000, 3).repartition(5)
    assert ids(preparation.split(subset_df, "id")[0]) == train_ids & set(
        range(0, 10_000, 3)
    )
    reseeded_ids = ids(preparation.split(spark.range(10_000), "id", seed=1)[0])
    assert len(reseeded_ids & train_ids) == pytest.approx(4900, abs=250)


@pytest.mark.parametrize("share", [0, 1])
def test_split_allows_empty_train_or_test_set(spark, share):
    train_df, test_df = preparation.split(spark.range(100), "id", share)
    assert (train_df.count(), test_df.count()) == (100 * share, 100 - 100 * share)


@pytest.mark.parametrize(
    "with_mean, with_std, expected",
    [
        (False, False, [1, 7]),
        (False, True, [0.3779644730, 0]),
        (True, False, [-2, 0]),
        (True, True, [-0.7559289460, 0]),
    ],
)
def test_scaler(spark, with_mean, with_std, expected):
    df = spark.createDataFrame(
        [([x, 7.0],) for x in (1.0, 2.0, 6.0)], "features array<double>"
    )
    scaler = scaling.fit_scaler(df, 2, with_mean, with_std)
    assert scaler.means == (3, 7) and scaler.stds == (pytest.approx(math.sqrt(7)), 0)
    pair = concat("features", "features")
    first_row = df.select(
        apply_scaler(col("features"), scaler), apply_scaler(pair, scaler)
    ).first()
    assert first_row == (pytest.approx(expected), pytest.approx(expected * 2))


def test_scaler_std_is_stable_under_large_offset(spark):
    df = spark.range(1000).selectExpr("array(double(id % 7), id % 7 + 1e9) AS features")
    base_std, shifted_std = scaling.fit_scaler(df, 2).stds
    assert shifted_std == pytest.approx(base_std, rel=1e-6)


def test_parse_lines_assigns_first_matching_status(spark):
    indexed_lines = [(i, line) for i, (line, _) in enumerate(awkward.LINES)]
    lines_df = spark.createDataFrame(indexed_lines, "id int, raw_line string")
    parsed = {row.id: row for row in text.parse_lines(lines_df, 5).collect()}
    expected = {i: status for i, (_, status) in enumerate(awkward.LINES) if status}
    assert {i: row.status for i, row in parsed.items()} == expected
    assert (parsed[0].label, parsed[0].features) == (1.0, [0.5, -2.0, 0.3, 0.25, 7.0])
    assert (parsed[2].label, parsed[2].features) == (-1.0, [0.0, 0.0, 1.0, 0.0, 0.0])


def poisson_cdf(mean: float):
    pmf = [math.exp(-mean) * mean**count / math.factorial(count) for count in range(40)]
    return lambda x: np.cumsum(pmf)[x.astype(int)]


@pytest.mark.parametrize(
    "generate, distributions",
    [
        (
            synthetic.single_vectors,
            (lambda x: 1 - (1 - x) ** 3, lambda x: 1 - np.exp(-x / 2)),
        ),
        (synthetic.vector_pairs, (poisson_cdf(2), poisson_cdf(1))),
    ],
)
def test_synthetic_classes_match_expected_distributions(spark, generate, distributions):
    n_per_class = 10_000
    rows = sorted(generate(spark, 2 * n_per_class + 1).collect())
    assert [row[:2] for row in rows] == [
        (i, 1 if i < n_per_class else -1) for i in range(2 * n_per_class)
    ]
    features = np.array([row.features for row in rows])
    assert features.min() >= 0 and np.array_equal(features[:, :5], features[:, -5:])
    for samples, cdf in zip(np.split(features[:, :5], 2), distributions):
        assert np.abs(np.corrcoef(samples.T) - np.eye(5)).max() < 4 / math.sqrt(
            n_per_class
        )
        for values in np.sort(samples.T):
            empirical_cdf = values.searchsorted(values, "right") / n_per_class
            assert np.abs(empirical_cdf - cdf(values)).max() < 2 / math.sqrt(
                n_per_class
            )


def test_synthetic_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    baseline = synthetic.single_vectors(spark, 100).collect()
    monkeypatch.setattr(synthetic, "_VALUES_PER_PARTITION", 20)
    assert synthetic.single_vectors(spark, 100).collect() == baseline
    assert synthetic.single_vectors(spark, 100, seed=1).collect() != baseline
