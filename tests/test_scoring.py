from math import nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairmargin import Classifier, Model, Scaler
from pairmargin.frames import create_local_df
from pairmargin.functions.scores import predicted_class
from pairmargin.operators import scoring
from tests import awkward
from tests.brute import Examples


def random_model(d: int, seed: int = 0) -> Model:
    return Model.from_params(np.random.default_rng(seed).normal(size=d * d + 1))


def collect_column(df, column: str, *order_by: str) -> list:
    return [row[column] for row in df.orderBy(*order_by, "id").collect()]


@pytest.mark.parametrize("d", [2, 8, 9])
@pytest.mark.parametrize("pairs", [False, True])
def test_all_scoring_methods_match_reference(spark, d, pairs):
    examples = Examples.random(40, d, pairs)
    df = examples.frame(spark)
    models = [random_model(d, seed) for seed in range(3)]
    expected = np.array([examples.scores(model) for model in models])

    assert collect_column(scoring.with_score(df, models[0]), "score") == pytest.approx(
        expected[0]
    )
    all_scores_df = scoring.score_with_all_models(df, models, d)
    assert collect_column(all_scores_df, "score", "model_no") == pytest.approx(
        expected.ravel()
    )
    best_model_df = scoring.with_best_model(df, [*models, *models])
    assert collect_column(best_model_df, "model_no") == expected.argmax(axis=0).tolist()

    records = [{"key": key, **model.as_record()} for key, model in enumerate(models)]
    models_df = create_local_df(
        spark, records, "key bigint, weights array<double>, intercept double"
    )
    keyed_scores_df = scoring.score_by_key(
        df.withColumn("key", col("id") % 3), models_df, "key", d
    )
    assert collect_column(keyed_scores_df, "score") == pytest.approx(
        [expected[i % 3, i] for i in range(40)]
    )


def test_identical_wide_vectors_get_identical_scores(spark):
    examples = Examples.random(3, 64).where(np.arange(1001) % 3)
    scored_df = scoring.with_score(
        examples.frame(spark, partitions=7), random_model(64)
    )
    assert scored_df.select("score").distinct().count() == 3


def test_vector_its_negation_and_self_pair_get_same_score(spark):
    x = [0.3, -1.7, 2.9]
    rows = [(x,), ([-value for value in x],), (x + x,)]
    df = spark.createDataFrame(rows, "features array<double>")
    assert (
        scoring.with_score(df, random_model(3)).select("score").distinct().count() == 1
    )


@pytest.mark.parametrize("d", [3, 10])
def test_classify_scales_valid_rows_and_reports_reason_for_invalid_rows(spark, d):
    scaler = Scaler((1.0,) * d, (2.0,) * d, with_mean=True, with_std=True)
    classifier = Classifier(Model.from_matrix(np.eye(d), 0), scaler, threshold=d)
    vectors = [[3.0] * d, [3.0] * d + [-1.0] * d, *awkward.make_invalid_vectors(d)]
    df = spark.createDataFrame(enumerate(vectors), "id int, features array<double>")
    classified = (
        scoring.classify(df, classifier).orderBy("id").drop("id", "features").collect()
    )
    assert classified[:2] == [(None, d, 1.0), (None, -d, -1.0)]
    reasons = ["no_features"] + ["bad_length"] * 3 + ["bad_value"] * 4
    assert classified[2:] == [(reason, None, None) for reason in reasons]


def test_nan_score_predicts_negative_class(spark):
    df = spark.createDataFrame(
        enumerate([-0.0, -1e-300, nan, None]), "id int, score double"
    )
    predictions_df = df.withColumn("class", predicted_class(col("score")))
    assert collect_column(predictions_df, "class") == [1.0, -1.0, -1.0, None]


def test_term_contributions_and_intercept_sum_to_score(spark):
    examples = Examples.random(10, 4)
    model = random_model(4)
    terms_df = scoring.get_top_score_terms(examples.frame(spark), model, "id", top=10)
    totals_df = terms_df.groupBy("id").agg(
        (F.sum("contribution") + model.intercept).alias("score")
    )
    assert collect_column(totals_df, "score") == pytest.approx(examples.scores(model))
