from math import inf, nan

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import TrainValidationSplit

from pairmargin import Model
from pairmargin.ml import MarginClassificationModel, MarginClassifier
from tests.brute import Examples

ROW_SCHEMA = "label double, features array<double>"


def test_setters_configure_training_and_zero_label_is_negative_class(spark):
    examples = Examples.random(60, 2, pairs=True)
    df = examples.frame(spark).selectExpr("int(label > 0) AS label", "features")
    estimator = (
        MarginClassifier().setSolver("gd").setNumFeatures(2).setViolatorDecay(True)
    )
    model = estimator.setMaxIter(5).setStepSize(0.3).setRegParam(0.2).fit(df)
    expected = examples.descend(5, 0.3, True, reg=0.2)
    assert [*model.coefficientMatrix.values, model.intercept] == pytest.approx(expected)
    assert model.summary.n_iterations == 5


def test_num_features_is_inferred_on_each_fit(spark):
    estimator = MarginClassifier(maxIter=1, maxGap=inf)
    for d in (2, 3):
        assert estimator.fit(Examples.random(20, d).frame(spark)).model.d == d


def test_pipeline_save_load_round_trip_preserves_predictions(spark, tmp_path):
    df = (
        Examples.random(200, 3)
        .frame(spark)
        .withColumn("raw", array_to_vector("features"))
    )
    scaler = StandardScaler(inputCol="raw", outputCol="scaled")
    stages = [scaler, MarginClassifier(featuresCol="scaled", threshold=0.25)]
    Pipeline(stages=stages).save(f"{tmp_path}/unfitted")
    pipeline_model = Pipeline.load(f"{tmp_path}/unfitted").fit(df)
    pipeline_model.save(f"{tmp_path}/fitted")
    before, after = (
        sorted(
            model.transform(df).select("id", "rawPrediction", "prediction").collect()
        )
        for model in (pipeline_model, PipelineModel.load(f"{tmp_path}/fitted"))
    )
    assert before == after
    assert all(
        row.prediction == (1 if row.rawPrediction >= 0.25 else -1) for row in after
    )


@pytest.mark.parametrize("negative", [0.0, -1.0])
def test_predictions_use_input_label_encoding_before_and_after_reload(
    spark, tmp_path, negative
):
    examples = Examples.random(200, 2)
    df = examples.frame(spark).replace(-1.0, negative, "label")
    fitted_model = MarginClassifier().fit(df)
    fitted_model.save(f"{tmp_path}/stage")
    accuracy = ((examples.scores(fitted_model.model) >= 0) == (examples.y > 0)).mean()
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    for model in (fitted_model, MarginClassificationModel.load(f"{tmp_path}/stage")):
        assert evaluator.evaluate(model.transform(df)) == pytest.approx(accuracy)


def test_estimator_supports_train_validation_split(spark):
    estimator = MarginClassifier(maxGap=inf)
    tuner = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=[{estimator.maxIter: 0}, {estimator.maxIter: 5}],
        evaluator=BinaryClassificationEvaluator(),
        seed=0,
    )
    untrained_auroc, trained_auroc = tuner.fit(
        Examples.random(400, 2).frame(spark)
    ).validationMetrics
    assert untrained_auroc == 0.5 and trained_auroc > 0.85


@pytest.mark.parametrize(
    "row, problem",
    [((2.0, [1.0]), "labels"), ((None, [1.0]), "labels"), ((1.0, [nan]), "finite")],
)
def test_fit_raises_on_invalid_row(spark, row, problem):
    with pytest.raises(Exception, match=problem):
        MarginClassifier().fit(spark.createDataFrame([row], ROW_SCHEMA))


@pytest.mark.parametrize(
    "features, problem", [([1.0] * 3, "length 3"), ([1.0, None], "finite")]
)
def test_transform_raises_on_invalid_row(spark, features, problem):
    model = MarginClassificationModel(Model.zeros(2))
    with pytest.raises(Exception, match=problem):
        model.transform(spark.createDataFrame([(1.0, features)], ROW_SCHEMA)).collect()
