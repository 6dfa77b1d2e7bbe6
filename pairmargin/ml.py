"""``pyspark.ml`` wrappers for the classifier, for use with ``Pipeline``, ``CrossValidator``, etc."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml import Model as Stage
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters, shared
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    format_string,
    lit,
    raise_error,
    when,
)

from pairmargin.frames import with_column_evaluated_once
from pairmargin.functions import checks
from pairmargin.functions.scores import dense_score, predicted_class
from pairmargin.functions.vectors import allowed_vector_lengths
from pairmargin.model import Model
from pairmargin.sources.models import load_classifier, save_model
from pairmargin.training.fit import fit
from pairmargin.training.settings import FitResult, TrainingSettings

_PARAM_TO_SETTING = {
    "solver": "solver",
    "maxIter": "max_iter",
    "regParam": "reg_param",
    "violatorDecay": "violator_decay",
    "gapTol": "gap_tol",
    "maxGap": "max_gap",
    "tol": "step_tol",
    "stepSize": "step_size",
    "miniBatchFraction": "batch_fraction",
    "seed": "seed",
}


class _MarginParams(
    shared.HasFeaturesCol,
    shared.HasLabelCol,
    shared.HasRawPredictionCol,
    shared.HasPredictionCol,
    shared.HasThreshold,
    shared.HasSolver,
    shared.HasMaxIter,
    shared.HasRegParam,
    shared.HasTol,
    shared.HasStepSize,
    shared.HasSeed,
):
    numFeatures = Param(
        Params._dummy(),
        "numFeatures",
        "length of one vector; rows of twice that length are pairs. -1 infers it from the rows.",
        TypeConverters.toInt,
    )
    threshold = Param(
        Params._dummy(),
        "threshold",
        "lowest raw score that predicts 1.",
        TypeConverters.toFloat,
    )
    negativeLabel = Param(
        Params._dummy(),
        "negativeLabel",
        "what is predicted below the threshold. A fit takes the commoner of its labels 0 and -1.",
        TypeConverters.toFloat,
    )
    violatorDecay = Param(
        Params._dummy(),
        "violatorDecay",
        "whether each margin violator also adds the weight matrix to the gradient.",
        TypeConverters.toBoolean,
    )
    gapTol = Param(
        Params._dummy(),
        "gapTol",
        "proven distance to the minimum objective at which lbfgs stops.",
        TypeConverters.toFloat,
    )
    maxGap = Param(
        Params._dummy(),
        "maxGap",
        "proven distance to the minimum objective beyond which a finished lbfgs run fails.",
        TypeConverters.toFloat,
    )
    miniBatchFraction = Param(
        Params._dummy(),
        "miniBatchFraction",
        "chance of each row to be drawn for a step of gd.",
        TypeConverters.toFloat,
    )

    def __init__(self) -> None:
        super().__init__()
        defaults = TrainingSettings()
        self._setDefault(
            numFeatures=-1,
            threshold=0.0,
            negativeLabel=-1.0,
            **{
                param: getattr(defaults, name)
                for param, name in _PARAM_TO_SETTING.items()
            },
        )

    def _features(self, dataset: DataFrame) -> Column:
        features = col(self.getFeaturesCol())
        if isinstance(dataset.select(features).schema[0].dataType, VectorUDT):
            return vector_to_array(features)
        return features.cast("array<double>")


def _value_or_raise(value: Column, is_valid: Column, error_message: Column) -> Column:
    return when(is_valid, value).otherwise(raise_error(error_message))


def _require_finite(features: Column) -> Column:
    return _value_or_raise(
        features, checks.all_finite(features), lit("features must be finite")
    )


class MarginClassifier(
    Estimator, _MarginParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the bilinear score ``u'Av + b`` on single vectors, packed pairs, or a mix of both.

    Features must be ML vectors or numeric arrays, and labels must be 1 and either 0 or -1. Invalid
    rows fail the fit; use ``operators.preparation.filter_valid_rows`` to drop them first. See
    ``TrainingSettings`` for the training parameters.
    """

    @keyword_only
    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    def setParams(self, **params: object) -> MarginClassifier:
        return self._set(**params)

    def setNumFeatures(self, value: int) -> MarginClassifier:
        return self._set(numFeatures=value)

    def setSolver(self, value: str) -> MarginClassifier:
        return self._set(solver=value)

    def setMaxIter(self, value: int) -> MarginClassifier:
        return self._set(maxIter=value)

    def setRegParam(self, value: float) -> MarginClassifier:
        return self._set(regParam=value)

    def setStepSize(self, value: float) -> MarginClassifier:
        return self._set(stepSize=value)

    def setViolatorDecay(self, value: bool) -> MarginClassifier:
        return self._set(violatorDecay=value)

    def _fit(self, dataset: DataFrame) -> MarginClassificationModel:
        label = col(self.getLabelCol())
        error_message = format_string(
            "labels must be 1, 0 or -1, not %s", label.cast("string")
        )
        signed_label = _value_or_raise(
            checks.signed_label(label), checks.is_class_label(label), error_message
        )
        train_df = dataset.select(
            signed_label, _require_finite(self._features(dataset))
        ).toDF("label", "features")
        settings = {
            name: self.getOrDefault(param) for param, name in _PARAM_TO_SETTING.items()
        }
        d = self.getOrDefault(self.numFeatures)
        fit_result = fit(train_df, TrainingSettings(**settings), d if d > 0 else None)
        stage = self._copyValues(
            MarginClassificationModel(fit_result.model, fit_result)
        )
        if self.isSet(self.negativeLabel):
            return stage
        n_zeros, n_minus_ones = dataset.agg(
            count_if(label == 0), count_if(label == -1)
        ).first()
        return stage._set(negativeLabel=0.0 if n_zeros > n_minus_ones else -1.0)


class MarginClassificationModel(
    Stage, _MarginParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds the raw score and predicted class (1 or ``negativeLabel``). Fails on invalid vectors.

    ``summary`` holds the training summary; it is not saved with the stage.
    """

    def __init__(
        self, model: Model | None = None, summary: FitResult | None = None
    ) -> None:
        super().__init__()
        self.model, self.summary = model, summary

    @property
    def coefficientMatrix(self) -> DenseMatrix:
        return DenseMatrix(self.model.d, self.model.d, self.model.weights)

    @property
    def intercept(self) -> float:
        return self.model.intercept

    def setThreshold(self, value: float) -> MarginClassificationModel:
        return self._set(threshold=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        d = self.model.d
        features = self._features(dataset)
        score_col = self.getRawPredictionCol()
        length = array_size(features)
        error_message = format_string(
            f"a row of length %s does not fit width {d}", length
        )
        valid_features = _value_or_raise(
            _require_finite(features),
            length.isin(*allowed_vector_lengths(d, pairs=True)),
            error_message,
        )
        validated_df = dataset.withColumn("_sound", valid_features)
        scored_df = with_column_evaluated_once(
            validated_df, score_col, dense_score(self.model, "_sound")
        ).drop("_sound")
        is_positive = predicted_class(col(score_col), self.getThreshold()) == 1
        prediction = when(is_positive, 1.0).otherwise(
            self.getOrDefault(self.negativeLabel)
        )
        return scored_df.withColumn(self.getPredictionCol(), prediction)

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    """Saves the stage's parameters along with a model folder that the batch jobs can also load."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.model, f"{path}/model")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> MarginClassificationModel:
        stage = super().load(path)
        stage.model = load_classifier(self.sparkSession, f"{path}/model").model
        return stage
