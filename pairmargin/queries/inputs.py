"""Input loaders and settings shared by the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmargin.model import Model
from pairmargin.operators.curves import with_outcome
from pairmargin.operators.preparation import filter_valid_vectors, filter_valid_rows
from pairmargin.sources import tables
from pairmargin.sources.folders import new_temp_path
from pairmargin.sources.models import get_model_by_name, save_model
from pairmargin.training.settings import TrainingSettings

WIDTH = 5
READING_WIDTH = len(tables.READINGS.feature_columns)
ENTITY_WIDTH = 64
SPARSE_WIDTH = 256

# Gradient descent with violator decay and early stopping disabled.
GD_DECAY_SETTINGS = TrainingSettings(solver="gd", violator_decay=True, step_tol=0.0)


def load_stored_model(
    spark: SparkSession, folder: str, model_name: str, d: int = WIDTH
) -> Model:
    return get_model_by_name(tables.STORED_MODELS.load(spark, folder), model_name, d)


def export_stored_model(spark: SparkSession, folder: str, model_name: str) -> str:
    """Export a stored model to its own directory for serving jobs to load, and return the path."""
    model_path = new_temp_path(spark, model_name)
    save_model(spark, load_stored_model(spark, folder, model_name), model_path)
    return model_path


def load_valid_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_vectors(tables.LABELED_VECTORS.load(spark, folder), WIDTH)


def load_valid_labeled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_rows(tables.LABELED_VECTORS.load(spark, folder), WIDTH)


def load_valid_labeled_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_rows(
        tables.LABELED_PAIRS.load(spark, folder), WIDTH, pairs=True
    )


def load_valid_entities(spark: SparkSession, folder: str) -> DataFrame:
    return filter_valid_vectors(tables.ENTITY_VECTORS.load(spark, folder), ENTITY_WIDTH)


def load_labeled_scores(spark: SparkSession, folder: str) -> DataFrame:
    return with_outcome(tables.SCORE_LOG.load(spark, folder))
