"""Model persistence: one model per directory, or many in a table.

A model directory holds a single Parquet record in a ``format=1`` partition. Saving overwrites only
that partition. During the overwrite, a backup of the new record is kept in a sibling ``spare-*``
partition, so a model remains available to concurrent readers and after an interrupted save.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    regexp_replace,
    substring,
    when,
)

from pairmargin.errors import ModelError
from pairmargin.frames import create_local_df, union_all
from pairmargin.functions.checks import all_finite, is_finite
from pairmargin.model import Classifier, Model, Scaler
from pairmargin.sources import folders
from pairmargin.sources.tables import STORED_MODELS
from pairmargin.sources.versions import VersionedTable

_FORMAT = "1"
_RECORD = (
    "d int, weights array<double>, intercept double, threshold double, "
    "scaler struct<means: array<double>, stds: array<double>, with_mean: boolean, "
    "with_std: boolean>, revision int"
)
_WEIGHTS_PER_PAGE = 2**13


class Revision(NamedTuple):
    """A classifier with a version number that increases each time it is replaced."""

    version: int
    classifier: Classifier


def is_valid_model(d: int | None = None) -> Column:
    """Return a predicate for rows with a complete, finite model, of dimension ``d`` if given."""
    dim = col("d").cast("bigint")
    is_valid = (
        (dim >= 1 if d is None else dim == d)
        & (array_size("weights") == dim * dim)
        & all_finite(col("weights"))
        & is_finite(col("intercept"))
    )
    return is_valid.eqNullSafe(True)


def _get_single_record(df: DataFrame, description: str) -> Row:
    records = df.take(2)
    if len(records) != 1:
        raise ModelError(f"{description} is {'not unique' if records else 'missing'}")
    return records[0]


def _record_to_model(record: Row, description: str, d: int | None = None) -> Model:
    try:
        model = Model(record.weights, record.intercept)
    except ModelError as error:
        raise ModelError(f"{description} is damaged: {error}") from None
    if record.d != model.d:
        raise ModelError(
            f"{description} is damaged: {model.weights.size} weights for width {record.d}"
        )
    if d not in (None, model.d):
        raise ModelError(f"{description} has width {model.d}, not {d}")
    return model


def get_model_by_name(models: DataFrame, name: str, d: int | None = None) -> Model:
    """Look up a model by name. Raise if missing, duplicated, corrupt or not of dimension ``d``."""
    description = f"model {name!r}"
    return _record_to_model(
        _get_single_record(models.where(col("model_name") == name), description),
        description,
        d,
    )


def evaluate_all_models(
    models: DataFrame, d: int, evaluate: Callable[[dict[str, Model]], DataFrame]
) -> DataFrame:
    """Apply ``evaluate`` to bounded pages of valid ``d``-dimensional models; union the results."""
    page_size = max(1, _WEIGHTS_PER_PAGE // d**2)
    remaining_df = valid_df = models.where(is_valid_model(d))
    result_dfs = []
    while True:
        records = remaining_df.orderBy("model_name").take(page_size + 1)
        page = {
            r.model_name: Model(r.weights, r.intercept) for r in records[:page_size]
        }
        if len(records) <= page_size:
            return union_all([*result_dfs, evaluate(page)])
        result_dfs.append(folders.materialize(evaluate(page)))
        remaining_df = valid_df.where(col("model_name") >= records[-1].model_name)


def save_models(records_df: DataFrame, path: str, *partition_columns: str) -> None:
    """Save records in bulk, each to its model directory ``<path>/<column>=<value>``."""
    spark = records_df.sparkSession
    backup_partition = f"spare-{time.time_ns()}-{uuid.uuid4().hex}"
    # Partition overwrite is not atomic: Spark deletes the old directory, then moves the new one in.
    for partition in (
        (backup_partition, _FORMAT) if folders.exists(spark, path) else (_FORMAT,)
    ):
        writer = records_df.withColumn("format", lit(partition)).write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            path, mode="overwrite", partitionBy=[*partition_columns, "format"]
        )
    backup_glob = f"{folders.escape_glob(path)}/{'*/' * len(partition_columns)}format={backup_partition}"
    for backup_path in folders.glob_paths(spark, backup_glob):
        folders.remove_own(spark, backup_path)


def save_classifier(spark: SparkSession, classifier: Classifier, path: str) -> None:
    """Save a model with its scaler and threshold, overwriting any existing model at ``path``."""
    try:
        previous_version = load_revision(spark, path).version
    except ModelError:
        previous_version = 0
    record = {
        **classifier.model.as_record(),
        "threshold": classifier.threshold,
        "scaler": classifier.scaler and asdict(classifier.scaler),
        "revision": previous_version + 1,
    }
    save_models(create_local_df(spark, [record], _RECORD), path)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model as a classifier with no scaler and a decision threshold of zero."""
    save_classifier(spark, Classifier(model), path)


def _iter_candidate_paths(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the partition paths that may hold the model in priority order, listing them lazily.

    A concurrent save can delete the primary record or its backup, but never both at once.
    """
    for partition_glob in (_FORMAT, "spare-*", _FORMAT):
        yield from reversed(
            folders.glob_paths(
                spark, f"{folders.escape_glob(path)}/format={partition_glob}"
            )
        )


def has_model(spark: SparkSession, path: str) -> bool:
    return any(_iter_candidate_paths(spark, path))


def load_revision(spark: SparkSession, path: str) -> Revision:
    """Load a classifier and its version (save count). Raise if it is missing or corrupt."""
    description = f"the model in {path}"
    last_error = None
    for candidate_path in _iter_candidate_paths(spark, path):
        try:
            record = _get_single_record(
                folders.read_table(spark, candidate_path, _RECORD), description
            )
        except (ModelError, PySparkException, Py4JJavaError) as error:
            last_error = error
            continue
        scaler = Scaler(**record.scaler.asDict()) if record.scaler else None
        classifier = Classifier(
            _record_to_model(record, description), scaler, record.threshold or 0.0
        )
        return Revision(record.revision or 1, classifier)
    raise ModelError(
        f"{description} is {'unreadable' if last_error else 'missing'}"
    ) from last_error


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the classifier from a model directory. Raise if it is missing or corrupt."""
    return load_revision(spark, path).classifier


def _folder_name() -> Column:
    """Sanitize the model name and append a hash for uniqueness on case-insensitive file systems."""
    name = col("model_name")
    sanitized_name = substring(regexp_replace(name, "[^A-Za-z0-9_]", "_"), 1, 64)
    return concat_ws("-", sanitized_name, md5(name))


def export_models(models: DataFrame, root: str) -> DataFrame:
    """Export every valid model in a table to its own model directory in a single job.

    Returns one row per model with its ``status``. Rows for saved models also include the
    ``folder`` and the values read back from it.
    """
    spark = models.sparkSession
    valid_df = models.where(is_valid_model()).withColumn("model", _folder_name())
    save_models(valid_df, root, "model")
    stored_df = folders.read_table(
        spark, root, f"{STORED_MODELS.schema}, model string, format string"
    )
    saved_df = stored_df.where(col("format") == _FORMAT).select(
        "model_name",
        lit("saved").alias("status"),
        "d",
        "weights",
        "intercept",
        concat(lit(f"{root}/model="), "model").alias("folder"),
    )
    status = when(is_valid_model(), "saved").otherwise("refused")
    status_df = models.select("model_name", status.alias("status"))
    return status_df.join(saved_df, ["model_name", "status"], "left")


class ModelRegistry:
    """A versioned model table. Each update writes a full snapshot, so concurrent reads are safe."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._versions = VersionedTable(spark, path, STORED_MODELS.schema)

    def version(self) -> int | None:
        """Return the current version, or ``None`` if nothing has been published."""
        return self._versions.latest()

    def models(self, version: int | None = None) -> DataFrame:
        return self._versions.read(self.version() if version is None else version)

    def revision(self, name: str) -> Revision:
        """Return a model's latest version as a classifier with no scaler and a zero threshold."""
        version = self.version()
        return Revision(
            version, Classifier(get_model_by_name(self.models(version), name))
        )

    def create(self, models: DataFrame) -> None:
        """Initialize the registry from a model table, unless it already has a version."""
        if self.version() is None:
            self._versions.write(models)

    def publish(self, name: str, model: Model) -> int:
        """Upsert a model by name and return the new registry version."""
        record = {"model_name": name, **model.as_record()}
        other_models_df = self.models().where(col("model_name") != name)
        return self._versions.write(
            other_models_df.unionByName(
                create_local_df(self.spark, [record], STORED_MODELS.schema)
            )
        )
