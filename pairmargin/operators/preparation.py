"""Prepare data for training: validation, pair unpacking and train/test splitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from pairmargin.frames import union_all
from pairmargin.functions import checks, draws, vectors


def is_sparse(df: DataFrame) -> bool:
    return isinstance(df.schema["features"].dataType, StructType)


def coerce_features(
    df: DataFrame, d: int, pairs: bool = False, dense: bool = False
) -> DataFrame:
    """Convert ``features`` (numeric arrays, sparse structs or Spark vectors) to a model input type.

    Spark vectors become sparse structs. Sparse structs are densified only if ``dense`` is set, as
    scaling requires, or if they may be packed pairs.
    """
    features = col("features")
    if isinstance(df.schema["features"].dataType, VectorUDT):
        df = df.withColumn("features", vectors.sparse_from_spark(features))
    if not is_sparse(df):
        return df.withColumn("features", features.cast("array<double>"))
    dense_features = vectors.dense_from_sparse(
        features, vectors.allowed_vector_lengths(d, pairs)
    )
    return df.withColumn("features", dense_features) if pairs or dense else df


def features_error(df: DataFrame, d: int, pairs: bool = False) -> Column:
    """Return the validation error of dense or sparse ``features`` for dimension ``d``, or null."""
    if is_sparse(df):
        return checks.sparse_error(col("features"), d)
    return checks.vector_error(
        col("features"), vectors.allowed_vector_lengths(d, pairs)
    )


def filter_valid_vectors(df: DataFrame, d: int, pairs: bool = False) -> DataFrame:
    """Keep rows whose dense or sparse ``features`` are valid for a model of dimension ``d``."""
    if is_sparse(df):
        return df.where(checks.is_valid_sparse(col("features"), d))
    return df.where(
        checks.is_valid_vector(
            col("features"), vectors.allowed_vector_lengths(d, pairs)
        )
    )


def labelled(df: DataFrame) -> DataFrame:
    """Keep rows with a valid class ``label`` and normalize it to 1.0 or -1.0."""
    label = col("label")
    return df.where(checks.is_class_label(label)).withColumn(
        "label", checks.signed_label(label)
    )


def filter_valid_rows(df: DataFrame, d: int, pairs: bool = False) -> DataFrame:
    """Keep rows whose features and label are valid for training or evaluation."""
    return labelled(filter_valid_vectors(df, d, pairs))


def with_status(df: DataFrame, d: int, pairs: bool = False) -> DataFrame:
    """Add ``status``: ``ok`` or the first validation error, checking features before the label."""
    status = coalesce(
        features_error(df, d, pairs), checks.label_error(col("label")), lit("ok")
    )
    return df.withColumn("status", status)


def summarize_statuses(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the count and fraction of rows with each ``status`` in each group."""
    counts = df.groupBy(*group_cols, "status").agg(count("*").alias("n_rows"))
    group_total = F.sum("n_rows").over(Window.partitionBy(*group_cols))
    return counts.withColumn("share", col("n_rows") / group_total)


def unpack_pairs(df: DataFrame, d: int) -> DataFrame:
    """Keep valid rows and add ``is_pair``, ``u`` and ``v``. For a single vector, ``u == v``."""
    features = col("features")
    return filter_valid_vectors(df, d, pairs=True).withColumns(
        {
            "is_pair": vectors.is_pair(features, d),
            "u": vectors.left_half(features, d),
            "v": vectors.right_half(features, d),
        }
    )


def with_train_test_split(
    df: DataFrame,
    key: str,
    train_fraction: float = draws.TRAIN_SHARE,
    seed: int = draws.DEFAULT_SEED,
) -> DataFrame:
    """Add ``side`` (``train`` or ``test``), assigned deterministically by ``key`` and ``seed``."""
    is_train = draws.is_training(col(key), train_fraction, seed)
    return df.withColumn("side", when(is_train, "train").otherwise("test"))


def split(
    df: DataFrame,
    key: str,
    train_fraction: float = draws.TRAIN_SHARE,
    seed: int = draws.DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, using the same assignment as ``with_train_test_split``."""
    is_train = draws.is_training(col(key), train_fraction, seed)
    return df.where(is_train), df.where(~is_train)


def profile_vector_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``features`` lengths per table and flag whether a trainer could infer the dimension."""
    length = col("n_features")
    lengths = union_all(
        df.where(col("features").isNotNull()).select(
            lit(name).alias("table_name"), array_size("features").alias("n_features")
        )
        for name, df in tables.items()
    )
    window = Window.partitionBy("table_name")
    counts = lengths.groupBy("table_name", "n_features").agg(count("*").alias("n_rows"))
    return counts.withColumns(
        {
            "is_commonest": row_number().over(window.orderBy(desc("n_rows"), length))
            == 1,
            "can_infer": (count("*").over(window) == 1) & (length > 0),
        }
    )
