"""Synthetic binary classification data for load tests and cluster acceptance tests.

Each value is a deterministic function of the seed, row ID and feature index, so tables are
reproducible on any cluster and are generated directly on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from pairmargin.errors import SettingsError
from pairmargin.frames import with_column_evaluated_once
from pairmargin.functions import draws
from pairmargin.functions.vectors import pack_pair

_VALUES_PER_PARTITION = 2**24


def single_vectors(
    spark: SparkSession, n_rows: int, d: int = 5, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Generate Beta(1, 3) features for label 1 and Gamma(shape 1, scale 2) for label -1."""
    positive = partial(draws.beta_from_uniform, b=3.0)
    negative = partial(draws.exponential_from_uniform, scale=2.0)
    return _generate_two_classes(spark, n_rows, d, seed, positive, negative)


def vector_pairs(
    spark: SparkSession, n_rows: int, d: int = 5, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Generate packed pairs of identical vectors: Poisson(2) for label 1, Poisson(1) for -1."""
    positive = partial(draws.poisson_from_uniform, mean=2.0)
    negative = partial(draws.poisson_from_uniform, mean=1.0)
    vectors_df = _generate_two_classes(spark, n_rows, d, seed, positive, negative)
    return vectors_df.withColumn(
        "features", pack_pair(col("features"), col("features"))
    )


def _generate_two_classes(
    spark: SparkSession,
    n_rows: int,
    d: int,
    seed: int,
    positive: Callable[[str], Column],
    negative: Callable[[str], Column],
) -> DataFrame:
    """Generate ``n_rows // 2`` rows of ``(id, label, features)`` per class, positives first."""
    if n_rows < 0 or d < 1:
        raise SettingsError(f"cannot generate {n_rows} rows of {d} features")
    rows_per_class = n_rows // 2
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = max(n_cores // 2, rows_per_class * d // _VALUES_PER_PARTITION, 1)
    uniform_columns = {
        f"draw_{i}": draws.uniform(seed, col("id"), lit(i)) for i in range(d)
    }

    def generate_class(
        first_id: int, label: float, inverse_cdf: Callable[[str], Column]
    ) -> DataFrame:
        ids_df = spark.range(
            first_id, first_id + rows_per_class, numPartitions=n_partitions
        )
        features = array(*map(inverse_cdf, uniform_columns))
        features_df = with_column_evaluated_once(
            ids_df.withColumns(uniform_columns), "features", features
        )
        return features_df.select("id", lit(label).alias("label"), "features")

    return generate_class(0, 1.0, positive).unionByName(
        generate_class(rows_per_class, -1.0, negative)
    )
