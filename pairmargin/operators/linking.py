"""Join pairs to their two feature vectors in an entity table on ``left_id`` and ``right_id``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count_distinct,
    explode,
    lit,
    pmod,
    when,
)

from pairmargin.functions.checks import is_valid_vector
from pairmargin.model import Model
from pairmargin.operators.lookup import LookupTable
from pairmargin.operators.scoring import with_score
from pairmargin.sources.folders import materialize


def join_pair_features(pairs: DataFrame, entities: DataFrame, d: int) -> DataFrame:
    """Add each pair's packed ``features``, or a ``fault`` code if they cannot be built.

    The fault is ``unknown_entity`` or ``bad_vector``. The entities' element type is preserved, so
    float vectors take half the space of doubles in a shuffle or broadcast.
    """
    features = col("features")
    # An empty array marks an invalid vector, to distinguish it from the null of an unknown entity.
    vector = when(is_valid_vector(features, [d]), features).otherwise(array())
    element_bytes = 4 if dict(entities.dtypes)["features"] == "array<float>" else 8
    vectors = entities.select("entity_id", vector.alias("_vector"))
    lookup = LookupTable(
        vectors, "entity_id", _referenced_entity_ids(pairs), element_bytes * d + 64
    )
    joined = pairs
    for join_key, vector_col in (("left_id", "_u"), ("right_id", "_v")):
        joined = lookup.join(joined, join_key, "left").withColumnRenamed(
            "_vector", vector_col
        )
    packed = concat("_u", "_v")
    length = array_size("_u") + array_size("_v")
    fault = when(length.isNull(), "unknown_entity").when(length < 2 * d, "bad_vector")
    return joined.select(
        *pairs.columns,
        when(length == 2 * d, packed).alias("features"),
        fault.alias("fault"),
    )


def build_packed_pairs(pairs: DataFrame, entities: DataFrame, d: int) -> DataFrame:
    """Return the pairs whose two vectors exist and are valid, with their packed ``features``."""
    non_null_pairs = pairs.where(
        col("left_id").isNotNull() & col("right_id").isNotNull()
    )
    return (
        join_pair_features(non_null_pairs, entities, d)
        .where(col("fault").isNull())
        .drop("fault")
    )


def _referenced_entity_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("left_id", "right_id")).alias("entity_id"))


class BucketedEntities:
    """Entities hash-partitioned by id, so that small lookups use partition pruning."""

    def __init__(self, entities: DataFrame) -> None:
        n_buckets = math.isqrt(entities.count()) // 16 + 1
        self._bucket = pmod(F.hash("entity_id"), lit(n_buckets))
        bucketed = entities.withColumn("bucket", self._bucket).repartition("bucket")
        self._stored = materialize(bucketed, partition_by=["bucket"])

    def named_in(self, pairs: DataFrame) -> DataFrame:
        """Return only the entities referenced by ``pairs``."""
        entity_ids = _referenced_entity_ids(pairs).distinct()
        buckets = [
            bucket for (bucket,) in entity_ids.select(self._bucket).distinct().collect()
        ]
        candidates = self._stored.where(col("bucket").isin(buckets)).drop("bucket")
        return candidates.join(entity_ids, "entity_id", "semi")


def score_distinct_pairs(
    judgments: DataFrame, entities: DataFrame, model: Model
) -> DataFrame:
    """Score each distinct ordered pair once and count its judgments."""
    pairs = judgments.groupBy("left_id", "right_id").agg(
        count_distinct("judgment_id").alias("n_judgments")
    )
    packed = build_packed_pairs(materialize(pairs), entities, model.d)
    return with_score(packed, model).drop("features")
