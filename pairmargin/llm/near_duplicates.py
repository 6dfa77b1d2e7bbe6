"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a SuperMinHash signature for each text and split it into LSH bands. Identical shingle
   sets are deduplicated to a single node.
2. Bucket nodes by band key. Compare each node's full shingle set with only the bucket's leader
   (its most central member), so the number of comparisons is linear in the bucket size.
3. Run union-find over the verified edges. A bucket is resolved once all of its followers (the
   non-leader members) are in the same connected component.
4. Followers in unresolved buckets may still connect different components. Prefix filtering on
   the shingles shared across components leaves a few candidate pairs, which are also verified.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    least,
    max_by,
    row_number,
    struct,
    when,
)

from pairmargin.errors import SettingsError
from pairmargin.llm.batches import to_list_array, iter_slices, text_udf
from pairmargin.llm.columns import text_or_empty
from pairmargin.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from pairmargin.llm.workspace import workspace
from pairmargin.operators.components import connected_components
from pairmargin.sources.folders import Keep, materialize


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        similarity: Minimum Jaccard similarity for two sets to match, compared as a fraction.
        bands, band_slots: Number of LSH bands and signature slots per band. A pair with
            similarity ``s`` shares no bucket with probability about
            ``(1 - s ** band_slots) ** bands``, or one in eight million at the defaults.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 40
    band_slots: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_slots) < 1:
            raise SettingsError("shingle_words, bands and band_slots must be positive")
        if not 0 < self.similarity <= 1:
            raise SettingsError("similarity must be above 0 and at most 1")

    def is_met(self, intersection, union):
        """Return whether the set sizes, given as numbers or columns, meet the Jaccard threshold."""
        threshold = Fraction(self.similarity).limit_denominator(10_000)
        return intersection * threshold.denominator >= union * threshold.numerator


def find_near_duplicate_groups(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns one row per input row, with the integer ``key``, ``n_shingles``, ``component_id`` (the
    smallest key in the component) and ``kept`` (whether that key is the row's own).

    The similarity threshold is inclusive. A text that is null or has no words has no shingles
    and matches nothing. A row with a null key matches nothing, has a null component and is kept.
    Duplicate rows get identical results; different texts with the same key may merge their
    components through that key. Texts are never truncated, other columns are ignored, and empty
    input produces empty output.
    """
    texts = docs.select(
        col(key).cast("long").alias("node"), text_or_empty(text).alias("text")
    )
    with workspace(docs.sparkSession) as checkpoint:
        sketches = checkpoint(
            texts.select("node", _minhash_sketch(config).alias("s")).select(
                "node", "s.*"
            )
        )
        representatives = checkpoint(
            sketches.where("n_shingles > 0 AND node IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("node").alias("node"), first("keys").alias("keys"))
        )
        members = checkpoint(_get_bucket_members(representatives, checkpoint))
        candidates = checkpoint(
            texts.join(members.select("node").distinct(), "node", "semi")
        )
        followers = checkpoint(_pair_with_bucket_leaders(members, checkpoint))
        edges = checkpoint(
            _verify_pairs(followers.select("node", "leader"), candidates, config)
        )
        components = connected_components(edges, checkpoint)

        unresolved = candidates.join(
            _find_unresolved_nodes(followers, components, checkpoint), "node"
        )
        edges = checkpoint(
            _verify_pairs(
                _generate_candidate_pairs(unresolved, config, checkpoint),
                candidates,
                config,
            )
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges), checkpoint)

        assignments = checkpoint(
            _with_component(representatives, components).select("digest", "component")
        )
        component = when(col("node").isNotNull(), coalesce("component", "node"))
        return materialize(
            sketches.join(assignments, "digest", "left").select(
                col("node").alias(key),
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(col("node")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key in each component, deduplicated by key and text."""
    duplicate_keys = (
        find_near_duplicate_groups(docs, config, key, text)
        .where("NOT kept")
        .select(key)
    )
    return docs.join(
        duplicate_keys, docs[key] == duplicate_keys[key], "anti"
    ).dropDuplicates([key, text])


def _minhash_sketch(config: NearDuplicateConfig) -> Column:
    """Return a struct with the size, digest and LSH band keys of the shingle set of ``text``."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, config.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(shingle_sets, config.bands * config.band_slots),
            config.bands,
        )
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "keys": to_list_array(
                band_keys.ravel(), np.full(len(shingle_sets), config.bands)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return text_udf(
        compute_sketches, "n_shingles long, digest binary, keys array<long>"
    )("text")


def _get_bucket_members(representatives: DataFrame, checkpoint: Keep) -> DataFrame:
    """Return a row per ``bucket`` and ``node`` for buckets with more than one member.

    ``company`` is the node's centrality: the total size of all such buckets it belongs to.
    """
    memberships = representatives.select("node", explode("keys").alias("bucket"))
    bucket_sizes = checkpoint(memberships.groupBy("bucket").count().where("count > 1"))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return memberships.join(bucket_sizes, "bucket").select(
        "bucket", "node", centrality.alias("company")
    )


def _pair_with_bucket_leaders(members: DataFrame, checkpoint: Keep) -> DataFrame:
    """Pair each follower in a ``bucket`` with its ``leader``, the most central member.

    Among variants of one text, that member is closest to the original and matches the most others.
    """
    leader = max_by("node", struct("company", "node")).alias("leader")
    leaders = checkpoint(members.groupBy("bucket").agg(leader))
    return members.join(leaders, "bucket").where("node != leader").drop("company")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return the distinct node pairs whose full shingle sets meet the similarity threshold."""

    def iter_shingle_sets(texts: pa.Array):
        for row_slice in iter_slices(texts):
            yield from compute_shingle_sets(texts[row_slice], config.shingle_words)

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = []
        for left_set, right_set in zip(
            iter_shingle_sets(left), iter_shingle_sets(right)
        ):
            intersection = len(np.intersect1d(left_set, right_set, assume_unique=True))
            union = len(left_set) + len(right_set) - intersection
            matches.append(intersection > 0 and config.is_met(intersection, union))
        return pa.array(matches, pa.bool_())

    return (
        pairs.toDF("a", "b")
        .distinct()
        .join(texts.toDF("a", "a_text"), "a")
        .join(texts.toDF("b", "b_text"), "b")
        .where(is_similar("a_text", "b_text"))
        .select("a", "b")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_cross_component_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` found in multiple components, with their frequency ``n``."""
    is_cross_component = F.min("component") != F.max("component")
    counts = df.groupBy(column).agg(
        count("*").alias("n"), is_cross_component.alias("mixed")
    )
    return counts.where("mixed").drop("mixed")


def _find_unresolved_nodes(
    followers: DataFrame, components: DataFrame, checkpoint: Keep
) -> DataFrame:
    """Return ``node`` and ``component`` for buckets whose followers span multiple components."""
    assignments = checkpoint(_with_component(followers.drop("leader"), components))
    unresolved_buckets = checkpoint(_find_cross_component_values(assignments, "bucket"))
    return (
        assignments.join(unresolved_buckets, "bucket", "semi")
        .select("node", "component")
        .distinct()
    )


def _generate_candidate_pairs(
    unresolved: DataFrame, config: NearDuplicateConfig, checkpoint: Keep
) -> DataFrame:
    """Return the cross-component node pairs that pass exact prefix and positional filters.

    Shingles confined to one component cannot connect components and are dropped. With the others
    ordered rarest first, the overlap of two sets is bounded by each set's ``rest``: the number of
    shingles from their first common one onward. The join therefore needs only a short prefix of
    each set, and skips sets whose shingles are largely confined to their own component.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, config.shingle_words)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            [len(shingles) for shingles in shingle_sets],
        )

    shingled = checkpoint(
        unresolved.withColumn(
            "set", text_udf(compute_shingles, "array<long>")("text")
        ).drop("text")
    )
    size, remaining = col("size"), col("rest")
    postings = shingled.withColumn("size", F.size("set").cast("long")).select(
        "node", "component", "size", explode("set").alias("shingle")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n"), "shingle")
    prefixes = checkpoint(
        postings.join(
            checkpoint(_find_cross_component_values(postings, "shingle")), "shingle"
        )
        .withColumn("rest", row_number().over(frequency_window).cast("long"))
        .where(config.is_met(remaining, size))
    )
    small = prefixes.where(config.is_met(remaining, 2 * size - remaining)).alias(
        "small"
    )
    max_overlap = least("small.rest", "large.rest")
    join_condition = expr(
        "small.shingle = large.shingle AND small.component != large.component"
        " AND (small.size, small.node) < (large.size, large.node)"
    ) & config.is_met(max_overlap, col("small.size") + col("large.size") - max_overlap)
    return small.join(prefixes.alias("large"), join_condition).select(
        "small.node", "large.node"
    )
