"""Mix sources to target weights, interleaved so that any contiguous range approximates them.

Each source's documents are reshuffled on every pass and split into blocks of equal word count. The
mix is a sequence of slots, one per block. Slot ``i`` maps to the golden-ratio point
``i * stride mod n`` and is assigned to the source whose cumulative weight interval contains that
point. A source's ``k``-th slot receives its ``k``-th block. The points form a permutation, so the
totals are exact, and they have low discrepancy, so every prefix of the mix is within a few blocks
of the target proportions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from pairmargin.errors import SettingsError
from pairmargin.frames import collect_at_most, create_local_df
from pairmargin.llm.columns import (
    NON_WHITESPACE_PATTERN,
    extract_matches,
    text_or_empty,
)
from pairmargin.session import get_shuffle_partitions
from pairmargin.sources.folders import materialize

MAX_SOURCES = 100_000

_SOURCE_PLAN_SCHEMA = (
    "source string, stream int, source_size long, target double, goal long"
)
_ROW_KEY = ["id_hash", "text_hash"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: a mapping from source to weight, defaulting to 0; or a function that takes all
            sources, sorted by code point with null last, and returns their weights.
        budget: the word count of the mix, as a multiple of the corpus word count.
        max_passes: the maximum number of passes over a source, and so over any document. A
            source's shortfall is redistributed among the others by weight.
        block_words: the number of words per block. Only a source's last block can be shorter.
    """

    weights: Mapping[str | None, float] | Callable[[list[str | None]], Iterable[float]]
    budget: float = 1.0
    max_passes: int = 1
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or min(self.max_passes, self.block_words) < 1:
            raise SettingsError(
                "budget cannot be negative, nor max_passes or block_words below 1"
            )

    def weights_of(self, sources: list[str | None]) -> list[float]:
        if callable(self.weights):
            weights = [weight for _, weight in zip(sources, self.weights(sources))]
        else:
            weights = [self.weights.get(source, 0) for source in sources]
        if len(weights) < len(sources) or not all(
            0 <= weight < math.inf for weight in weights
        ):
            raise SettingsError("every source needs a finite weight of 0 or more")
        return weights


@dataclass(frozen=True)
class MixResult:
    """The output DataFrames of a mix.

    Attributes:
        usage: one row per input row, with its key, ``size`` in words, ``source_size``, the source's
            ``target`` and the number of words ``taken`` across all passes.
        schedule: one row per document segment in a block, with its ``slot`` and ``block_offset``,
            the document's key and ``source``, the ``pass_number``, and the segment's ``first_word``
            and ``n_words``.
        documents: the input columns, repeated for each pass that uses a row, with ``pass_number``,
            words ``taken``, and the starting ``slot`` and ``block_offset``. The one document per
            source that would exceed the target is truncated to fit.
    """

    usage: DataFrame
    schedule: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> MixResult:
    """Sample each source to its target size, rounded to the nearest word. The mix is deterministic.

    Words are delimited by ASCII whitespace. Null text has no words and is never sampled. A null
    source is treated as a regular source, and rows with null or duplicate keys as regular documents.
    Long texts span multiple blocks. Other columns pass through to ``documents`` unless their names
    collide with an added column. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    row_hashes = [xxhash64(docs[key], docs[source]), xxhash64(docs[text])]
    word_count = regexp_count(text_or_empty(text), lit(NON_WHITESPACE_PATTERN)).cast(
        "long"
    )
    # The row ID only distinguishes duplicate rows, and is stable once the table is materialized.
    sizes_df = materialize(
        docs.select(docs[key], docs[source].cast("string"), word_count, *row_hashes)
        .toDF("id", "origin", "size", *_ROW_KEY)
        .withColumn("row", monotonically_increasing_id())
    )
    source_plans = _plan_sources(sizes_df, config)
    plans_df = broadcast(create_local_df(spark, source_plans, _SOURCE_PLAN_SCHEMA))
    planned_df = sizes_df.join(plans_df, col("origin").eqNullSafe(col("source")))
    block_quotas = [-(-plan["goal"] // config.block_words) for plan in source_plans]
    segments_df = _pieces(planned_df, config).join(
        _assign_slots(spark, block_quotas), ["stream", "block"]
    )

    words_taken_df = segments_df.groupBy("row").agg(F.sum("n_words").alias("taken"))
    key_col = col("id").alias(key)
    return MixResult(
        usage=planned_df.join(words_taken_df, "row", "left").select(
            key_col,
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        ),
        schedule=segments_df.select(
            "slot",
            "block_offset",
            key_col,
            "source",
            "pass_number",
            "first_word",
            "n_words",
        ),
        documents=_build_mixed_documents(docs, row_hashes, segments_df, text),
    )


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    weights, shares = [Fraction(weight) for weight in weights], [Fraction(0)] * len(
        caps
    )
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, w in enumerate(weights) if w), key=lambda i: caps[i] / weights[i]
    ):
        shares[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def golden_ratio_stride(n: int) -> int:
    """Return a stride near ``n / phi`` whose multiples modulo ``n`` cover all of ``range(n)`` evenly.

    The discrepancy is bounded by the sum of the terms in the continued fraction of ``stride / n``.
    """

    def discrepancy_bound(stride: int) -> float:
        total, dividend = 0, n
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal_stride = (math.isqrt(5 * n * n) - n) // 2
    return min(
        range(max(1, ideal_stride - 64), ideal_stride + 65), key=discrepancy_bound
    )


def _plan_sources(sizes_df: DataFrame, config: MixConfig) -> list[dict]:
    source_sizes = dict(
        collect_at_most(sizes_df.groupBy("origin").sum("size"), MAX_SOURCES, "sources")
    )
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    targets = allocate_capped_shares(
        Fraction(config.budget) * sum(source_sizes.values()),
        config.weights_of(names),
        [config.max_passes * source_sizes[name] for name in names],
    )
    return [
        dict(
            source=name,
            stream=i,
            source_size=source_sizes[name],
            target=float(target),
            goal=round(target),
        )
        for i, (name, target) in enumerate(zip(names, targets))
    ]


def _bucket_bits(spark: SparkSession) -> int:
    """Return enough bucket bits to spread rows evenly across tasks, even if all are in one stream."""
    return (4 * get_shuffle_partitions(spark)).bit_length()


def _with_offset(df: DataFrame, order_by: list[str], amount: Column) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` within each ``stream``.

    ``bucket`` must be non-decreasing in the sort order. Buckets are summed separately so that no
    single task processes an entire stream.
    """
    bucket_totals_df = df.groupBy("stream", "bucket").agg(F.sum(amount).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy("stream").orderBy("bucket")
    ) - col("total")
    local_offset = (
        F.sum(amount).over(Window.partitionBy("stream", "bucket").orderBy(*order_by))
        - amount
    )
    bucket_offsets_df = bucket_totals_df.select(
        "stream", "bucket", bucket_offset.alias("offset")
    )
    return df.join(bucket_offsets_df, ["stream", "bucket"]).withColumn(
        "offset", col("offset") + local_offset
    )


def _pieces(planned_df: DataFrame, config: MixConfig) -> DataFrame:
    """Shuffle each source's documents, take words up to its ``goal``, and split at block boundaries."""
    pass_numbers = sequence(lit(0), expr("int((goal - 1) div source_size)"))
    shuffled_df = (
        planned_df.where("size > 0 AND goal > 0")
        .withColumn("pass_number", explode(pass_numbers))
        .withColumn("draw", xxhash64(lit(config.seed), "pass_number", *_ROW_KEY))
    )
    bits = _bucket_bits(planned_df.sparkSession)
    bucket = shiftleft(col("pass_number").cast("long"), bits) + shiftright(
        "draw", 64 - bits
    )
    offsets_df = _with_offset(
        shuffled_df.withColumn("bucket", bucket), ["draw", "row"], col("size")
    )

    block_size = config.block_words
    block_ids = expr(f"sequence(offset div {block_size}, (end - 1) div {block_size})")
    segment_start = greatest("offset", col("block") * block_size)
    return (
        offsets_df.where("offset < goal")
        .withColumn("end", expr("least(offset + size, goal)"))
        .withColumn("block", explode(block_ids))
        .withColumns(
            {
                "block_offset": segment_start % block_size,
                "first_word": segment_start - col("offset"),
                "n_words": least("end", (col("block") + 1) * block_size)
                - segment_start,
            }
        )
    )


def _assign_slots(spark: SparkSession, block_quotas: list[int]) -> DataFrame:
    """Assign each ``slot`` to a ``stream``, with its rank within that stream as ``block``."""
    n_slots = sum(block_quotas)
    bounds = np.cumsum(block_quotas)

    @arrow_udf("int")
    def lookup_stream(points: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, points.to_numpy(), "right"), pa.int32())

    point = (
        col("slot").cast("decimal(19, 0)")
        * golden_ratio_stride(n_slots)
        % max(n_slots, 1)
    )
    shift = max(0, n_slots.bit_length() - _bucket_bits(spark))
    slots_df = spark.range(n_slots).toDF("slot")
    slots_df = slots_df.withColumns(
        {
            "stream": lookup_stream(point.cast("long")),
            "bucket": shiftright("slot", shift),
        }
    )
    return _with_offset(slots_df, ["slot"], lit(1)).selectExpr(
        "slot", "stream", "offset AS block"
    )


def _build_mixed_documents(
    docs: DataFrame, row_hashes: list[Column], segments_df: DataFrame, text: str
) -> DataFrame:
    usage_df = segments_df.groupBy(*_ROW_KEY, "row", "size", "pass_number").agg(
        F.sum("n_words").alias("taken"),
        F.min("slot").alias("slot"),
        min_by("block_offset", "slot").alias("block_offset"),
    )
    # Duplicate rows each have their own usage rows, so deduplicate on the join key to avoid fan-out.
    deduped_df = (
        docs.select(*row_hashes, struct("*"))
        .toDF(*_ROW_KEY, "doc")
        .dropDuplicates(_ROW_KEY)
    )
    full_text = col("doc")[text]
    words = extract_matches(full_text, rf"\G[\x20\x09-\x0D]*+{NON_WHITESPACE_PATTERN}")
    truncated_text = array_join(F.slice(words, 1, col("taken").cast("int")), "")
    added_columns = ["pass_number", "taken", "slot", "block_offset"]
    columns = {
        name: col("doc")[name]
        for name in docs.columns
        if name.lower() not in added_columns
    }
    columns[text] = when(col("taken") < col("size"), truncated_text).otherwise(
        full_text
    )
    return deduped_df.join(usage_df, _ROW_KEY).select(
        *(column.alias(name) for name, column in columns.items()), *added_columns
    )
