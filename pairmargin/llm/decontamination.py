"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. Text that differs from the
window in ``e`` words is missing at most ``e * width`` shingles, so it must contain at least one of
any ``e * width + 1``. The join uses only a prefix of that size, made of the shingles that are
rarest in the corpus. Candidates are bounds-checked so that the window fits inside the document,
then verified word by word.

The implementation uses only DataFrame functions. Windows are broadcast in size-limited blocks, so
corpus words are never shuffled and frequent words cause no join skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pairmargin.errors import SettingsError
from pairmargin.frames import union_all
from pairmargin.llm.columns import let, lower_ascii, extract_matches, text_or_empty
from pairmargin.sources.folders import materialize, scratch_tables

# A word is a run of anything but ASCII punctuation, whitespace and control characters.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark items against a corpus.

    Attributes:
        window_words: sliding window size in words. A shorter item forms a single window.
        containment: minimum fraction of a window's words that must match at the same position.
        shingle_words: maximum shingle size in words. Affects performance, not results.
        block_bytes: approximate size limit per broadcast. Each block requires two corpus scans.
    """

    window_words: int = 10
    containment: float = 1.0
    shingle_words: int = 3
    block_bytes: int = 2**27

    def __post_init__(self) -> None:
        if min(self.window_words, self.shingle_words, self.block_bytes) < 1:
            raise SettingsError(
                "window_words, shingle_words and block_bytes must be positive"
            )
        if not 0 < self.containment <= 1:
            raise SettingsError("containment must be above 0 and at most 1")


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is a hit if it falls within a
    match of a benchmark window; ASCII letters match case-insensitively. ``spans`` holds the maximal
    runs of hits, each with a zero-based ``start`` and exclusive ``end``. ``item_ids`` holds the
    sorted, distinct IDs of the matched items.

    Null text is treated as empty in both inputs. An item with a null ID produces hits but is
    omitted from ``item_ids``. Documents with null or duplicate keys are evaluated independently on
    their full text. Other columns are ignored. An empty benchmark produces no hits, and empty
    ``docs`` produces no rows.
    """
    occurrences = _find_occurrences(docs, benchmark, config, key, text)
    hits_by_doc = occurrences.groupBy("id", "text_hash", "n_words").agg(
        count_if(col("start").isNull()).cast("int").alias("copies"),
        collect_set(when(col("start").isNotNull(), struct("start", "last"))).alias(
            "hits"
        ),
        collect_set("item_ids").alias("item_ids"),
    )
    positions = _sorted_union(
        transform("hits", lambda hit: sequence(hit["start"], hit["last"]))
    )
    summary = hits_by_doc.withColumns(
        {
            "spans": let(positions, _collapse_to_ranges),
            "item_ids": _sorted_union(col("item_ids")),
        }
    )
    n_hit = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return summary.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        col("id").alias(key),
        col("n_words").cast("long"),
        n_hit.cast("long").alias("n_hit"),
        "spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` in which ``detect_contamination`` finds no hits."""
    occurrences = _find_occurrences(docs, benchmark, config, key, text).where(
        "start IS NOT NULL"
    )
    contaminated = materialize(occurrences.select("id", "text_hash").distinct())
    same_text = xxhash64(docs[text]) == contaminated["text_hash"]
    return docs.join(
        contaminated, docs[key].eqNullSafe(contaminated["id"]) & same_text, "anti"
    )


def _words(text: str) -> Column:
    return extract_matches(let(text_or_empty(text), lower_ascii), WORD_PATTERN)


def _hash_shingle(words_col: str, position_col: str, width: int) -> Column:
    return xxhash64(*(get(words_col, col(position_col) + i) for i in range(width)))


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, key: str, text: str
) -> DataFrame:
    """Return one row per match, spanning word positions ``start`` to ``last`` inclusive.

    Each document also gets one sentinel row with a null ``start``.
    """
    corpus = docs.select(
        col(key).alias("id"),
        xxhash64(text).alias("text_hash"),
        _words(text).alias("words"),
    )
    with scratch_tables() as checkpoint:
        windows = checkpoint(_build_benchmark_windows(benchmark, config))
        results = []
        for width, block in _blocks(windows, config):
            prefixes = materialize(_select_prefix_shingles(block, corpus, width))
            results.append(
                _verify_candidates(
                    corpus, prefixes, width, config, list_all=not results
                )
            )
    return union_all(results)


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each distinct ``window`` with its item IDs, allowed mismatches and shingle width."""
    window_size = config.window_words

    def sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window_size + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window_size))

    length = size("window")
    min_matches = greatest(ceil(length * config.containment - 1e-9), lit(1))
    # Cap the width so that at least one shingle still matches, wherever the mismatches occur.
    width = least(lit(config.shingle_words), floor(length / (col("slack") + 1)))
    return (
        benchmark.select(
            "item_id", explode(let(_words("text"), sliding_windows)).alias("window")
        )
        .where(length > 0)
        .groupBy("window")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("slack", length - min_matches)
        .withColumn("width", width)
    )


def _blocks(windows: DataFrame, config: OverlapConfig) -> list[tuple[int, DataFrame]]:
    """Partition windows into one or more broadcast-sized blocks, each with one shingle width."""
    row_bytes = octet_length(to_json(struct("window", "item_ids"))) + 32 * size(
        "window"
    )
    prefix_bytes = row_bytes * (col("slack") * col("width") + 1)
    blocks = []
    for width, total_bytes in sorted(
        windows.groupBy("width").agg(F.sum(prefix_bytes)).collect()
    ):
        n_blocks = math.ceil(total_bytes / config.block_bytes)
        block_id = pmod(xxhash64("window"), lit(n_blocks))
        width_group = windows.where(col("width") == width)
        blocks += [(width, width_group.where(block_id == i)) for i in range(n_blocks)]
    return blocks or [(1, windows)]


def _explode_shingles(corpus: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle position (``place``), plus a sentinel row at -1 per document."""
    positions = sequence(lit(-1), greatest(size("words") - width, lit(-1)))
    return corpus.withColumn("place", explode(positions)).withColumn(
        "shingle", _hash_shingle("words", "place", width)
    )


def _select_prefix_shingles(
    windows: DataFrame, corpus: DataFrame, width: int
) -> DataFrame:
    """Select each window's rarest shingles, enough that any match must contain at least one."""
    offsets = sequence(lit(0), size("window") - width)
    shingles = windows.withColumn("offset", explode(offsets)).withColumn(
        "shingle", _hash_shingle("window", "offset", width)
    )
    frequencies = (
        _explode_shingles(corpus, width)
        .join(broadcast(shingles.select("shingle").distinct()), "shingle")
        .groupBy("shingle")
        .count()
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .where(col("rank") <= col("slack") * width + 1)
        .select(col("shingle").alias("wanted"), "offset", "window", "slack", "item_ids")
    )


def _verify_candidates(
    corpus: DataFrame,
    prefixes: DataFrame,
    width: int,
    config: OverlapConfig,
    list_all: bool,
) -> DataFrame:
    """Return verified matches for one block, plus a sentinel row per document if ``list_all``.

    The join avoids higher-order functions so that it stays in whole-stage codegen, where a
    document's exploded rows share its word array instead of copying it.
    """
    start = col("place") - col("offset")
    length = size("window")
    n_words = size("words")
    in_bounds = (length <= n_words) & start.between(0, n_words - length)
    if config.containment == 1:
        is_contained = F.slice("words", start + 1, length) == col("window")
    else:
        mismatches = [
            when(get("words", start + i) != get("window", i), 1)
            for i in range(config.window_words)
        ]
        n_matching = size(array_remove(array(*mismatches), 1))
        is_contained = config.window_words - n_matching <= col("slack")
    join_condition = (col("shingle") == col("wanted")) & when(in_bounds, is_contained)
    joined = _explode_shingles(corpus, width).join(
        broadcast(prefixes), join_condition, "left"
    )
    return joined.where(
        start.isNotNull() | ((col("place") == -1) & lit(list_all))
    ).select(
        "id",
        "text_hash",
        n_words.alias("n_words"),
        start.alias("start"),
        (start + length - 1).alias("last"),
        "item_ids",
    )


def _sorted_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _collapse_to_ranges(places: Column) -> Column:
    """Collapse sorted, distinct integers into maximal contiguous ``[start, end)`` ranges."""
    starts = F.filter(places, lambda p, i: ~get(places, i - 1).eqNullSafe(p - 1))
    inclusive_ends = F.filter(
        places, lambda p, i: ~get(places, i + 1).eqNullSafe(p + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )
