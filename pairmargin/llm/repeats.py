"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

Identical windows have identical anchors, so the work partitions into many small suffix sorts:

1. Split texts into segments, one per anchor. Only anchor hashes are shuffled and counted.
2. Join segments with a repeated anchor to their bytes, partition by anchor, and suffix-sort.
3. For hot anchors shared by too many segments, mark identical segments as repeats directly. Then
   reprocess one copy of each with longer anchors, which splits the skewed group. In the third
   pass the anchor is the entire window, so no segments remain unresolved.

Substrings that meet the word threshold but not the byte threshold are rare, and are simply
counted by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    first,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pairmargin.errors import SettingsError
from pairmargin.frames import union_all
from pairmargin.llm.batches import to_byte_buffer, iter_slices, use_small_batches
from pairmargin.llm.columns import let
from pairmargin.llm.suffix_sort import AnchorSelector, Segments, SuffixSorter
from pairmargin.llm.workspace import workspace
from pairmargin.sources.folders import Keep, materialize

# Maximum number of windows per passage. Longer texts are split into overlapping passages.
PASSAGE_WINDOWS = 2**17
MAX_GROUP_SIZE = 1024
_SORT_BYTES = 2**21

_ROW_KEY = ["id_hash", "text_hash"]
_PASSAGE_KEY = [*_ROW_KEY, "start"]


def with_repeats_removed(
    docs: DataFrame,
    min_bytes: int = 400,
    key: str = "doc_id",
    text: str = "text",
    max_group: int = MAX_GROUP_SIZE,
) -> DataFrame:
    """Add columns with each text's repeated ``spans`` and its remaining bytes, ``kept_bytes``.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at
    another position, in the same text or another. All occurrences are removed, including the
    first. ``spans`` holds the maximal removed ranges as byte offsets ``start`` and exclusive
    ``end``.

    Rows count separately even if their keys are null or equal, so duplicate rows count as repeats
    of each other. Null text is treated as empty. Texts are never truncated, existing columns with
    the output names are overwritten, and empty input produces empty output.

    Args:
        max_group: Maximum number of segments per suffix sort. Bounds memory usage without
            affecting the result.
    """
    joined, content, spans = _join_repeated_spans(docs, min_bytes, key, text, max_group)
    kept_bytes = let(content, lambda raw: _remove_spans(raw, spans)).cast("binary")
    return _select_doc_columns(joined, docs, {"spans": spans, "kept_bytes": kept_bytes})


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    key: str = "doc_id",
    text: str = "text",
    min_words: int | None = None,
) -> DataFrame:
    """Return ``docs`` with the spans found by ``with_repeats_removed`` removed from ``text``.

    Spans are expanded to character boundaries so the text stays valid UTF-8. Nulls are preserved.

    Args:
        min_words: Also remove repeated substrings with at least this many words, regardless of
            byte length. Words are separated by ASCII whitespace, and a substring may start or end
            mid-word.
    """
    joined, content, spans = _join_repeated_spans(
        docs, min_bytes, key, text, MAX_GROUP_SIZE, min_words
    )
    cleaned_text = let(
        content, lambda raw: _remove_spans(raw, _expand_to_char_boundaries(raw, spans))
    )
    return _select_doc_columns(
        joined, docs, {text: when(size(spans) > 0, cleaned_text).otherwise(docs[text])}
    )


def _join_repeated_spans(
    docs: DataFrame,
    window_size: int,
    key: str,
    text: str,
    max_group: int,
    min_words: int | None = None,
) -> tuple[DataFrame, Column, Column]:
    """Return ``docs`` left-joined to its repeats, plus columns for each text's bytes and spans."""
    if not 1 <= window_size <= PASSAGE_WINDOWS or max_group < 1:
        raise SettingsError(
            f"min_bytes must be 1 to {PASSAGE_WINDOWS}, and max_group positive"
        )
    if min_words is not None and min_words < 2:
        raise SettingsError("min_words must be at least 2")
    content = coalesce(docs[text].cast("string"), lit("")).cast("binary")
    id_hash = xxhash64(docs[key])
    text_hash = xxhash64(content)
    texts = docs.select(id_hash, text_hash, content).toDF(*_ROW_KEY, "bytes")
    use_small_batches(docs.sparkSession)
    with workspace(docs.sparkSession) as checkpoint:
        ranges = _find_repeated_ranges(
            _split_passages(texts, window_size), window_size, max_group, checkpoint
        )
        if min_words is not None:
            ranges = union_all(
                [
                    ranges,
                    _find_repeated_ngram_ranges(
                        texts, window_size, min_words, checkpoint
                    ),
                ]
            )
        repeats = materialize(_merge_ranges(ranges))
    join_condition = (id_hash == repeats["id_hash"]) & (
        text_hash == repeats["text_hash"]
    )
    return (
        docs.join(repeats, join_condition, "left"),
        content,
        coalesce(repeats["spans"], array()),
    )


def _select_doc_columns(
    joined: DataFrame, docs: DataFrame, overrides: dict[str, Column]
) -> DataFrame:
    """Select the columns of ``docs`` from ``joined``, replacing or appending ``overrides``."""
    columns = {name: docs[f"`{name}`"] for name in docs.columns} | overrides
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _split_passages(
    texts: DataFrame, window_size: int, min_length: int | None = None
) -> DataFrame:
    """Split each text into bounded passages that together contain each window exactly once.

    If ``min_length`` is set, windows may be shorter than ``window_size``, down to that many bytes.
    """
    min_length = min_length or window_size
    starts = sequence(lit(0), F.length("bytes") - min_length, lit(PASSAGE_WINDOWS))
    passages = transform(
        starts,
        lambda start: struct(
            start.cast("long").alias("start"),
            substring("bytes", start + 1, PASSAGE_WINDOWS + window_size - 1).alias(
                "bytes"
            ),
        ),
    )
    return texts.where(F.length("bytes") >= min_length).select(
        *_ROW_KEY, inline(passages)
    )


def _find_repeated_ranges(
    passages: DataFrame, window_size: int, max_group: int, checkpoint: Keep
) -> DataFrame:
    """Return possibly overlapping ``start``/``end`` ranges covering exactly the repeated windows."""
    range_dfs, sortable_dfs = [], []
    for anchor_length in sorted(
        {max(1, window_size // 3), window_size - window_size // 16, window_size}
    ):
        metadata = checkpoint(
            _compute_segment_metadata(passages, window_size, anchor_length)
        )
        segment_start = col("start") + col("begin")
        periodic = metadata.where("periodic_length > 0")
        range_dfs.append(
            _select_ranges(periodic, segment_start, col("periodic_length"))
        )

        repeated_keys = checkpoint(metadata.groupBy("key").count().where("count > 1"))
        segments = checkpoint(
            _with_segment_bytes(metadata.join(repeated_keys, "key"), passages)
        )
        is_hot_key = col("count") > max_group
        sortable_dfs.append(segments.where(~is_hot_key))
        if repeated_keys.where(is_hot_key).isEmpty():
            break
        duplicate_ranges, passages = _deduplicate_segments(
            segments.where(is_hot_key), checkpoint
        )
        range_dfs.append(checkpoint(duplicate_ranges))
    return union_all(
        [*range_dfs, _find_shared_ranges(union_all(sortable_dfs), window_size)]
    )


def _find_repeated_ngram_ranges(
    texts: DataFrame, window_size: int, n_words: int, checkpoint: Keep
) -> DataFrame:
    """Return ranges covering exactly the repeated word n-grams under ``window_size`` bytes."""
    range_key = [*_PASSAGE_KEY, "end"]

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, raw in enumerate(batch["bytes"].to_pylist()):
                begin, end = _find_ngram_windows(
                    np.frombuffer(raw, np.uint8), window_size, n_words
                )
                if len(begin):
                    bounds = zip(begin.tolist(), end.tolist())
                    digests = [
                        blake2b(raw[a:b], digest_size=16).digest() for a, b in bounds
                    ]
                    row_keys = batch.select(_ROW_KEY).take(
                        np.full(len(begin), row_index)
                    )
                    offset = batch["start"][row_index].as_py()
                    columns = [
                        *row_keys.columns,
                        offset + begin,
                        offset + end,
                        pa.array(digests),
                    ]
                    yield pa.record_batch(columns, [*range_key, "digest"])

    schema = "id_hash long, text_hash long, start long, end long, digest binary"
    windows = checkpoint(
        _split_passages(texts, window_size, 2 * n_words - 1).mapInArrow(
            hash_windows, schema
        )
    )
    singletons = (
        windows.groupBy("digest")
        .agg(
            count("*").alias("copies"), *(first(name).alias(name) for name in range_key)
        )
        .where("copies = 1")
    )
    # Anti-join the singletons by position to avoid a hot join key.
    return windows.select(*range_key).join(
        singletons.select(*range_key), range_key, "anti"
    )


def _find_ngram_windows(data: np.ndarray, window_size: int, n_words: int) -> np.ndarray:
    """Return the begin and end offsets of a passage's word n-grams under ``window_size`` bytes.

    Includes the shortest substring of ``n_words`` words starting at each byte and the shortest
    ending at each byte. Together these cover any longer one, and identical substrings produce the
    same windows regardless of position.
    """
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    # Each minimal n-gram runs from the last byte of its first word to the first byte of its last.
    ngram_ends = word_boundaries[::2][n_words - 1 :] + 1
    ngram_begins = word_boundaries[1::2][: len(ngram_ends)] - 1
    if not (ngram_ends - ngram_begins < window_size).any():
        return np.empty((2, 0), np.int64)
    begin_offsets = np.arange(ngram_begins[-1] + 1)
    end_offsets = np.arange(ngram_ends[0], len(data) + 1)
    end_offsets = np.setdiff1d(end_offsets, ngram_ends, assume_unique=True)
    begin = np.concatenate(
        [begin_offsets, ngram_begins[np.searchsorted(ngram_ends, end_offsets) - 1]]
    )
    end = np.concatenate(
        [ngram_ends[np.searchsorted(ngram_begins, begin_offsets)], end_offsets]
    )
    return np.array([begin, end])[
        :, (end - begin < window_size) & (begin < PASSAGE_WINDOWS)
    ]


def _select_ranges(df: DataFrame, start: Column, length: Column) -> DataFrame:
    return df.select(*_ROW_KEY, start.alias("start"), (start + length).alias("end"))


def _compute_segment_metadata(
    passages: DataFrame, window_size: int, anchor_length: int
) -> DataFrame:
    """Split each passage into segments and return their metadata, without the bytes."""
    fields = [name for name in Segments._fields if name != "row"]

    def extract_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        selector = AnchorSelector(
            window_size, anchor_length, PASSAGE_WINDOWS + window_size
        )
        for batch in batches:
            chunks = []
            for row_slice in iter_slices(batch["bytes"], PASSAGE_WINDOWS):
                segments = selector.segments(*to_byte_buffer(batch["bytes"][row_slice]))
                chunks.append(segments._replace(row=segments.row + row_slice.start))
            row_indices, *columns = np.hstack(chunks)
            passage_keys = batch.select(_PASSAGE_KEY).take(row_indices)
            yield pa.record_batch(
                [*passage_keys.columns, *columns], [*_PASSAGE_KEY, *fields]
            )

    return passages.mapInArrow(
        extract_metadata, ", ".join(f"{name} long" for name in _PASSAGE_KEY + fields)
    )


def _with_segment_bytes(metadata: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each segment with its ``bytes`` and its absolute ``start`` offset in the text."""
    segment_struct = struct("begin", "length", "anchor", "key", "count")
    by_passage = metadata.groupBy(*_PASSAGE_KEY).agg(
        sort_array(collect_set(segment_struct)).alias("s")
    )
    segments = transform(
        "s",
        lambda s: s.withField("bytes", substring("bytes", s["begin"] + 1, s["length"])),
    )
    return (
        passages.join(by_passage, _PASSAGE_KEY)
        .select(*_PASSAGE_KEY, inline(segments))
        .withColumn("start", col("start") + col("begin"))
        .drop("begin")
    )


def _deduplicate_segments(
    segments: DataFrame, checkpoint: Keep
) -> tuple[DataFrame, DataFrame]:
    """Return the ranges of all duplicated segments, and one passage per distinct segment."""
    distinct = checkpoint(
        segments.groupBy("bytes")
        .agg(count("*").alias("copies"), F.min(struct(*_PASSAGE_KEY)).alias("first"))
        .select("first.*", "bytes", "copies")
    )
    # Anti-join the singletons by position; joining duplicates by content would create hot keys.
    duplicates = segments.join(
        distinct.where("copies = 1").select(*_PASSAGE_KEY), _PASSAGE_KEY, "anti"
    )
    return _select_ranges(duplicates, col("start"), col("length")), distinct.drop(
        "copies"
    )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``key`` into bounded batches, never splitting a key across batches."""
    pending = []
    for batch in batches:
        for row_slice in iter_slices(batch["bytes"], _SORT_BYTES):
            combined = pa.concat_batches([*pending, batch[row_slice]])
            keys = combined["key"].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield combined[:last_group_start]
            pending = [combined[last_group_start:]]
    yield from pending


def _find_shared_ranges(segments: DataFrame, window_size: int) -> DataFrame:
    """Return the range that each segment shares with other segments of the same anchor."""

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorter = SuffixSorter()
        for batch in _rebatch_by_key(batches):
            start, anchor, key = (
                batch[name].to_numpy() for name in ("start", "anchor", "key")
            )
            begin, end = sorter.repeats(
                *to_byte_buffer(batch["bytes"]), anchor, key, window_size
            )
            ranges = [*batch.select(_ROW_KEY).columns, start + begin, start + end]
            yield pa.record_batch(ranges, [*_PASSAGE_KEY, "end"]).filter(end > 0)

    return (
        segments.select(*_PASSAGE_KEY, "anchor", "key", "bytes")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(find_repeats, "id_hash long, text_hash long, start long, end long")
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``spans`` array."""
    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*_ROW_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*_ROW_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted ``spans``. The string may not be valid UTF-8."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], F.length(content).cast("long"))
    gaps = zip_with(
        starts, ends, lambda a, b: substring(content, a + 1, b - a).cast("string")
    )
    return array_join(gaps, "")


def _expand_to_char_boundaries(content: Column, spans: Column) -> Column:
    """Expand each span outwards to the nearest UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        def skip_continuation_byte(pos: Column, _: Column) -> Column:
            is_continuation = substring(content, pos + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            return when(is_continuation, greatest(pos + direction, lit(0))).otherwise(
                pos
            )

        return aggregate(sequence(lit(1), lit(3)), offset, skip_continuation_byte)

    return transform(
        spans,
        lambda s: struct(
            find_boundary(s["start"], -1).alias("start"),
            find_boundary(s["end"], 1).alias("end"),
        ),
    )
