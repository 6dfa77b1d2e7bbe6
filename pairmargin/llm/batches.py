"""Executor-side utilities for processing Arrow batches of text as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays need tens of bytes per input byte, so process text in slices of this size.
SLICE_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    Spark's default allows batches of up to 64 MB, and every task holds several off-heap copies.
    Results are evaluated lazily, so the setting must remain in effect after the call returns.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "3m")


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``len(texts) + 1`` offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``max_bytes``. An oversized text gets its own slice."""
    # Add a per-row overhead, since even an empty text uses working memory.
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + 256)
    start = 0
    while start < len(texts):
        consumed_bytes = cumulative_bytes[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative_bytes, consumed_bytes + max_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices. Texts must be non-null."""
    use_small_batches(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in iter_slices(texts, max_bytes)]
        )

    return arrow_udf(process_batch, return_type)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts)])


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on ``uint64`` with good avalanche behaviour."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class EncodedWords(NamedTuple):
    """Flattened, dictionary-encoded words. Each is ``vocabulary[code]``, from text ``row``."""

    vocabulary: pa.Array
    code: np.ndarray
    row: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_ids = np.repeat(np.arange(len(texts)), tokens.value_lengths().to_numpy())
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    codes, row_ids = codes[is_word], row_ids[is_word]
    return EncodedWords(
        encoded.dictionary, codes, row_ids, np.bincount(row_ids, minlength=len(texts))
    )
