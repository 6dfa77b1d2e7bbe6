"""Word vectors by random indexing (Kanerva et al., 2000), learned in one pass over a corpus.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its
neighbours' index vectors, so words used in similar contexts get similar vectors. Word shapes, such
as "Aa." or "AA!!", are embedded the same way, which provides a signal for out-of-vocabulary words.
Words and shapes are hashed to a fixed number of rows, so model size is independent of the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pairmargin.llm.batches import (
    to_byte_buffer,
    hash_strings,
    mix64,
    iter_slices,
    split_words,
    use_small_batches,
)
from pairmargin.llm.columns import text_or_empty
from pairmargin.operators.tree_sum import tree_sum

DIMENSIONS = 32
_NUM_NONZEROS = 4
_WORD_ROWS, _SHAPE_ROWS = 2**14, 2**11
_NUM_TABLE_ROWS = _WORD_ROWS + _SHAPE_ROWS


class Tokens(NamedTuple):
    """The flattened words of a batch of texts, as row indices into the vector table.

    Attributes:
        word_hash: a hash of the lowercased word, with leading and trailing punctuation stripped.
        text: index of the text that contains the word.
        counts: the number of words in each text.
    """

    word_hash: np.ndarray
    word_row: np.ndarray
    shape_row: np.ndarray
    text: np.ndarray
    counts: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    words = split_words(texts)
    hashes = hash_strings(
        pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    )
    word_row = (hashes % np.uint64(_WORD_ROWS)).astype(np.int64)
    shape_row = (_hash_word_shapes(words.vocabulary) % np.uint64(_SHAPE_ROWS)).astype(
        np.int64
    ) + _WORD_ROWS
    per_word = (
        values[words.code] for values in (hashes.view(np.int64), word_row, shape_row)
    )
    return Tokens(*per_word, words.row, words.counts)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's length bucket and the character classes of its first and last two bytes."""
    char_class = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_class[ord(first) : ord(last) + 1] = ord(first)
    char_class[0x80:] = ord("a")
    data, offsets = to_byte_buffer(words)
    data = np.append(data, np.uint8(0))
    first = offsets[:-1]
    last = offsets[1:] - 1
    shape = np.minimum(np.diff(offsets) // 4, 4).astype(np.uint64)
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shape = shape << np.uint64(8) | char_class[data[position]]
    return mix64(shape)


def _build_index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of the nonzero entries, with one column per table row."""
    hashes = mix64(
        np.arange(1, _NUM_NONZEROS * _NUM_TABLE_ROWS + 1, dtype=np.uint64)
    ).reshape(_NUM_NONZEROS, -1)
    # Give each entry a disjoint block of dimensions so that entries cannot cancel out.
    block_size = DIMENSIONS // _NUM_NONZEROS
    dimension = (hashes % np.uint64(block_size)).astype(
        np.int64
    ) + block_size * np.arange(_NUM_NONZEROS)[:, None]
    return dimension, np.where(hashes >> np.uint64(63), 1.0, -1.0)


@dataclass(frozen=True)
class WordVectors:
    """Unit vectors, one per column of ``table``."""

    table: np.ndarray

    def pooled(
        self,
        rows: np.ndarray,
        text_ids: np.ndarray,
        n_texts: int,
        weights: np.ndarray | float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's weighted vector sum and summed cosine similarity of adjacent words."""
        starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
        sums = np.zeros((n_texts, DIMENSIONS))
        cosines = np.zeros(len(rows[1:]), np.float32)
        for dimension, values in enumerate(self.table):
            values = values.take(rows)
            sums[text_ids[starts], dimension] = np.add.reduceat(
                values * weights, starts
            )
            cosines += values[1:] * values[:-1]
        return sums, np.bincount(
            text_ids[1:], cosines * (text_ids[1:] == text_ids[:-1]), n_texts
        )


def fit_word_vectors(docs: DataFrame, text_col: str = "text") -> WordVectors:
    """Fit word vectors on the full corpus. A word with no context falls back to its index vector."""

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        dimensions, signs = _build_index_vectors()
        contexts = np.zeros(_NUM_TABLE_ROWS * DIMENSIONS)
        for batch in batches:
            for chunk in iter_slices(batch[0]):
                tokens = tokenize(batch[0][chunk])
                same_text = tokens.text[1:] == tokens.text[:-1]
                for rows in (tokens.word_row, tokens.shape_row):
                    left = rows[:-1][same_text]
                    right = rows[1:][same_text]
                    for offset, neighbour in (
                        (left * DIMENSIONS, right),
                        (right * DIMENSIONS, left),
                    ):
                        for dimension, sign in zip(dimensions, signs):
                            np.add.at(
                                contexts,
                                offset + dimension.take(neighbour),
                                sign.take(neighbour),
                            )
        return contexts

    use_small_batches(docs.sparkSession)
    texts = docs.select(text_or_empty(text_col))
    contexts = tree_sum(
        texts, sum_contexts, (_NUM_TABLE_ROWS, DIMENSIONS), texts.rdd.getNumPartitions()
    ).T
    dimensions, signs = _build_index_vectors()
    index_vectors = np.zeros_like(contexts)
    np.put_along_axis(index_vectors, dimensions, signs, axis=0)
    return WordVectors(
        np.ascontiguousarray(
            _l2_normalize(_l2_normalize(contexts) + _l2_normalize(index_vectors)),
            np.float32,
        )
    )


def _l2_normalize(columns: np.ndarray) -> np.ndarray:
    return columns / np.maximum(np.linalg.norm(columns, axis=0), 1e-12)
