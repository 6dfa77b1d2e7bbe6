"""Identify languages by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample, by traversing
the sample's suffix automaton. Encoding a phrase takes about ``log2(sample size)`` bits, so the
phrase count times that cost estimates the cross entropy. The predicted language is the one that
requires the fewest bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from pairmargin.errors import SettingsError
from pairmargin.frames import collect_at_most, create_local_df
from pairmargin.llm.batches import to_byte_buffer, counts_to_offsets, text_udf
from pairmargin.llm.columns import extract_matches, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 256
EXCERPT_CHARS = 256
# Texts are split into chunks of this size for vectorised parsing. Each chunk starts a new phrase.
CHUNK_BYTES = 512

_LETTER_PATTERN = r"\p{L}"
_SPACE, _PADDING = 0x20, 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """The suffix automaton of a sample (Blumer et al., 1985): paths from state 0 are substrings.

    Attributes:
        edges: array with one column per edge and three rows: source state, byte and target state.
        phrase_bits: bits needed to encode a phrase, as a sample position or a literal byte.
    """

    edges: np.ndarray
    phrase_bits: float

    @classmethod
    def of(cls, sample: bytes) -> SuffixAutomaton:
        transitions = [{}]
        suffix_link = [-1]
        length = [0]
        last = 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            length.append(length[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte], state = last, suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = transitions[state][byte]
            if length[target] > length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_link.append(suffix_link[target])
                length.append(length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte], state = clone, suffix_link[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(
            np.array(edges, np.int32).reshape(-1, 3).T, math.log2(len(sample) + 256)
        )

    def count_phrases(self, chunks: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy parse of each column of bytes, ignoring end padding."""
        byte_to_column, table = self._table()
        entry, phrase_counts = (np.zeros(chunks.shape[1], np.int32) for _ in range(2))
        for current_bytes in chunks:
            entry = table.take((entry >> 1) + byte_to_column.take(current_bytes))
            phrase_counts += entry & 1
        return phrase_counts

    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the byte-to-column lookup and the flattened state transition table.

        Each entry packs the next state's row offset with a low bit that flags a new phrase. The
        table is much larger than the edge list, so it is built for one language at a time.
        """
        state, byte, target = self.edges
        alphabet = np.flatnonzero(np.bincount(byte))
        width = len(alphabet) + 2
        byte_to_column = np.zeros(256, np.int32)
        byte_to_column[[*alphabet, _PADDING]] = np.arange(1, width)
        restart_row = np.ones(width, np.int32)
        restart_row[byte_to_column[byte[state == 0]]] = (
            target[state == 0] * width * 2 + 1
        )
        table = np.tile(restart_row, (target.max(initial=0) + 1, 1))
        table[state, byte_to_column[byte]] = target * width * 2 + (state == 0)
        table[:, -1] = np.arange(len(table)) * width * 2
        return byte_to_column, table.ravel()


@dataclass(frozen=True)
class LanguageModel:
    automata: dict[str, SuffixAutomaton]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's lowest-cost ``language`` and a confidence ``score`` from 0 to 1."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.automata and has_letters.any():
            chunks, row_ids = _to_padded_chunks(
                *normalize_texts(texts.filter(has_letters))
            )
            bits = np.array(
                [
                    np.bincount(row_ids, automaton.count_phrases(chunks))
                    * automaton.phrase_bits
                    for automaton in self.automata.values()
                ]
            )
            # Softmax scaled by the highest phrase cost: saving that many bits multiplies odds by e.
            temperature = max(
                automaton.phrase_bits for automaton in self.automata.values()
            )
            scores[has_letters] = 1 / np.exp(
                (bits.min(axis=0) - bits) / temperature
            ).sum(axis=0)
            languages[has_letters] = np.array(list(self.automata), object)[
                bits.argmin(axis=0)
            ]
        fields = [pa.array(languages, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(fields, ["language", "score"])


def fit_language_model(
    labelled: DataFrame,
    sample_chars: int = 2**16,
    language: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Build each language's automaton from up to ``sample_chars`` characters of random excerpts.

    Excerpts are sampled from anywhere in a text, and from as many texts as possible. Rows with a
    null language or no letters are ignored, and texts are deduplicated within each language.
    """
    n_excerpts = sample_chars // EXCERPT_CHARS
    if n_excerpts < 1:
        raise SettingsError(f"sample_chars must be at least {EXCERPT_CHARS}")
    df = labelled.select(col(language).cast("string"), text_or_empty(text)).toDF(
        "lang", "text"
    )
    df = df.where(col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN))
    counts = df.groupBy("lang").agg(approx_count_distinct("text").alias("n"))
    counts = [
        row.asDict() for row in collect_at_most(counts, MAX_LANGUAGES, "languages")
    ]
    counts = broadcast(
        create_local_df(labelled.sparkSession, counts, "lang string, n long")
    )
    # Downsample first to bound the number of texts in each language's window partition.
    sampled_df = df.join(counts, "lang").where(
        pmod(F.hash("text"), col("n")) < 2 * n_excerpts
    )
    excerpts = sampled_df.distinct().select(
        "lang",
        xxhash64("text").alias("origin"),
        explode(extract_matches(col("text"), f"(?s).{{1,{EXCERPT_CHARS}}}")).alias(
            "excerpt"
        ),
    )
    random_order = xxhash64("excerpt")
    rank_in_text = row_number().over(
        Window.partitionBy("lang", "origin").orderBy(random_order)
    )
    rank_in_language = row_number().over(
        Window.partitionBy("lang").orderBy("turn", random_order)
    )
    samples = (
        excerpts.withColumn("turn", rank_in_text)
        .withColumn("rank", rank_in_language)
        .where(col("rank") <= n_excerpts)
        .groupBy("lang")
        .agg(array_join(sort_array(collect_list("excerpt")), " "))
    )
    return LanguageModel(
        {
            name: SuffixAutomaton.of(normalize_texts(pa.array([sample]))[0].tobytes())
            for name, sample in sorted(samples.collect())
        }
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its softmax confidence ``lang_score``, computed from the full text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties resolve to the language whose name sorts first. Identical texts get identical
    results, existing output columns are overwritten, and empty input produces no rows.
    """
    prediction = text_udf(model.identify, "language string, score double", 2**23)(
        text_or_empty(text)
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse runs of ASCII non-letters to a space, dropping leading runs.

    Returns the concatenated bytes and the byte length of each normalised text.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    after_letter = np.concatenate([[False], is_letter])
    after_letter[offsets] = False
    keep_mask = is_letter | after_letter[:-1]
    lengths = np.diff(offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets))
    return np.where(is_letter, data, np.uint8(_SPACE))[keep_mask], lengths


def _to_padded_chunks(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-size padded chunks, one per column, and the index of each chunk's text."""
    chunk_counts = -(-lengths // CHUNK_BYTES)
    row_ids = np.repeat(np.arange(len(lengths)), chunk_counts)
    remaining_bytes = (
        lengths[row_ids]
        - (np.arange(len(row_ids)) - counts_to_offsets(chunk_counts)[row_ids])
        * CHUNK_BYTES
    )
    padded = np.full((len(row_ids), CHUNK_BYTES), _PADDING, np.uint8)
    padded[np.arange(CHUNK_BYTES) < remaining_bytes[:, None]] = data
    return np.ascontiguousarray(padded.T), row_ids
