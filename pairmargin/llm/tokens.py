"""Count tokens per document and attribute them to sections by character offset.

Encoding sections separately gives counts that differ from what a model sees, because tokens merge
across boundaries. Instead, each document is encoded once in full. Token spans are then joined to
section spans by binary search within the same task, so tokens never have to be exploded into
rows.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, lit, transform, when

from pairmargin.errors import SettingsError
from pairmargin.llm.batches import to_list_array, counts_to_offsets, use_small_batches
from pairmargin.llm.columns import text_or_empty

# How to attribute a token that crosses a boundary: to the section containing its first character,
# to the one containing its last, or to each section in proportion to the characters it contains.
ATTRIBUTION_RULES = ("first", "last", "share")

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The regex engine overflows on a million consecutive whitespace characters, so such runs are split.
MAX_BLANK_RUN = 2**19

_SECTION_TYPE = "struct<start long, end long, tokens double, crossing long>"
_TOKEN_COUNTS_SCHEMA = f"n_tokens long, sections array<{_SECTION_TYPE}>"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. It is serialized with the job, so executors need no file."""

    ranks: dict[bytes, int]
    pattern: str = BYTE_BPE_PATTERN

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Read a ``.tiktoken`` rank file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise SettingsError(
                "pass the folder of the vocabulary, or set TOKENIZER_DIR"
            )
        lines = map(bytes.split, Path(folder, name).read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})


def with_token_counts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | str = r"[^\n]*\n|[^\n]+",
    rule: str = "first",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` for the whole text, and ``sections`` with the tokens attributed to each.

    Each section has ``start`` and exclusive ``end`` in code points, its ``tokens`` under ``rule``,
    and the number of tokens ``crossing`` its boundaries. If the sections cover a text without gaps
    or overlaps, their tokens sum to ``n_tokens`` under every rule. Special tokens are encoded as
    ordinary text, and null text is treated as empty. Only whitespace runs longer than
    ``MAX_BLANK_RUN`` are encoded in chunks. Duplicate rows get identical counts, existing columns
    with the output names are overwritten, and empty input produces empty output.

    Args:
        sections: a regular expression whose matches are the sections (lines by default), or an
            array column of structs with ``start`` and ``end``. These may overlap or leave gaps,
            and are clipped to the text. A section with null or reversed bounds is empty.
        rule: one of ``ATTRIBUTION_RULES``.
    """
    if rule not in ATTRIBUTION_RULES:
        raise SettingsError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    pattern = re.compile(sections) if isinstance(sections, str) else None

    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        for texts, section_spans in batches:
            totals, attributed = [], []
            for text, spans in zip(texts, section_spans):
                text = text.as_py()
                spans = (
                    [m.span() for m in pattern.finditer(text)]
                    if pattern
                    else spans.as_py()
                )
                bounds = np.array(spans, np.int64).reshape(-1, 2).clip(0, len(text))
                starts, ends = encoder.character_spans(text)
                totals.append(len(starts))
                attributed.append(
                    attribute_tokens(
                        starts, ends, bounds[:, 0], bounds.max(axis=1), rule
                    )
                )
            fields = [np.concatenate(parts) for parts in zip(*attributed)]
            flat = pa.StructArray.from_arrays(
                fields, ["start", "end", "tokens", "crossing"]
            )
            nested = to_list_array(flat, [len(parts[0]) for parts in attributed])
            yield pa.StructArray.from_arrays(
                [pa.array(totals), nested], ["n_tokens", "sections"]
            )

    use_small_batches(docs.sparkSession)
    spans_col = lit(None) if pattern else transform(sections, _section_bounds)
    spans_col = coalesce(spans_col, array()).cast("array<array<long>>")
    counts = arrow_udf(count_tokens, _TOKEN_COUNTS_SCHEMA)(
        text_or_empty(text_col), spans_col
    )
    return docs.withColumns({name: counts[name] for name in ("n_tokens", "sections")})


def _section_bounds(section: Column) -> Column:
    has_bounds = section["start"].isNotNull() & section["end"].isNotNull()
    return when(has_bounds, array(section["start"], section["end"])).otherwise(
        lit([0, 0])
    )


def attribute_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    begin: np.ndarray,
    end: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, ...]:
    """Join sorted token spans to sections; return section bounds, token counts and crossing counts."""
    bounds = np.stack([begin, end])
    n_started = token_starts.searchsorted(bounds)
    n_ended = token_ends.searchsorted(bounds, "right")
    tokens_before = (n_started if rule == "first" else n_ended).astype(float)
    if rule == "share":
        # Tokens overlap by part of a character at most, so only one can straddle a boundary.
        is_split = n_started > n_ended
        tokens_before[is_split] += (
            bounds[is_split] - token_starts[n_ended[is_split]]
        ) / (token_ends - token_starts)[n_ended[is_split]]
    crosses_both = np.maximum(n_started[0] - n_ended[1], 0)
    crossing = ((n_started - n_ended).sum(axis=0) - crosses_both) * (end > begin)
    return begin, end, tokens_before[1] - tokens_before[0], crossing


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=vocabulary.pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def character_spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets. Tokens that split a character's bytes all span it."""
        split_points = []
        if len(text) > MAX_BLANK_RUN:
            runs = (run.span() for run in re.finditer(r"\s{1024,}", text))
            split_points = [
                point
                for a, b in runs
                for point in range(a + MAX_BLANK_RUN, b, MAX_BLANK_RUN)
            ]
        chunks = (text[a:b] for a, b in zip([0, *split_points], [*split_points, None]))
        token_ids = [
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in chunks
        ]
        byte_offsets = counts_to_offsets(
            self._token_bytes.take(np.concatenate(token_ids))
        )
        if text.isascii():
            return byte_offsets[:-1], byte_offsets[1:]
        char_counts = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return char_counts[byte_offsets[:-1]] - 1, char_counts[byte_offsets[1:] - 1]
