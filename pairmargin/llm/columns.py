"""Text column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
)

# Matches a word delimited by ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with the empty string."""
    return make_valid_utf8(concat_ws("", text))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, using ``lower`` as a fast path for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(translated)


def extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def run_bounds(length: Column, value_at: Callable[[Column], Column]) -> Column:
    """Return the start index of each run of equal values, followed by the end of the last run.

    ``value_at`` must return null for out-of-range indices.
    """
    indices = sequence(lit(0), length)
    return F.filter(
        indices, lambda index: ~value_at(index).eqNullSafe(value_at(index - 1))
    )
