"""Order MinHash fingerprints (Marçais et al., 2019), built from native column expressions.

Each k-mer is tagged with its occurrence number, so a text becomes a set that preserves k-mer
frequencies. Each fingerprint entry takes the smallest few members of that set under a random
permutation, sorts them by text position and hashes the result. Entries match only if both content
and order match, so the fraction of matching entries decreases with edit distance, even for edits
that plain MinHash cannot detect.

The permutations are rotations of a hash ring, read from evenly spaced starting points. Each
rotation is a uniformly random permutation, and all rotations of a ring share a single sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    call_function,
    flatten,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pairmargin.errors import SettingsError
from pairmargin.llm.columns import let, extract_matches, run_bounds, text_or_empty

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a token.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,24}}|[{_UNSPACED_SCRIPT_RANGES}]"
CHAR_PATTERN = r"(?s)."

_DIGITS = 4
_LOW_32_MASK = 2**32 - 1


@dataclass(frozen=True)
class OrderMinHash:
    """An Order MinHash scheme. Fingerprints are comparable only if built with the same settings.

    Attributes:
        symbols: regex whose matches are the tokens of a text, such as ``CHAR_PATTERN``.
        k: number of tokens per k-mer. A shorter text forms a single k-mer.
        tuple_size: number of k-mers hashed into each entry. Values above 1 are order-sensitive.
        rings, rotations: a fingerprint has ``rings * rotations`` entries.
    """

    symbols: str = WORD_PATTERN
    k: int = 2
    tuple_size: int = 2
    rings: int = 2
    rotations: int = 32

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.rings, self.rotations) < 1:
            raise SettingsError("k, tuple_size, rings and rotations must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Fingerprint the full text, using four hex digits per entry. Null is treated as empty.

        The result depends only on the text, and takes ``O(n log n)`` time even on repetitive input.
        """
        kmers = let(
            extract_matches(text_or_empty(text), self.symbols), self._sorted_kmers
        )

        def build_entries(members: Column) -> Column:
            return flatten(
                transform(
                    sequence(lit(1), lit(self.rings)),
                    lambda seed: let(_build_hash_ring(members, seed), self._entries),
                )
            )

        return lower(
            array_join(let(let(kmers, _hash_kmer_occurrences), build_entries), "")
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching entries, or null if either fingerprint is null."""
        left_entries, right_entries = (
            extract_matches(side, "." * _DIGITS) for side in (left, right)
        )
        matches = array_remove(
            zip_with(left_entries, right_entries, lambda a, b: a == b), False
        )
        return array_size(matches) / (self.rings * self.rotations)

    def _sorted_kmers(self, tokens: Column) -> Column:
        def hash_kmer(position: Column) -> Column:
            return _pack_hash_position(
                xxhash64(*(get(tokens, position + i) for i in range(self.k))), position
            )

        positions = sequence(lit(0), greatest(size(tokens) - self.k, lit(0)))
        return sort_array(transform(positions, hash_kmer))

    def _entries(self, ring: Column) -> Column:
        """For each rotation, hash the first ``tuple_size`` members from its start in text order."""

        def build_entry(start_index: Column) -> Column:
            smallest = [
                get(ring, (start_index + i) % size(ring))
                for i in range(self.tuple_size)
            ]
            keyed_by_position = [
                shiftleft(m, 32).bitwiseOR(shiftrightunsigned(m, 32)) for m in smallest
            ]
            ordered_hashes = transform(
                sort_array(array(*keyed_by_position)),
                lambda member: member.bitwiseAND(_LOW_32_MASK),
            )
            return lpad(
                F.hex(pmod(xxhash64(ordered_hashes), lit(16**_DIGITS))), _DIGITS, "0"
            )

        starts = [
            (2**64 * rotation // self.rotations) - 2**63
            for rotation in range(self.rotations)
        ]
        starts = array(*(lit(start).cast("long") for start in starts))
        return transform(
            transform(starts, lambda start: _count_below(ring, start)), build_entry
        )


def _pack_hash_position(hash_value: Column, position: Column) -> Column:
    """Pack 32 hash bits (high) and a position (low) into a long, so sorting retains positions."""
    return shiftleft(hash_value, 32).bitwiseOR(position)


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence number. ``kmers`` must be sorted."""

    def occurrence_numbers(bounds: Column) -> Column:
        return flatten(
            transform(
                F.slice(bounds, 2, size(bounds) - 1),
                lambda end, run_index: sequence(lit(1), end - get(bounds, run_index)),
            )
        )

    bounds = run_bounds(size(kmers), lambda index: shiftright(get(kmers, index), 32))
    return zip_with(kmers, let(bounds, occurrence_numbers), _rehash)


def _rehash(member: Column, salt: Column) -> Column:
    return _pack_hash_position(
        xxhash64(shiftright(member, 32), salt), member.bitwiseAND(_LOW_32_MASK)
    )


def _build_hash_ring(members: Column, seed: Column) -> Column:
    return sort_array(transform(members, lambda member: _rehash(member, seed)))


def _count_below(ring: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(ring, candidate - 1) < value, candidate).otherwise(count)

    top_bit = log2(size(ring) + 0.5).cast("int")
    return aggregate(sequence(top_bit, lit(0)), lit(0), search_step)
