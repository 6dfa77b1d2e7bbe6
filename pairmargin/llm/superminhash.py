"""Word shingles and their SuperMinHash signatures (Ertl, 2017), for a slice of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairmargin.llm.batches import hash_strings, counts_to_offsets, mix64, split_words

_UNSET = np.iinfo(np.uint64).max
_LOW_32_MASK = np.uint64(2**32 - 1)
_HALF_BITS = np.uint64(32)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words has one shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never cross into the next one.
    padded = np.zeros(len(words.code) + (len(texts) + 1) * width, np.uint64)
    positions = np.arange(len(words.code)) + words.row * width
    padded[positions] = hash_strings(words.vocabulary)[words.code]
    shingles = padded[:-width]
    for step in range(1, width):
        shingles = mix64(shingles) + padded[step : step - width]
    starts = counts_to_offsets(words.counts + width)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def compute_signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Return one signature of ``size`` slots per set; P(slot match) is the Jaccard similarity.

    Each element defines its own permutation of the slots and generates a candidate value in
    ``[j, j + 1)`` for the ``j``-th one. Each slot keeps its minimum. No element generates two low
    values, so slots are negatively correlated, which reduces variance. Step ``j`` is vectorized
    over all elements, and a set exits early once its slots are filled, as later values are larger.
    """
    signatures = np.full((len(sets), size), _UNSET, np.uint64)
    elements = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    perms = np.arange(size, dtype=np.min_scalar_type(size))
    perm_offsets = np.zeros_like(set_ids)
    for step, salt in enumerate(mix64(np.arange(1, size + 1, dtype=np.uint64))):
        hashes = mix64(elements + salt)
        swap_index = step + (
            ((hashes >> _HALF_BITS) * np.uint64(size - step)) >> _HALF_BITS
        ).astype(np.int64)
        candidates = np.uint64(step << 32) | (hashes & _LOW_32_MASK)
        np.minimum.at(
            signatures.ravel(),
            set_ids * size + perms[perm_offsets + swap_index],
            candidates,
        )

        unfinished = np.bincount(set_ids, minlength=len(sets)) > 0
        unfinished[unfinished] = (signatures[unfinished] == _UNSET).any(axis=1)
        if not unfinished.any():
            break
        active = unfinished[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        swap_index = swap_index[active]
        if step:
            perm_offsets = perm_offsets[active]
        else:
            # Per-element permutations are only needed after the first step, when large sets are done.
            perms = np.tile(perms, len(set_ids))
            perm_offsets = np.arange(len(set_ids)) * size
        perms[perm_offsets + swap_index] = perms[perm_offsets + step]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band of consecutive slots, salted by band."""
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for column in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys + column)
    return keys.view(np.int64)
