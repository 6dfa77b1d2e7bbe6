"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    words = split_on_whitespace((text or "").translate(_LOWER))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicate_groups(rows, width):
    shingle_sets = {key: shingles(text, width) for key, text in rows}
    groups = {key: {key} for key in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        (key, len(shingle_sets[key]), min(groups[key]), key == min(groups[key]))
        for key, _ in rows
    ]


def to_contiguous_ranges(positions):
    """Merge consecutive integers into half-open ``(start, end)`` ranges."""
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(members) for _, members in grouped)
    ]


def repeats(texts, window):
    """Remove duplicate substrings and return each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        raw[i : i + window] for raw in encoded for i in range(len(raw) - window + 1)
    )
    results = []
    for raw in encoded:
        removal_mask = bytearray(len(raw))
        for i in range(len(raw) - window + 1):
            if counts[raw[i : i + window]] > 1:
                removal_mask[i : i + window] = b"\1" * window
        remaining = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        results.append(
            (
                to_contiguous_ranges(
                    i for i, is_removed in enumerate(removal_mask) if is_removed
                ),
                remaining,
            )
        )
    return results


def contamination(text, items, window_words, containment=1.0):
    """Return a text's word count, its contaminated word positions, and the matched item IDs."""

    def tokenize(value):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(_LOWER)
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        for offset in range(max(len(item) - window_words + 1, bool(item))):
            window = item[offset : offset + window_words]
            for start in range(len(words) - len(window) + 1):
                n_matches = sum(
                    a == b for a, b in zip(window, words[start : start + window_words])
                )
                if n_matches >= containment * len(window) - 1e-9:
                    matched_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    return len(words), matched_positions, sorted(matched_ids - {None})


def capped_shares(total, weights, caps):
    shares = {i: Fraction(0) for i, weight in enumerate(weights) if not weight}
    while unallocated := [i for i in range(len(caps)) if i not in shares]:
        unit_share = Fraction(total - sum(shares.values())) / sum(
            weights[i] for i in unallocated
        )
        capped = {i: caps[i] for i in unallocated if unit_share * weights[i] > caps[i]}
        shares |= capped or {i: unit_share * weights[i] for i in unallocated}
    return [shares[i] for i in range(len(caps))]
