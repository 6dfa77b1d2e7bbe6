"""Sparse suffix array construction by hash-based merge sort, with anchors to select the suffixes.

Everything here operates on a single bounded byte buffer within a task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Comparison hashes use a Mersenne prime modulus. Anchor hashes use modulus 2 ** 64 and an odd base.
MODULUS = 2**31 - 1
_ANCHOR_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = np.uint64(24)


class Segments(NamedTuple):
    """Byte ranges of a buffer in which every window has the same anchor.

    Attributes:
        row: index of the text that contains the segment.
        begin, length: the segment's byte range within that text.
        anchor: the anchor's offset from ``begin``.
        key: a hash of the anchor's bytes.
        periodic_length: if the segment repeats consecutively, as in "ab ab ab", the length in bytes
            of the whole run from ``begin``; otherwise 0. The repeats are not listed separately.
    """

    row: np.ndarray
    begin: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    periodic_length: np.ndarray


class AnchorSelector:
    """Selects each window's anchor (minimizer): its leftmost fixed-length substring of minimum hash.

    The choice depends only on the window's bytes, so identical windows have the same anchor at the
    same offset (winnowing; Schleimer et al., 2003). Adjacent windows usually share an anchor.
    """

    def __init__(self, window: int, anchor_length: int, capacity: int):
        self.window = window
        self.anchor_length = anchor_length
        self._powers = np.cumprod(np.full(capacity + 1, _ANCHOR_BASE, np.uint64))[1:]
        self._inverses = np.cumprod(
            np.full(capacity, pow(_ANCHOR_BASE, -1, 2**64), np.uint64)
        )
        self._places = np.arange(capacity, dtype=np.uint64)

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> Segments:
        """Segment the texts delimited by ``offsets``. Each must be at least one window long."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        hashes *= self._inverses[: len(hashes)]
        packed = (
            hashes >> _POSITION_BITS << _POSITION_BITS | self._places[: len(hashes)]
        )
        minima = _sliding_minimum(packed, self.window - self.anchor_length + 1)

        begin = np.union1d(np.flatnonzero(minima[1:] != minima[:-1]) + 1, offsets[:-1])
        row = np.searchsorted(offsets, begin, "right") - 1
        end = np.minimum(
            np.append(begin[1:], len(data)) + self.window - 1, offsets[row + 1]
        )
        has_full_window = end - begin >= self.window
        begin = begin[has_full_window]
        end = end[has_full_window]
        row = row[has_full_window]
        anchor = (minima[begin] % (np.uint64(1) << _POSITION_BITS)).astype(np.int64)

        digest = (prefix_sums[end] - prefix_sums[begin]) * self._inverses[begin]
        keep_mask, periodic_length = _collapse_periodic_runs(
            data, begin, end, row, digest
        )
        key = hashes[anchor].view(np.int64)
        fields = (
            row,
            begin - offsets[row],
            end - begin,
            anchor - begin,
            key,
            periodic_length,
        )
        return Segments(*(field[keep_mask] for field in fields))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _collapse_periodic_runs(
    data: np.ndarray,
    begin: np.ndarray,
    end: np.ndarray,
    row: np.ndarray,
    digest: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of segments to keep and the byte length of the periodic run each one starts."""
    matches_previous = (
        (np.diff(digest) == 0) & (np.diff(row) == 0) & (np.diff(end - begin) == 0)
    )
    runs = np.flatnonzero(
        np.diff(matches_previous, prepend=False, append=False)
    ).reshape(-1, 2)
    keep_mask = np.ones(len(begin), bool)
    periodic_length = np.zeros(len(begin), np.int64)
    for first, last in runs:
        run_bytes = data[begin[first] : end[last]]
        period = begin[first + 1] - begin[first]
        if np.array_equal(run_bytes[period:], run_bytes[:-period]):
            keep_mask[first + 1 : last + 1], periodic_length[first] = False, len(
                run_bytes
            )
    return keep_mask, periodic_length


class _Suffixes:
    """The strings ``data[start:end]``, comparable in logarithmic time using prefix hashes."""

    def __init__(self, data, start, end, powers: np.ndarray, modulus: int):
        self.data = data
        self.start = start
        self.length = end - start
        self._powers, self._modulus = powers, modulus
        self._sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(data * powers[: len(data)], out=self._sums[1:])

    def _hashes_agree(
        self, start_a: np.ndarray, start_b: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        hash_a = (self._sums[start_a + length] - self._sums[start_a]) % self._modulus
        hash_b = (self._sums[start_b + length] - self._sums[start_b]) % self._modulus
        return (
            hash_a * self._powers[start_b] - hash_b * self._powers[start_a]
        ) % self._modulus == 0

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Binary search each pair's longest common prefix (LCP) length. Collisions overestimate it."""
        lcp = np.minimum(self.length[a], self.length[b])
        mismatched = ~self._hashes_agree(self.start[a], self.start[b], lcp)
        start_a = self.start[a[mismatched]]
        start_b = self.start[b[mismatched]]
        high = lcp[mismatched]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) // 2
            matches = self._hashes_agree(start_a, start_b, middle)
            low = np.where(matches, middle, low)
            high = np.where(matches, high, middle)
        lcp[mismatched] = low
        return lcp

    def in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether ``a <= b`` lexicographically, using the byte after their common prefix."""
        byte_a, byte_b = (
            self.data.take(self.start[x] + lcp, mode="clip") for x in (a, b)
        )
        return (lcp == self.length[a]) | ((lcp < self.length[b]) & (byte_a < byte_b))

    def truly_share(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        raw = self.data.tobytes()
        candidates = zip(self.start[a].tolist(), self.start[b].tolist(), lcp.tolist())
        return all(raw[i : i + n] == raw[j : j + n] for i, j, n in candidates)


def _mergesort(suffixes: _Suffixes, position: np.ndarray) -> np.ndarray:
    """Merge sort all groups at once, bottom up. ``position`` is each suffix's index in its group."""
    order = np.arange(len(position))
    for level in range(int(position.max(initial=0)).bit_length()):
        width = 1 << level
        in_second_run = (position & width) > 0
        second_run = np.flatnonzero(in_second_run)
        rank = position[second_run] % width
        low = second_run - rank - width
        high = second_run - rank
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            a, b = order[middle], order[second_run[active]]
            is_after = suffixes.in_order(a, b, suffixes.common_extension(a, b))
            low[active[is_after]], high[active[~is_after]] = (
                middle[is_after] + 1,
                middle[~is_after],
            )
        # The running maximum keeps this a permutation even if a hash collision corrupted a search.
        is_target = np.zeros(len(order), bool)
        is_target[np.maximum.accumulate(low) + rank] = True
        merged = np.empty_like(order)
        merged[is_target], merged[~is_target] = (
            order[in_second_run],
            order[~in_second_run],
        )
        order = merged
    return order


class SuffixSorter:
    """Sorts selected suffixes using hashes, verifies against the bytes, and retries on collision."""

    def __init__(self, modulus: int = MODULUS):
        self._modulus = modulus
        self._bases = np.random.default_rng(0)
        self._draw_base()

    def _draw_base(self) -> None:
        self._base, self._powers = int(self._bases.integers(2, self._modulus)), np.ones(
            1, np.int64
        )

    def _powers_up_to(self, n: int) -> np.ndarray:
        while len(self._powers) <= n:
            factor = pow(self._base, len(self._powers), self._modulus)
            self._powers = np.concatenate(
                [self._powers, self._powers * factor % self._modulus]
            )
        return self._powers

    def sort(
        self, data: np.ndarray, start: np.ndarray, end: np.ndarray, group: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order of the strings ``data[start:end]`` in each run of equal ``group``.

        Also returns the LCP array: in sorted order, the length of the prefix each string shares
        with its predecessor, or -1 for the first string of a group.
        """
        index = np.arange(len(start))
        has_previous = np.concatenate([[False], group[1:] == group[:-1]])
        position = index - np.maximum.accumulate(np.where(has_previous, 0, index))
        while True:
            suffixes = _Suffixes(
                data, start, end, self._powers_up_to(len(data)), self._modulus
            )
            order = _mergesort(suffixes, position)
            a = order[index[has_previous] - 1]
            b = order[has_previous]
            pair_lcp = suffixes.common_extension(a, b)
            if suffixes.in_order(a, b, pair_lcp).all() and suffixes.truly_share(
                a, b, pair_lcp
            ):
                lcp = np.full(len(order), -1)
                lcp[has_previous] = pair_lcp
                return order, lcp
            self._draw_base()

    def repeats(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        anchor: np.ndarray,
        key: np.ndarray,
        min_length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the begin and end of each segment's repeats of at least ``min_length`` bytes.

        Segments with the same ``key`` must be adjacent, and are aligned at their anchors. The first
        pass sorts the reversed bytes before each anchor to find candidate match starts. The second
        sorts the suffixes at those starts, so that each is adjacent to its longest match. A segment
        without repeats has an end of 0.
        """
        anchor_offsets = offsets[:-1] + anchor
        begin = np.diff(offsets)
        end = np.zeros(len(anchor), np.int64)
        n = len(data)
        order, lcp = self.sort(
            data[::-1].copy(), n - anchor_offsets, n - offsets[:-1], key
        )
        if lcp.max() < 0:
            return begin, end
        position, depth, branch_id = _find_branch_points(lcp)
        segment = order[position]
        start = anchor_offsets[segment] - depth
        order, lcp = self.sort(data, start, offsets[segment + 1], branch_id)
        longest = np.maximum(lcp, np.append(lcp[1:], -1))
        matched = order[longest >= min_length]
        longest = longest[longest >= min_length]
        segment, start = segment[matched], start[matched] - offsets[segment[matched]]
        np.minimum.at(begin, segment, start)
        np.maximum.at(end, segment, start + longest)
        return begin, end


def _find_branch_points(lcp: np.ndarray) -> np.ndarray:
    """Return the position, depth and branch ID of every sorted string under each branch point."""
    branches = []
    for depth in np.unique(lcp[lcp >= 0]):
        run_id = np.cumsum(lcp < depth)
        is_branching = np.zeros(run_id[-1] + 1, bool)
        is_branching[run_id[lcp == depth]] = True
        position = np.flatnonzero(is_branching[run_id])
        branches.append(
            [
                position,
                np.full(len(position), depth),
                depth * len(lcp) + run_id[position],
            ]
        )
    return np.hstack(branches)
