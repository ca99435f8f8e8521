"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

A plan is a list of patterns, each repeated as often as the remaining pieces allow. Every pattern nearly
exhausts one length, so runtime and plan size depend on the capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMBINATION_SIZE = 3


class PackingPattern(NamedTuple):
    """A layout shared by `repeats` sequences. `lengths` maps each piece length to its count per sequence."""

    lengths: Counter[int]
    repeats: int


class _SubsetSumIndex:
    """Counts of unassigned pieces, with a subset-sum index over combinations of up to three pieces.

    `_ways[n, total]` is the number of n-piece combinations that sum to `total`. It covers at most three pieces
    of each length, and never more than are available. Totals are small, so they index the array directly.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add pieces of the given length, or remove them if `count` is negative."""
        n_indexed = min(self.counts[length], _MAX_COMBINATION_SIZE)
        self.counts[length] += count
        delta = min(self.counts[length], _MAX_COMBINATION_SIZE) - n_indexed
        for _ in range(delta):
            for n_pieces in range(_MAX_COMBINATION_SIZE, 0, -1):
                self._ways[n_pieces, length:] += self._ways[n_pieces - 1, :-length]
        for _ in range(-delta):
            for n_pieces in range(1, _MAX_COMBINATION_SIZE + 1):
                self._ways[n_pieces, length:] -= self._ways[n_pieces - 1, :-length]

    def longest(self, limit: int) -> int:
        """Return the largest available length up to `limit`, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove the fewest pieces (at most three) that sum to `gap` and return their lengths, or None if impossible."""
        subset_sizes = np.flatnonzero(self._ways[:, gap])
        return self._take(gap, int(subset_sizes[0])) if len(subset_sizes) else None

    def _take(self, gap: int, n_pieces: int) -> list[int]:
        """Remove `n_pieces` pieces that sum to `gap` and return their lengths.

        Prefers similar lengths, which reserves short pieces for the gaps that only they can fill.
        """
        if not n_pieces:
            return []
        candidates = np.flatnonzero(
            (self.counts[: gap + 1] > 0) & (self._ways[n_pieces - 1, gap::-1] > 0)
        )
        for length in candidates[candidates * n_pieces >= gap].tolist():
            self.add(length, -1)
            if self._ways[n_pieces - 1, gap - length]:
                return [length, *self._take(gap - length, n_pieces - 1)]
            self.add(length, 1)
        raise AssertionError("the index lists a sum that the stock cannot make")


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack `counts[length]` pieces of each length, using exact fills first and best fit for the remainder."""
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    index = _SubsetSumIndex(counts, capacity)
    full_patterns = []
    residual = {}
    while max_length := index.longest(capacity):
        if lengths := _find_exact_fill(index, capacity):
            repeats = int(
                min(
                    index.counts[length] // n_pieces
                    for length, n_pieces in lengths.items()
                )
            )
            full_patterns.append(PackingPattern(lengths, repeats))
            for length, n_pieces in lengths.items():
                index.add(length, -n_pieces * repeats)
        else:
            residual[max_length] = int(index.counts[max_length])
            index.add(max_length, -residual[max_length])
    return _pack_residual(full_patterns, Counter(residual), capacity)


def _find_exact_fill(index: _SubsetSumIndex, capacity: int) -> Counter[int] | None:
    """Return piece lengths that fill one sequence exactly, or None if the search fails.

    Greedily selects the longest pieces that fit until the index has a complement for the remaining gap.
    """
    selected = Counter()
    gap = capacity
    complement = None
    while complement is None and (length := index.longest(gap)):
        # Select in bulk: three pieces cannot fill a gap larger than three times the longest piece.
        n_pieces = int(
            min(index.counts[length], max(1, gap // length - _MAX_COMBINATION_SIZE))
        )
        index.add(length, -n_pieces)
        selected[length] += n_pieces
        gap -= length * n_pieces
        complement = index.take_complement(gap)
    selected.update(complement or [])
    for length, n_pieces in selected.items():
        index.add(length, n_pieces)
    return None if complement is None else selected


def _pack_residual(
    full_patterns: list[PackingPattern], residual: Counter[int], capacity: int
) -> list[PackingPattern]:
    """Complete the plan by packing the residual pieces with best-fit decreasing.

    The last exact fills may have used pieces that would fit in the residual sequences' gaps, so
    progressively more of them are repacked with the residual. Returns the plan with the fewest sequences.
    """
    plans = [full_patterns + _best_fit_decreasing(residual, capacity)]
    n_to_repack = 1
    lower_bound = sum(pattern.repeats for pattern in full_patterns) - (
        -sum(n * count for n, count in residual.items()) // capacity
    )
    while full_patterns and _count_sequences(plans[-1]) > lower_bound:
        for lengths, repeats in full_patterns[-n_to_repack:]:
            residual.update(
                {length: n_pieces * repeats for length, n_pieces in lengths.items()}
            )
        full_patterns, n_to_repack = full_patterns[:-n_to_repack], 2 * n_to_repack
        plans.append(full_patterns + _best_fit_decreasing(residual, capacity))
    return min(plans, key=_count_sequences)


def _count_sequences(plan: list[PackingPattern]) -> int:
    return sum(pattern.repeats for pattern in plan)


def _best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing on groups of identical sequences rather than on individual sequences."""
    groups: list[tuple[int, PackingPattern]] = []

    def insert_group(gap: int, lengths: Counter[int], repeats: int) -> None:
        if repeats and lengths:
            insort(
                groups,
                (gap, PackingPattern(lengths, repeats)),
                key=lambda group: group[0],
            )

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(groups, length, key=lambda group: group[0])
            gap, (lengths, repeats) = (
                groups.pop(best_idx)
                if best_idx < len(groups)
                else (capacity, (Counter(), remaining))
            )
            n_pieces = min(remaining, gap // length)
            n_sequences = min(repeats, remaining // n_pieces)
            insert_group(gap, lengths, repeats - n_sequences)
            insert_group(
                gap - n_pieces * length,
                lengths + Counter({length: n_pieces}),
                n_sequences,
            )
            remaining -= n_pieces * n_sequences
    return [pattern for _, pattern in groups]
