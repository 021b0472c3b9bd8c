"""Plan sequence packing from a histogram of piece lengths.

Each sequence starts with the longest available piece, and a subset-sum index over one, two and
three lengths finds an exact fit for the remaining space. The pattern is repeated while enough
pieces remain. Pieces with no exact complement are packed with best-fit decreasing. The running time
depends on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import comb

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


@dataclass(frozen=True)
class PackingPattern:
    """A layout with ``pieces[length]`` pieces of each length, repeated ``sequences`` times."""

    pieces: Counter
    sequences: int


class PieceInventory:
    """Counts of unpacked pieces, with a subset-sum index over their lengths.

    ``_ways[n][total]`` is the number of ways to write ``total`` as a sum of n available lengths.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._ways = [np.eye(1, capacity + 1, dtype=np.int64)[0]]
        for _ in range(_MAX_COMPLEMENT_PIECES):
            self._ways.append(
                np.convolve(self._ways[-1], self.counts > 0)[: capacity + 1]
            )

    def take(self, length: int, count: int) -> None:
        """Remove pieces. If the length is exhausted, drop all sums that use it from the index."""
        self.counts[length] -= count
        if self.counts[length] == 0:
            for num_terms, ways in enumerate(self._ways):
                for uses in range(1, num_terms + 1):
                    affected = ways[uses * length :]
                    affected -= (
                        comb(num_terms, uses)
                        * self._ways[num_terms - uses][: len(affected)]
                    )

    def longest(self, gap: int, reserved: Counter) -> tuple[int, ...]:
        """Return the length of the longest unreserved piece that fits ``gap``, if any."""
        for length in map(int, np.flatnonzero(self.counts[: gap + 1])[::-1]):
            if self.counts[length] > reserved[length]:
                return (length,)
        return ()

    def complement(self, gap: int, reserved: Counter) -> tuple[int, ...]:
        """Return the lengths of the fewest unreserved pieces that fill ``gap`` exactly, if any."""
        for num_terms in range(1, _MAX_COMPLEMENT_PIECES + 1):
            for lengths in self._sums(gap, num_terms, gap):
                if all(
                    self.counts[length] >= reserved[length] + lengths.count(length)
                    for length in lengths
                ):
                    return lengths
        return ()

    def _sums(
        self, total: int, num_terms: int, max_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield splits of ``total``, most even first, to save short pieces for small gaps."""
        if not self._ways[num_terms][total]:
            return
        if num_terms == 0:
            yield ()
            return
        candidates = np.arange(-(-total // num_terms), min(total, max_length) + 1)
        feasible = (self.counts[candidates] > 0) & (
            self._ways[num_terms - 1][total - candidates] > 0
        )
        for first in map(int, candidates[feasible]):
            for rest in self._sums(total - first, num_terms - 1, first):
                yield first, *rest


def find_exact_fit_patterns(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], Counter]:
    """Return the exact-fit patterns and the residual pieces for which none was found."""
    inventory = PieceInventory(counts, capacity)
    patterns, residual = [], Counter()
    while first_piece := inventory.longest(capacity, Counter()):
        pieces, gap = Counter(first_piece), capacity - first_piece[0]
        while gap and (
            next_pieces := inventory.complement(gap, pieces)
            or inventory.longest(gap, pieces)
        ):
            pieces.update(next_pieces)
            gap -= sum(next_pieces)
        if gap:
            residual[first_piece[0]] = int(inventory.counts[first_piece[0]])
            inventory.take(first_piece[0], residual[first_piece[0]])
        else:
            num_sequences = min(
                int(inventory.counts[length]) // count
                for length, count in pieces.items()
            )
            patterns.append(PackingPattern(pieces, num_sequences))
            for length, count in pieces.items():
                inventory.take(length, count * num_sequences)
    return patterns, residual


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place pieces, longest first, in the smallest gap that fits, filling equal gaps in bulk."""

    def by_gap(entry: tuple[int, PackingPattern]) -> int:
        return entry[0]

    bins = [(capacity, PackingPattern(Counter(), sum(counts.values())))]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, pattern = bins.pop(bisect_left(bins, length, key=by_gap))
            per_sequence = min(gap // length, remaining)
            num_sequences = min(pattern.sequences, remaining // per_sequence)
            extended = PackingPattern(
                pattern.pieces + Counter({length: per_sequence}), num_sequences
            )
            insort(bins, (gap - per_sequence * length, extended), key=by_gap)
            if num_sequences < pattern.sequences:
                insort(
                    bins,
                    (
                        gap,
                        PackingPattern(
                            pattern.pieces, pattern.sequences - num_sequences
                        ),
                    ),
                    key=by_gap,
                )
            remaining -= per_sequence * num_sequences
    return [pattern for _, pattern in bins if pattern.pieces]


def sequence_count(patterns: list[PackingPattern]) -> int:
    return sum(pattern.sequences for pattern in patterns)


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Find exact-fit patterns, then pack the residual pieces with best-fit decreasing.

    Exact fits may consume short pieces that would be better used in the gaps beside long residual
    pieces. The planner therefore also tries repacking the last 1, 3, 7, ... exact patterns with the
    residual and keeps the best result, so it never needs more sequences than best fit alone.
    """
    exact_patterns, residual = find_exact_fit_patterns(counts, capacity)
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    best_plan = exact_patterns + best_fit_decreasing(residual, capacity)
    step = 1
    while exact_patterns and sequence_count(best_plan) > lower_bound:
        for pattern in exact_patterns[-step:]:
            residual.update(
                {length: n * pattern.sequences for length, n in pattern.pieces.items()}
            )
        exact_patterns = exact_patterns[:-step]
        step = 2 * step
        best_plan = min(
            best_plan,
            exact_patterns + best_fit_decreasing(residual, capacity),
            key=sequence_count,
        )
    return best_plan
