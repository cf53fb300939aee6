"""Plan the bin packing of pieces into sequences using only the histogram of piece lengths.

Running time and plan size are bounded by the sequence length, regardless of the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter

import numpy as np

MAX_COMPLEMENT_PIECES = 3


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``n_sequences`` sequences, with ``pieces[length]`` pieces per length."""

    pieces: Counter
    n_sequences: int


class PieceInventory:
    """Counts of the pieces left to pack, indexed by the sums of one, two and three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        # _ways[n][total] counts the ordered tuples of n available lengths that sum to total.
        self._ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for n in range(1, MAX_COMPLEMENT_PIECES + 1):
            self._ways[n] = np.convolve(self._ways[n - 1], self.counts > 0)[
                : capacity + 1
            ]

    def longest(self, max_length: int, reserved: Counter) -> int:
        """Return the length of the longest unreserved piece up to ``max_length``, or 0 if none."""
        available_lengths = np.flatnonzero(self.counts[: max_length + 1])[::-1]
        return next(
            (int(n) for n in available_lengths if self.counts[n] > reserved[n]), 0
        )

    def complement(self, gap: int, reserved: Counter) -> Counter | None:
        """Return the fewest unreserved pieces that fill the gap exactly, or None if not found."""
        for n_pieces in range(MAX_COMPLEMENT_PIECES + 1):
            for lengths in self._combinations(gap, n_pieces, 1):
                candidate = Counter(lengths)
                if all(
                    self.counts[n] >= reserved[n] + needed
                    for n, needed in candidate.items()
                ):
                    return candidate
        return None

    def take(self, pieces: Counter) -> PackingPattern:
        """Remove as many copies of a combination as are available and return them as a pattern."""
        n_sequences = int(min(self.counts[length] // n for length, n in pieces.items()))
        for length, n in pieces.items():
            self.counts[length] -= n * n_sequences
            if not self.counts[length]:
                self._unindex(length)
        return PackingPattern(pieces, n_sequences)

    def _combinations(
        self, total: int, n_pieces: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield ascending lengths summing to ``total``, most balanced first to save short pieces."""
        if not self._ways[n_pieces, total]:
            return
        if not n_pieces:
            yield ()
            return
        first_lengths = np.arange(total // n_pieces, min_length - 1, -1)
        is_feasible = (self.counts[first_lengths] > 0) & (
            self._ways[n_pieces - 1, total - first_lengths] > 0
        )
        for first in first_lengths[is_feasible].tolist():
            for rest in self._combinations(total - first, n_pieces - 1, first):
                yield (first, *rest)

    def _unindex(self, length: int) -> None:
        size = len(self.counts)
        for n in range(1, MAX_COMPLEMENT_PIECES + 1):
            for n_uses in range(1, min(n, (size - 1) // length) + 1):
                other_ways = self._ways[n - n_uses, : size - n_uses * length]
                self._ways[n, n_uses * length :] -= math.comb(n, n_uses) * other_ways


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build patterns that pack exactly ``counts[length]`` pieces per length from 1 to ``capacity``.

    Each sequence starts with the longest remaining piece. If one, two or three pieces fill the gap
    exactly, that combination is repeated as often as the counts allow; otherwise the longest piece
    that fits is added and the search continues. Lengths with no exact fit fall back to best-fit
    decreasing.

    The last exact fits may consume short pieces that would have fitted in the residual sequences.
    Unless the plan already meets the lower bound, some exact fits are therefore repacked with
    best-fit decreasing when that reduces the number of sequences.
    """
    inventory, exact_fits = PieceInventory(counts, capacity), []
    while first_length := inventory.longest(capacity, Counter()):
        pieces = _find_exact_fit(inventory, first_length, capacity)
        pattern = inventory.take(pieces or Counter([first_length]))
        exact_fits += [pattern] if pieces else []

    def build_plan(n_exact_fits: int) -> list[PackingPattern]:
        residuals = Counter(counts)
        for exact_fit in exact_fits[:n_exact_fits]:
            residuals.subtract(
                {
                    length: n * exact_fit.n_sequences
                    for length, n in exact_fit.pieces.items()
                }
            )
        return exact_fits[:n_exact_fits] + best_fit_decreasing(residuals, capacity)

    plan = build_plan(len(exact_fits))
    if (count_sequences(plan) - 1) * capacity < sum(
        n * length for length, n in counts.items()
    ):
        return plan
    return min(
        plan,
        *(build_plan(len(exact_fits) * n // 4) for n in (3, 2, 1, 0)),
        key=count_sequences,
    )


def count_sequences(patterns: Iterable[PackingPattern]) -> int:
    """Return the total number of sequences across the patterns."""
    return sum(pattern.n_sequences for pattern in patterns)


def _find_exact_fit(
    inventory: PieceInventory, first_length: int, capacity: int
) -> Counter | None:
    pieces = Counter()
    gap = capacity
    next_length = first_length
    while next_length:
        pieces[next_length] += 1
        gap -= next_length
        if (complement := inventory.complement(gap, pieces)) is not None:
            return pieces + complement
        next_length = inventory.longest(gap, pieces)
    return None


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""
    bins_by_gap: list[tuple[int, PackingPattern]] = []
    for length in sorted(counts, reverse=True):
        n_remaining = counts[length]
        while n_remaining:
            index = bisect_left(bins_by_gap, length, key=itemgetter(0))
            empty_bins = capacity, PackingPattern(Counter(), n_remaining)
            gap, best_fit = (
                bins_by_gap.pop(index) if index < len(bins_by_gap) else empty_bins
            )
            per_sequence = min(gap // length, n_remaining)
            n_used = min(best_fit.n_sequences, n_remaining // per_sequence)
            if best_fit.pieces and n_used < best_fit.n_sequences:
                bins_by_gap.insert(
                    index,
                    (
                        gap,
                        PackingPattern(best_fit.pieces, best_fit.n_sequences - n_used),
                    ),
                )
            extended = PackingPattern(
                best_fit.pieces + Counter({length: per_sequence}), n_used
            )
            insort(
                bins_by_gap, (gap - per_sequence * length, extended), key=itemgetter(0)
            )
            n_remaining -= per_sequence * n_used
    return [pattern for _, pattern in bins_by_gap]
