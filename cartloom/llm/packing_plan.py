"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best fit decreasing.

Pieces of equal length are interchangeable, so each step places them in bulk. The cost depends on
the capacity rather than the number of pieces, and the result matches a single global pass.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Run(NamedTuple):
    """Consecutive sequences, each with ``per_sequence`` equal-length pieces from ``offset`` on."""

    length: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Plan the placement of all pieces, given the count of each length from 1 to ``capacity``."""
    fixed_sets, remainder = reduce_instance(histogram, capacity)
    runs, n_sequences = [], 0
    for lengths, n_copies in fixed_sets:
        for position, length in enumerate(lengths):
            runs.append(Run(length, n_sequences, n_copies, 1, sum(lengths[:position])))
        n_sequences += n_copies
    return runs + list(best_fit_decreasing(remainder, capacity, n_sequences))


def reduce_instance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], dict[int, int]]:
    """Return the dominant sets with their copy counts, and the histogram of remaining pieces.

    Each set has up to three lengths and appears in some optimal packing. A set stays dominant as
    pieces are removed, so all its copies are fixed at once. Fixing sets can make others dominant,
    so passes repeat until no new set is found.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_sets, prev_n_fixed = [], -1
    while len(fixed_sets) > prev_n_fixed:
        prev_n_fixed = len(fixed_sets)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                lengths := _find_dominant_set(counts, length, capacity)
            ):
                required = Counter(lengths)
                n_copies = int(
                    min(counts[member] // n for member, n in required.items())
                )
                for member, n in required.items():
                    counts[member] -= n * n_copies
                fixed_sets.append((lengths, n_copies))
    return fixed_sets, {length: n for length, n in enumerate(counts.tolist()) if n}


def _find_dominant_set(
    counts: np.ndarray, length: int, capacity: int
) -> tuple[int, ...]:
    """Return the dominant set containing a piece of this length, or ``()`` if none is provable."""
    residual = capacity - length
    sizes = np.arange(residual + 1)
    # The dominance criteria use at most three other pieces, so three copies per length suffice.
    others = np.repeat(sizes, np.minimum(counts[: residual + 1] - (sizes == length), 3))
    if not len(others):
        return (length,)
    largest = int(others[-1])
    if largest == residual or not _smallest_pieces_fit(others, 2, residual):
        return length, largest
    if _smallest_pieces_fit(others, 3, residual):
        return ()

    indices = np.arange(len(others))
    pair_indices = (
        np.minimum(np.searchsorted(others, residual - others, "right"), indices) - 1
    )
    best_pair_sum = (others + others[pair_indices])[pair_indices >= 0].max()
    if best_pair_sum <= largest:
        return length, largest
    if pair_indices[-1] < 0:
        return ()
    second = int(others[pair_indices[-1]])
    return (
        ()
        if _smallest_pieces_fit(others[others > second], 2, residual)
        else (length, largest, second)
    )


def _smallest_pieces_fit(sorted_lengths: np.ndarray, n: int, residual: int) -> bool:
    return len(sorted_lengths) >= n and sorted_lengths[:n].sum() <= residual


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, next_sequence: int = 0
) -> Iterator[Run]:
    """Assign pieces, longest first, to the fullest sequence with enough residual capacity."""
    # Sorted ranges of equally filled sequences: (residual capacity, first sequence, count).
    open_ranges: list[tuple[int, int, int]] = []
    for length, n_pending in sorted(histogram.items(), reverse=True):
        while n_pending:
            best_fit_index = bisect_left(open_ranges, (length,))
            if best_fit_index < len(open_ranges):
                residual, first, n_open = open_ranges.pop(best_fit_index)
            else:
                residual = capacity
                first = next_sequence
                n_open = -(-n_pending // (capacity // length))
                next_sequence += n_open
            # A sequence that receives a piece remains the best fit while another piece still fits.
            per_sequence = min(residual // length, n_pending)
            n_filled = min(n_open, n_pending // per_sequence)
            yield Run(length, first, n_filled, per_sequence, capacity - residual)
            n_pending -= n_filled * per_sequence
            insort(open_ranges, (residual - per_sequence * length, first, n_filled))
            if n_filled < n_open:
                insort(open_ranges, (residual, first + n_filled, n_open - n_filled))
