"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

Lengths are rounded up into a few hundred size classes. Short patterns that fill a sequence exactly are enumerated, and
non-negative least squares (NNLS) fits their repeat counts to the histogram. The counts are rounded and the patterns are
filled with pieces of exact lengths. Remaining pieces backfill the space left by rounding, or are placed by best-fit
decreasing. Run time and plan size scale with the sequence capacity rather than the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np


class PlacementRun(NamedTuple):
    """An assignment of ``count`` pieces of one ``length``, starting at ``first_rank``, to consecutive sequences.

    Pieces are distributed round-robin over ``width`` sequences starting at ``first_sequence``. Within each sequence
    they are placed contiguously from ``offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    width: int
    offset: int


def plan_packing(
    histogram: np.ndarray, classes: int = 512, depth: int = 8
) -> list[PlacementRun]:
    """Assign every piece a position. ``histogram[n]`` counts pieces of length n, and its last index is the capacity."""
    capacity = len(histogram) - 1
    class_width = -(-capacity // classes)
    slots = capacity // class_width
    patterns = enumerate_patterns(slots, depth)
    demand = np.append(
        0.0,
        histogram[1 : slots * class_width + 1].reshape(slots, class_width).sum(axis=1),
    )
    repeats = np.floor(fit_repeats(patterns, demand) + 0.5).astype(np.int64)

    # Try both: backfilling helps when there are short pieces, but otherwise consumes pieces that other patterns need.
    plans = [
        _PackingPlan(histogram, class_width, backfill) for backfill in (True, False)
    ]
    for plan in plans:
        # Apply patterns with the longest pieces first, so that the remaining pieces are short and pack well.
        for index in np.flatnonzero(repeats)[::-1]:
            plan.add_pattern(
                [size * class_width for size in patterns[index].tolist() if size],
                int(repeats[index]),
            )
        plan.add_remainder()
    return min((plan.runs for plan in plans), key=sequence_count)


def sequence_count(runs: list[PlacementRun]) -> int:
    """Return the number of sequences a plan uses."""
    return max((run.first_sequence + run.width for run in runs), default=0)


class _PackingPlan:
    """A packing plan under construction. Consecutive sequences with identical contents are tracked as one shelf."""

    def __init__(self, histogram: np.ndarray, class_width: int, backfill: bool):
        self.runs: list[PlacementRun] = []
        self._histogram = histogram
        self._left = histogram.copy()
        self._capacity = len(histogram) - 1
        self._class_width = class_width
        self._tops_up = backfill
        self._sequences = 0
        # One (free space, first sequence, sequence count) tuple per shelf, in ascending order.
        self._shelves: list[tuple[int, int, int]] = []

    def add_pattern(self, sizes: list[int], repeats: int) -> None:
        """Add up to ``repeats`` sequences approximating the descending ``sizes``, stopping when pieces run out."""
        while repeats and (contents := self._contents(sizes)):
            width = min(
                repeats,
                *(
                    int(self._left[length]) // count
                    for length, count in contents.items()
                ),
            )
            free_space = self._capacity
            for length, count in contents.items():
                free_space = self._place(
                    length, count, self._sequences, width, free_space
                )
            insort(self._shelves, (free_space, self._sequences, width))
            self._sequences += width
            repeats -= width

    def add_remainder(self) -> None:
        """Place all remaining pieces using best-fit decreasing."""
        insort(
            self._shelves, (self._capacity, self._sequences, int(self._left.sum()) + 1)
        )
        for length in np.flatnonzero(self._left)[::-1].tolist():
            while remaining := int(self._left[length]):
                free_space, first_sequence, available = self._shelves.pop(
                    bisect_left(self._shelves, (length,))
                )
                count = min(free_space // length, remaining)
                width = min(available, remaining // count)
                insort(
                    self._shelves,
                    (
                        self._place(length, count, first_sequence, width, free_space),
                        first_sequence,
                        width,
                    ),
                )
                if width < available:
                    insort(
                        self._shelves,
                        (free_space, first_sequence + width, available - width),
                    )

    def _contents(self, sizes: list[int]) -> Counter:
        """Select the longest remaining piece for each size, or return an empty counter if a size class is exhausted.

        When backfilling, only the first piece must match its size class, and the last size is replaced by as many
        pieces as still fit.
        """
        contents = Counter()
        remaining = self._left.copy()
        free_space = self._capacity
        for size in chain(sizes[:-1], repeat(sum(sizes))) if self._tops_up else sizes:
            length = int(
                np.flatnonzero(remaining[: min(size, free_space) + 1]).max(initial=0)
            )
            if length <= size - self._class_width and not (self._tops_up and contents):
                return Counter()
            if not length:
                break
            contents[length] += 1
            remaining[length] -= 1
            free_space -= length
        return contents

    def _place(
        self, length: int, count: int, start: int, width: int, free_space: int
    ) -> int:
        """Add ``count`` pieces to each of ``width`` sequences from ``start``, and return the remaining free space."""
        first_rank = int(self._histogram[length] - self._left[length])
        self.runs.append(
            PlacementRun(
                length,
                first_rank,
                count * width,
                start,
                width,
                self._capacity - free_space,
            )
        )
        self._left[length] -= count * width
        return free_space - count * length


def enumerate_patterns(slots: int, depth: int) -> np.ndarray:
    """Return patterns of sizes that sum to ``slots``, one per row, padded with zeros.

    Includes all patterns of up to three pieces, plus those of up to ``depth`` pieces that repeat one size and split the
    remainder evenly.
    """
    candidates = {
        (small, middle, slots - small - middle)
        for small in range(slots // 3 + 1)
        for middle in range(small, (slots - small) // 2 + 1)
    }
    for copies in range(1, depth):
        for splits in range(1, depth - copies + 1):
            for size in range(1, (slots - splits) // copies + 1):
                base_size, remainder = divmod(slots - copies * size, splits)
                candidates.add(
                    (size,) * copies
                    + (base_size + 1,) * remainder
                    + (base_size,) * (splits - remainder)
                )
    patterns = {
        tuple(sorted(filter(None, pattern), reverse=True)) for pattern in candidates
    }
    return np.array(
        [
            pattern + (0,) * (depth - len(pattern))
            for pattern in sorted(patterns)
            if len(pattern) <= depth
        ]
    )


def fit_repeats(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Return non-negative repeat counts that minimise the squared error between piece counts and ``demand[size]``.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are sizes, so rounding error is
    small. The inverse Gram matrix is updated incrementally as patterns enter and leave the active set.
    """
    target = demand / max(demand.max(), 1)
    norms = np.sqrt(
        (
            (patterns[:, :, None] == patterns[:, None, :]) & (patterns[:, :, None] > 0)
        ).sum(axis=(1, 2))
    )
    patterns_t = np.ascontiguousarray(patterns.T)
    active = np.zeros(0, int)
    weights = np.zeros(0)
    gram_inv = np.zeros((0, 0))

    def count_pieces(indices: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            patterns[indices].ravel(),
            np.repeat(repeats, patterns.shape[1]),
            len(demand),
        )
        counts[0] = 0
        return counts

    for _ in range(10 * len(demand)):
        gains = (target - count_pieces(active, weights))[patterns_t].sum(axis=0) / norms
        gains[active] = 0
        best = gains.argmax(keepdims=True)
        column = count_pieces(best, np.ones(1))
        gram_column = column[patterns[active]].sum(axis=1)
        update_vector = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ update_vector[:-1]
        if gains[best] < 1e-7 or schur_complement < 1e-9:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            update_vector, update_vector / schur_complement
        )
        active = np.append(active, best)
        weights = np.append(weights, 0)
        while True:
            direction = gram_inv @ (target - count_pieces(active, weights))[
                patterns[active]
            ].sum(axis=1)
            step_limits = np.divide(
                weights,
                -direction,
                out=np.full(len(direction), np.inf),
                where=direction < 0,
            )
            blocking = step_limits.argmin()
            weights = np.maximum(weights + min(step_limits[blocking], 1) * direction, 0)
            if step_limits[blocking] > 1:
                break
            gram_inv -= np.outer(
                gram_inv[blocking], gram_inv[blocking] / gram_inv[blocking, blocking]
            )
            gram_inv = np.delete(np.delete(gram_inv, blocking, 0), blocking, 1)
            active = np.delete(active, blocking)
            weights = np.delete(weights, blocking)
    return np.bincount(active, weights * max(demand.max(), 1), len(patterns))
