"""Executor-side steps of a sparse suffix array: suffix selection and comparison of adjacent sorted suffixes.

Every window of ``min_words`` words has a minimizer: its leftmost anchor with the smallest hash. Equal windows select
the same anchor at the same offset, so keeping only the suffixes that start at a minimizer misses no duplicate window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reelmart.llm.arrays import (
    GOLDEN_GAMMA,
    hash_windows,
    offsets,
    concat_ranges,
    runs,
    mix64,
)


@dataclass(frozen=True)
class PassageConfig:
    """Settings for detecting duplicate passages of at least ``min_words`` words.

    Suffixes are selected by their first ``anchor_words`` words, and those sharing an anchor are split into slices of
    about ``most_suffixes``. These two settings affect performance only, not the result.
    """

    min_words: int = 50
    anchor_words: int = 16
    most_suffixes: int = 2_048

    def __post_init__(self):
        if not 0 < self.anchor_words < self.min_words:
            raise ValueError("an anchor must be shorter than a passage")

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend past its anchor on either side."""
        return self.min_words - self.anchor_words


class Suffixes(NamedTuple):
    """Suffixes selected from a batch of texts, stored as parallel arrays.

    ``anchor`` is the anchor hash and ``text`` is the index of the source text. ``position`` is the word offset within
    that text, and ``place`` is the word offset within the batch. Each suffix is the minimizer of the windows that
    start between ``least_lead`` and ``most_lead`` words before it.
    """

    anchor: np.ndarray
    text: np.ndarray
    position: np.ndarray
    place: np.ndarray
    least_lead: np.ndarray
    most_lead: np.ndarray

    def take(self, selection: np.ndarray) -> "Suffixes":
        """Return the suffixes selected by an index array or boolean mask."""
        return Suffixes(*(column[selection] for column in self))


def select_suffixes(
    word_hashes: np.ndarray, word_counts: np.ndarray, passages: PassageConfig
) -> Suffixes:
    """Select the suffixes that start at a minimizer, given concatenated word hashes and each text's word count."""
    anchors = hash_windows(word_hashes, passages.anchor_words)
    min_hashes = anchors
    min_indices = np.arange(len(anchors))
    span = 1
    while span <= passages.reach:
        shift = min(span, passages.reach + 1 - span)
        min_indices = np.where(
            min_hashes[shift:] < min_hashes[:-shift],
            min_indices[shift:],
            min_indices[:-shift],
        )
        min_hashes = np.minimum(min_hashes[shift:], min_hashes[:-shift])
        span += shift

    bounds = offsets(word_counts)
    window_starts = concat_ranges(
        bounds[:-1], np.maximum(word_counts - passages.min_words + 1, 0)
    )
    run_starts, run_lengths = runs(min_indices[window_starts])
    word_idx = min_indices[window_starts[run_starts]]
    text_idx = bounds.searchsorted(word_idx, "right") - 1
    max_lead = word_idx - window_starts[run_starts]
    min_lead = max_lead - run_lengths + 1
    return Suffixes(
        anchors[word_idx].view(np.int64),
        text_idx,
        word_idx - bounds[text_idx],
        word_idx,
        min_lead,
        max_lead,
    )


def context_hashes(
    word_hashes: np.ndarray, suffixes: Suffixes, passages: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit hashes of the words before and after each anchor, nearest first and zeroed outside its windows."""
    steps = np.arange(passages.reach)
    short_hashes = word_hashes.astype(np.uint32)
    before = short_hashes.take(suffixes.place[:, None] - 1 - steps, mode="clip")
    after = short_hashes.take(
        suffixes.place[:, None] + passages.anchor_words + steps, mode="clip"
    )
    before[steps >= suffixes.most_lead[:, None]] = 0
    after[steps >= passages.reach - suffixes.least_lead[:, None]] = 0
    return before, after


def extend_matches(
    anchors: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
    is_window: np.ndarray,
    ordinals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of each suffix's duplicate windows, and of those that also occur in a suffix with a lower ordinal.

    ``is_window`` and both masks are indexed by ``[suffix, lead]``: the window starting ``lead`` words before the anchor.
    Adjacent suffixes in sorted order give the match length to the right. The longest match to the left may be another
    suffix, so suffixes are also sorted by left context. Two windows are equal if they share a run in both sort orders.
    """
    reach = before.shape[1]
    left_rank, left_lcp = _compare_neighbours(anchors, before)
    right_rank, right_lcp = _compare_neighbours(anchors, after)
    is_duplicate = np.zeros_like(is_window)
    has_earlier = np.zeros_like(is_window)
    for lead in range(reach + 1):
        rows = np.flatnonzero(is_window[:, lead])
        left_run = np.cumsum(left_lcp < lead)[left_rank[rows]]
        right_run = np.cumsum(right_lcp < reach - lead)[right_rank[rows]]
        _, groups, counts = np.unique(
            left_run << 32 | right_run, return_inverse=True, return_counts=True
        )
        min_ordinals = np.full(len(counts), len(anchors))
        np.minimum.at(min_ordinals, groups, ordinals[rows])
        is_duplicate[rows, lead], has_earlier[rows, lead] = (
            counts[groups] > 1,
            ordinals[rows] > min_ordinals[groups],
        )
    return is_duplicate, has_earlier


def window_hashes(
    anchors: np.ndarray, before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """For each ``[suffix, lead]``, hash the window that starts ``lead`` words before the anchor."""
    context = np.hstack([before, after]).astype(np.uint64)
    positional_hashes = mix64(
        context + np.arange(context.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    left, right = (
        np.pad(side.cumsum(axis=1), ((0, 0), (1, 0)))
        for side in np.hsplit(positional_hashes, 2)
    )
    return (left + right[:, ::-1]).view(np.int64) + anchors[:, None]


def _compare_neighbours(
    anchors: np.ndarray, context: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank by anchor and context, and the longest common prefix (LCP) array, indexed by rank.

    Each LCP entry counts the context words shared with the previous suffix, or is -1 for an anchor's first suffix.
    """
    keys = np.hstack(
        [np.ascontiguousarray(anchors).view(np.uint32).reshape(-1, 2), context]
    )
    order = np.argsort(keys.view(f"V{keys.strides[0]}").ravel())
    mismatches = np.pad(
        keys[order[1:]] != keys[order[:-1]], ((1, 0), (0, 1)), constant_values=True
    )
    return np.argsort(order), np.maximum(mismatches.argmax(axis=1) - 2, -1)
