"""Compact windows (Peng, Wang and Deng, 2023): encode the MinHash of every long subsequence of a text in a few rows.

The window ``(left, centre, right)`` represents every subsequence within ``[left, right)`` that contains
``centre``. They all have the hash at ``centre`` as their minimum. The windows are the subtrees of the
Cartesian tree over the hashes, and a text of ``n`` tokens has about ``2 n / t`` windows of length ``t`` or more.
"""

from __future__ import annotations

import numpy as np

from signalloom.llm.batches import concat_ranges

LOW_32_MASK = np.uint64(2**32 - 1)
# Fibonacci hashing multiplier (2 ** 32 divided by the golden ratio) and its inverse modulo 2 ** 32.
HASH_MULTIPLIER = np.uint64(0x9E3779B9)
HASH_MULTIPLIER_INVERSE = np.uint64(pow(0x9E3779B9, -1, 2**32))


def compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return all windows of at least ``min_length`` as ``left``, ``centre`` and ``right`` rows indexing ``hashes``.

    Texts start at ``offsets``. Their trees are built together, level by level, pruning spans below ``min_length``.
    Hashes are compared on their upper 32 bits, with ties broken by hashed position to keep trees shallow for
    repetitive text.
    """
    positions = concat_ranges(np.zeros(1, np.int64), np.diff(offsets)).astype(np.uint64)
    sort_keys = np.append(
        hashes & ~LOW_32_MASK | positions * HASH_MULTIPLIER & LOW_32_MASK, LOW_32_MASK
    )
    spans = np.column_stack([offsets[:-1], offsets[1:]])
    text_starts = offsets[:-1]
    levels = [np.empty((3, 0), np.int64)]
    while (meets_min_length := spans[:, 1] - spans[:, 0] >= min_length).any():
        spans = spans[meets_min_length]
        text_starts = text_starts[meets_min_length]
        min_keys = np.minimum.reduceat(sort_keys[: spans[-1, 1] + 1], spans.ravel())[
            ::2
        ]
        left = spans[:, 0]
        centre = text_starts + (
            min_keys * HASH_MULTIPLIER_INVERSE & LOW_32_MASK
        ).astype(np.int64)
        right = spans[:, 1]
        levels.append(np.stack([left, centre, right]))
        spans = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
        text_starts = text_starts.repeat(2)
    return np.concatenate(levels, axis=1)


def start_intervals(windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's first and last start for subsequences of ``length``. Intervals in a tree are disjoint."""
    left, centre, right = windows
    return np.maximum(left, centre - length + 1), np.minimum(centre, right - length)


def find_overlap_intervals(
    first: np.ndarray, last: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, inclusive bounds of the ranges covered by at least ``min_depth`` closed intervals."""
    starts, ends = np.sort(first), np.sort(last + 1)
    endpoints = np.sort(np.concatenate([starts, ends]))
    is_covered = (
        starts.searchsorted(endpoints, side="right")
        - ends.searchsorted(endpoints, side="right")
        >= min_depth
    )
    transitions = endpoints[np.diff(is_covered, prepend=False)]
    return transitions[::2], transitions[1::2] - 1


def overlap_mask(first: np.ndarray, last: np.ndarray, min_depth: int) -> np.ndarray:
    """Return a mask of the closed intervals that contain a point covered by at least ``min_depth`` intervals."""
    overlap_first, overlap_last = find_overlap_intervals(first, last, min_depth)
    return overlap_first.searchsorted(last, side="right") > overlap_last.searchsorted(
        first
    )
