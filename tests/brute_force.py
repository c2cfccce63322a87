"""Brute-force reference implementations for results that can't be expressed in SQL."""

from __future__ import annotations

from itertools import combinations

import numpy as np


def apply_deadband(values: np.ndarray, tolerance: float) -> list[tuple[int, int]]:
    """Return the index of each value the deadband filter retains, and the number of values it represents."""
    retained_indices = [0]
    for index, value in enumerate(values):
        if abs(value - values[retained_indices[-1]]) > tolerance * abs(
            values[retained_indices[-1]]
        ):
            retained_indices.append(index)
    return list(
        zip(retained_indices, np.diff([*retained_indices, len(values)]).tolist())
    )


def reference_sigma_clip(
    values: np.ndarray, sigmas: float, max_passes: int
) -> tuple[np.ndarray, int]:
    """Return the values left after sigma clipping, and the number of passes that removed outliers."""
    for n_passes in range(max_passes):
        is_inlier = np.abs(values - values.mean()) <= sigmas * values.std()
        if is_inlier.all() or values.min() == values.max():
            return values, n_passes
        values = values[is_inlier]
    return values, max_passes


def min_mean_abs_error(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum mean absolute error of a linear fit. Some optimal line passes through two of the points."""
    pairs = ((a, b) for a, b in combinations(range(len(x)), 2) if x[a] != x[b])
    return min(
        np.abs(y - y[a] - (y[b] - y[a]) / (x[b] - x[a]) * (x - x[a])).mean()
        for a, b in pairs
    )


def min_kmeans_inertia(points: np.ndarray, k: int, restarts: int = 200) -> float:
    """Return the lowest k-means inertia (sum of squared distances) over many random restarts."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(restarts):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(20):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        inertias.append(distances.min(axis=1).sum())
    return min(inertias)


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Return the probability that a positive example scores above a negative one; ties count as half."""
    differences = scores[labels][:, None] - scores[~labels]
    return (differences > 0).mean() + (differences == 0).mean() / 2
