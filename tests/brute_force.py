"""Brute-force NumPy reference implementations of methods that cannot be expressed in SQL."""

import math

import numpy as np


def direct_density(values, grid):
    std = values.std(ddof=1) if np.ptp(values) else 0
    robust_std = np.subtract(*np.quantile(values, [0.75, 0.25])) / 1.34
    bandwidth = (
        0.9 * (min(std, robust_std) or std or abs(values[0]) or 1) * len(values) ** -0.2
    )
    z = (grid[:, None] - values) / bandwidth
    return bandwidth, np.exp(-z * z / 2).mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)


def offsets_m(track, first, last):
    """Return the distance in metres from each ``(lat, lon)`` point in a range to its chord."""
    projected = (track[first : last + 1] - track[first]) * 111195
    projected[:, 1] *= math.cos(math.radians(track[first, 0]))
    fractions = (projected @ projected[-1] / (projected[-1] @ projected[-1] or 1)).clip(
        0, 1
    )
    return np.linalg.norm(projected - np.outer(fractions, projected[-1]), axis=1)


def recursive_count(track, first, last):
    offsets = offsets_m(track, first, last)
    if offsets.max() <= 100:
        return 2
    split = first + offsets.argmax()
    return (
        recursive_count(track, first, split) + recursive_count(track, split, last) - 1
    )


def assert_valid_simplification(track, vertex_indices):
    assert (vertex_indices[0], vertex_indices[-1]) == (0, len(track) - 1)
    assert all(
        offsets_m(track, a, b).max() <= 100
        for a, b in zip(vertex_indices, vertex_indices[1:])
    )
    assert (
        len(vertex_indices)
        <= 2 * recursive_count(track, 0, len(track) - 1) + len(track) // 100
    )


def assert_good_factorisation(values, contributions):
    """Check ``contributions[row, factor, column]`` against the best rank-2 approximation."""
    optimal_error = np.square(np.linalg.svd(values, compute_uv=False)[2:]).sum()
    assert contributions.min() >= 0
    assert np.square(
        values - contributions.sum(axis=1)
    ).sum() <= 1.1 * optimal_error + 1e-3 * np.sum(values**2)
    assert all(
        np.linalg.matrix_rank(contributions[:, factor], rtol=1e-9) <= 1
        for factor in (0, 1)
    )


def sigma_clip_stats(values):
    """Return the input, inlier and iteration counts, and the inlier mean and standard deviation."""
    inliers, n_iterations = values, 0
    while (
        np.ptp(inliers)
        and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
    ):
        inliers = inliers[~is_outlier]
        n_iterations = n_iterations + 1
    return len(values), len(inliers), n_iterations, inliers.mean(), inliers.std()


def min_kmeans_inertia(points, k):
    """Return the lowest k-means inertia over many random restarts of Lloyd's algorithm."""
    rng = np.random.default_rng(1)
    best_inertia = np.inf
    for _ in range(60):
        centroids = rng.choice(points, k, replace=False)
        for _ in range(30):
            distances = np.square(points[:, None] - centroids).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_inertia = min(best_inertia, distances.min(axis=1).sum())
    return best_inertia
