"""Deterministic k-means clustering for a small number of standardised channels.

A single random initialisation can converge to a poor local optimum, and restarts on Spark would
take many passes over the data. Restarts therefore run on a coarse histogram of the points, and the
best result is refined with Lloyd's algorithm on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from airmerge.functions.sql import literal, aliased_columns

# Histogram cells are 1/6 of a standard deviation wide near the mean and wider in the tails. There
# are at most 41 per channel, regardless of the number of points.
_CELLS_PER_UNIT = 6
_MAX_CELL_INDEX = 20
MAX_CHANNELS = 3

_NUM_RESTARTS = 24
_HISTOGRAM_ITERATIONS = 50

# Refinement stops when at most this fraction of the points would change cluster.
CONVERGENCE_FRACTION = 0.005

# Squared distances below this threshold are treated as rounding error.
_DISTANCE_EPSILON = 1e-24


@dataclass(frozen=True)
class Clustering:
    """Fitted model: points are assigned to the nearest of ``centres``; ``means`` are cluster means."""

    channels: Sequence[str]
    centres: np.ndarray
    means: np.ndarray

    def assign(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add each point's 1-based cluster ID as ``output_col``."""
        return points.selectExpr(
            "*", f"{_nearest(self.channels, self.centres)} AS {output_col}"
        )


def _squared_distances_sql(channels: Sequence[str], centres: np.ndarray) -> str:
    def squared_distance_sql(centre: np.ndarray) -> str:
        offsets = (
            f"({name} - {literal(float(coord))})"
            for name, coord in zip(channels, centre)
        )
        return " + ".join(f"{offset} * {offset}" for offset in offsets)

    return f"array({', '.join(map(squared_distance_sql, centres)) or '0D'})"


def _nearest(channels: Sequence[str], centres: np.ndarray) -> str:
    distances = _squared_distances_sql(channels, centres)
    return f"int(array_position({distances}, array_min({distances})))"


def _group_means(
    points: DataFrame, channels: Sequence[str], group_expr: str, **extra_aggs: str
) -> np.ndarray:
    """Collect the channel means, count and ``extra_aggs`` of each group, sorted by group."""
    means = {name: f"avg({name})" for name in channels}
    summary = points.groupBy(*aliased_columns(_group=group_expr)).agg(
        *aliased_columns(**means, _n="count(*)", **extra_aggs)
    )
    rows = [row[1:] for row in sorted(summary.collect())]
    return np.array(rows, dtype=float).reshape(
        len(rows), len(channels) + 1 + len(extra_aggs)
    )


def _init_centres(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the best of several weighted k-means++ runs (Arthur and Vassilvitskii, 2007)."""
    if len(cells) <= k:
        return cells
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(cells[:, None] - centres).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = cells[:0], weights
        for _ in range(k):
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_HISTOGRAM_ITERATIONS):
            member_weights = weights * (
                squared_distances(centres).argmin(axis=1) == np.arange(k)[:, None]
            )
            sizes = member_weights.sum(axis=1, keepdims=True)
            new_centres = np.where(
                sizes > 0, member_weights @ cells / np.maximum(sizes, 1), centres
            )
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
        return centres

    candidates = (run_kmeans() for _ in range(_NUM_RESTARTS))
    return min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )


def _add_farthest_centre(
    points: DataFrame, channels: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    """Append the point farthest from its nearest centre, unless every point lies on a centre."""
    distances = points.selectExpr(
        *channels, f"array_min({_squared_distances_sql(channels, centres)}) AS _apart"
    )
    farthest = distances.filter(f"_apart > {_DISTANCE_EPSILON}").orderBy(
        "_apart", *channels, ascending=False
    )
    return np.vstack([centres, *(row[:-1] for row in farthest.head(1))])


def fit_kmeans(points: DataFrame, channels: Sequence[str], k: int) -> Clustering:
    """Fit ``k`` clusters, sorted by their means, or fewer if there are too few distinct points.

    ``points`` is scanned on every iteration, so it should be materialized.
    """
    if len(channels) > MAX_CHANNELS:
        raise ValueError(
            f"the histogram is only bounded for up to {MAX_CHANNELS} channels"
        )
    n_channels = len(channels)
    index_terms = (
        f"least(greatest(rint(asinh({name}) * {_CELLS_PER_UNIT}), -{_MAX_CELL_INDEX}),"
        f" {_MAX_CELL_INDEX}) * {(2 * _MAX_CELL_INDEX + 1) ** dim}"
        for dim, name in enumerate(channels)
    )
    histogram = _group_means(points, channels, f"int({' + '.join(index_terms)})")
    centres = _init_centres(histogram[:, :n_channels], histogram[:, n_channels], k)
    if len(centres) == 0:
        return Clustering(channels, centres, centres)

    prev_centres = None
    while True:
        cluster_expr = _nearest(channels, centres)
        is_reassigned = (
            "true"
            if prev_centres is None
            else f"{cluster_expr} != {_nearest(channels, prev_centres)}"
        )
        summary = _group_means(
            points, channels, cluster_expr, _moved=f"count_if({is_reassigned})"
        )
        n_points, n_reassigned = summary[:, n_channels:].sum(axis=0)
        if n_reassigned <= CONVERGENCE_FRACTION * n_points:
            order = np.lexsort(centres.T[::-1])
            return Clustering(channels, prev_centres[order], centres[order])
        means = summary[:, :n_channels]
        next_centres = (
            means if len(means) == k else _add_farthest_centre(points, channels, means)
        )
        prev_centres = (
            centres if len(centres) == len(means) == len(next_centres) else None
        )
        centres = next_centres
