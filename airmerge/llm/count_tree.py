"""An R-tree over the count vectors of the sets in one task (Zhang et al., ICDE 2017)."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

FAN_OUT = 16


def _spatial_sort_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order indices into compact aligned blocks by splitting on the highest-variance dimension."""
    if len(indices) <= FAN_OUT:
        return indices
    split_dim = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _spatial_sort_order(points, part)
            for part in (indices[:split], indices[split:])
        ]
    )


class CountTree:
    """Indexes each set as a point made of its size and its token count per hash bucket."""

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = np.array([len(tokens) for tokens in sets])
        # With about one token per bucket, the bound is close to the true overlap.
        n_buckets = int(sizes.mean()) + 1
        counts = [
            np.bincount(tokens % n_buckets, minlength=n_buckets) for tokens in sets
        ]
        points = np.column_stack([sizes, counts]).astype(np.int32)
        self.order = _spatial_sort_order(points, np.arange(len(sets)))
        self.points = low = high = points[self.order]
        self.levels = [(low, high)]
        while len(low) > FAN_OUT:
            offsets = np.arange(0, len(low), FAN_OUT)
            low = np.minimum.reduceat(low, offsets)
            high = np.maximum.reduceat(high, offsets)
            self.levels.append((low, high))

    def candidates(
        self, position: int, threshold: Fraction, mask: np.ndarray | None = None
    ) -> np.ndarray:
        """Return candidate matches for ``order[position]`` among earlier sets, most likely first.

        For every set in a bounding box, the summed minima with the upper corner are an upper bound
        on the overlap, and the summed maxima with the lower corner are a lower bound on the union.
        ``mask`` selects the sets to consider and defaults to all of them.
        """
        point = self.points[position]
        nodes = np.zeros(1, int)
        for depth, (low, high) in reversed(list(enumerate(self.levels))):
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes * FAN_OUT**depth < position]
            if depth == 0 and mask is not None:
                nodes = nodes[mask[self.order[nodes]]]
            minima = np.minimum(high[nodes], point)
            maxima = np.maximum(low[nodes], point)
            overlap = np.minimum(minima[:, 0], minima[:, 1:].sum(axis=1))
            union = np.maximum(maxima[:, 0], maxima[:, 1:].sum(axis=1))
            is_candidate = (
                overlap * threshold.denominator >= union * threshold.numerator
            )
            nodes = nodes[is_candidate]
        return self.order[nodes[np.argsort(-(overlap / union)[is_candidate])]]


def _is_similar(left: np.ndarray, right: np.ndarray, threshold: Fraction) -> bool:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    union = len(left) + len(right) - overlap
    return overlap * threshold.denominator >= union * threshold.numerator


def merge_similar(
    sets: Sequence[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Cluster sets by Jaccard similarity or shared label, and assign each cluster's minimum label.

    Pairs that are already connected cannot change the result and are skipped. Sets are queried in
    reverse order, since the last have the most candidates and merge near-duplicates in one pass.
    """
    tree, labels = CountTree(sets), labels.copy()
    for position in range(len(sets) - 1, 0, -1):
        query = tree.order[position]
        in_other_cluster = labels != labels[query]
        if not in_other_cluster.any():
            break
        pending = tree.candidates(position, threshold, in_other_cluster)
        while len(pending := pending[labels[pending] != labels[query]]):
            candidate, pending = pending[0], pending[1:]
            if _is_similar(sets[query], sets[candidate], threshold):
                min_label, max_label = sorted(labels[[query, candidate]])
                labels[labels == max_label] = min_label
    return labels
