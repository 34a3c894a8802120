"""A small isolation forest (Liu, Ting and Zhou, 2008) that travels with the tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _expected_depth(size: int) -> float:
    """Give the mean length of the paths that isolate each of ``size`` points."""
    return 2 * sum(1 / count for count in range(2, size + 1))


@dataclass(frozen=True)
class IsolationForest:
    """Trees as rows of arrays, in which node ``i`` has the children ``2i`` and ``2i + 1``.

    A leaf splits at infinity, so that every path runs on to the last level.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    subsample: int

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int = 200, subsample: int = 256, seed: int = 0
    ) -> IsolationForest:
        """Split random subsamples of ``points`` at random values of random features."""
        random = np.random.default_rng(seed)
        subsample = min(subsample, len(points))
        height = max(subsample - 1, 0).bit_length()
        shape = (n_trees, 2 << height)
        features = np.zeros(shape, int)
        splits = np.full(shape, np.inf)
        lengths = np.zeros(shape)
        for tree in range(n_trees if subsample else 0):
            pending = [(1, random.choice(points, subsample, replace=False))]
            while pending:
                node, held = pending.pop()
                depth = node.bit_length() - 1
                low = held.min(axis=0)
                high = held.max(axis=0)
                varying = np.flatnonzero(low < high)
                if depth == height or not len(varying):
                    lengths[tree, node << height - depth] = depth + _expected_depth(
                        len(held)
                    )
                    continue
                feature = features[tree, node] = varying[random.integers(len(varying))]
                below_top = np.nextafter(high[feature], -np.inf)
                splits[tree, node] = random.uniform(low[feature], below_top)
                right = held[:, feature] > splits[tree, node]
                pending += [(2 * node, held[~right]), (2 * node + 1, held[right])]
        return cls(features, splits, lengths, subsample)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Score from 0 to 1, higher for points that few splits isolate; 0.5 if nothing is known."""
        if self.subsample < 2:
            return np.full(len(points), 0.5)
        rows = np.arange(len(points))
        total = np.zeros(len(points))
        for features, splits, lengths in zip(
            self.features, self.splits, self.path_lengths
        ):
            nodes = np.ones(len(points), int)
            for _ in range((self.subsample - 1).bit_length()):
                nodes = 2 * nodes + (points[rows, features[nodes]] > splits[nodes])
            total += lengths[nodes]
        return 2 ** (-total / len(self.splits) / _expected_depth(self.subsample))
