"""Exact top-k search over one shard's posting lists, using range maximum queries.

A sparse table (Bender and Farach-Colton, 2000) returns the maximum impact in any range of a posting
list in constant time. Summing those maxima over the query terms gives an upper bound on the scores
in a document interval. Branch and bound then splits the intervals with the highest bounds at their
highest-impact document and scores it, until no interval can improve the current top ``k``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DOCUMENT_BITS = 13
SHARD_DOCUMENTS = 1 << DOCUMENT_BITS

# Number of top-ranked intervals to split in each vectorised step.
INTERVALS_PER_STEP = 96

# Break impact ties by a permuted document order, so that duplicates split an interval at arbitrary
# points instead of shrinking it from the end one document at a time.
_PERMUTATION_MULTIPLIER = 5063
_INVERSE_MULTIPLIER = pow(_PERMUTATION_MULTIPLIER, -1, SHARD_DOCUMENTS)


class SparseTable:
    """Precomputed maxima of ``values`` for ranges of length 1, 2, 4, ... up to ``max_length``."""

    def __init__(self, values: np.ndarray, max_length: int):
        self.levels = np.tile(values, (max_length.bit_length(), 1))
        for level, (previous, current) in enumerate(zip(self.levels, self.levels[1:])):
            half = 1 << level
            np.maximum(previous[:-half], previous[half:], out=current[:-half])

    def maxima(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each range ``[start, end)``, or 0 if the range is empty."""
        level = np.frexp((ends - starts) >> 1)[1]
        offset = level * self.levels.shape[1]
        window_maxima = (
            self.levels.take(offset + i, mode="clip")
            for i in (starts, ends - (1 << level))
        )
        return np.maximum(*window_maxima) * (ends > starts)


class TopKHits:
    """The current top ``k`` hits for a query, as rows of ``(score, id, id_is_null)``."""

    def __init__(self, k: int):
        self.k = k
        self.hits = np.zeros((0, 3), np.int64)

    def might_admit(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return a mask of the ``(score, id)`` pairs that could enter the top ``k``."""
        if len(self.hits) < self.k:
            return scores > 0
        min_score, last_id, _ = self.hits[-1]
        return scores + (ids <= last_id) > min_score

    def offer(self, scores: np.ndarray, names: np.ndarray) -> None:
        """Merge candidates into the top ``k`` by score, breaking ties by smaller id."""
        is_candidate = self.might_admit(scores, names[:, 0])
        if is_candidate.any():
            hits = np.vstack(
                [self.hits, np.column_stack([scores, names])[is_candidate]]
            )
            self.hits = hits[
                np.lexsort((hits[:, 2], hits[:, 1], -hits[:, 0]))[: self.k]
            ]


class _Intervals(NamedTuple):
    """Document intervals starting at ``first``, with their range in each query term's postings."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bound: np.ndarray
    peak: np.ndarray

    def take(self, indices: np.ndarray) -> _Intervals:
        return _Intervals(*(column[indices] for column in self))


class Shard:
    """Posting lists over at most ``SHARD_DOCUMENTS`` documents, numbered in id order.

    Posting list ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``docs`` and ``impacts``. The
    lists' sparse tables share one array. ``names`` holds the document ids as ``(id, id_is_null)``
    rows, matching :class:`TopKHits`.
    """

    def __init__(
        self,
        names: np.ndarray,
        offsets: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
    ):
        self.names = names
        self.offsets = offsets
        self.impacts = impacts
        lengths = np.diff(offsets)
        self.keys = np.repeat(np.arange(len(lengths)) << DOCUMENT_BITS, lengths) | docs
        packed = (
            impacts << DOCUMENT_BITS | docs * _PERMUTATION_MULTIPLIER % SHARD_DOCUMENTS
        )
        self.table = SparseTable(packed, int(lengths.max(initial=1)))

    def search(
        self, terms: np.ndarray, term_counts: np.ndarray, top_k: TopKHits
    ) -> int:
        """Update ``top_k`` with matches for ``terms`` and return the number of documents scored."""
        has_postings = self.offsets[terms + 1] > self.offsets[terms]
        terms, term_counts, n_scored = terms[has_postings], term_counts[has_postings], 0
        if not len(terms):
            return n_scored

        def build_intervals(
            first: np.ndarray, starts: np.ndarray, ends: np.ndarray
        ) -> _Intervals:
            packed = self.table.maxima(starts, ends)
            term_bounds = (packed >> DOCUMENT_BITS) * term_counts
            peak = (
                packed[np.arange(len(first)), term_bounds.argmax(axis=1)]
                % SHARD_DOCUMENTS
            )
            peak = peak * _INVERSE_MULTIPLIER % SHARD_DOCUMENTS
            return _Intervals(first, starts, ends, term_bounds.sum(axis=1), peak)

        ids = np.append(self.names[:, 0], 0)
        frontier = build_intervals(
            np.zeros(1, int), self.offsets[terms][None], self.offsets[terms + 1][None]
        )
        while len(
            active := np.flatnonzero(
                top_k.might_admit(frontier.bound, ids[frontier.first])
            )
        ):
            best_first = active[np.argsort(-frontier.bound[active])]
            batch, remaining = map(
                frontier.take, np.split(best_first, [INTERVALS_PER_STEP])
            )
            lookup_keys = terms << DOCUMENT_BITS | batch.peak[:, None]
            pos = np.searchsorted(self.keys, lookup_keys.T).T
            has_term = self.keys.take(pos, mode="clip") == lookup_keys
            scores = (self.impacts.take(pos, mode="clip") * has_term) @ term_counts
            top_k.offer(scores, self.names[batch.peak])
            n_scored += len(scores)

            ranges = (
                (batch.first, batch.peak + 1),
                (batch.starts, pos + has_term),
                (pos, batch.ends),
            )
            children = build_intervals(*map(np.concatenate, ranges))
            frontier = _Intervals(*map(np.concatenate, zip(remaining, children)))
        return n_scored
