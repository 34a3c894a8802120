"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

Chain = Sequence[Sequence[str]]

# The inverse variance of the Gaussian prior on all weights, and the step size of Adam.
REGULARIZATION = 0.3
LEARNING_RATE = 0.25

_ANY_LABEL = np.ones((2, 1))


def _forward_messages(potentials: np.ndarray) -> np.ndarray:
    """Return the normalised forward probability of each label at each item.

    ``potentials[from, to, item]`` are multiplied pairwise, so the number of steps is logarithmic
    in the chain length.
    """
    even = potentials[..., ::2]
    odd = potentials[..., 1::2]
    messages = np.empty(potentials.shape[1:])
    if n_pairs := odd.shape[-1]:
        products = even[:, :1, :n_pairs] * odd[0] + even[:, 1:, :n_pairs] * odd[1]
        messages[:, 1::2] = _forward_messages(products / products.sum(axis=(0, 1)))
    incoming = np.hstack([_ANY_LABEL, messages[:, 1::2]])[:, : even.shape[-1]]
    outgoing = incoming[0] * even[0] + incoming[1] * even[1]
    messages[:, ::2] = outgoing / outgoing.sum(axis=0)
    return messages


def _forward_backward(
    scores: np.ndarray, has_previous: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of being true, and the expected transition counts.

    All chains are concatenated, and ``has_previous`` is false at the start of each chain.
    """
    emissions = np.stack([np.ones_like(scores), np.exp(scores.clip(-100, 100))])
    potentials = np.where(has_previous, np.exp(transitions)[..., None], 1) * emissions
    alpha = np.hstack([_ANY_LABEL, _forward_messages(potentials)[:, :-1]])
    beta = np.hstack(
        [
            _forward_messages(potentials.transpose(1, 0, 2)[..., ::-1])[:, -2::-1],
            _ANY_LABEL,
        ]
    )
    pair_marginals = alpha[:, None] * potentials * beta
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    return pair_marginals[:, 1].sum(axis=0), (pair_marginals * has_previous).sum(axis=2)


class LabelledChains:
    """Complete training chains and their labels. Each item in a chain is a list of features.

    Features that occur in fewer than ``min_chains`` chains are dropped to avoid overfitting.
    """

    def __init__(self, chains: pa.ListArray, labels: pa.ListArray, min_chains: int = 1):
        items = chains.flatten()
        chain_ids = chains.value_parent_indices().to_numpy()
        encoded = items.flatten().dictionary_encode()
        item_ids = items.value_parent_indices().to_numpy()
        feature_ids = encoded.indices.to_numpy().astype(np.int64)
        occurrences = np.unique(feature_ids * len(chains) + chain_ids[item_ids]) // len(
            chains
        )
        is_common = np.bincount(occurrences) >= min(min_chains, len(chains))
        self.names = encoded.dictionary.filter(is_common).to_pylist()
        self.feature = (is_common.cumsum() - 1)[feature_ids[is_common[feature_ids]]]
        self.item = item_ids[is_common[feature_ids]]
        self.follows = np.diff(chain_ids, prepend=-1) == 0
        self.truth = labels.flatten().cast("int64").to_numpy()
        self.seen = np.bincount(
            (2 * self.truth[:-1] + self.truth[1:])[self.follows[1:]], minlength=4
        )

    def gradient(self, params: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient for the weights of ``names`` and four transitions."""
        scores = np.bincount(self.item, params[self.feature], len(self.truth))
        marginals, expected = _forward_backward(
            scores, self.follows, params[-4:].reshape(2, 2)
        )
        feature_gradient = np.bincount(
            self.feature, (self.truth - marginals)[self.item]
        )
        return np.append(feature_gradient, self.seen - expected.ravel())


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with feature weights for the true label and ``[from][to]`` transition scores."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]] = ((0.0, 0.0), (0.0, 0.0))

    @classmethod
    def fit(cls, examples: LabelledChains, steps: int = 120) -> ChainCrf:
        """Maximise the regularised log likelihood by gradient ascent from all-zero weights."""
        params, moment1, moment2 = np.zeros((3, len(examples.names) + 4))
        for step in range(steps):
            gradient = examples.gradient(params) - REGULARIZATION * params
            moment1 = 0.8 * moment1 + 0.2 * gradient
            moment2 = 0.9 * moment2 + 0.1 * gradient**2
            params += (
                LEARNING_RATE * (1 - step / steps) * moment1 / np.sqrt(moment2 + 1e-12)
            )
        return cls(
            dict(zip(examples.names, params.tolist())),
            params[-4:].reshape(2, 2).tolist(),
        )

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most probable labels using Viterbi decoding. Ties resolve to false."""
        (t00, t01), (t10, t11) = self.transitions
        score0, score1, backpointers = 0.0, 0.0, []
        for step, features in enumerate(chain):
            backpointers.append(
                (score1 + t10 > score0 + t00, score1 + t11 > score0 + t01)
            )
            if step:
                score0, score1 = max(score0 + t00, score1 + t10), max(
                    score0 + t01, score1 + t11
                )
            score1 += sum([self.weights.get(feature, 0.0) for feature in features])
        label, labels = score1 > score0, []
        for pointers in reversed(backpointers):
            labels.append(label)
            label = pointers[label]
        return labels[::-1]
