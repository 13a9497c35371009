"""A linear-chain conditional random field (CRF) with binary labels.

Each position has named features, whose weights add to the score of label 1, and an edge type
linking it to the previous position. Each edge type has its own 2x2 matrix of transition weights.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.fitting import Weights, optimize_adam

CHAINS_PER_BATCH = 64


class Chain(NamedTuple):
    """A labelled training sequence with the features, edge type and label of each position."""

    features: Sequence[Sequence[str]]
    edges: Sequence[int]
    labels: Sequence[int]


def compute_pairwise_marginals(potentials: np.ndarray) -> np.ndarray:
    """Compute the marginal probability of each adjacent label pair using forward-backward.

    The input and output are both indexed by chain, position, previous label and label. The label
    before the first position is fixed at 0.
    """
    n_chains, length = potentials.shape[:2]
    forward, backward = np.zeros((2, n_chains, length + 1, 2))
    forward[:, 0, 1] = -np.inf
    for t, t_rev in zip(range(length), reversed(range(length))):
        forward[:, t + 1] = np.logaddexp.reduce(
            forward[:, t, :, None] + potentials[:, t], 1
        )
        suffix_scores = potentials[:, t_rev] + backward[:, t_rev + 1, None, :]
        backward[:, t_rev] = np.logaddexp.reduce(suffix_scores, 2)
    pair_scores = forward[:, :-1, :, None] + potentials + backward[:, 1:, None, :]
    return np.exp(pair_scores - backward[:, 0, 0, None, None, None])


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: feature `weights` and `transitions[edge][previous label][label]`."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], edges: Sequence[int]
    ) -> list[int]:
        """Return the most likely label sequence using Viterbi decoding; ties resolve to 0."""
        scores, backpointers = (0.0, -np.inf), []
        for feature_names, edge in zip(features, edges):
            from_0, from_1 = self.transitions[edge]
            to_0 = (scores[0] + from_0[0], scores[1] + from_1[0])
            to_1 = (scores[0] + from_0[1], scores[1] + from_1[1])
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            scores = (
                max(to_0),
                max(to_1) + sum(map(self.weights.get, feature_names, repeat(0.0))),
            )
        label, labels = int(scores[1] > scores[0]), []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = int(backpointer[label])
        return labels[::-1]


def fit_chain_model(
    chains: Sequence[Chain], n_edges: int, steps: int, seed: int = 0
) -> ChainModel:
    """Fit a CRF by maximizing the conditional likelihood of the labels, with a small L2 penalty."""
    feature_names = sorted(
        {name for chain in chains for position in chain.features for name in position}
    )
    feature_index = {name: index for index, name in enumerate(feature_names, 1)}
    max_length = max(len(chain.labels) for chain in chains)
    max_features = max(len(position) for chain in chains for position in chain.features)
    # Pad all chains to the same shape. Feature 0 is reserved for padding, and its weight stays 0.
    features = np.zeros(
        (len(chains), max_length, max_features), np.min_scalar_type(len(feature_names))
    )
    edges, labels, mask = np.zeros((3, len(chains), max_length), np.int8)
    for row, chain in enumerate(chains):
        unpadded = slice(len(chain.labels))
        edges[row, unpadded], labels[row, unpadded], mask[row, unpadded] = (
            chain.edges,
            chain.labels,
            1,
        )
        for t, position in enumerate(chain.features):
            features[row, t, : len(position)] = [
                feature_index[name] for name in position
            ]
    label_pairs = 2 * np.pad(labels, [(0, 0), (1, 0)])[:, :-1] + labels
    rng = np.random.default_rng(seed)

    def compute_gradient(weights: Weights) -> Weights:
        batch = rng.integers(len(chains), size=CHAINS_PER_BATCH)
        batch_mask = mask[batch, :, None, None]
        potentials = weights["transitions"][edges[batch]] * batch_mask
        potentials[..., 1] += weights["features"][features[batch]].sum(
            axis=2, keepdims=True
        )
        observed = np.eye(4)[label_pairs[batch]].reshape(potentials.shape)
        residuals = (
            (compute_pairwise_marginals(potentials) - observed)
            * batch_mask
            / CHAINS_PER_BATCH
        )
        emission_grad = np.repeat(residuals[..., 1].sum(axis=2), max_features)
        feature_grad = np.bincount(
            features[batch].ravel(), emission_grad, len(feature_names) + 1
        )
        feature_grad[0] = 0
        transition_grad = np.tensordot(
            np.eye(n_edges)[edges[batch]], residuals, [(0, 1), (0, 1)]
        )
        return {"features": feature_grad, "transitions": transition_grad}

    initial_weights = {
        "features": np.zeros(len(feature_names) + 1),
        "transitions": np.zeros((n_edges, 2, 2)),
    }
    fitted = optimize_adam(
        initial_weights, compute_gradient, steps, rate=0.1, decay=0.003
    )
    weights = dict(zip(feature_names, fitted["features"][1:].tolist()))
    return ChainModel(weights, fitted["transitions"].tolist())
