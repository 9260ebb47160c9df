"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from claimtide.llm.adam import adam_minimise


class ChainItem(NamedTuple):
    """A position in a chain, with its features and the type of its link to the previous one."""

    features: Sequence[str]
    link: int


@dataclass(frozen=True)
class ChainCrf:
    """A fitted CRF.

    ``weights`` are feature weights for the positive label. ``transitions`` is indexed by link type,
    previous label and current label.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def viterbi(self, chain: Sequence[ChainItem]) -> list[bool]:
        """Return the highest-scoring label sequence, breaking ties in favour of ``False``."""
        false_score = 0.0
        true_score = 0.0
        backpointers = []
        for position, (features, link) in enumerate(chain):
            from_false, from_true = (
                self.transitions[link] if position else ((0, 0), (0, 0))
            )
            to_false = false_score + from_false[0], true_score + from_true[0]
            to_true = false_score + from_false[1], true_score + from_true[1]
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            emission = sum([self.weights.get(feature, 0.0) for feature in features])
            false_score = max(to_false)
            true_score = max(to_true) + emission
        label, labels = true_score > false_score, []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def fit_chain_crf(
    chains: Sequence[Sequence[ChainItem]],
    labels: Sequence[Sequence[bool]],
    link_kinds: int,
    l2_penalty: float = 0.3,
    num_steps: int = 120,
) -> ChainCrf:
    """Fit a CRF by maximising log-likelihood minus ``l2_penalty / 2`` times the squared weights."""
    transitions = np.zeros((link_kinds, 2, 2))
    items = [item for chain in chains for item in chain]
    if not items:
        return ChainCrf({}, transitions.tolist())
    feature_names = sorted({feature for item in items for feature in item.features})
    feature_to_id = {name: index for index, name in enumerate(feature_names)}
    feature_ids = np.array(
        [feature_to_id[name] for item in items for name in item.features], int
    )
    item_ids = np.repeat(np.arange(len(items)), [len(item.features) for item in items])
    links = np.array([item.link for item in items])
    targets = np.array([label for chain in labels for label in chain], int)
    positions = np.concatenate([np.arange(len(chain)) for chain in chains])
    non_initial = np.flatnonzero(positions)
    indices_by_position = [
        np.flatnonzero(positions == pos) for pos in range(1, positions.max() + 1)
    ]
    weights = np.zeros(len(feature_names))

    def compute_gradients() -> list[np.ndarray]:
        emissions = np.bincount(item_ids, weights[feature_ids], len(items))
        unary, pairwise = _compute_marginals(
            emissions, transitions[links], indices_by_position
        )
        pairwise[non_initial, targets[non_initial - 1], targets[non_initial]] -= 1
        transition_grads = [
            pairwise[non_initial[links[non_initial] == kind]].sum(axis=0)
            for kind in range(link_kinds)
        ]
        weight_grads = np.bincount(
            feature_ids, (unary - targets)[item_ids], len(feature_names)
        )
        return [
            weight_grads + l2_penalty * weights,
            np.array(transition_grads) + l2_penalty * transitions,
        ]

    adam_minimise(
        [weights, transitions], compute_gradients, num_steps, learning_rate=0.3
    )
    return ChainCrf(
        dict(zip(feature_names, weights.tolist(), strict=True)), transitions.tolist()
    )


def _compute_marginals(
    emissions: np.ndarray,
    transitions: np.ndarray,
    indices_by_position: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm, vectorised over the concatenated chains.

    Returns each item's marginal probability of the positive label, and its pairwise marginals over
    the previous and current labels.
    """
    node_potentials = np.exp(
        np.stack([-emissions, emissions], axis=1).clip(-100, 100) / 2
    )
    edge_potentials = np.exp(transitions) * node_potentials[:, None, :]
    forward = _shares(node_potentials)
    backward = np.ones_like(node_potentials)
    for idx in indices_by_position:
        forward[idx] = _shares(
            np.einsum("ni,nij->nj", forward[idx - 1], edge_potentials[idx])
        )
    for idx in reversed(indices_by_position):
        backward[idx - 1] = _shares(
            np.einsum("nij,nj->ni", edge_potentials[idx], backward[idx])
        )
    pairwise = (
        np.roll(forward, 1, axis=0)[:, :, None] * edge_potentials * backward[:, None, :]
    )
    return _shares(forward * backward)[:, 1], _shares(pairwise)


def _shares(potentials: np.ndarray) -> np.ndarray:
    return potentials / potentials.sum(
        axis=tuple(range(1, potentials.ndim)), keepdims=True
    )
