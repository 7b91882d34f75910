"""Training and Viterbi decoding for a binary linear-chain conditional random field.

Based on Lafferty et al., "Conditional Random Fields", 2001. A label sequence scores `dot(weights, features)`
for each position labelled 1, plus `transitions[a, b]` for each transition from label `a` to label `b`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """Model parameters: one weight per feature and a 2x2 matrix of transition scores."""

    weights: np.ndarray
    transitions: np.ndarray


def viterbi(
    emissions: Sequence[float], transitions: Sequence[Sequence[float]]
) -> list[bool]:
    """Return the highest-scoring labels for one sequence. Ties resolve to label 0."""
    if not emissions:
        return []
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    best_0 = 0.0
    best_1 = emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        backpointers.append(
            (
                best_1 + trans_10 > best_0 + trans_00,
                best_1 + trans_11 > best_0 + trans_01,
            )
        )
        best_0, best_1 = (
            max(best_0 + trans_00, best_1 + trans_10),
            max(best_0 + trans_01, best_1 + trans_11) + emission,
        )
    labels = [best_1 > best_0]
    for previous_labels in reversed(backpointers):
        labels.append(previous_labels[1] if labels[-1] else previous_labels[0])
    return labels[::-1]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of label 1 at each position and the expected count of each transition.

    `emissions` holds sequences of equal length and has shape (n_steps, n_sequences).
    """
    odds = np.exp(np.clip(emissions, -30, 30))
    node_potentials = np.stack([np.ones_like(odds), odds], axis=1)
    edge_potentials = np.exp(transitions)
    forward = node_potentials.copy()
    backward = np.ones_like(node_potentials)
    for step in range(1, len(node_potentials)):
        forward[step] *= edge_potentials.T @ (
            forward[step - 1] / forward[step - 1].sum(axis=0)
        )
        backward_message = edge_potentials @ (node_potentials[-step] * backward[-step])
        backward[-step - 1] = backward_message / backward_message.sum(axis=0)
    beliefs = forward * backward
    pair_beliefs = (
        forward[:-1, :, None]
        * edge_potentials[:, :, None]
        * (node_potentials * backward)[1:, None]
    )
    return beliefs[:, 1] / beliefs.sum(axis=1), (
        pair_beliefs / pair_beliefs.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=(0, 3))


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    prior: LinearChainCRF,
    iterations: int = 100,
) -> LinearChainCRF:
    """Maximise the conditional likelihood of labelled sequences under a unit Gaussian prior centred on `prior`.

    `labels` has shape (n_steps, n_sequences), and `features` has an additional feature axis. Uses Nesterov
    accelerated gradient ascent, preconditioned by the features' second moments, so no learning rate is needed.
    """
    design_matrix = features.reshape(labels.size, -1)
    n_weights = len(prior.weights)
    observed_counts = np.bincount((2 * labels[:-1] + labels[1:]).ravel(), minlength=4)
    curvature = np.eye(n_weights + 4) * (1 + labels.size)
    curvature[:n_weights, :n_weights] = design_matrix.T @ design_matrix + np.eye(
        n_weights
    )
    preconditioner = np.linalg.inv(curvature)
    prior_mean = np.concatenate([prior.weights, prior.transitions.ravel()])
    params = previous_params = prior_mean
    for iteration in range(iterations):
        lookahead = params + iteration / (iteration + 3) * (params - previous_params)
        probabilities, expected_counts = forward_backward(
            features @ lookahead[:n_weights], lookahead[n_weights:].reshape(2, 2)
        )
        gradient = np.concatenate(
            [
                design_matrix.T @ (labels - probabilities).ravel(),
                observed_counts - expected_counts.ravel(),
            ]
        )
        previous_params = params
        params = lookahead + preconditioner @ (gradient - (lookahead - prior_mean))
    return LinearChainCRF(params[:n_weights], params[n_weights:].reshape(2, 2))
