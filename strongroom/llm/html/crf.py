"""A binary linear-chain conditional random field (Lafferty et al., 2001).

The score of a label sequence is the sum of the feature weights at every position labelled true,
plus a transition weight for each pair of adjacent labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

# An input sequence, represented by the active feature names at each position.
Chain = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: weights by feature name and ``transitions[previous label][label]``."""

    weights: dict[str, float]
    transitions: Sequence[Sequence[float]]

    def scores(self, sequence: Chain) -> list[float]:
        """Return each position's emission score for the true label. Unknown features score 0."""
        return [
            sum(map(self.weights.get, features, repeat(0.0))) for features in sequence
        ]

    def viterbi(self, sequence: Chain) -> list[bool]:
        """Return the highest-scoring label sequence, breaking ties in favour of false."""
        (neg_neg, neg_pos), (pos_neg, pos_pos) = self.transitions
        scores = self.scores(sequence)
        if not scores:
            return []
        neg, pos, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (pos + pos_neg > neg + neg_neg, pos + pos_pos > neg + neg_pos)
            )
            neg, pos = (
                max(neg + neg_neg, pos + pos_neg),
                max(neg + neg_pos, pos + pos_pos) + score,
            )
        labels = [pos > neg]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def forward_backward(scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray):
    """Run forward-backward on concatenated sequences, vectorised across sequences at each step.

    Returns the marginal probability of the true label at each position and the expected count of
    each transition.
    """
    starts = lengths.cumsum() - lengths
    step_indices = [starts[lengths > step] + step for step in range(1, lengths.max())]
    unary = np.exp(np.outer(scores, [-0.5, 0.5]))
    pairwise = np.exp(transitions)

    def normalise(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=1, keepdims=True)

    forward = normalise(unary)
    backward = np.ones_like(unary)
    for idx in step_indices:
        forward[idx] = normalise(forward[idx - 1] @ pairwise * unary[idx])
    for idx in reversed(step_indices):
        backward[idx - 1] = normalise(unary[idx] * backward[idx] @ pairwise.T)
    non_initial = np.delete(np.arange(len(scores)), starts)
    pairs = (
        forward[non_initial - 1, :, None]
        * pairwise
        * (unary * backward)[non_initial, None, :]
    )
    return normalise(forward * backward)[:, 1], normalise(pairs.reshape(-1, 4)).sum(
        axis=0
    ).reshape(2, 2)


def fit_chain_model(
    sequences: Sequence[Chain],
    labels: Sequence[Sequence[bool]],
    l2: float = 0.3,
    iterations: int = 150,
    learning_rate: float = 0.3,
) -> ChainModel:
    """Maximise the L2-regularised conditional likelihood with Adam. Sequences must be non-empty."""
    if not sequences:
        raise ValueError("there is nothing labelled to learn from")
    # Positions with the same features share a row of the design matrix.
    rows: dict[tuple[str, ...], int] = {}
    position_rows = np.array(
        [
            rows.setdefault(tuple(features), len(rows))
            for features in chain.from_iterable(sequences)
        ]
    )
    feature_names, col_idx = np.unique(
        list(chain.from_iterable(rows)), return_inverse=True
    )
    row_idx = np.arange(len(rows)).repeat(list(map(len, rows)))

    lengths = np.array(list(map(len, sequences)))
    targets = np.concatenate(labels).astype(np.int64)
    non_initial = np.delete(np.arange(len(targets)), lengths.cumsum() - lengths)
    observed = np.bincount(
        2 * targets[non_initial - 1] + targets[non_initial], minlength=4
    )

    weights, moment1, moment2 = np.zeros((3, len(feature_names) + 4))
    for n in range(1, iterations + 1):
        scores = np.bincount(row_idx, weights[col_idx], len(rows))[position_rows]
        marginals, expected = forward_backward(
            scores, weights[-4:].reshape(2, 2), lengths
        )
        feature_gradient = np.bincount(
            col_idx, np.bincount(position_rows, targets - marginals)[row_idx]
        )
        gradient = (
            np.append(feature_gradient, observed - expected.ravel()) - l2 * weights
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        direction = moment1 / (1 - 0.9**n) / (np.sqrt(moment2 / (1 - 0.9**n)) + 1e-8)
        weights += learning_rate * (1 - n / iterations) * direction
    feature_weights = dict(zip(feature_names.tolist(), weights.tolist()))
    return ChainModel(feature_weights, weights[-4:].reshape(2, 2).tolist())
