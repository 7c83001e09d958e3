"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

A position's emission score for label 1 is the sum of its feature weights. Each type of relation between adjacent
positions has its own 2x2 matrix of transition scores.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from creaseline.llm.words import lengths_to_offsets, parent_indices

_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class LabelledSequence:
    """A training sequence: each position's feature names, relation to the previous position, and label."""

    features: Sequence[Sequence[str]]
    relations: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class CRFModel:
    """Feature weights and ``transitions[relation][previous_label][label]``. Both are JSON-serializable."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], relations: Sequence[int]
    ) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. The initial state is label 0, and ties resolve to 0."""
        best, backpointers = (0.0, -np.inf), []
        for names, relation in zip(features, relations):
            from_zero, from_one = self.transitions[relation]
            path_scores = [
                (best[0] + from_zero[label], best[1] + from_one[label])
                for label in (0, 1)
            ]
            backpointers.append(
                [via_one > via_zero for via_zero, via_one in path_scores]
            )
            best = max(path_scores[0]), max(path_scores[1]) + sum(
                self.weights.get(name, 0.0) for name in names
            )
        label, labels = best[1] > best[0], []
        for pointers in reversed(backpointers):
            labels.append(label)
            label = pointers[label]
        return labels[::-1]


def fit_crf(
    sequences: Sequence[LabelledSequence],
    n_relations: int,
    penalty: float = 1.0,
    tolerance: float = 1e-6,
) -> CRFModel:
    """Fit a CRF by maximum likelihood with an L2 ``penalty``, using L-BFGS.

    Training stops once a step's relative improvement in the loss is at most ``tolerance``.
    """
    objective = _NegativeLogLikelihood(sequences, n_relations, penalty)
    params = np.zeros(len(objective.names) + 4 * n_relations)
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        history = [*history[1 - _LBFGS_HISTORY_SIZE :], (step, trial[1] - gradient)]
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= tolerance * loss:
            break
    weights, transitions = objective.split(params)
    return CRFModel(dict(zip(objective.names, weights.tolist())), transitions.tolist())


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


class _NegativeLogLikelihood:
    """The regularized negative log-likelihood and its gradient, by forward-backward vectorized across sequences."""

    def __init__(
        self, sequences: Sequence[LabelledSequence], n_relations: int, penalty: float
    ):
        position_features = [names for seq in sequences for names in seq.features]
        self.names = sorted({name for names in position_features for name in names})
        feature_ids = {name: index for index, name in enumerate(self.names)}
        self._features = np.array(
            [feature_ids[name] for names in position_features for name in names],
            np.int64,
        )
        self._positions = parent_indices(
            np.array([len(names) for names in position_features], np.int64)
        )
        self._relations = np.array(
            [relation for seq in sequences for relation in seq.relations], np.int64
        )
        self._n_relations = n_relations
        self._penalty = penalty

        lengths = np.array([len(seq.labels) for seq in sequences], np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        self._first, *self._later = [
            starts[lengths > step] + step for step in range(lengths.max(initial=1))
        ]
        self._last = (starts + lengths - 1)[lengths > 0]
        labels = np.array(
            [label for seq in sequences for label in seq.labels], np.int64
        )
        prev_labels = np.roll(labels, 1)
        prev_labels[self._first] = 0
        self._observed = np.zeros((len(labels), 2, 2))
        self._observed[np.arange(len(labels)), prev_labels, labels] = 1

    def split(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[: len(self.names)], params[len(self.names) :].reshape(
            self._n_relations, 2, 2
        )

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = self.split(params)
        scores = transitions[self._relations]
        scores[:, :, 1] += np.bincount(
            self._positions, weights[self._features], len(scores)
        )[:, None]

        log_alpha = np.zeros((len(scores), 2))
        log_beta = np.zeros((len(scores), 2))
        log_alpha[self._first, 1] = -np.inf
        for pos in self._later:
            log_alpha[pos] = np.logaddexp.reduce(
                log_alpha[pos - 1, :, None] + scores[pos - 1], axis=1
            )
        for pos in reversed(self._later):
            log_beta[pos - 1] = np.logaddexp.reduce(
                scores[pos] + log_beta[pos, None, :], axis=2
            )
        log_joint = log_alpha[:, :, None] + scores + log_beta[:, None, :]
        log_z = np.logaddexp.reduce(log_joint.reshape(-1, 4), axis=1)
        residuals = np.exp(log_joint - log_z[:, None, None]) - self._observed

        weight_grad = np.bincount(
            self._features,
            residuals[:, :, 1].sum(axis=1)[self._positions],
            len(weights),
        )
        transition_grad = [
            residuals[self._relations == relation].sum(axis=0)
            for relation in range(self._n_relations)
        ]
        loss = (
            log_z[self._last].sum()
            - (scores * self._observed).sum()
            + self._penalty * (params @ params) / 2
        )
        return loss, np.append(weight_grad, transition_grad) + self._penalty * params
