"""A classifier chain of logistic regressions on sparse features.

Each link in the chain also uses the predictions of the preceding links as features.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# A feature is selected if it is over this many times as frequent in positive rows as in negative
# rows, and a likelihood-ratio test finds the difference significant at p < 0.001.
_MIN_FEATURE_RATIO = 4
_CHI2_THRESHOLD = 10.83
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with no duplicate coordinates."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )

    def select(self, columns: np.ndarray) -> "SparseRows":
        """Return the submatrix containing only the given columns."""
        column_map = np.full(self.shape[1], -1, np.int32)
        column_map[columns] = np.arange(len(columns))
        mask = (column_map >= 0)[self.columns]
        shape = self.shape[0], len(columns)
        return SparseRows(
            self.rows[mask], column_map[self.columns[mask]], self.values[mask], shape
        )


@dataclass(frozen=True)
class LinkModel:
    """A single logistic regression in the chain.

    `weights` holds the coefficients for `features`, then those for the preceding links'
    probabilities, then the intercept.
    """

    features: np.ndarray
    weights: np.ndarray

    def predict(self, matrix: SparseRows, prev_probs: np.ndarray) -> np.ndarray:
        return _sigmoid(
            _margins(matrix.select(self.features), prev_probs, self.weights)
        )


def fit_chain(
    matrix: SparseRows, labels: np.ndarray, folds: np.ndarray, l2_penalty: float
) -> tuple[list[LinkModel], np.ndarray]:
    """Fit one link per label column (0, 1 or NaN); return the links and out-of-fold probabilities.

    Each link is trained on the out-of-fold predictions of the preceding links, so the weights it
    gives them reflect their performance on unseen text.
    """
    links, oof_probs = [], np.zeros(labels.shape)
    for i, label in enumerate(labels.T):
        prev_probs = oof_probs[:, :i]
        is_labelled = ~np.isnan(label)
        for fold in np.unique(folds):
            link = _fit_link(
                matrix,
                prev_probs,
                label == 1,
                is_labelled & (folds != fold),
                l2_penalty,
            )
            oof_probs[folds == fold, i] = link.predict(matrix, prev_probs)[
                folds == fold
            ]
        links.append(_fit_link(matrix, prev_probs, label == 1, is_labelled, l2_penalty))
    return links, oof_probs


def predict_chain(links: list[LinkModel], matrix: SparseRows) -> np.ndarray:
    """Return the predicted probabilities for each row, with one column per link."""
    probs = np.zeros((matrix.shape[0], len(links)))
    for i, link in enumerate(links):
        probs[:, i] = link.predict(matrix, probs[:, :i])
    return probs


def _fit_link(
    matrix: SparseRows,
    prev_probs: np.ndarray,
    is_positive: np.ndarray,
    train_mask: np.ndarray,
    l2_penalty: float,
) -> LinkModel:
    features = _select_features(
        matrix, is_positive & train_mask, ~is_positive & train_mask
    )
    matrix = matrix.select(features)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = _margins(matrix, prev_probs, weights)
        loss = (np.logaddexp(0, margins) - is_positive * margins) @ train_mask
        errors = (_sigmoid(margins) - is_positive) * train_mask
        gradient = np.hstack(
            [matrix.transposed_times(errors), errors @ prev_probs, errors.sum()]
        )
        return (
            loss + l2_penalty * weights @ weights / 2,
            gradient + l2_penalty * weights,
        )

    return LinkModel(
        features, _minimise(loss_and_gradient, len(features) + prev_probs.shape[1] + 1)
    )


def _select_features(
    matrix: SparseRows, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    class_masks = is_positive, is_negative
    counts = np.array(
        [
            np.bincount(matrix.columns[mask[matrix.rows]], None, matrix.shape[1])
            for mask in class_masks
        ]
    )
    class_sizes = np.array([[mask.sum()] for mask in class_masks])
    candidates = np.flatnonzero(
        counts[0] * class_sizes[1] > _MIN_FEATURE_RATIO * counts[1] * class_sizes[0]
    )
    g_statistic = np.zeros(len(candidates))
    for observed in (counts[:, candidates], class_sizes - counts[:, candidates]):
        expected = observed.sum(axis=0) * class_sizes / max(class_sizes.sum(), 1)
        ratios = np.divide(
            observed, expected, out=np.ones(observed.shape), where=observed > 0
        )
        g_statistic += 2 * (observed * np.log(ratios)).sum(axis=0)
    return candidates[g_statistic >= _CHI2_THRESHOLD]


def _margins(
    matrix: SparseRows, prev_probs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return (
        matrix.times(weights) + prev_probs @ weights[matrix.shape[1] : -1] + weights[-1]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], n_params: int
) -> np.ndarray:
    """Minimise a strictly convex `objective`, which returns `(value, gradient)`, using L-BFGS."""
    point = np.zeros(n_params)
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= _TOLERANCE * (1 + value):
            return point
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + step * (alpha - grad_diff @ vector / (step @ grad_diff))
    return vector
