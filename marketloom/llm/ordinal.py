"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector scores each example, and ordered thresholds divide the score range into
levels: ``P(level <= j) = sigmoid(threshold[j] - score)``.
"""

from typing import NamedTuple

import numpy as np

TRAINING_STEPS = 400

_LEARNING_RATE = 0.3
_MOMENTUM, _MEMORY = 0.9, 0.99


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of nonzero entries."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row, given one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column, given one weight per row."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


class OrdinalModel(NamedTuple):
    """Feature weights shared by all levels, and the increasing thresholds between levels."""

    weights: np.ndarray
    thresholds: np.ndarray

    def cumulative(self, features: SparseMatrix) -> np.ndarray:
        """Return each row's cumulative level probabilities, prefixed with 0 and ending in 1."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return 0.5 + 0.5 * np.tanh(
            (cutpoints - features.row_sums(self.weights)[:, None]) / 2
        )

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return the probability of each level for each row."""
        return np.diff(self.cumulative(features))


def fit_ordinal(
    features: SparseMatrix,
    levels: np.ndarray,
    n_levels: int,
    l1_penalty: float,
    l2_penalty: float,
) -> OrdinalModel:
    """Maximise the penalised likelihood of the zero-based ``levels`` using proximal Adam.

    The thresholds are parameterised as the first threshold and the logarithms of the subsequent
    gaps, which keeps them ordered.
    """
    n_features = features.shape[1]
    cumulative_priors = np.cumsum(np.bincount(levels, minlength=n_levels) + 1)[:-1] / (
        len(levels) + n_levels
    )
    cutpoints = np.log(cumulative_priors / (1 - cumulative_priors))
    params = np.concatenate(
        [np.zeros(n_features), cutpoints[:1], np.log(np.diff(cutpoints))]
    )
    weights, first_threshold, log_gaps = (
        params[:n_features],
        params[n_features : n_features + 1],
        params[n_features + 1 :],
    )

    def build_model() -> OrdinalModel:
        return OrdinalModel(
            weights, np.cumsum(np.concatenate([first_threshold, np.exp(log_gaps)]))
        )

    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, TRAINING_STEPS + 1):
        weight_grad, threshold_grad = likelihood_gradient(
            build_model(), features, levels
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gradient = np.concatenate(
            [
                weight_grad - l2_penalty * weights,
                gap_grad[:1],
                gap_grad[1:] * np.exp(log_gaps),
            ]
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _MEMORY) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _MEMORY**step)) + l1_penalty + 1e-9
        step_size = _LEARNING_RATE * min(1, 2 - 2 * step / TRAINING_STEPS) / scale
        params += step_size * first_moment
        weights -= np.clip(
            weights,
            -l1_penalty * step_size[:n_features],
            l1_penalty * step_size[:n_features],
        )
    return build_model()


def likelihood_gradient(
    model: OrdinalModel, features: SparseMatrix, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients with respect to the weights and the thresholds."""
    cumulative = model.cumulative(features)
    row_indices = np.arange(len(levels))
    lower = cumulative[row_indices, levels]
    upper = cumulative[row_indices, levels + 1]
    likelihood = np.maximum(upper - lower, 1e-12)
    n_cutpoints = cumulative.shape[1]
    upper_grad = np.bincount(levels + 1, upper * (1 - upper) / likelihood, n_cutpoints)
    lower_grad = np.bincount(levels, lower * (1 - lower) / likelihood, n_cutpoints)
    return features.column_sums(upper + lower - 1), (upper_grad - lower_grad)[1:-1]
