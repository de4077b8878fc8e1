"""Fit a cumulative-link model with a logistic link and an L1 (lasso) penalty by Newton's method.

A sample with label k has the likelihood

    sigmoid(score - lower) * sigmoid(upper - score) * (1 - exp(lower - upper))

where lower and upper are the thresholds around k. The last factor keeps the thresholds in order.

In addition to its dense features, a sample may have any number of binary *indicator* features.
These are passed as the row and column indices of their nonzero entries and are never densified.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MAX_STEPS = 100
_MAX_HALVINGS = 30
_TOLERANCE = 1e-5
# The L1 penalty is smoothed within this distance of 0, and near-zero weights are set to 0.
_L1_SMOOTHING = 1e-3
_THRESHOLD_RIDGE = 1e-6
_STEP_TOLERANCE = 1e-2
NO_INDICATORS = np.zeros((2, 0), np.int64)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _scores(
    features: np.ndarray, indicators: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    (rows, columns), (num_samples, num_dense) = indicators, features.shape
    return features @ weights[:num_dense] + np.bincount(
        rows, weights[num_dense:][columns], num_samples
    )


def _conjugate_gradient(
    matvec: Callable, precondition: Callable, rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` using the preconditioned conjugate gradient method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = precondition(rhs)
    error = initial_error = residual @ direction
    for _ in rhs:
        if error <= _STEP_TOLERANCE * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        previous_error = error
        error = residual @ preconditioned
        direction = preconditioned + error / previous_error * direction
    return solution


def loss_gradients(
    features: np.ndarray,
    labels: np.ndarray,
    indicators: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the gradient of each sample's negative log-likelihood with respect to its score."""
    scores = _scores(features, indicators, weights)
    cutpoints = np.array([-np.inf, *thresholds, np.inf])
    return sigmoid(scores - cutpoints[labels + 1]) - sigmoid(cutpoints[labels] - scores)


def fit_cumulative_link(
    features: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    indicators: np.ndarray = NO_INDICATORS,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its weights and ascending thresholds.

    ``labels`` must include every class from 0 to its maximum. The weights for ``indicators``
    follow those for ``features``.
    """
    (rows, columns), num_dense = indicators, features.shape[1]
    num_weights = num_dense + columns.max(initial=-1) + 1
    class_counts = np.bincount(labels)
    non_indicator_indices = np.r_[
        :num_dense, num_weights : num_weights + len(class_counts) - 1
    ]
    upper_one_hot = np.eye(len(class_counts), len(class_counts) - 1)[labels]
    lower_one_hot = np.eye(len(class_counts), len(class_counts) - 1, -1)[labels]
    diff_matrix = np.diff(np.eye(len(class_counts) - 1), axis=0)
    interior_counts = class_counts[1:-1]

    def transpose_matvec(values: np.ndarray) -> np.ndarray:
        return np.concatenate([values @ features, np.bincount(columns, values[rows])])

    def compute_margins(
        params: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = _scores(features, indicators, params[:num_weights])
        cutpoints = np.array([-np.inf, *params[num_weights:], np.inf])
        return (
            scores - cutpoints[labels],
            cutpoints[labels + 1] - scores,
            np.diff(params[num_weights:]),
        )

    def compute_loss(params: np.ndarray) -> float:
        lower, upper, gaps = compute_margins(params)
        if (gaps <= 0).any():
            return np.inf
        margin_loss = np.logaddexp(0, -lower).sum() + np.logaddexp(0, -upper).sum()
        l1_loss = penalty * np.hypot(params[:num_weights], _L1_SMOOTHING).sum()
        return margin_loss - interior_counts @ np.log(-np.expm1(-gaps)) + l1_loss

    def compute_newton_step(params: np.ndarray, smoothing: float) -> np.ndarray:
        lower, upper, gaps = compute_margins(params)
        prob_below = sigmoid(-lower)
        prob_above = sigmoid(-upper)
        gap_grad = np.exp(-gaps) / -np.expm1(-gaps)
        lower_hess = prob_below * (1 - prob_below)
        upper_hess = prob_above * (1 - prob_above)
        l1_grad = (
            penalty
            * params[:num_weights]
            / np.hypot(params[:num_weights], _L1_SMOOTHING)
        )
        weight_grad = transpose_matvec(prob_above - prob_below) + l1_grad
        threshold_grad = (
            prob_below @ lower_one_hot
            - prob_above @ upper_one_hot
            - (interior_counts * gap_grad) @ diff_matrix
        )
        threshold_hess = (
            lower_one_hot * lower_hess[:, None] + upper_one_hot * upper_hess[:, None]
        )
        score_hess = lower_hess + upper_hess
        l1_hess = penalty / np.hypot(params[:num_weights], smoothing)
        weights_block = features.T @ (features * score_hess[:, None]) + np.diag(
            l1_hess[:num_dense]
        )
        thresholds_block = diff_matrix.T @ (
            diff_matrix * (interior_counts * gap_grad * (1 + gap_grad))[:, None]
        )
        thresholds_block += np.diag(threshold_hess.sum(axis=0) + _THRESHOLD_RIDGE)
        cross_block = -features.T @ threshold_hess
        block_inverse = np.linalg.inv(
            np.block([[weights_block, cross_block], [cross_block.T, thresholds_block]])
        )
        indicator_diagonal = (
            np.bincount(columns, score_hess[rows]) + l1_hess[num_dense:]
        )

        def hessian_matvec(vector: np.ndarray) -> np.ndarray:
            score_deltas = _scores(features, indicators, vector[:num_weights])
            threshold_deltas = vector[num_weights:]
            weight_product = (
                transpose_matvec(
                    score_hess * score_deltas - threshold_hess @ threshold_deltas
                )
                + l1_hess * vector[:num_weights]
            )
            return np.concatenate(
                [
                    weight_product,
                    thresholds_block @ threshold_deltas - score_deltas @ threshold_hess,
                ]
            )

        def precondition(vector: np.ndarray) -> np.ndarray:
            return np.insert(
                block_inverse @ vector[non_indicator_indices],
                num_dense,
                vector[num_dense:num_weights] / indicator_diagonal,
            )

        return _conjugate_gradient(
            hessian_matvec, precondition, np.concatenate([weight_grad, threshold_grad])
        )

    cumulative_probs = np.cumsum(class_counts)[:-1] / len(labels)
    params = np.concatenate(
        [np.zeros(num_weights), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    current_loss = compute_loss(params)
    for iteration in range(_MAX_STEPS):
        # Stronger smoothing in early iterations lets the weights move away from 0 quickly.
        step = compute_newton_step(params, max(_L1_SMOOTHING, 0.7**iteration))
        candidates = (params - step / 2**halvings for halvings in range(_MAX_HALVINGS))
        params = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < current_loss
            ),
            params,
        )
        previous_loss, current_loss = current_loss, compute_loss(params)
        if (
            previous_loss - current_loss < _TOLERANCE * current_loss
            and 0.7**iteration < _L1_SMOOTHING
        ):
            break
    weights = params[:num_weights]
    return (
        np.where(np.abs(weights) > 10 * _L1_SMOOTHING, weights, 0),
        params[num_weights:],
    )
