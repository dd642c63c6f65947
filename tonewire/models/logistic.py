"""Logistic regression using L-BFGS, with the weights and the solver history stored in a DataFrame.

Implements vector-free L-BFGS (Chen, Wang and Zhou, 2014). Each feature stores its components of the most recent
iterates and gradients. Only their inner products are collected to the driver, and the next iterate is sent back
as the coefficients of a linear combination.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame

from tonewire.functions.kernels import SparseRows
from tonewire.operators.matrix import SendFn, WordMatrix

_LBFGS_HISTORY_SIZE = 16
_MAX_ITERATIONS = 500


def minimise_log_loss(
    matrix: WordMatrix, n_classes: int, penalty: float, tolerance: float
) -> tuple[DataFrame, SendFn]:
    """Fit rows that have a 0-based class index in ``outcome`` and the unpenalised intercept as their first word.

    Returns the model and a function that extracts each word's weights from it, once the gradient norm is at most
    ``tolerance``. Raises ``RuntimeError`` if the solver does not converge.
    """
    model = _init_scaled_model(matrix, penalty)
    history_idx = np.zeros(0, int)
    point = np.zeros(0)
    direction, best_loss = np.zeros(0), math.inf
    for _ in range(_MAX_ITERATIONS):
        candidate, loss, summary = _evaluate_objective(
            matrix, model, history_idx, point + direction, n_classes
        )
        if loss > best_loss:
            direction = direction / 3
            continue
        model, best_loss = candidate, loss
        gram = summary[1:].reshape(len(history_idx) + 2, -1)
        point = np.eye(len(gram))[-2]
        if math.sqrt(summary[0]) <= tolerance:
            return model, _weights_at(point, n_classes)
        history_idx = np.arange(len(gram))[-2 * _LBFGS_HISTORY_SIZE :]
        direction = _quasi_newton_direction(gram)
    raise RuntimeError(f"The weights had not converged after {_MAX_ITERATIONS} sweeps.")


def _init_scaled_model(matrix: WordMatrix, penalty: float) -> DataFrame:
    """Initialize each word's state with a diagonal preconditioning scale and its ridge (L2) coefficient."""
    n_examples = matrix.height

    def compute_feature_stats(
        batch: SparseRows, _initial_state: np.ndarray
    ) -> tuple[np.ndarray, float]:
        is_intercept = np.diff(batch.rows, prepend=-1) > 0
        return (
            np.column_stack(
                [
                    np.bincount(batch.columns, values)
                    for values in (batch.weights**2, is_intercept)
                ]
            ),
            0.0,
        )

    def init_state(
        _initial_state: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ridge = np.where(sums[:, 1] > 0, 0, 2 * penalty)
        return np.column_stack(
            [(sums[:, 0] / n_examples / 6 + ridge) ** -0.5, ridge]
        ), np.zeros(0)

    return matrix.sweep(
        matrix.random_model(1), lambda state: state, compute_feature_stats, init_state
    )[0]


def _weights_at(coeffs: np.ndarray, n_classes: int) -> SendFn:
    """Return a function that computes weights from a linear combination of the stored iterates and gradients.

    In each state, these are stored after the scale and the ridge coefficient.
    """
    return lambda state: state[:, :1] * (
        state[:, 2:].reshape(len(state), n_classes, len(coeffs)) @ coeffs
    )


def _evaluate_objective(
    matrix: WordMatrix,
    model: DataFrame,
    history_idx: np.ndarray,
    coeffs: np.ndarray,
    n_classes: int,
) -> tuple[DataFrame, float, np.ndarray]:
    """Evaluate an iterate, and append it and its gradient to the history entries selected by ``history_idx``.

    Returns the model, the objective value, and an array of the squared gradient norm and the flattened Gram matrix.
    """
    n_examples = matrix.height
    get_weights = _weights_at(coeffs, n_classes)
    is_trainable = (np.arange(n_classes) > 0) | (n_classes > 2)

    def compute_gradient_and_loss(
        batch: SparseRows, weights: np.ndarray
    ) -> tuple[np.ndarray, float]:
        logits = batch.times(weights)
        one_hot = np.eye(n_classes)[batch.table["outcome"].to_numpy()]
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        return (
            batch.transposed_times(np.exp(log_probs) - one_hot),
            -(log_probs * one_hot).sum(),
        )

    def update_history(
        state: np.ndarray, gradient_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scale = state[:, :1]
        ridge = state[:, 1:2]
        weights = get_weights(state)
        gradient = (gradient_sums / n_examples + ridge * weights) * is_trainable
        prev_history = state[:, 2:].reshape(len(state), n_classes, len(coeffs))[
            :, :, history_idx
        ]
        history = np.dstack([prev_history, weights / scale, gradient * scale])
        gram = np.tensordot(history, history, ((0, 1), (0, 1)))
        summary = np.append([(ridge / 2 * weights**2).sum(), (gradient**2).sum()], gram)
        return np.hstack([state[:, :2], history.reshape(len(state), -1)]), summary

    model, loss, summary = matrix.sweep(
        model, get_weights, compute_gradient_and_loss, update_history
    )
    return model, loss / n_examples + summary[0], summary[1:]


def _quasi_newton_direction(gram: np.ndarray) -> np.ndarray:
    """Run the two-loop recursion on coefficients, given the Gram matrix of interleaved iterates and gradients."""
    basis = np.eye(len(gram))
    pairs = zip(np.diff(basis[0::2], axis=0), np.diff(basis[1::2], axis=0))
    pairs = [
        (step, grad_diff, curvature)
        for step, grad_diff in pairs
        if (curvature := step @ gram @ grad_diff) > 0
    ]
    direction, alphas = -basis[-1], []
    for step, grad_diff, curvature in reversed(pairs):
        alphas.append(step @ gram @ direction / curvature)
        direction = direction - alphas[-1] * grad_diff
    if pairs:
        _, grad_diff, curvature = pairs[-1]
        direction = direction * curvature / (grad_diff @ gram @ grad_diff)
    for (step, grad_diff, curvature), alpha in zip(pairs, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ gram @ direction / curvature) * step
        )
    return direction if pairs else direction / 3
