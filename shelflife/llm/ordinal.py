"""L1-regularised cumulative logit model, fitted on sparse binary features with a proximal Newton method.

Each iteration computes the gradient for all features, and fitting stops when none can reduce the loss further.
"""

import logging
import math

import numpy as np

log = logging.getLogger(__name__)

_GRADIENT_TOLERANCE = 1e-5
_COORDINATE_DESCENT_PASSES = 5


def _newton_step(
    feature_rows: list[np.ndarray],
    weights: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute weight, score and threshold deltas by coordinate descent, updating thresholds with each weight."""
    row_residuals = residuals.sum(axis=1)
    row_hessians = hessians.sum(axis=1)
    threshold_hessians = hessians.sum(axis=0)
    feature_stats = []
    for rows in feature_rows:
        cross_terms = hessians[rows].sum(axis=0)
        feature_stats.append(
            (
                rows,
                row_residuals[rows].sum(),
                row_hessians[rows],
                cross_terms,
                cross_terms @ (1 - cross_terms / threshold_hessians) + 1e-12,
            )
        )
    new_weights = weights.copy()
    score_deltas = np.zeros(len(residuals))
    threshold_deltas = residuals.sum(axis=0) / threshold_hessians
    for _ in range(_COORDINATE_DESCENT_PASSES):
        for i, (rows, gradient, hessian, cross_terms, curvature) in enumerate(
            feature_stats
        ):
            rho = (
                new_weights[i] * curvature
                - gradient
                - hessian @ score_deltas[rows]
                + cross_terms @ threshold_deltas
            )
            if (
                delta := math.copysign(max(abs(rho) - l1_penalty, 0), rho) / curvature
                - new_weights[i]
            ):
                new_weights[i] += delta
                score_deltas[rows] += delta
                threshold_deltas += delta * cross_terms / threshold_hessians
    return new_weights - weights, score_deltas, threshold_deltas


def fit_cumulative_logit(
    row_indices: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds that minimise mean logistic loss plus `l1_penalty` times the weights' L1 norm.

    `row_indices` and `offsets` store the binary feature matrix in CSC format. `targets` indicates, per row and
    threshold, whether the row's grade reaches that threshold. `sample_weights` holds each row's frequency weight.
    """
    loss_weights = sample_weights[:, None] / (sample_weights.sum() * targets.shape[1])
    signs = np.where(targets, 1, -1)
    weights, scores, thresholds = (
        np.zeros(len(offsets) - 1),
        np.zeros(len(targets)),
        np.zeros(targets.shape[1]),
    )

    def loss(weights: np.ndarray, scores: np.ndarray, thresholds: np.ndarray) -> float:
        return (
            loss_weights * np.logaddexp(0, signs * (thresholds - scores[:, None]))
        ).sum() + l1_penalty * abs(weights).sum()

    for _ in range(max_iterations):
        probs = (1 + np.tanh((scores[:, None] - thresholds) / 2)) / 2
        residuals = loss_weights * (probs - targets)
        hessians = loss_weights * np.maximum(probs * (1 - probs), 1e-9)
        gradients = np.add.reduceat(residuals.sum(axis=1)[row_indices], offsets[:-1])
        kkt_violations = np.where(
            weights == 0,
            abs(gradients) - l1_penalty,
            abs(gradients + l1_penalty * np.sign(weights)),
        )
        if (
            max(kkt_violations.max(), abs(residuals.sum(axis=0)).max())
            < _GRADIENT_TOLERANCE
        ):
            break
        # Add the largest KKT violators to the working set first. The rest are rechecked in the next iteration.
        active = np.flatnonzero(weights)
        violators = np.flatnonzero((weights == 0) & (kkt_violations > 0))
        working_set = np.append(
            active,
            violators[
                np.argsort(-kkt_violations[violators], kind="stable")[
                    : len(active) + 100
                ]
            ],
        )
        feature_rows = [
            row_indices[offsets[feature] : offsets[feature + 1]]
            for feature in working_set
        ]
        current = weights[working_set], scores, thresholds
        direction, current_loss = _newton_step(
            feature_rows, weights[working_set], residuals, hessians, l1_penalty
        ), loss(*current)
        for step_size in 0.5 ** np.arange(40):
            candidate = [
                values + step_size * delta for values, delta in zip(current, direction)
            ]
            if loss(*candidate) < current_loss:
                weights[working_set], scores, thresholds = candidate
                break
    else:
        log.warning(
            "The cumulative logit has not converged after %d steps", max_iterations
        )
    return weights, thresholds
