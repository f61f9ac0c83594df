"""A linear SVM for sparse features, with Platt scaling to convert margins to probabilities."""

import numpy as np

from gavel.llm.texts import Runs

MAX_EPOCHS = 50
TOLERANCE = 0.01
_MAX_NEWTON_STEPS = 100


def fit_linear_svm(
    features: Runs, values: Runs, labels: np.ndarray, dimension: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimise half their squared norm plus ``cost`` times hinge loss.

    Each row has distinct indices in ``features``, matching ``values``, and a label of 1 or -1. Uses
    dual coordinate descent (Hsieh et al., 2008): each step solves exactly for one row's dual
    variable. Stops once the duality gap shows the objective is within ``TOLERANCE`` of its minimum.
    """
    rows = list(zip(features, values, labels.tolist(), strict=True))
    hessian_diag = [float(x @ x) + 1 for x in values]
    weights, bias, alphas = np.zeros(dimension), 0.0, [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        for i in rng.permutation(len(rows)).tolist():
            indices, x, y = rows[i]
            margin_violation = 1 - y * (weights.take(indices) @ x + bias)
            new_alpha = min(
                max(alphas[i] + margin_violation / hessian_diag[i], 0.0), cost
            )
            if step := (new_alpha - alphas[i]) * y:
                alphas[i] = new_alpha
                weights[indices] += step * x
                bias += step
        loss = sum(
            max(1 - y * (weights.take(indices) @ x + bias), 0) for indices, x, y in rows
        )
        l2_penalty = (weights @ weights + bias**2) / 2
        primal = l2_penalty + cost * loss
        dual = sum(alphas) - l2_penalty
        if primal - dual <= TOLERANCE * primal:
            break
    return weights, float(bias)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds (Platt scaling).

    A weak prior centred on slope 3 and intercept 0 keeps them finite for small or separable data.
    """
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([3.0, 0.0])
    params = prior.copy()
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ params)
        gradient = design_matrix.T @ (probs - labels) + params - prior
        hessian = design_matrix.T * (probs * (1 - probs)) @ design_matrix + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
