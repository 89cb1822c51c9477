"""L1-regularized logistic regression, fitted by coordinate descent over sparse columns."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

L2_PENALTY = 0.001
TOLERANCE = 0.001
MAX_STEP = 2.0


class Feature(NamedTuple):
    """A sparse feature column: its nonzero row indices, their values and its L1 penalty."""

    rows: np.ndarray
    values: np.ndarray
    penalty: float = 0.0
    signed: bool = True


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margins))


def _coordinate_step(
    feature: Feature, weight: float, margins: np.ndarray, labels: np.ndarray
) -> tuple:
    """Return the update to one weight and the resulting decrease in the objective."""

    def objective(step: float) -> float:
        new_margins = margins + step * feature.values
        new_weight = weight + step
        loss = np.logaddexp(0, new_margins).sum() - labels @ new_margins
        return loss + feature.penalty * abs(new_weight) + L2_PENALTY * new_weight**2 / 2

    probabilities = sigmoid(margins)
    gradient = (probabilities - labels) @ feature.values + L2_PENALTY * weight
    hessian = (probabilities * (1 - probabilities)) @ feature.values**2 + L2_PENALTY
    newton_weight = weight - gradient / hessian
    target = np.sign(newton_weight) * max(
        abs(newton_weight) - feature.penalty / hessian, 0
    )
    step = (target if feature.signed else max(target, 0)) - weight
    step = min(max(step, -MAX_STEP), MAX_STEP)
    initial_objective = objective(0) if step else 0
    while abs(step) > TOLERANCE:
        if (decrease := initial_objective - objective(step)) > 0:
            return step, decrease
        step /= 2
    return 0.0, 0.0


def fit_sparse_logistic(features: Sequence[Feature], labels: np.ndarray) -> np.ndarray:
    """Fit one weight per feature, iterating until the objective converges on a full pass.

    Between full passes, only the active set (features with a nonzero weight) is updated.
    """
    weights = np.zeros(len(features))
    margins = np.zeros(len(labels))
    n_rows = max(len(feature.rows) for feature in features)
    objective, full_pass = n_rows * np.log(2), True
    while True:
        previous_objective = objective
        for i in range(len(features)) if full_pass else np.flatnonzero(weights):
            rows = features[i].rows
            step, decrease = _coordinate_step(
                features[i], weights[i], margins[rows], labels[rows]
            )
            if step:
                weights[i] += step
                margins[rows] += step * features[i].values
                objective -= decrease
        converged = previous_objective - objective <= TOLERANCE * max(objective, 1)
        if converged and full_pass:
            return weights
        full_pass = converged
