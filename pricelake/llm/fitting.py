"""Numerical optimisation for fitting small models on samples of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 6


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a single-threaded dot product. The BLAS thread pool stalls on a busy machine."""
    return float(np.einsum("i,i", left, right))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


def log_loss(
    logits: np.ndarray, targets: np.ndarray, weights=1.0
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient with respect to the logits."""
    losses = weights * (np.logaddexp(0.0, logits) - targets * logits)
    return losses.mean(), weights * (sigmoid(logits) - targets) / len(logits)


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction from previous steps and their gradient differences."""
    if not history:
        return -gradient / np.sqrt(dot(gradient, gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= dot(step, grad_diff) / dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - dot(grad_diff, direction) / dot(step, grad_diff)) * step
    return direction


def minimise(
    objective: Objective,
    initial_params: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise `objective` with L-BFGS until the relative loss decrease is at most `tolerance`."""
    params = np.array(initial_params, float)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        if dot(gradient, gradient) < 1e-24:
            break
        step = _lbfgs_direction(gradient, history)
        for _ in range(40):
            next_loss, next_gradient = objective(params + step)
            if next_loss <= loss + 1e-4 * dot(gradient, step):
                break
            step /= 2
        else:
            break
        if dot(step, next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        else:
            history.clear()
        improvement = loss - next_loss
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if improvement <= tolerance * abs(loss):
            break
    return params


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    l2_penalty: float,
    weights=1.0,
) -> np.ndarray:
    """Fit a logistic regression on a dense matrix, with L2 regularisation towards `prior`."""

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grad = log_loss(features @ coefficients, targets, weights)
        delta = coefficients - prior
        return (
            loss + l2_penalty * (delta @ delta) / 2,
            logit_grad @ features + l2_penalty * delta,
        )

    return minimise(objective, prior)
