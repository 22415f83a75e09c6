"""Shared training utilities for the small classifiers: bounded sampling and L-BFGS optimisation."""

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from spotcast.market import SEED

MAX_STEPS = 2000
# Optimisation stops once the relative loss improvement of a step is within this tolerance.
CONVERGENCE_TOLERANCE = 1e-6

type Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_by_hash(df: DataFrame, count: int, *key_cols: str) -> DataFrame:
    """Deterministically sample up to ``count`` rows by a seeded hash of ``key_cols``."""
    return df.orderBy(xxhash64(lit(SEED), *key_cols)).limit(count)


def sample_by_doc_id(df: DataFrame, count: int) -> DataFrame:
    """Apply ``sample_by_hash`` on ``doc_id`` after prefiltering by a hash threshold.

    Intended for tables too large to merge the top ``count`` rows from every partition.
    """
    scaled_hash = xxhash64(lit(SEED), "doc_id") / 2.0**64 + 0.5
    return sample_by_hash(
        df.filter(scaled_hash <= 10 * count / max(df.count(), 1)), count, "doc_id"
    )


def minimise(objective: Objective, initial_params: np.ndarray) -> np.ndarray:
    """Return the parameters that minimise a convex function, using L-BFGS.

    ``objective`` must return its value and gradient. Raises ``ArithmeticError`` if the optimiser
    does not converge within ``MAX_STEPS`` steps.
    """
    params, history = initial_params, deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * np.vdot(
            gradient, step
        ):
            step = step / 2
        grad_diff = trial[1] - gradient
        if np.vdot(step, grad_diff) > 0:
            history.append((step, grad_diff))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= CONVERGENCE_TOLERANCE * max(abs(loss), 1.0):
            return params
    raise ArithmeticError(f"The fit did not converge in {MAX_STEPS} steps")


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log probabilities."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return direction
