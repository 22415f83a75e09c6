"""The few NumPy steps that run inside tasks.

The module travels with the tasks that use it, so executors need NumPy but not this package.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_ridge(count: int, deviations, covariances, alpha: float) -> np.ndarray:
    """Ridge coefficients of standardised features, from moments whose last column is the label."""
    deviations = np.asarray(deviations)[:-1]
    covariances = np.vstack(covariances)
    # A constant feature standardises to zeros, and so gets the coefficient 0.
    inverse = np.divide(
        1.0, deviations, out=np.zeros_like(deviations), where=deviations > 0
    )
    correlations = covariances[:-1, :-1] * np.outer(inverse, inverse)
    penalty = alpha / count * np.eye(len(inverse))
    return np.linalg.solve(correlations + penalty, covariances[:-1, -1] * inverse) + 0.0


def kernel_terms(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Per point, ``exp(-gamma * squared distance)`` to each landmark, and 1 for the intercept."""
    squares = (points**2).sum(axis=1)[:, None] + (landmarks**2).sum(axis=1)
    squares -= 2 * points @ landmarks.T
    np.maximum(squares, 0.0, out=squares)
    squares *= -gamma
    return np.column_stack([np.exp(squares, out=squares), np.ones(len(points))])


def huber_gradient_and_loss(
    terms: np.ndarray, labels: np.ndarray, weights: np.ndarray, epsilons: np.ndarray
) -> np.ndarray:
    """Per row of ``weights`` and its epsilon: the gradient of the summed loss, then that loss."""
    errors = terms @ weights.T - labels[:, None]
    slopes = np.clip(errors / epsilons, -1.0, 1.0)
    losses = (slopes * (errors - epsilons / 2 * slopes)).sum(axis=0)
    return np.column_stack([slopes.T @ terms, losses])


def list_array_to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """An Arrow array of equally long lists as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow array of lists."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
