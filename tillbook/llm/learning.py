"""Shared utilities for the numpy models: the sigmoid function and the Adam optimiser."""

import numpy as np

# A gradient is either a dense array or, for large tables, a sparse (row indices, values) pair.
Gradient = np.ndarray | tuple[np.ndarray, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def sum_by_row(
    row_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group the rows of ``values`` by ``row_indices`` and return the unique indices and sums."""
    unique_indices, codes = np.unique(row_indices, return_inverse=True)
    sums = [np.bincount(codes, column, len(unique_indices)) for column in values.T]
    return unique_indices, np.stack(sums, axis=1).astype(values.dtype)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Sparse gradients update only the rows they index."""

    def __init__(self, parameters: dict[str, np.ndarray], epsilon: float):
        self._parameters = parameters
        self._epsilon = epsilon
        self._steps = 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: dict[str, Gradient], learning_rate: float) -> None:
        """Update the parameters in place with one descent step using ``gradients``."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            rows, values = gradient if isinstance(gradient, tuple) else (..., gradient)
            self._means[name][rows] = m = 0.9 * self._means[name][rows] + 0.1 * values
            self._squares[name][rows] = v = (
                0.99 * self._squares[name][rows] + 0.01 * values**2
            )
            self._parameters[name][rows] -= (
                learning_rate * m / (np.sqrt(v) + self._epsilon)
            )
