"""Sparse multinomial logistic regression and temperature scaling on an in-memory sample.

The optimiser is FTRL-Proximal, from McMahan et al., "Ad click prediction: a view from the trenches" (2013).
A sparse matrix is represented as a pair of `Ragged` arrays: each row's column indices and the corresponding values.
"""

from dataclasses import dataclass

import numpy as np

from cohortlens.llm.ragged import Ragged, run_start_mask


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def compute_logits(columns: Ragged, values: Ragged, weights: np.ndarray) -> np.ndarray:
    """Multiply the sparse feature matrix by the weights, which have one row per class."""
    return np.column_stack(
        [
            values.holding(values.values * weight_row[columns.values]).sums()
            for weight_row in weights
        ]
    )


@dataclass(frozen=True)
class FtrlOptimiser:
    """Mini-batch FTRL-Proximal optimiser with elastic net regularisation.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    steps: int = 600
    batch_rows: int = 16

    def fit(
        self,
        columns: Ragged,
        values: Ragged,
        labels: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Fit sparse weights of shape (classes, columns). Each step updates only the columns present in its batch."""
        z = np.zeros(shape[::-1], np.float32)
        squared_grad_sums = np.zeros(shape[::-1], np.float32)
        shuffled_rows = np.random.default_rng(0).permutation(len(labels))
        num_steps = max(self.steps, -(-len(labels) // self.batch_rows))
        for rows in np.resize(shuffled_rows, (num_steps, self.batch_rows)):
            batch_columns = columns.take(rows)
            batch_values = values.take(rows).values
            active_columns = np.sort(batch_columns.values)
            active_columns = active_columns[run_start_mask(active_columns)]
            batch = np.zeros((len(rows), len(active_columns)), np.float32)
            batch[
                batch_columns.rows,
                np.searchsorted(active_columns, batch_columns.values),
            ] = batch_values
            prev_z = z[active_columns]
            prev_sums = squared_grad_sums[active_columns]
            weights = self._weights(prev_z, prev_sums)
            errors = softmax(batch @ weights)
            errors[np.arange(len(rows)), labels[rows]] -= 1
            gradient = batch.T @ errors
            squared_grad_sums[active_columns] = new_sums = prev_sums + gradient**2
            z[active_columns] = (
                prev_z
                + gradient
                - (np.sqrt(new_sums) - np.sqrt(prev_sums)) / self.alpha * weights
            )
        return np.ascontiguousarray(self._weights(z, squared_grad_sums).T)

    def _weights(self, z: np.ndarray, squared_grad_sums: np.ndarray) -> np.ndarray:
        """Compute the closed-form FTRL weights. As in the paper, `z` is the accumulated linear term."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out rows, or 1 if there are none.

    Targets are smoothed with one pseudo-count per class; otherwise a model with no errors would be calibrated to
    unbounded confidence.
    """
    if not len(labels):
        return 1.0
    targets = np.ones(logits.shape)
    targets[np.arange(len(labels)), labels] += len(labels)
    temperatures = np.geomspace(0.05, 20, 201)
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()
        for temperature in temperatures
    ]
    return float(temperatures[np.argmin(losses)])
