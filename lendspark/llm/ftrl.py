"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Training examples have the columns `label`, `part`, `turn`, `columns` and `values`. In each epoch,
every partition (`part`) is trained in its own task from the same initial state, and the updates
are averaged (iterative parameter mixing, McDonald et al., 2010).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.arrays import expand_run_indices, flatten_list_array


@dataclass(frozen=True)
class FtrlConfig:
    """Learning-rate schedule (`alpha`, `beta`), elastic net (`l1`, `l2`), epochs and batch size."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.1
    epochs: int = 4
    batch_rows: int = 8

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL accumulators. A weight is exactly 0 where `|z| <= l1`."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def fit(
        self,
        examples: DataFrame,
        num_partitions: int,
        num_labels: int,
        num_features: int,
    ) -> np.ndarray:
        """Train the model and return the weight matrix, with one row per label."""
        state = np.zeros((2, num_labels, num_features), np.float32)
        for _ in range(self.epochs):
            state = state + self._epoch(examples, num_partitions, state)
        return self.weights(*state)

    def _epoch(
        self, examples: DataFrame, num_partitions: int, initial_state: np.ndarray
    ) -> np.ndarray:
        def train_partition(partition: pa.Table) -> pa.Table:
            state = initial_state.copy()
            partition = partition.sort_by(
                [("turn", "ascending"), ("label", "ascending")]
            )
            for start in range(0, len(partition), self.batch_rows):
                self._step(*state, partition[start : start + self.batch_rows])
            delta = (state - initial_state).ravel()
            return pa.table(
                {"cell": np.flatnonzero(delta), "change": delta[delta != 0]}
            )

        grouped = examples.repartitionById(num_partitions, "part").groupBy("part")
        deltas = grouped.applyInArrow(train_partition, "cell long, change float")
        mean_delta = (
            deltas.groupBy("cell")
            .agg((F.sum("change") / num_partitions).alias("change"))
            .toArrow()
        )
        dense_delta = np.bincount(
            mean_delta["cell"].to_numpy(),
            mean_delta["change"].to_numpy(),
            initial_state.size,
        )
        return dense_delta.reshape(initial_state.shape).astype(np.float32)

    def _step(self, z: np.ndarray, grad_sq_sum: np.ndarray, batch: pa.Table) -> None:
        (sizes, columns), (_, values) = flatten_list_array(
            batch["columns"]
        ), flatten_list_array(batch["values"])
        rows, (active_features, columns) = expand_run_indices(sizes)[0], np.unique(
            columns, return_inverse=True
        )
        old_sq_sum = grad_sq_sum[:, active_features]
        weights = self.weights(z[:, active_features], old_sq_sum)

        errors = softmax(compute_logits(weights, sizes, columns, values))
        errors[np.arange(len(sizes)), batch["label"].to_numpy()] -= 1
        gradient = np.array(
            [np.bincount(columns, values * error[rows]) for error in errors.T]
        )
        new_sq_sum = old_sq_sum + gradient**2
        z[:, active_features] += (
            gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
        )
        grad_sq_sum[:, active_features] = new_sq_sum


def compute_logits(
    weights: np.ndarray, sizes: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Multiply sparse feature rows by the weights, returning one column of logits per label."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return np.array(
        [
            np.bincount(rows, label_weights[columns] * values, len(sizes))
            for label_weights in weights
        ]
    ).T


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss on held-out logits (Guo et al., 2017).

    Targets are smoothed by one pseudo-count, following Platt (1999), so that perfect accuracy does
    not drive the temperature to 0. The loss is convex in the inverse temperature, so bisection
    finds the minimum.
    """
    targets = np.full(logits.shape, 1 / (logits.shape[1] * (len(labels) + 1)))
    targets[np.arange(len(labels)), labels] += len(labels) / (len(labels) + 1)
    low, high = 0.01, 100.0
    for _ in range(40):
        temperature = (low * high) ** 0.5
        if ((softmax(logits / temperature) - targets) * logits).sum() > 0:
            low = temperature
        else:
            high = temperature
    return temperature
