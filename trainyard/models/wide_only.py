"""The wide (linear) part of the classifier as a standalone model, trained to its exact optimum."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator
from pyspark.ml.param.shared import HasMaxIter, HasRegParam, HasTol
from pyspark.sql import DataFrame

from trainyard.models.inputs import ModelInputs
from trainyard.models.network import Network
from trainyard.models.packing import pack_rows, unpack_rows
from trainyard.models.summing import PARTIAL_SUM_SCHEMA, tree_sum, encode_partial_sum
from trainyard.models.wide_deep import WideDeepModel

_LBFGS_HISTORY_SIZE = 30
_ROUNDING_TOLERANCE = 1e-14


class WideClassifier(Estimator, HasRegParam, HasMaxIter, HasTol):
    """Logistic regression with L2 regularisation.

    Minimises mean log loss plus ``regParam / 2`` times the sum of squared weights. The bias is not
    regularised.

    Each pass runs one gradient aggregation, and memory is linear in the number of slots. The
    optimizer is L-BFGS, preconditioned with the Hessian diagonal. Spark's ``LogisticRegression``
    scales by standard deviation instead, which takes ten times as many passes on rare one-hot slots.
    """

    def __init__(self, inputs: ModelInputs, **params: Any):
        super().__init__()
        self.inputs = ModelInputs(inputs.wide, (), inputs.label)
        self._setDefault(regParam=0.001, maxIter=500, tol=1e-8)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> WideDeepModel:
        reg_param = self.getRegParam()
        if reg_param <= 0:
            raise ValueError("one-hot inputs have no single optimum without a penalty")
        # Treat the bias as an extra feature with a single slot that is active in every row.
        bias_index = self.inputs.slot_count
        cardinalities = [*self.inputs.wide.values(), 1]
        slot_to_feature = np.repeat(np.arange(len(cardinalities)), cardinalities)
        columns = [*self.inputs.slots(), bias_index, self.inputs.checked_label()]
        train_df = dataset.where(self.inputs.is_trainable())
        packed_df = pack_rows(
            train_df.selectExpr(
                *(f"int({sql}) AS _{i}" for i, sql in enumerate(columns))
            )
        )
        num_partitions = packed_df.rdd.getNumPartitions()

        def centre_weights(weights: np.ndarray) -> np.ndarray:
            return (
                weights
                - (np.bincount(slot_to_feature, weights) / cardinalities)[
                    slot_to_feature
                ]
            )

        def evaluate_objective(
            weights: np.ndarray,
        ) -> tuple[float, np.ndarray, np.ndarray]:
            # The unregularised bias can absorb each feature's mean weight, so penalise only the centred weights.
            loss, gradient, hessian_diag = _compute_loss_and_derivatives(
                packed_df, num_partitions, weights
            )
            centred = centre_weights(weights)
            return (
                loss + reg_param / 2 * centred @ centred,
                gradient + reg_param * centred,
                hessian_diag + reg_param,
            )

        solution = _minimise(
            evaluate_objective,
            np.zeros(bias_index + 1),
            self.getMaxIter(),
            self.getTol(),
        )
        weights = centre_weights(solution)
        weights[bias_index] = (
            np.bincount(slot_to_feature, solution) / cardinalities
        ).sum()
        return WideDeepModel(self.inputs, Network(bias_index, [0, 1], weights))


def _minimise(
    objective_fn: Callable, weights: np.ndarray, max_passes: int, tolerance: float
) -> np.ndarray:
    objective, gradient, hessian_diag = objective_fn(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = -gradient / hessian_diag
    for _ in range(max_passes):
        if np.abs(step).max() < tolerance:
            return weights + step
        new_objective, new_gradient, hessian_diag = objective_fn(weights + step)
        if new_objective > objective + _ROUNDING_TOLERANCE:
            step = step / 4
            continue
        history.append((step, new_gradient - gradient))
        weights = weights + step
        objective = new_objective
        gradient = new_gradient
        step = _compute_lbfgs_step(gradient, hessian_diag, history)
    raise RuntimeError(f"no convergence within {max_passes} passes")


def _compute_lbfgs_step(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: deque
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion (Nocedal 1980) to the history of steps and gradient deltas."""
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = (
        direction
        / hessian_diag
        * (step @ grad_delta)
        / (grad_delta @ (grad_delta / hessian_diag))
    )
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction


def _compute_loss_and_derivatives(
    packed_df: DataFrame, num_partitions: int, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the mean log loss over all rows, its gradient and its Hessian diagonal."""
    partial_sums_df = packed_df.mapInArrow(
        partial(_sum_partition_derivatives, weights), PARTIAL_SUM_SCHEMA
    )
    totals = tree_sum(partial_sums_df, num_partitions, 3 + 2 * len(weights))
    num_rows, num_positives, total_loss = totals[:3]
    if not num_rows:
        raise ValueError("there are no usable training rows")
    if num_positives in (0, num_rows):
        raise ValueError("the training rows must have both labels")
    return total_loss / num_rows, *(totals[3:].reshape(2, -1) / num_rows)


def _sum_partition_derivatives(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(3 + 2 * len(weights))
    gradient, hessian_diag = sums[3:].reshape(2, -1)
    for matrix in unpack_rows(batches):
        *slots, labels = matrix.T.astype(np.intp, order="C")
        logits = sum(weights[slot] for slot in slots)
        probabilities = 0.5 + 0.5 * np.tanh(0.5 * logits)
        sums[:3] += (
            len(labels),
            labels.sum(),
            (np.logaddexp(0, logits) - labels * logits).sum(),
        )
        errors = probabilities - labels
        variances = probabilities * (1 - probabilities)
        for slot in slots:
            np.add.at(gradient, slot, errors)
            np.add.at(hessian_diag, slot, variances)
    yield encode_partial_sum(TaskContext.get().partitionId(), sums)
