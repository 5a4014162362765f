"""Data-parallel training by iterative parameter mixing.

In each averaging period, every shard starts from the same weights and runs Adagrad over its own
block of rows. The results are then averaged (McDonald, Hall and Mann 2010; Zinkevich et al. 2010).
Each row is used once per pass, and only model updates leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa

from trainyard.models.network import Network
from trainyard.models.summing import (
    BYTES_PER_SUM,
    PARTIAL_SUM_SCHEMA,
    tree_sum,
    encode_partial_sum,
)
from trainyard.models.training_blocks import TrainingBlocks

_INITIAL_ACCUMULATOR_VALUE = 0.01


@dataclass(frozen=True)
class Optimizer:
    wide_inputs: int
    batch_size: int
    wide_learning_rate: float
    deep_learning_rate: float
    max_gradient_norm: float
    seed: int


@dataclass(frozen=True)
class Progress:
    """Cumulative counts of periods, examples and gradient steps for a run, across all shards."""

    periods_per_pass: int = 1
    periods_done: int = 0
    examples_seen: int = 0
    steps_done: int = 0

    @property
    def passes_done(self) -> float:
        return self.periods_done / self.periods_per_pass


@dataclass(frozen=True, eq=False)
class TrainingState:
    """State carried between periods. ``squares`` holds Adagrad's squared-gradient accumulators."""

    network: Network
    squares: np.ndarray
    progress: Progress = Progress()

    @classmethod
    def start(cls, network: Network) -> TrainingState:
        return cls(network, np.full(len(network.weights), _INITIAL_ACCUMULATOR_VALUE))


def train_period(
    blocks: TrainingBlocks,
    state: TrainingState,
    optimizer: Optimizer,
    bytes_per_sum: int = BYTES_PER_SUM,
) -> TrainingState:
    """Train on the next period's blocks and average the shard results, weighted by row count."""
    prev = state.progress
    period_df = blocks.of_period(prev.periods_done % blocks.periods)
    updates_df = period_df.mapInArrow(
        partial(_train_blocks, state, optimizer), PARTIAL_SUM_SCHEMA
    )
    totals = tree_sum(
        updates_df, blocks.shards, 2 + 2 * len(state.squares), bytes_per_sum
    )
    num_rows, num_steps = map(int, totals[:2])
    progress = Progress(
        blocks.periods,
        prev.periods_done + 1,
        prev.examples_seen + num_rows,
        prev.steps_done + num_steps,
    )
    if not num_rows:
        return replace(state, progress=progress)
    weights, accumulators = totals[2:].reshape(2, -1) / num_rows
    return TrainingState(
        replace(state.network, weights=weights), accumulators, progress
    )


def _train_blocks(
    state: TrainingState, optimizer: Optimizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_cols = optimizer.wide_inputs + state.network.layer_sizes[0] + 1
    for batch in batches:
        for block in batch.to_pylist():
            rng = np.random.default_rng(
                [optimizer.seed, state.progress.periods_done, block["shard"]]
            )
            rows = rng.permutation(np.frombuffer(block["matrix"]).reshape(-1, num_cols))
            with np.errstate(over="ignore", invalid="ignore"):
                shard_state = np.concatenate(
                    _run_adagrad(rows, state, optimizer), dtype=float
                )
            counts = [len(rows), math.ceil(len(rows) / optimizer.batch_size)]
            yield encode_partial_sum(
                block["shard"], np.append(counts, shard_state * len(rows))
            )


def _run_adagrad(
    rows: np.ndarray, state: TrainingState, optimizer: Optimizer
) -> tuple[np.ndarray, ...]:
    """Return updated weights and accumulators. Uses float32, which is precise enough and twice as fast."""
    weights = state.network.weights.astype(np.float32)
    accumulators = state.squares.astype(np.float32)
    network = replace(state.network, weights=weights)
    learning_rates = np.full_like(weights, optimizer.deep_learning_rate)
    learning_rates[: network.slot_count] = optimizer.wide_learning_rate
    slots = rows[:, : optimizer.wide_inputs].astype(np.intp)
    values = rows[:, optimizer.wide_inputs :]
    values_f32 = values.astype(np.float32)
    for start in range(0, len(rows), optimizer.batch_size):
        batch = slice(start, start + optimizer.batch_size)
        gradient = network.gradient(
            slots[batch], values_f32[batch, :-1], values_f32[batch, -1]
        )
        norm = math.sqrt(gradient @ gradient)
        if not math.isfinite(norm):
            gradient, norm = _compute_extended_precision_gradient(
                network, slots[batch], values[batch]
            )
        if norm > optimizer.max_gradient_norm:
            gradient *= optimizer.max_gradient_norm / norm
        accumulators += gradient * gradient
        weights -= learning_rates * gradient / np.sqrt(accumulators)
    return weights, accumulators


def _compute_extended_precision_gradient(
    network: Network, slots: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, float]:
    """Compute the gradient and its norm in extended precision for a batch that overflows float32."""
    longdouble_network = replace(network, weights=network.weights.astype(np.longdouble))
    gradient = longdouble_network.gradient(
        slots, values[:, :-1].astype(np.longdouble), values[:, -1]
    )
    scale = np.abs(gradient).max() or 1.0
    return gradient, scale * np.linalg.norm(gradient / scale)
