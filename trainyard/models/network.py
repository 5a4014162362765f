"""Forward and backward passes of a wide-and-deep network over a single batch."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Limit the model size because the weights are copied to every task.
MAX_WEIGHTS = 4_000_000

# A multiple of common BLAS kernel tile heights, even when a batch is split across threads.
_SCORING_BATCH_SIZE = 768


@dataclass(frozen=True, eq=False)
class Network:
    """A network stored as a flat vector: one weight per wide slot, then each layer's matrix and biases.

    ``layer_sizes`` starts with the number of dense inputs and ends with the single output. The
    logit is that output plus the weights of the active slots.
    """

    slot_count: int
    layer_sizes: Sequence[int]
    weights: np.ndarray

    def __post_init__(self) -> None:
        if len(self.weights) != count_weights(self.slot_count, self.layer_sizes):
            raise ValueError("the weights do not match the shape of the network")

    @classmethod
    def fresh(cls, slot_count: int, layer_sizes: Sequence[int], seed: int) -> Network:
        """Initialize a network with Glorot-uniform matrices, zero biases and zero wide weights."""
        network = cls(
            slot_count, layer_sizes, np.zeros(count_weights(slot_count, layer_sizes))
        )
        rng = np.random.default_rng(seed)
        for matrix, _ in network.layers():
            matrix[:] = rng.uniform(-1, 1, matrix.shape) * np.sqrt(
                6 / sum(matrix.shape)
            )
        return network

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return views of each layer's (inputs, outputs) weight matrix and bias vector."""
        views, offset = [], self.slot_count
        for fan_in, fan_out in pairwise(self.layer_sizes):
            layer_params = self.weights[
                offset : offset + (fan_in + 1) * fan_out
            ].reshape(-1, fan_out)
            views.append((layer_params[:-1], layer_params[-1]))
            offset += layer_params.size
        return views

    def logits(self, slots: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Compute logits in fixed-size batches.

        The batches fit in the CPU cache and make a row's result bitwise identical in any input batch.
        """
        padded = np.pad(dense, ((0, -len(dense) % _SCORING_BATCH_SIZE), (0, 0)))
        layers = self.layers()
        deep_logits = np.empty(len(padded))
        for start in range(0, len(padded), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            deep_logits[batch] = _compute_activations(layers, padded[batch])[-1][:, 0]
        return deep_logits[: len(dense)] + self.weights[slots].sum(axis=1)

    def gradient(
        self, slots: np.ndarray, dense: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the batch's mean log loss, in the same layout as ``weights``."""
        layers = self.layers()
        *layer_inputs, output = _compute_activations(layers, dense)
        logits = output[:, 0] + self.weights[slots].sum(axis=1)
        logit_grads = (0.5 + 0.5 * np.tanh(0.5 * logits) - labels) / len(labels)
        grads, delta = [], logit_grads[:, None]
        for (matrix, _), layer_input in zip(reversed(layers), reversed(layer_inputs)):
            grads += [delta.sum(axis=0), (layer_input.T @ delta).ravel()]
            delta = (delta @ matrix.T) * (layer_input > 0)
        slot_grads = logit_grads.astype(float).repeat(slots.shape[1])
        grads.append(np.bincount(slots.ravel(), slot_grads, self.slot_count))
        return np.concatenate(grads[::-1], dtype=self.weights.dtype)


def count_weights(slot_count: int, layer_sizes: Sequence[int]) -> int:
    count = slot_count + sum(
        (fan_in + 1) * fan_out for fan_in, fan_out in pairwise(layer_sizes)
    )
    if count > MAX_WEIGHTS:
        raise ValueError(
            f"a network of {count} weights is above the limit of {MAX_WEIGHTS}"
        )
    return count


def _compute_activations(
    layers: list[tuple[np.ndarray, np.ndarray]], dense: np.ndarray
) -> list:
    """Run the forward pass and return each layer's input, followed by the final output."""
    activations = [dense]
    for matrix, biases in layers[:-1]:
        hidden = activations[-1] @ matrix
        hidden += biases
        activations.append(np.maximum(hidden, 0, out=hidden))
    matrix, biases = layers[-1]
    return [*activations, activations[-1] @ matrix + biases]
