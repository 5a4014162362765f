"""Import externally fitted transforms and models from parameter tables."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from trainyard.execution import collect_small
from trainyard.models.inputs import ModelInputs
from trainyard.models.network import Network
from trainyard.models.preprocessor import Preprocessor
from trainyard.models.steps import Buckets, Step, Vocabulary, ZScore
from trainyard.models.transform import FeatureTransform
from trainyard.models.wide_deep import WideDeepModel

_MAX_ROWS = 10_000


def import_transform(
    preprocessor: Preprocessor, params_df: DataFrame
) -> FeatureTransform:
    """Build a transform from precomputed parameters instead of fitting the preprocessor.

    ``params_df`` has the columns feature (the step's source), kind, constants and tokens. The
    constants column holds the mean and variance for kind ``z_score`` and the boundaries for
    ``buckets``. Kind ``vocabulary`` uses the tokens column.
    """
    params = {
        (row.feature, row.kind): row
        for row in collect_small(params_df, "features", _MAX_ROWS)
    }

    def to_fitted_step(step: Step) -> Step:
        match step:
            case ZScore():
                mean, variance = params[step.source, "z_score"].constants
                return replace(step, mean=mean, variance=variance)
            case Buckets():
                return replace(
                    step, boundaries=params[step.source, "buckets"].constants
                )
            case Vocabulary():
                return replace(step, tokens=params[step.source, "vocabulary"].tokens)
        return step

    return FeatureTransform(
        *(map(to_fitted_step, stage) for stage in preprocessor.stages)
    )


def import_model(
    inputs: ModelInputs, layers_df: DataFrame, suffix: str = ""
) -> WideDeepModel:
    """Build a model from a DataFrame with the columns layer, kind, weights and biases.

    Each ``wide`` layer is named after its input column without ``suffix``. The ``deep`` layers are
    named deep_1, deep_2 and so on, with (inputs, outputs) weight matrices flattened in row-major order.
    """
    rows = collect_small(layers_df, "layers", _MAX_ROWS)
    wide_weights = {
        row.layer + suffix: row.weights for row in rows if row.kind == "wide"
    }
    deep_layers = {row.layer: row for row in rows if row.kind == "deep"}
    if {name: len(weights) for name, weights in wide_weights.items()} != dict(
        inputs.wide
    ):
        raise ValueError("the wide layers do not match the inputs")
    layers = [deep_layers[f"deep_{i}"] for i in range(1, len(deep_layers) + 1)]
    weights = np.concatenate(
        [
            *(wide_weights[name] for name in inputs.wide),
            *(layer.weights + layer.biases for layer in layers),
        ]
    )
    layer_sizes = [len(inputs.dense), *(len(layer.biases) for layer in layers)]
    return WideDeepModel(inputs, Network(inputs.slot_count, layer_sizes, weights))
