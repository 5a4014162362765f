"""The wide-and-deep binary classifier (Cheng et al. 2016)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from trainyard.functions.numeric import sigmoid
from trainyard.functions.syntax import quote
from trainyard.models.checkpoint import Checkpoint
from trainyard.models.inputs import ModelInputs
from trainyard.models.network import Network
from trainyard.models.persistence import JsonStage
from trainyard.models.sharded_sgd import (
    Optimizer,
    Progress,
    TrainingState,
    train_period,
)
from trainyard.models.training_blocks import TrainingBlocks
from trainyard.session import get_shared_folder
from trainyard.sources import files
from trainyard.sources.identity import digest

# Params that control where a run checkpoints and when it pauses, without affecting what it learns.
RUN_CONTROL_PARAMS = ("checkpointFolder", "stopAfter")


class WideDeepModel(Model, JsonStage):
    """Adds logit, probability and prediction columns, all null for rows with a non-finite dense input."""

    def __init__(self, inputs: ModelInputs, network: Network):
        super().__init__()
        if (network.slot_count, network.layer_sizes[0]) != (
            inputs.slot_count,
            len(inputs.dense),
        ):
            raise ValueError("the network does not match the inputs")
        self.inputs = inputs
        self.network = network

    def logit(self) -> Column:
        """Return the logit column. Only the model's inputs are serialized to Python, as Arrow batches."""
        network = self.network

        @arrow_udf("double")
        def logits(*columns: pa.Array) -> pa.Array:
            features = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            slots, dense = np.hsplit(features, [len(columns) - network.layer_sizes[0]])
            is_valid = np.isfinite(dense).all(axis=1)
            batch_logits = network.logits(
                slots.astype(np.intp), np.where(is_valid[:, None], dense, 0.0)
            )
            return pa.array(batch_logits, mask=~is_valid)

        return logits(
            *(expr(f"int({slot})") for slot in self.inputs.slots()),
            *(expr(f"double({quote(name)})") for name in self.inputs.dense),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = sigmoid("logit")
        return dataset.withColumn("logit", self.logit()).withColumns(
            {
                "probability": expr(probability),
                "prediction": expr(f"bigint({probability} > 0.5)"),
            }
        )

    def to_json(self) -> dict[str, Any]:
        return {
            "inputs": asdict(self.inputs),
            "layer_sizes": list(self.network.layer_sizes),
            "weights": self.network.weights.tolist(),
        }

    @classmethod
    def from_json(cls, state: dict[str, Any]) -> WideDeepModel:
        inputs = ModelInputs(**state["inputs"])
        weights = np.array(state["weights"], float)
        return cls(inputs, Network(inputs.slot_count, state["layer_sizes"], weights))


def _make_param(name: str, type_converter: Any, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


class WideDeepClassifier(Estimator):
    """Jointly trains the linear model and the ReLU network to minimise log loss.

    Training resumes from the checkpoint in ``checkpointFolder`` if one exists. Otherwise it starts
    from the ``warm_start`` model, if given, or from newly initialised weights. A checkpoint created
    with different params, training data or initial weights is rejected. Rows that cannot be scored
    are filtered out; if none remain, a warm start keeps its weights and a cold start fails.

    The algorithm is the same at any data size, and the weights do not depend on the session config.
    ``shards`` is the number of parallel training tasks, so size it for the cluster.
    ``maxGradientNorm`` clips gradients so that a batch with an extreme outlier cannot inflate the
    Adagrad accumulators, which would stall training.
    """

    hiddenUnits = _make_param(
        "hiddenUnits", TypeConverters.toListInt, "layer sizes of a fresh network"
    )
    passes = _make_param(
        "passes", TypeConverters.toInt, "passes over the training rows"
    )
    stopAfter = _make_param(
        "stopAfter", TypeConverters.toFloat, "pause after so many passes, such as 1.5"
    )
    batchSize = _make_param("batchSize", TypeConverters.toInt, "rows per gradient step")
    shards = _make_param(
        "shards",
        TypeConverters.toInt,
        "models that train side by side and are averaged",
    )
    checkpointSteps = _make_param(
        "checkpointSteps", TypeConverters.toInt, "most steps between two averagings"
    )
    partsPerPass = _make_param(
        "partsPerPass", TypeConverters.toInt, "reports of progress in each pass"
    )
    wideLearningRate = _make_param(
        "wideLearningRate", TypeConverters.toFloat, "of the linear part"
    )
    deepLearningRate = _make_param(
        "deepLearningRate", TypeConverters.toFloat, "of the network"
    )
    maxGradientNorm = _make_param(
        "maxGradientNorm", TypeConverters.toFloat, "longer gradients are scaled to it"
    )
    seed = _make_param(
        "seed", TypeConverters.toInt, "seed of the fresh weights and the row order"
    )
    checkpointFolder = _make_param(
        "checkpointFolder", TypeConverters.toString, "where progress is kept"
    )

    def __init__(
        self,
        inputs: ModelInputs,
        warm_start: WideDeepModel | None = None,
        **params: Any,
    ):
        super().__init__()
        if warm_start and _get_input_layout(
            asdict(warm_start.inputs)
        ) != _get_input_layout(asdict(inputs)):
            raise ValueError("the warm start model has other inputs")
        self.inputs = inputs
        self.warm_start_digest = warm_start and digest(
            warm_start.network.weights.tobytes()
        )
        self._warm_start = warm_start
        self._setDefault(
            # Four layers that shrink from 100 units by a factor of about 0.7.
            hiddenUnits=[100, 70, 48, 34],
            passes=3,
            batchSize=40,
            shards=8,
            checkpointSteps=999,
            partsPerPass=1,
            wideLearningRate=0.4,
            deepLearningRate=0.05,
            maxGradientNorm=5.0,
            seed=0,
        )
        self._set(**params)

    @classmethod
    def resuming(
        cls, spark: SparkSession, checkpoint_folder: str
    ) -> WideDeepClassifier:
        """Restore the estimator of a stopped run using only its checkpoint."""
        checkpoint = Checkpoint.load(spark, checkpoint_folder)
        if checkpoint is None:
            raise FileNotFoundError(f"{checkpoint_folder} holds no checkpoint")
        inputs = checkpoint.settings["inputs"]
        params = checkpoint.settings["params"]
        estimator = cls(
            ModelInputs(**inputs), checkpointFolder=checkpoint_folder, **params
        )
        estimator.warm_start_digest = checkpoint.settings["warm_start"]
        return estimator

    def starting_from(self, model: WideDeepModel) -> WideDeepClassifier:
        """Return a copy of this estimator that warm-starts from ``model``."""
        return WideDeepClassifier(self.inputs, model, **self._params_by_name())

    def fit_in_parts(
        self, dataset: DataFrame
    ) -> Iterator[tuple[Progress, WideDeepModel]]:
        """Yield the progress and model at the start of training and ``partsPerPass`` times per pass.

        The final model matches the result of ``fit``. Each part is yielded after its checkpoint is
        saved, and a resumed run yields the part it stopped at again, so callers receive every
        progress report at least once.
        """
        params = self._params_by_name()
        for state in self._states(dataset):
            progress = state.progress
            is_part_end = (
                progress.periods_done
                * params["partsPerPass"]
                % progress.periods_per_pass
                == 0
            )
            if is_part_end or progress.passes_done >= self._goal():
                yield progress, WideDeepModel(self.inputs, state.network)

    def _fit(self, dataset: DataFrame) -> WideDeepModel:
        for state in self._states(dataset):
            network = state.network
        return WideDeepModel(self.inputs, network)

    def _states(self, dataset: DataFrame) -> Iterator[TrainingState]:
        spark = dataset.sparkSession
        params = self._params_by_name()
        if (
            min(
                params[name]
                for name in ("batchSize", "shards", "checkpointSteps", "partsPerPass")
            )
            < 1
        ):
            raise ValueError(
                "batchSize, shards, checkpointSteps and partsPerPass must be positive"
            )
        checkpoint_folder = params.get("checkpointFolder")
        checkpoint = (
            Checkpoint.load(spark, checkpoint_folder) if checkpoint_folder else None
        )
        state = self._starting_state(checkpoint)
        if state.progress.passes_done >= self._goal():
            yield state
            return

        with files.work_folder(spark, get_shared_folder(spark)) as temp_folder:
            block_layout = (
                params["shards"],
                params["partsPerPass"],
                params["batchSize"] * params["checkpointSteps"],
            )
            blocks = TrainingBlocks.of(
                dataset, self.inputs, *block_layout, f"{temp_folder}/blocks"
            )
            if not blocks.rows and not self.warm_start_digest:
                raise ValueError("there are no usable training rows")
            if checkpoint and checkpoint.settings["rows"] != blocks.checksum:
                raise ValueError("the checkpoint belongs to a run on other rows")
            yield state
            while state.progress.passes_done < self._goal():
                state = train_period(blocks, state, self._optimizer())
                if checkpoint_folder:
                    Checkpoint(
                        state, self._settings() | {"rows": blocks.checksum}
                    ).save(spark, checkpoint_folder)
                yield state

    def _starting_state(self, checkpoint: Checkpoint | None) -> TrainingState:
        settings = self._settings()
        params = settings["params"]
        if checkpoint:
            saved_settings = checkpoint.settings
            inputs_match = _get_input_layout(
                saved_settings["inputs"]
            ) == _get_input_layout(settings["inputs"])
            if (
                not inputs_match
                or saved_settings["params"]["hiddenUnits"] != params["hiddenUnits"]
            ):
                raise ValueError("the checkpoint belongs to a model of another shape")
            if (saved_settings["params"], saved_settings["warm_start"]) != (
                params,
                settings["warm_start"],
            ):
                raise ValueError(
                    "the checkpoint belongs to a run with other params or starting weights"
                )
            return checkpoint.state
        if self._warm_start:
            return TrainingState.start(self._warm_start.network)
        layer_sizes = [len(self.inputs.dense), *params["hiddenUnits"], 1]
        return TrainingState.start(
            Network.fresh(self.inputs.slot_count, layer_sizes, params["seed"])
        )

    def _params_by_name(self) -> dict[str, Any]:
        return {param.name: value for param, value in self.extractParamMap().items()}

    def _goal(self) -> float:
        params = self._params_by_name()
        return min(params["passes"], params.get("stopAfter", params["passes"]))

    def _settings(self) -> dict[str, Any]:
        params = {
            name: value
            for name, value in self._params_by_name().items()
            if name not in RUN_CONTROL_PARAMS
        }
        return {
            "inputs": asdict(self.inputs),
            "params": params,
            "warm_start": self.warm_start_digest,
        }

    def _optimizer(self) -> Optimizer:
        params = self._params_by_name()
        return Optimizer(
            wide_inputs=len(self.inputs.wide),
            batch_size=params["batchSize"],
            wide_learning_rate=params["wideLearningRate"],
            deep_learning_rate=params["deepLearningRate"],
            max_gradient_norm=params["maxGradientNorm"],
            seed=params["seed"],
        )


def _get_input_layout(inputs: dict[str, Any]) -> tuple[list, list]:
    return list(inputs["wide"].items()), list(inputs["dense"])
