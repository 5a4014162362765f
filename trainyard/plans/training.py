"""The training job: fit any estimator, export the model with its transform, and evaluate the export."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.param import Param
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trainyard.execution import collect_small, run_concurrently, stage
from trainyard.models.description import describe_stage
from trainyard.models.export import ModelExport, Signature, get_final_stage
from trainyard.models.persistence import load_stage
from trainyard.models.sharded_sgd import Progress
from trainyard.models.transform import FeatureTransform
from trainyard.models.wide_deep import WideDeepClassifier, WideDeepModel
from trainyard.operators.curves import classifier_metrics
from trainyard.operators.metric_export import metric_documents
from trainyard.plans.model_folder import ModelFolder, load_model, publish_export
from trainyard.plans.reports import publish_report
from trainyard.plans.transforming import INPUT_SCHEMA, OUTPUT_SCHEMA, save_transform
from trainyard.schema import FeatureSchema
from trainyard.sources import files
from trainyard.sources.example_files import Files
from trainyard.sources.example_reader import Examples
from trainyard.sources.identity import digest, table_identity
from trainyard.sources.publish import is_published, publish

# Transformed rows, as a DataFrame or as decoded example files.
Rows = DataFrame | Examples

_METRICS_INPUT_MARKER = "_metrics_input"


@dataclass(frozen=True)
class Trainer:
    """Training and evaluation configuration for a model.

    ``estimator`` is any ``pyspark.ml`` estimator over transformed rows. ``hyperparameters`` sets its
    params by name; in a pipeline, each is set on the last stage that defines it. ``measure`` aggregates
    predictions into one row of metric columns, and ``metrics_to_export`` (None for all) selects those
    written to the metrics file. See ``Signature`` for ``label`` and ``outcomes``.

    A wide-and-deep run can warm-start from the model in ``warm_start_folder``. With ``keep_history``,
    it is evaluated on the holdout set after each period of a training pass; see ``load_history``.
    """

    estimator: Estimator
    label: str
    hyperparameters: Mapping[str, Any] = field(default_factory=dict)
    measure: Callable[[DataFrame], DataFrame] = classifier_metrics
    metrics_to_export: Sequence[str] | None = None
    outcomes: tuple[str, ...] = ()
    warm_start_folder: str | None = None
    keep_history: bool = False

    def signature(self, schema: FeatureSchema) -> Signature:
        return Signature(self.label, schema, self.outcomes)


def train_on_files(
    spark: SparkSession,
    train_files: Files,
    eval_files: Files,
    transform_folder: str,
    trainer: Trainer,
    model_folder: str,
) -> ModelExport:
    """Run ``train_and_evaluate`` on example files produced by the saved transform.

    This allows training many models while fitting and applying the transform only once.
    """
    raw_schema, transformed_schema = (
        FeatureSchema.load(spark, f"{transform_folder}/{name}")
        for name in (INPUT_SCHEMA, OUTPUT_SCHEMA)
    )
    train, holdout = (
        Examples.read(spark, split_files, transformed_schema)
        for split_files in (train_files, eval_files)
    )
    if not is_published(spark, ModelFolder(model_folder).export):
        train, holdout = run_concurrently(spark, train.staged, holdout.staged)
    inputs = {"train": train.identity, "eval": holdout.identity}
    publish_report(
        train.rejected().union(holdout.rejected()), f"{model_folder}/inputs", **inputs
    )
    transform = load_stage(spark, transform_folder)
    return train_and_evaluate(
        train, holdout, transform, trainer, model_folder, raw_schema
    )


def train_and_evaluate(
    train: Rows,
    holdout: Rows,
    transform: FeatureTransform,
    trainer: Trainer,
    model_folder: str,
    schema: FeatureSchema = FeatureSchema(),
) -> ModelExport:
    """Run ``train_model``, then ``write_holdout_metrics`` on ``holdout``."""
    export = train_model(train, transform, trainer, model_folder, schema, holdout)
    write_holdout_metrics(export, holdout, trainer, model_folder)
    return export


def train_model(
    train: Rows,
    transform: FeatureTransform,
    trainer: Trainer,
    model_folder: str,
    schema: FeatureSchema = FeatureSchema(),
    holdout: Rows | None = None,
) -> ModelExport:
    """Train on transformed rows, export the model with its transform, and return the reloaded export.

    A rerun resumes from the latest checkpoint, or is a no-op if the model is already exported. It fails
    if the folder was created with different data, params or initial weights. ``holdout`` is only used
    for the training history.
    """
    spark = _table(train).sparkSession
    run = _TrainingRun.begin(
        spark, transform, trainer, ModelFolder(model_folder), schema
    )
    settings = {
        "estimator": describe_stage(run.estimator),
        "input": _get_data_identity(train),
    }
    publish_export(
        spark, model_folder, lambda: run.export_of(run.fit(train, holdout)), settings
    )
    return load_model(spark, model_folder)


def write_holdout_metrics(
    export: ModelExport, holdout: Rows, trainer: Trainer, model_folder: str
) -> None:
    """Write the export's metrics on ``holdout`` to metrics.json, unless these very ones are there."""
    spark = _table(holdout).sparkSession
    marker_path = f"{model_folder}/{_METRICS_INPUT_MARKER}"
    input_digest = digest(
        _get_data_identity(holdout),
        describe_stage([trainer.measure, trainer.metrics_to_export]),
    ).encode()
    if (
        files.exists(spark, marker_path)
        and files.read_bytes(spark, marker_path) == input_digest
    ):
        return
    metrics = trainer.measure(export.predictions_of_transformed(_table(holdout)))
    documents = metric_documents(metrics, [], trainer.metrics_to_export)
    ((document,),) = collect_small(
        documents.selectExpr("to_json(struct(*))"), "row of metrics", 1
    )
    # Clear the marker first so a crash between writes cannot leave a stale marker with the new metrics.
    files.write_bytes_atomic(spark, marker_path, b"")
    files.write_bytes_atomic(
        spark, ModelFolder(model_folder).metrics, document.encode()
    )
    files.write_bytes_atomic(spark, marker_path, input_digest)


def train_to_checkpoint(
    train: Rows,
    transform: FeatureTransform,
    trainer: Trainer,
    model_folder: str,
    num_passes: float,
    schema: FeatureSchema = FeatureSchema(),
    holdout: Rows | None = None,
) -> WideDeepModel:
    """Stop a wide-and-deep run after ``num_passes`` (e.g. 1.25), saving a checkpoint without exporting."""
    run = _TrainingRun.begin(
        _table(train).sparkSession,
        transform,
        trainer,
        ModelFolder(model_folder),
        schema,
    )
    run.estimator.set(run.estimator.stopAfter, num_passes)
    return run.fit(train, holdout)


def resume_training(
    train: Rows, model_folder: str, holdout: Rows | None = None
) -> ModelExport:
    """Resume a stopped wide-and-deep run and export the model.

    Everything except the data is loaded from ``model_folder``. Pass ``holdout`` to continue
    recording the training history.
    """
    spark = _table(train).sparkSession
    folder = ModelFolder(model_folder)
    signature = Signature.load(spark, model_folder)
    estimator = WideDeepClassifier.resuming(spark, folder.checkpoint)
    trainer = Trainer(
        estimator,
        signature.label,
        outcomes=signature.outcomes,
        keep_history=holdout is not None,
    )
    transform = load_stage(spark, folder.transform)
    return train_model(
        train, transform, trainer, model_folder, signature.schema, holdout
    )


@dataclass(frozen=True)
class _TrainingRun:
    folder: ModelFolder
    transform: FeatureTransform
    trainer: Trainer
    signature: Signature
    estimator: Estimator

    @classmethod
    def begin(
        cls,
        spark: SparkSession,
        transform: FeatureTransform,
        trainer: Trainer,
        folder: ModelFolder,
        schema: FeatureSchema,
    ) -> _TrainingRun:
        """Configure the estimator and pin the transform, since saved weights are only valid with it."""
        estimator, params = trainer.estimator, dict(trainer.hyperparameters)
        needs_checkpoints = trainer.warm_start_folder or trainer.keep_history
        if needs_checkpoints and not isinstance(estimator, WideDeepClassifier):
            raise ValueError("only a wide-and-deep run has a warm start or a history")
        if trainer.warm_start_folder:
            base_export = load_model(spark, trainer.warm_start_folder)
            if describe_stage(base_export.transform) != describe_stage(transform):
                raise ValueError(
                    f"the model in {trainer.warm_start_folder} has another transform"
                )
            estimator = estimator.starting_from(base_export.model)
        if estimator.hasParam("checkpointFolder"):
            params["checkpointFolder"] = folder.checkpoint
        estimator = estimator.copy(
            {
                _get_estimator_param(estimator, name): value
                for name, value in params.items()
            }
        )

        if not is_published(spark, folder.transform):
            save_transform(spark, transform, folder.transform)
        elif describe_stage(load_stage(spark, folder.transform)) != describe_stage(
            transform
        ):
            raise FileExistsError(
                f"{folder.path} belongs to a run with another transform"
            )
        if not is_published(spark, folder.export):
            trainer.signature(schema).save(spark, folder.path)
        return cls(folder, transform, trainer, trainer.signature(schema), estimator)

    def export_of(self, model: Model) -> ModelExport:
        return ModelExport(self.transform, model, self.signature)

    def fit(self, train: Rows, holdout: Rows | None) -> Model:
        if not self.trainer.keep_history:
            return _validate_model(self.estimator.fit(_table(train)))
        if holdout is None:
            raise ValueError("a history needs holdout rows")
        holdout_df = stage(_table(holdout))
        holdout_identity = _get_data_identity(holdout)
        for progress, model in self.estimator.fit_in_parts(_table(train)):
            self._record(
                progress,
                self.export_of(model).predictions_of_transformed(holdout_df),
                holdout_identity,
            )
        return model

    def _record(
        self, progress: Progress, predictions: DataFrame, holdout_identity: str
    ) -> None:
        metrics_df = self.trainer.measure(predictions).select(
            lit(progress.passes_done).alias("passes_done"),
            lit(progress.examples_seen).cast("bigint").alias("examples_seen"),
            lit(progress.steps_done).cast("bigint").alias("steps_done"),
            "*",
        )
        publish(
            metrics_df.sparkSession,
            f"{self.folder.history}/period-{progress.periods_done:08d}",
            lambda staging_folder: metrics_df.write.mode("append").parquet(
                staging_folder
            ),
            {"estimator": describe_stage(self.estimator), "holdout": holdout_identity},
        )


def _table(data: Rows) -> DataFrame:
    return data.records([]) if isinstance(data, Examples) else data


def _get_data_identity(data: Rows) -> str:
    return data.identity if isinstance(data, Examples) else table_identity(data)


def _get_estimator_param(estimator: Estimator, name: str) -> Param:
    stages = estimator.getStages() if isinstance(estimator, Pipeline) else []
    for candidate in (*reversed(stages), estimator):
        if candidate.hasParam(name):
            return candidate.getParam(name)
    raise ValueError(f"the estimator has no hyperparameter {name}")


def _validate_model(model: Model) -> Model:
    """Reject a logistic regression fitted on one class; Spark only warns and sets an infinite intercept."""
    final_stage = get_final_stage(model)
    if isinstance(final_stage, LogisticRegressionModel) and not all(
        map(math.isfinite, final_stage.interceptVector)
    ):
        raise ValueError("the training rows must have both labels")
    return model
