"""End-to-end jobs that train and evaluate a model from example files or a source table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trainyard.execution import run_concurrently
from trainyard.models.export import ModelExport
from trainyard.models.preprocessor import Preprocessor
from trainyard.operators.metrics import ExtraMetrics
from trainyard.operators.sampling import EVAL, TRAIN
from trainyard.operators.slicing import Slices
from trainyard.plans.dataset import build_dataset
from trainyard.plans.evaluation import EvaluationStore, evaluate_model
from trainyard.plans.model_folder import ModelFolder, load_model
from trainyard.plans.training import Trainer, write_holdout_metrics, train_model
from trainyard.plans.transforming import (
    OUTPUT_SCHEMA,
    fit_on_examples,
    read_examples_for_steps,
    save_transform,
    write_transformed,
)
from trainyard.schema import FeatureSchema
from trainyard.sources.example_files import Files
from trainyard.sources.example_folder import ExampleFolder
from trainyard.sources.example_reader import Examples
from trainyard.sources.publish import is_append_committed


@dataclass(frozen=True)
class ModelRecipe:
    """Model-specific configuration for preprocessing, training and evaluation."""

    preprocessor: Preprocessor
    trainer: Trainer
    slices: Slices = ((),)
    extra_metrics: ExtraMetrics | None = None


def build_model(
    spark: SparkSession,
    train_files: Files,
    eval_files: Files,
    schema: FeatureSchema,
    recipe: ModelRecipe,
    model_folder: str,
    evaluation_folder: str | None = None,
    model_id: str | None = None,
) -> ModelExport:
    """Fit the transform on the train split, write both transformed splits, then train, export and evaluate.

    Both splits are decoded with the train ``schema``, and the model is trained on the transformed
    files. A warm start reuses the base model's transform instead of fitting a new one. Per-slice
    metrics and plots are saved only if ``evaluation_folder`` is set; see ``evaluate_model`` for
    ``model_id``. A rerun skips completed stages.
    """
    folder = ModelFolder(model_folder)
    trainer = recipe.trainer
    if trainer.warm_start_folder:
        transform = load_model(spark, trainer.warm_start_folder).transform
        raw_train = read_examples_for_steps(transform, spark, train_files, schema)
        save_transform(spark, transform, folder.transform, schema)
    else:
        raw_train = read_examples_for_steps(
            recipe.preprocessor, spark, train_files, schema
        )
        transform, raw_train = fit_on_examples(
            raw_train, recipe.preprocessor, folder.transform
        )
    raw_eval = Examples.read(spark, eval_files, raw_train.schema)
    if evaluation_folder and not is_append_committed(
        spark, f"{model_folder}/transformed/{EVAL}", "part"
    ):
        # Stage the eval examples because both the transform and the evaluation still need to read them.
        raw_eval = raw_eval.staged()
    transformed_schema = FeatureSchema.load(
        spark, f"{folder.transform}/{OUTPUT_SCHEMA}"
    )

    def transform_split(raw_examples: Examples, split: str) -> Examples:
        write_transformed(
            raw_examples, transform, f"{model_folder}/transformed/{split}/part"
        )
        return Examples.read(
            spark, f"{model_folder}/transformed/{split}", transformed_schema
        )

    def evaluate() -> None:
        if evaluation_folder:
            evaluation_args = recipe.slices, recipe.extra_metrics, model_id
            evaluate_model(
                spark, model_folder, raw_eval, evaluation_folder, *evaluation_args
            )

    train, holdout = run_concurrently(
        spark,
        lambda: transform_split(raw_train, TRAIN),
        lambda: transform_split(raw_eval, EVAL),
    )
    export = train_model(
        train, transform, trainer, model_folder, raw_train.schema, holdout
    )
    run_concurrently(
        spark,
        lambda: write_holdout_metrics(export, holdout, trainer, model_folder),
        evaluate,
    )
    return export


def build_dataset_and_model(
    spark: SparkSession,
    source: str | DataFrame,
    recipe: ModelRecipe,
    dataset_id: str,
    model_id: str,
    base_folder: str,
    sample_rate: float = 1.0,
    train_fraction: float = 0.75,
    key_hash: str = "md5",
) -> tuple[ExampleFolder, EvaluationStore]:
    """Build a dataset, then build a model from its example files and train schema.

    Writes only to ``datasets/<dataset_id>``, ``models/<model_id>`` and ``evaluations/<model_id>``
    under ``base_folder``. An existing dataset is reused, so several models can share it.
    """
    for name in (dataset_id, model_id):
        if not name or "/" in name or name.startswith((".", "_")):
            raise ValueError(f"{name!r} cannot name a folder")
    dataset_folder = f"{base_folder}/datasets/{dataset_id}"
    examples, profile = build_dataset(
        spark,
        source,
        f"{dataset_folder}/examples",
        f"{dataset_folder}/statistics",
        sample_rate,
        train_fraction,
        key_hash,
    )
    evaluation_folder = f"{base_folder}/evaluations/{model_id}"
    build_model(
        spark,
        examples.pattern(TRAIN),
        examples.pattern(EVAL),
        profile.schema(TRAIN).completed_by(examples.schema),
        recipe,
        f"{base_folder}/models/{model_id}",
        evaluation_folder,
        model_id,
    )
    return examples, EvaluationStore(spark, evaluation_folder)
