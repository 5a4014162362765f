"""Run a job from the command line: ``python -m trainyard <job> --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trainyard.plans import (
    dataset,
    evaluation,
    importing,
    model_folder,
    modelling,
    profiling,
    scoring,
    training,
    transforming,
)
from trainyard.presets import births, trips
from trainyard.schema import FeatureSchema
from trainyard.session import build_session
from trainyard.sources.example_reader import verify_files
from trainyard.sources.tables import read_table

TIP_RECIPE = "trainyard.presets.trips:recipe"

_OPTION_HELP = {
    "source": "a SQL query with a row_id column, or the path of a Parquet table of trips",
    "files": "a pattern such as 'examples/*/*.tfrecord.gz'",
    "schema": "a schema file, such as statistics/schemas/train.json",
    "recipe": "module:function that returns a ModelRecipe",
    "key_hash": "md5, farm or xxhash",
    "keep": "the columns to keep beside the scores, separated by commas",
    "hyperparameters": "params of the estimator as JSON, such as '{\"passes\": 5}'",
    "metrics": "the metrics to write to metrics.json, separated by commas",
    "warm_start": "the folder of a model to train further",
    "history": "measure the model while it trains, and save its learning curve",
    "model_id": "the name under which results are kept",
}


def generate_examples(
    spark, source, output, rate=1.0, train_fraction=0.75, key_hash="md5"
):
    """Sample a source into shuffled train and eval example files."""
    dataset.generate_examples(
        spark, _source(spark, source), rate, train_fraction, output, key_hash
    )


def profile(spark, files, output):
    """Save statistics and an inferred schema for each split of example files."""
    profiling.profile_examples(spark, files, output)


def build_dataset(
    spark, source, examples, statistics, rate=1.0, train_fraction=0.75, key_hash="md5"
):
    """Generate example files and profile them."""
    query_or_df = _source(spark, source)
    dataset.build_dataset(
        spark, query_or_df, examples, statistics, rate, train_fraction, key_hash
    )


def verify(spark, files, schema):
    """Count files, valid records and schema mismatches by file status."""
    status_df = verify_files(
        spark, files, FeatureSchema.load(spark, schema)
    ).selectExpr("*", "1 AS files")
    status_df.groupBy("status").sum("files", "good_records", "misfit_records").show()


def import_examples(spark, files, schema, output):
    """Decode example files into a Parquet table."""
    importing.import_examples(spark, files, schema, output)


def fit_transform(spark, files, schema, transform, output_prefix="", recipe=TIP_RECIPE):
    """Fit and save a feature transform, and apply it if an output prefix is given."""
    preprocessor = _load_recipe(recipe).preprocessor
    if output_prefix:
        transforming.fit_and_apply_transform(
            spark, files, schema, preprocessor, output_prefix, transform
        )
    else:
        transforming.fit_transform(spark, files, schema, preprocessor, transform)


def apply_transform(spark, files, schema, transform, output_prefix):
    """Apply a saved feature transform to example files."""
    transforming.apply_transform(spark, files, schema, transform, output_prefix)


def train(
    spark,
    train_files,
    eval_files,
    transform,
    model,
    recipe=TIP_RECIPE,
    hyperparameters="{}",
    metrics="",
    warm_start="",
    history=False,
):
    """Train, export and evaluate a model on transformed example files."""
    trainer = _load_recipe(
        recipe, hyperparameters, metrics, warm_start, history
    ).trainer
    training.train_on_files(spark, train_files, eval_files, transform, trainer, model)


def show_history(spark, model, rows=100):
    """Print the learning curve saved by a training run."""
    model_folder.load_history(spark, model).orderBy("passes_done").show(rows)


def evaluate(spark, model, files, output, model_id="", recipe=TIP_RECIPE):
    """Evaluate an exported model on raw example files and save metrics and plots by slice."""
    model_recipe = _load_recipe(recipe)
    evaluation.evaluate_model(
        spark,
        model,
        files,
        output,
        model_recipe.slices,
        model_recipe.extra_metrics,
        model_id or None,
    )


def show_metrics(spark, results, column="", rows=100):
    """Print saved metrics, overall or by a slicing column."""
    evaluation.EvaluationStore(spark, results).metrics(column).show(rows)


def score(spark, model, table, keep, output):
    """Score a Parquet table of unlabelled raw rows."""
    scoring.score_table(read_table(spark, table), keep.split(","), model, output)


def score_examples(spark, model, files, output):
    """Score raw example files."""
    scoring.score_examples(spark, files, model, output)


def build_model(
    spark,
    train_files,
    eval_files,
    schema,
    model,
    results="",
    model_id="",
    recipe=TIP_RECIPE,
    hyperparameters="{}",
    metrics="",
    warm_start="",
    history=False,
):
    """Transform features, train and export a model, and evaluate by slice if a results folder is given."""
    feature_schema = FeatureSchema.load(spark, schema)
    model_recipe = _load_recipe(recipe, hyperparameters, metrics, warm_start, history)
    modelling.build_model(
        spark,
        train_files,
        eval_files,
        feature_schema,
        model_recipe,
        model,
        results,
        model_id or None,
    )


def build_all(
    spark,
    source,
    dataset_id,
    model_id,
    base,
    rate=1.0,
    train_fraction=0.75,
    key_hash="md5",
    recipe=TIP_RECIPE,
    hyperparameters="{}",
    metrics="",
    warm_start="",
    history=False,
):
    """Build a dataset and an evaluated model under a base folder."""
    query_or_df = _source(spark, source)
    model_recipe = _load_recipe(recipe, hyperparameters, metrics, warm_start, history)
    modelling.build_dataset_and_model(
        spark,
        query_or_df,
        model_recipe,
        dataset_id,
        model_id,
        base,
        rate,
        train_fraction,
        key_hash,
    )


def prepare_births(spark, table, output, limit=0):
    """Write the valid birth records as CSV splits; a limit above 0 caps each split."""
    births.prepare_births(read_table(spark, table), output, limit=limit or None)


JOBS: tuple[Callable[..., None], ...] = (
    generate_examples,
    profile,
    build_dataset,
    verify,
    import_examples,
    fit_transform,
    apply_transform,
    train,
    show_history,
    evaluate,
    show_metrics,
    score,
    score_examples,
    build_model,
    build_all,
    prepare_births,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Its parameters become CLI options, required unless they have a default."""
    parser = argparse.ArgumentParser("trainyard")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            required = param.default is param.empty
            arg_type = str if required else type(param.default)
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                required=required,
                default=None if required else param.default,
                help=_OPTION_HELP.get(param.name),
                **(
                    {"action": "store_true"} if arg_type is bool else {"type": arg_type}
                ),
            )
    options = vars(parser.parse_args(argv))
    logging.basicConfig()
    logging.getLogger("trainyard").setLevel(logging.INFO)
    options.pop("job")(SparkSession.getActiveSession() or build_session(), **options)


def _source(spark: SparkSession, source: str) -> str | DataFrame:
    if source.split(maxsplit=1)[0].upper() in ("SELECT", "WITH"):
        return source
    return trips.project_features(
        read_table(spark, source), f"{trips.KEY} AS {dataset.ROW_ID}"
    )


def _load_recipe(
    name: str,
    hyperparameters: str = "{}",
    metrics: str = "",
    warm_start: str = "",
    history: bool = False,
) -> modelling.ModelRecipe:
    """Load the named recipe and override its trainer settings with the given options."""
    recipe = pkgutil.resolve_name(name)()
    base_trainer = recipe.trainer
    trainer = replace(
        base_trainer,
        hyperparameters={**base_trainer.hyperparameters, **json.loads(hyperparameters)},
        metrics_to_export=(
            metrics.split(",") if metrics else base_trainer.metrics_to_export
        ),
        warm_start_folder=warm_start or base_trainer.warm_start_folder,
        keep_history=history or base_trainer.keep_history,
    )
    return replace(recipe, trainer=trainer)
