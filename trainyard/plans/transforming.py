"""Jobs that fit feature transforms, save them, and apply them to example files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from trainyard.functions.syntax import quote
from trainyard.models.description import describe_stage
from trainyard.models.input_schema import resolve_input_schema
from trainyard.models.persistence import load_stage
from trainyard.models.preprocessor import Preprocessor
from trainyard.models.transform import FeatureTransform
from trainyard.operators.columns import to_example_columns
from trainyard.plans.reports import (
    REPORT_COLUMNS,
    initialize_report,
    write_shards_and_report,
    write_with_rejected_report,
)
from trainyard.schema import FeatureSchema
from trainyard.sources.example_files import Files
from trainyard.sources.example_reader import Examples, create_empty_examples
from trainyard.sources.identity import table_identity
from trainyard.sources.publish import append_once, is_published, publish

INPUT_SCHEMA = "input_schema.json"
OUTPUT_SCHEMA = "output_schema.json"


def fit_transform(
    spark: SparkSession,
    files: Files,
    schema_path: str,
    preprocessor: Preprocessor,
    transform_folder: str,
) -> FeatureTransform:
    """Fit a transform on example files and save it with its input and output schemas."""
    examples = read_examples_for_steps(
        preprocessor, spark, files, FeatureSchema.load(spark, schema_path)
    )
    return fit_on_examples(examples, preprocessor, transform_folder)[0]


def apply_transform(
    spark: SparkSession,
    files: Files,
    schema_path: str,
    transform_folder: str,
    output_prefix: str,
) -> DataFrame:
    """Apply a saved transform to example files and write ``<output_prefix>-*.tfrecord.gz``.

    The job reads, transforms and writes in one pass. It returns a lazy view of the same examples,
    each with the place that it came from, which the files do not hold.
    """
    transform = load_stage(spark, transform_folder)
    examples = read_examples_for_steps(
        transform, spark, files, FeatureSchema.load(spark, schema_path)
    )
    return write_transformed(examples, transform, output_prefix)


def fit_and_apply_transform(
    spark: SparkSession,
    files: Files,
    schema_path: str,
    preprocessor: Preprocessor,
    output_prefix: str,
    transform_folder: str,
) -> DataFrame:
    """Combine ``fit_transform`` and ``apply_transform`` on the same files, decoding them only once."""
    examples = read_examples_for_steps(
        preprocessor, spark, files, FeatureSchema.load(spark, schema_path)
    )
    transform, examples = fit_on_examples(examples, preprocessor, transform_folder)
    return write_transformed(examples, transform, output_prefix)


def fit_on_table(
    train_df: DataFrame, preprocessor: Preprocessor, folder: str
) -> FeatureTransform:
    """Fit and save a transform, then return it reloaded from storage."""
    spark = train_df.sparkSession
    settings = {
        "definition": describe_stage(preprocessor),
        "input": table_identity(train_df),
    }
    publish(
        spark,
        folder,
        lambda staging_folder: _save_transform_artifacts(
            preprocessor.fit(train_df), spark, staging_folder
        ),
        settings,
    )
    return load_stage(spark, folder)


def save_transform(
    spark: SparkSession,
    transform: FeatureTransform,
    folder: str,
    schema: FeatureSchema | None = None,
) -> str:
    """Save a transform that was fitted elsewhere, and return its folder.

    Pass the raw example ``schema`` so that the training job can read the transformed files.
    """
    publish(
        spark,
        folder,
        lambda staging_folder: _save_transform_artifacts(
            transform, spark, staging_folder, schema
        ),
        {"transform": describe_stage(transform)},
    )
    return folder


def read_examples_for_steps(
    steps: Preprocessor | FeatureTransform,
    spark: SparkSession,
    files: Files,
    schema: FeatureSchema,
) -> Examples:
    """Decode raw examples with the input schema for ``steps``, so that all jobs reject the same records."""
    return Examples.read(
        spark, files, resolve_input_schema(spark, schema, steps.stages)
    )


def fit_on_examples(
    examples: Examples, preprocessor: Preprocessor, folder: str
) -> tuple[FeatureTransform, Examples]:
    """Fit and save a transform, and return it with the examples (staged if fitting had to decode them)."""
    spark = examples.rows.sparkSession
    if not is_published(spark, folder):
        examples = examples.staged()

    def write(staging_folder: str) -> None:
        def fit_and_save() -> None:
            _save_transform_artifacts(
                preprocessor.fit(examples.records([])),
                spark,
                staging_folder,
                examples.schema,
            )

        write_with_rejected_report(fit_and_save, examples.rejected(), staging_folder)

    publish(
        spark,
        folder,
        write,
        {"definition": describe_stage(preprocessor), "input": examples.identity},
    )
    return load_stage(spark, folder), examples


def transform_records(records: DataFrame, transform: FeatureTransform) -> DataFrame:
    """Return the transform's outputs cast to example file types, plus any provenance and error columns."""
    passthrough_columns = [name for name in REPORT_COLUMNS if name in records.columns]
    return to_example_columns(
        transform.transform(records).select(
            *passthrough_columns, *map(quote, transform.outputs)
        ),
        passthrough_columns,
    )


def output_schema(
    spark: SparkSession, transform: FeatureTransform, schema: FeatureSchema
) -> FeatureSchema:
    """Return the schema of the transformed files, given the raw example ``schema``."""
    output_df = transform.transform(create_empty_examples(spark, schema)).select(
        *map(quote, transform.outputs)
    )
    return FeatureSchema.of_columns(output_df.schema)


def write_transformed(
    examples: Examples, transform: FeatureTransform, output_prefix: str
) -> DataFrame:
    """Write transformed examples as shards. Each task writes its own rows, preserving record order."""
    folder, file_prefix = posixpath.split(output_prefix)
    if not folder or not file_prefix or file_prefix.startswith(("_", ".")):
        raise ValueError(
            f"{output_prefix} must be a folder and the start of a visible file name"
        )

    def write(staging_folder: str) -> None:
        transformed_df = transform_records(examples.with_rejected(), transform)
        write_shards_and_report(transformed_df, staging_folder)
        initialize_report(transformed_df, folder)

    settings = {"transform": describe_stage(transform), "input": examples.identity}
    append_once(examples.rows.sparkSession, folder, file_prefix, write, settings)
    return transform_records(examples.records(), transform)


def _save_transform_artifacts(
    transform: FeatureTransform,
    spark: SparkSession,
    folder: str,
    schema: FeatureSchema | None = None,
) -> None:
    transform.write().session(spark).save(folder)
    if schema:
        schema = resolve_input_schema(spark, schema, transform.stages)
        schema.save(spark, f"{folder}/{INPUT_SCHEMA}")
        output_schema(spark, transform, schema).save(spark, f"{folder}/{OUTPUT_SCHEMA}")
