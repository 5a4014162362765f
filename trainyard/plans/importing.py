"""Jobs that convert example files or tables with array columns into flat tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trainyard.execution import stage
from trainyard.operators.conformance import conform
from trainyard.plans.reports import publish_report, save_table_and_report
from trainyard.schema import FeatureSchema
from trainyard.sources.example_files import Files, list_files
from trainyard.sources.example_reader import (
    Examples,
    damaged_files,
    explode_features,
    scan_records,
)
from trainyard.sources.identity import table_identity
from trainyard.sources.publish import publish
from trainyard.sources.tables import load_table


def import_examples(
    spark: SparkSession, files: Files, schema_path: str, output_folder: str
) -> DataFrame:
    """Decode example files with a saved schema into a Parquet table partitioned by split, in one pass."""
    examples = Examples.read(spark, files, FeatureSchema.load(spark, schema_path))
    publish(
        spark,
        output_folder,
        lambda staging_folder: save_table_and_report(
            examples.with_rejected(), staging_folder, ["split"]
        ),
        {"input": examples.identity},
    )
    return load_table(spark, output_folder)


def inspect_examples(
    spark: SparkSession, files: Files, report_folder: str
) -> DataFrame:
    """Read example files without a schema, returning one row per record and feature."""
    files = list_files(spark, files)
    records = stage(scan_records(spark, files))
    publish_report(damaged_files(records), report_folder, input=files.identity)
    return explode_features(records)


def conform_examples(
    examples: DataFrame,
    schema: FeatureSchema,
    passthrough_columns: Sequence[str],
    report_folder: str,
) -> DataFrame:
    """Return the examples that conform to ``schema`` as dense columns, and report the rest as rejected."""
    valid_df, rejected_df = conform(examples, schema, passthrough_columns)
    publish_report(
        rejected_df,
        report_folder,
        schema=schema.to_json(),
        input=table_identity(examples),
    )
    return valid_df
