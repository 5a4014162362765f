"""Queries that read, validate and write examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainyard.execution import repartition_if_needed
from trainyard.operators.conformance import find_schema_violations
from trainyard.operators.sampling import TRAIN
from trainyard.plans.dataset import export_examples
from trainyard.plans.importing import (
    conform_examples,
    import_examples,
    inspect_examples,
)
from trainyard.plans.profiling import SavedProfile, infer_table_schemas
from trainyard.presets import trips
from trainyard.queries.warehouse import LIST_FEATURES, Warehouse
from trainyard.schema import BYTES, FLOAT, INT, Feature, FeatureSchema
from trainyard.session import make_scratch_path
from trainyard.sources.example_reader import verify_files
from trainyard.sources.example_writer import serialize

DENSE_TRIP_SCHEMA = FeatureSchema(
    [
        Feature("trip_start_hour", INT, required=True, fixed_length=1),
        Feature("payment_type", BYTES, required=True, fixed_length=1),
        Feature("pickup_point", FLOAT, scalar=False, required=True, fixed_length=2),
        Feature("fare", FLOAT),
        Feature("trip_seconds", INT),
        Feature("company", BYTES),
    ]
)


def read_example_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import schema-conforming records from uncorrupted example files as a typed table."""
    output_path = make_scratch_path(spark, "import")
    schema_path = trips.RAW_SCHEMA.save(spark, f"{output_path}/schema.json")
    files = Warehouse(spark, folder).example_files()
    return import_examples(spark, files, schema_path, f"{output_path}/trips")


def scan_examples_untyped(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's kind and values for every record in the uncorrupted files."""
    files = Warehouse(spark, folder).example_files()
    return inspect_examples(spark, files, make_scratch_path(spark, "scan"))


def verify_example_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's first error and count the valid and nonconforming records before it."""
    return verify_files(
        spark, Warehouse(spark, folder).example_files(), trips.RAW_SCHEMA
    )


def serialize_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each list-valued example to a canonical Example payload with its checksum."""
    examples_df = Warehouse(spark, folder).table("trip_feature_lists").drop("split")
    return serialize(repartition_if_needed(examples_df), ["example_id"])


def export_list_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Export and re-import the list-valued examples, keeping null and empty lists distinct."""
    examples_df = Warehouse(spark, folder).table("trip_feature_lists")
    exported = export_examples(examples_df, make_scratch_path(spark, "lists"))
    return exported.read().selectExpr(*examples_df.columns)


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Return the list-valued examples that conform to ``DENSE_TRIP_SCHEMA`` as dense columns."""
    examples_df = Warehouse(spark, folder).table("trip_feature_lists")
    report_path = make_scratch_path(spark, "conformance")
    return conform_examples(
        examples_df, DENSE_TRIP_SCHEMA, ["example_id", "split"], report_path
    )


def check_eval_against_train_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Find features in eval examples that violate the saved schema of the train split."""
    examples_df = Warehouse(spark, folder).table("trip_feature_lists")
    output_path = make_scratch_path(spark, "schemas")
    infer_table_schemas(
        examples_df.where("split = 'train'"), LIST_FEATURES, output_path
    )
    schema = SavedProfile(spark, output_path).schema(TRAIN)
    return find_schema_violations(
        examples_df.where("split = 'eval'"), schema, ["example_id"]
    )
