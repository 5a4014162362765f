"""Queries that fit and apply the full trip feature transform or its individual steps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trainyard.models.preprocessor import Preprocessor
from trainyard.models.steps import Step
from trainyard.models.vocabulary_coverage import compute_vocabulary_coverage
from trainyard.operators.sampling import EVAL, TRAIN
from trainyard.plans.transforming import (
    apply_transform,
    fit_and_apply_transform,
    fit_on_table,
    fit_transform,
    save_transform,
)
from trainyard.presets import trips
from trainyard.queries.warehouse import Warehouse
from trainyard.session import make_scratch_path

_FLOAT_BOUNDARIES = "CAST(boundaries AS array<float>) AS boundaries"


def fit_feature_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the transform on the train example files and return its saved constants."""
    output_path = make_scratch_path(spark, "transform")
    transform = fit_transform(
        spark,
        Warehouse(spark, folder).example_files(TRAIN),
        trips.RAW_SCHEMA.save(spark, f"{output_path}/schema.json"),
        trips.PREPROCESSOR,
        f"{output_path}/transform",
    )
    return transform.constants(spark).selectExpr(
        "source AS feature", "mean", "variance", "tokens", _FLOAT_BOUNDARIES
    )


def fit_and_transform_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the transform on the train example files and write the transformed examples."""
    output_path = make_scratch_path(spark, "transform")
    return fit_and_apply_transform(
        spark,
        Warehouse(spark, folder).example_files(TRAIN),
        trips.RAW_SCHEMA.save(spark, f"{output_path}/schema.json"),
        trips.PREPROCESSOR,
        f"{output_path}/{TRAIN}/part",
        f"{output_path}/transform",
    ).drop("split")


def apply_saved_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the saved transform to eval example files without refitting and write the result."""
    warehouse = Warehouse(spark, folder)
    output_path = make_scratch_path(spark, "transform")
    return apply_transform(
        spark,
        warehouse.example_files(EVAL),
        trips.RAW_SCHEMA.save(spark, f"{output_path}/schema.json"),
        save_transform(spark, warehouse.saved_transform(), f"{output_path}/transform"),
        f"{output_path}/{EVAL}/part",
    ).drop("split")


def z_score_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise miles, fare and duration for all trips using the train mean and variance."""
    return _fit_on_train_and_transform(
        Warehouse(spark, folder).raw_trips(), trips.Z_SCORES
    )


def apply_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each trip's payment type and company as IDs from the train split's vocabularies."""
    return _fit_on_train_and_transform(
        Warehouse(spark, folder).split_trips(), trips.VOCABULARIES
    )


def bucketize_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Bucketize all trip coordinates using the exact deciles of the train split as boundaries."""
    exact_steps = [replace(step, exact=True) for step in trips.BUCKETS]
    return _fit_on_train_and_transform(
        Warehouse(spark, folder).raw_trips(), exact_steps
    )


def fit_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Fit both vocabularies on the train split, save them and return their tokens."""
    train_df = Warehouse(spark, folder).split_trips().where("split = 'train'")
    output_path = make_scratch_path(spark, "vocabularies")
    transform = fit_on_table(train_df, Preprocessor(trips.VOCABULARIES), output_path)
    entries_df = transform.constants(spark).selectExpr(
        "source AS feature",
        "posexplode(arrays_zip(tokens, frequencies)) AS (position, entry)",
    )
    return entries_df.selectExpr(
        "feature",
        "bigint(position) AS token_id",
        "entry.tokens AS token",
        "entry.frequencies AS frequency",
    )


def approximate_bucket_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate decile boundaries for each coordinate in the train split."""
    train_df = Warehouse(spark, folder).raw_trips().where("split = 'train'")
    constants_df = Preprocessor(trips.BUCKETS).fit(train_df).constants(spark)
    return constants_df.selectExpr("source AS feature", "num_values", _FLOAT_BOUNDARIES)


def assemble_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each trip's active wide slots, dense inputs and label using the saved transform."""
    warehouse = Warehouse(spark, folder)
    transformed_df = warehouse.saved_transform().transform(warehouse.raw_trips())
    return trips.MODEL_INPUTS.assemble(transformed_df, [trips.KEY])


def saved_vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trips covered by the saved vocabularies and by each out-of-vocabulary bucket."""
    warehouse = Warehouse(spark, folder)
    coverage_df = compute_vocabulary_coverage(
        warehouse.saved_transform(), warehouse.table("taxi_trips")
    )
    return coverage_df.withColumnsRenamed({"rows": "trips", "share": "trip_share"})


def _fit_on_train_and_transform(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    transform = Preprocessor(steps).fit(df.where("split = 'train'"))
    return transform.transform(df).selectExpr(trips.KEY, "split", *transform.outputs)
