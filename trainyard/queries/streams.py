"""Queries that run each streaming job until all available warehouse data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainyard.functions.calendar import format_period
from trainyard.operators.sampling import EVAL, TRAIN
from trainyard.operators.slicing import SLICE_KEY
from trainyard.plans.dataset import ROW_ID
from trainyard.plans.evaluation import MODEL_ID
from trainyard.plans.model_folder import export_model
from trainyard.plans.transforming import save_transform
from trainyard.presets import trips
from trainyard.queries.evaluation import HEADLINE_METRICS
from trainyard.queries.profiles import AMOUNT_COLUMNS
from trainyard.queries.warehouse import DATASET_SAMPLE, Warehouse
from trainyard.session import make_scratch_path
from trainyard.sources.example_folder import ExampleFolder
from trainyard.sources.tables import load_table
from trainyard.streaming.examples import stream_examples, stream_transformed
from trainyard.streaming.monitoring import stream_metrics, stream_moments
from trainyard.streaming.scoring import stream_scores
from trainyard.streaming.sinks import read_latest_snapshot


def stream_generate_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming trips to the train and eval example folders and read them back."""
    trips_stream = Warehouse(spark, folder).stream("taxi_trips")
    features_stream = trips.project_features(trips_stream, f"{trips.KEY} AS {ROW_ID}")
    output_path = make_scratch_path(spark, "examples")
    stream_examples(features_stream, DATASET_SAMPLE, output_path).awaitTermination()
    return ExampleFolder(spark, output_path, (TRAIN, EVAL), trips.RAW_SCHEMA).read()


def stream_transform_example_files(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the saved transform once to each incoming example file."""
    warehouse = Warehouse(spark, folder)
    output_path = make_scratch_path(spark, "transform")
    stream_transformed(
        warehouse.stream("example_files"),
        trips.RAW_SCHEMA.save(spark, f"{output_path}/schema.json"),
        save_transform(spark, warehouse.saved_transform(), f"{output_path}/transform"),
        f"{output_path}/examples",
    ).awaitTermination()
    return load_table(spark, f"{output_path}/examples")


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming requests with the saved model, deduplicating retries regardless of delay."""
    warehouse = Warehouse(spark, folder)
    output_path = make_scratch_path(spark, "scores")
    model_folder = export_model(spark, warehouse.saved_model(), f"{output_path}/model")
    requests_stream = warehouse.stream("score_requests")
    stream_scores(
        requests_stream, "request_id", model_folder, f"{output_path}/scores"
    ).awaitTermination()
    return load_table(spark, f"{output_path}/scores")


def stream_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly statistics of incoming trip amounts by event time, including late data."""
    trips_stream = Warehouse(spark, folder).stream("taxi_trips")
    output_path = make_scratch_path(spark, "months")
    month_expr = format_period(trips.start_time_sql(trips_stream), "yyyy-MM")
    amounts_stream = trips_stream.selectExpr(
        f"{month_expr} AS start_month", *AMOUNT_COLUMNS
    )
    stream_moments(
        amounts_stream, ["start_month"], AMOUNT_COLUMNS, output_path
    ).awaitTermination()
    return read_latest_snapshot(spark, output_path).selectExpr(
        *(
            "start_month",
            "feature",
            "num_rows AS num_examples",
            "num_missing",
            "num_nan",
        ),
        *("num_zeros", "mean", "std_dev", "min_value", "max_value"),
    )


def stream_slice_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily metrics per model, overall and by hour, from incoming labelled predictions."""
    predictions_stream = Warehouse(spark, folder).stream("prediction_log")
    output_path = make_scratch_path(spark, "days")
    group_keys = [MODEL_ID, "scored_date"]
    dated_stream = predictions_stream.selectExpr("*", "date(scored_at) AS scored_date")
    stream_metrics(
        dated_stream, trips.SLICES, group_keys, output_path
    ).awaitTermination()
    return read_latest_snapshot(spark, output_path).selectExpr(
        *group_keys, *SLICE_KEY, *HEADLINE_METRICS
    )
