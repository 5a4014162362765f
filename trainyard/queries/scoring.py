"""Batch scoring queries that use the saved tip model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainyard.operators.columns import to_example_columns
from trainyard.plans.model_folder import export_model
from trainyard.plans.scoring import score_examples, score_table
from trainyard.presets import trips
from trainyard.queries.warehouse import Warehouse
from trainyard.session import make_scratch_path


def score_raw_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Export and reload the saved model, then score the unlabelled requests."""
    warehouse = Warehouse(spark, folder)
    output_path = make_scratch_path(spark, "scores")
    model_folder = export_model(spark, warehouse.saved_model(), f"{output_path}/model")
    requests_df = warehouse.table("score_requests")
    return score_table(
        requests_df, ["request_id"], model_folder, f"{output_path}/scores"
    )


def score_example_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a score or failure reason for each record in the uncorrupted example files."""
    warehouse = Warehouse(spark, folder)
    output_path = make_scratch_path(spark, "scores")
    model_folder = export_model(spark, warehouse.saved_model(), f"{output_path}/model")
    scores_df = score_examples(
        spark, warehouse.example_files(), model_folder, f"{output_path}/scores"
    )
    return scores_df.drop("split", "logit")


def score_for_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's raw features, transformed features and scores without a join."""
    warehouse = Warehouse(spark, folder)
    scored_df = warehouse.saved_model().score_labelled(warehouse.raw_trips())
    return to_example_columns(
        scored_df.drop("split", "prediction"), [trips.KEY, "logit", "probability"]
    )
