"""Queries that prepare, explore and model the birth records."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trainyard.execution import repartition_if_needed
from trainyard.functions.numeric import is_finite
from trainyard.models.preprocessor import Preprocessor
from trainyard.models.regression import LeastSquares
from trainyard.models.steps import Buckets, Filled, ZScore
from trainyard.models.transform import FeatureTransform
from trainyard.operators.columns import count_non_positive, map_rows
from trainyard.operators.histograms import equal_width_histogram
from trainyard.operators.metrics import regression_metrics
from trainyard.operators.moments import moments
from trainyard.operators.sampling import assign_range_name
from trainyard.operators.values import unpivot_feature_values
from trainyard.plans.training import Trainer, train_and_evaluate
from trainyard.plans.transforming import fit_on_table
from trainyard.presets import births
from trainyard.presets.births import RACE_NAMES, UNKNOWN_RACE
from trainyard.queries.warehouse import Warehouse
from trainyard.session import make_scratch_path
from trainyard.sources.csv_shards import read_split_csv, read_split_lines

IS_MALE = Filled("is_male_xf", "bigint(is_male)")

# The second stage depends on an output of the first, so the stages are fitted sequentially.
GROWTH_FEATURES = Preprocessor(
    [
        ZScore("growth_xf", "weight_pounds / gestation_weeks"),
        Buckets("mother_age_xf", "mother_age", count=4, exact=True),
        IS_MALE,
    ],
    [ZScore("growth_gap_xf", "abs(growth_xf)")],
)

WEIGHT_TRAINER = Trainer(
    LeastSquares(
        [IS_MALE.name, "mother_age", "plurality", "gestation_weeks"], "weight_pounds"
    ),
    label="weight_pounds",
    hyperparameters={"regParam": 0.0},
    measure=regression_metrics,
)


def prepare_birth_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run the tabular job and return the lines of its CSV files."""
    return read_split_lines(spark, _prepare_csv(spark, folder), births.SPLITS)


def read_birth_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Run the tabular job and load its headerless CSV shards as a typed table."""
    return read_split_csv(
        spark, _prepare_csv(spark, folder), births.SPLITS, births.CSV_SCHEMA
    )


def preview_birth_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to 100 arbitrary valid records per split as a preview."""
    return births.split_valid_records(_read_births(spark, folder), limit=100)


def birth_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count total rows, valid rows and failures per rule by split ('none' for other years)."""
    split_df = _read_births(spark, folder).withColumn(
        "split", assign_range_name("year", births.SPLIT_YEARS)
    )
    return count_non_positive(
        split_df.fillna({"split": "none"}), ["split"], births.VALIDITY_RULES
    )


def render_birth(record: dict[str, Any]) -> dict[str, str]:
    """Convert each field of a record to a string and map the race code to its name."""
    race_name = RACE_NAMES.get(record["mother_race"], UNKNOWN_RACE)
    return {name: str(value) for name, value in record.items()} | {
        "mother_race": race_name
    }


def custom_row_map(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the Python function ``render_birth`` to every record."""
    births_df = repartition_if_needed(
        _read_births(spark, folder).selectExpr(*births.FIELDS)
    )
    return map_rows(
        births_df, render_birth, ", ".join(f"{name} string" for name in births.FIELDS)
    )


def gestation_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 10-bin equal-width histogram of gestation weeks over all valid train records."""
    train_df = births.split_valid_records(_read_births(spark, folder), ["train"])
    weeks_df = unpivot_feature_values(train_df, [], ["gestation_weeks"], "double")
    histogram_df = equal_width_histogram(weeks_df, ["feature"], constant_margin=0.5)
    return histogram_df.selectExpr("bucket AS bin", "low", "high", "sample_count")


def profile_birth_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the moments and range of each numeric feature in each of the three splits."""
    features = [name for name in births.FIELDS if name != "mother_race"]
    valid_df = births.split_valid_records(_read_births(spark, folder))
    stats_df = moments(
        unpivot_feature_values(valid_df, ["split"], features, "double"),
        ["split", "feature"],
    )
    return stats_df.selectExpr(
        *("split", "feature", "num_rows AS num_examples", "num_missing"),
        *("mean", "std_dev", "min_value", "max_value"),
    )


def custom_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ``GROWTH_FEATURES`` on the train split, then save, reload and apply it to all splits."""
    train_df = _read_births_with_weight(spark, folder, "train")
    if train_df.isEmpty():
        raise ValueError("there are no train rows to fit on")
    transform = fit_on_table(
        train_df, GROWTH_FEATURES, make_scratch_path(spark, "growth")
    )
    return transform.transform(
        _read_births_with_weight(spark, folder, *births.SPLITS)
    ).selectExpr("split", "growth_xf", "growth_gap_xf", "mother_age_xf", IS_MALE.name)


def custom_trainer_birth_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Run the trainer job with a linear model of birth weight and evaluate it on every split."""
    transform = FeatureTransform([IS_MALE])
    output_path = make_scratch_path(spark, "weights")
    train_df, eval_df = (
        transform.transform(_read_births_with_weight(spark, folder, s))
        for s in ("train", "eval")
    )
    exported_model = train_and_evaluate(
        train_df, eval_df, transform, WEIGHT_TRAINER, output_path
    )
    predictions_df = exported_model.predictions(
        _read_births_with_weight(spark, folder, *births.SPLITS)
    )
    return regression_metrics(predictions_df, ["split"])


def _read_births(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).table("births")


def _read_births_with_weight(
    spark: SparkSession, folder: str, *splits: str
) -> DataFrame:
    return births.split_valid_records(_read_births(spark, folder), splits).where(
        is_finite("weight_pounds")
    )


def _prepare_csv(spark: SparkSession, folder: str) -> str:
    output_path = make_scratch_path(spark, "births")
    births.prepare_births(_read_births(spark, folder), output_path)
    return output_path
