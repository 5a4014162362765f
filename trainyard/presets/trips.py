"""Taxi trip features and a model that predicts whether a passenger tips more than 20%."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from trainyard.functions.calendar import date_parts, epoch_seconds, to_utc_time
from trainyard.functions.numeric import ratio_label
from trainyard.models.inputs import ModelInputs
from trainyard.models.preprocessor import Preprocessor
from trainyard.models.steps import Buckets, Expression, Filled, Vocabulary, ZScore
from trainyard.models.wide_deep import WideDeepClassifier
from trainyard.operators.columns import to_example_columns
from trainyard.operators.slicing import build_slices_with_overall
from trainyard.plans.modelling import ModelRecipe
from trainyard.plans.training import Trainer
from trainyard.schema import BYTES, FLOAT, INT, Feature, FeatureSchema

KEY = "unique_key"
START_TIMESTAMP = "trip_start_timestamp"

# Raw features, grouped by how the model uses them.
CONTINUOUS_FEATURES = ("trip_miles", "fare", "trip_seconds")
VOCABULARY_FEATURES = ("payment_type", "company")
COORDINATE_FEATURES = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
LOCATION_FEATURES = (
    "pickup_census_tract",
    "dropoff_census_tract",
    "pickup_community_area",
    "dropoff_community_area",
)

# Slot counts for the calendar features, matching existing models. Months are 1-based, so December
# shares slot 0 with missing months. Day of week uses only 8 of its 31 slots.
CALENDAR_SLOTS = {"trip_start_hour": 24, "trip_start_day": 31, "trip_start_month": 12}

INT_FEATURES = (
    START_TIMESTAMP,
    "trip_start_month",
    "trip_start_hour",
    "trip_start_day",
    "trip_seconds",
    *LOCATION_FEATURES,
)
FLOAT_FEATURES = ("trip_miles", "fare", "tips", *COORDINATE_FEATURES)
NUMERIC_FEATURES = (*INT_FEATURES, *FLOAT_FEATURES)
RAW_SCHEMA = FeatureSchema(
    Feature(name, kind)
    for kind, names in (
        (INT, INT_FEATURES),
        (FLOAT, FLOAT_FEATURES),
        (BYTES, VOCABULARY_FEATURES),
    )
    for name in names
)

BIG_TIP = ratio_label("tips", "fare", 0.2)
OUTCOMES = ("tips",)

SUFFIX = "_xf"
LABEL = "tips" + SUFFIX
Z_SCORES = [ZScore(name + SUFFIX, name) for name in CONTINUOUS_FEATURES]
VOCABULARIES = [
    Vocabulary(name + SUFFIX, name, top_k=1000, overflow_buckets=10)
    for name in VOCABULARY_FEATURES
]
BUCKETS = [Buckets(name + SUFFIX, name, count=10) for name in COORDINATE_FEATURES]
PREPROCESSOR = Preprocessor(
    [
        *Z_SCORES,
        *VOCABULARIES,
        *BUCKETS,
        *(
            Filled(name + SUFFIX, name)
            for name in (*CALENDAR_SLOTS, *LOCATION_FEATURES)
        ),
        Expression(LABEL, BIG_TIP),
    ]
)

# Location features are transformed for other consumers but are not inputs to this model.
MODEL_INPUTS = ModelInputs(
    wide={
        **{step.name: step.top_k + step.overflow_buckets for step in VOCABULARIES},
        **{step.name: step.count for step in BUCKETS},
        **{name + SUFFIX: num_slots for name, num_slots in CALENDAR_SLOTS.items()},
    },
    dense=[step.name for step in Z_SCORES],
    label=LABEL,
)

SLICES = build_slices_with_overall("trip_start_hour")
EXPORTED_METRICS = ("auc", "auc_precision_recall", "loss")


def start_time_sql(trips_df: DataFrame) -> str:
    """Return a SQL expression for the start time of a warehouse trip in UTC."""
    return to_utc_time(START_TIMESTAMP, trips_df.schema[START_TIMESTAMP].dataType)


def project_features(trips_df: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Select ``passthrough_exprs`` and the 18 features from warehouse trips at full precision."""
    start_time_expr = start_time_sql(trips_df)
    derived_exprs = {
        f"trip_start_{part}": sql for part, sql in date_parts(start_time_expr).items()
    }
    derived_exprs[START_TIMESTAMP] = epoch_seconds(start_time_expr)
    return trips_df.selectExpr(
        *passthrough_exprs,
        *(f"{derived_exprs.get(n, n)} AS {n}" for n in RAW_SCHEMA.names),
    )


def select_raw_features(trips_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the raw features exactly as stored in example files."""
    return to_example_columns(
        project_features(trips_df, *passthrough_cols), passthrough_cols
    )


def trainer(estimator: Estimator | None = None, **hyperparameters: Any) -> Trainer:
    """Build the tip classifier's trainer. ``estimator`` defaults to a wide-and-deep model."""
    return Trainer(
        estimator or WideDeepClassifier(MODEL_INPUTS),
        LABEL,
        hyperparameters,
        metrics_to_export=EXPORTED_METRICS,
        outcomes=OUTCOMES,
    )


def recipe(**hyperparameters: Any) -> ModelRecipe:
    return ModelRecipe(PREPROCESSOR, trainer(**hyperparameters), SLICES)
