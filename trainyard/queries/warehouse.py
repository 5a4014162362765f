"""Schemas and readers for the warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trainyard.execution import run_concurrently
from trainyard.models.export import ModelExport, Signature
from trainyard.models.interchange import import_model, import_transform
from trainyard.models.transform import FeatureTransform
from trainyard.operators.sampling import HashSplit
from trainyard.presets import trips
from trainyard.sources.tables import read_table, stream_table, table_path

# Sampling rate and train/eval split used to build datasets.
DATASET_SAMPLE = HashSplit(rate=0.1, train_fraction=0.75)

INT_LISTS = ("trip_start_hour", "trip_seconds", "route_areas")
FLOAT_LISTS = ("fare", "tolls", "pickup_point", "leg_miles")
STRING_LISTS = ("payment_type", "company", "surcharges")
LIST_FEATURES = (*INT_LISTS, *FLOAT_LISTS, *STRING_LISTS)

# Column names for each table, grouped by Spark SQL type.
TABLES = {
    "taxi_trips": {
        "string": (trips.KEY, "taxi_id", *trips.VOCABULARY_FEATURES),
        "timestamp_ntz": (trips.START_TIMESTAMP,),
        "bigint": ("trip_seconds", *trips.LOCATION_FEATURES),
        "double": trips.FLOAT_FEATURES,
    },
    "births": {
        "bigint": (
            "year",
            "month",
            "mother_age",
            "mother_race",
            "plurality",
            "gestation_weeks",
        ),
        "double": ("weight_pounds",),
        "boolean": ("is_male",),
    },
    "example_files": {"string": ("file_path", "split"), "binary": ("file_bytes",)},
    "trip_feature_lists": {
        "bigint": ("example_id",),
        "string": ("split",),
        "array<bigint>": INT_LISTS,
        "array<double>": FLOAT_LISTS,
        "array<string>": STRING_LISTS,
    },
    "score_requests": {
        "bigint": ("request_id", *trips.INT_FEATURES),
        "timestamp_ntz": ("sent_at",),
        "float": ("trip_miles", "fare", *trips.COORDINATE_FEATURES),
        "string": trips.VOCABULARY_FEATURES,
    },
    "prediction_log": {
        "bigint": ("prediction_id", "trip_start_hour", "trip_start_day", "label"),
        "string": ("model_id", *trips.VOCABULARY_FEATURES),
        "timestamp_ntz": ("scored_at",),
        "float": ("logit", "probability"),
    },
    "saved_transform": {
        "string": ("feature", "kind"),
        "array<double>": ("constants",),
        "array<string>": ("tokens",),
    },
    "saved_weights": {
        "string": ("layer", "kind"),
        "array<double>": ("weights", "biases"),
    },
}


@dataclass(frozen=True)
class Warehouse:
    """Reader for a folder that stores each table in ``TABLES`` as a ``<name>.parquet`` file or folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(
            self.spark, table_path(self.folder, name), _get_table_ddl(name)
        )

    def stream(self, name: str) -> DataFrame:
        return stream_table(
            self.spark, table_path(self.folder, name), _get_table_ddl(name)
        )

    def split_trips(self) -> DataFrame:
        """Return all trips with a ``split`` column assigned by hashing the trip key."""
        return HashSplit().assign(self.table("taxi_trips"), trips.KEY)

    def raw_trips(self) -> DataFrame:
        """Return the key, split and raw features of every trip."""
        return trips.select_raw_features(self.split_trips(), trips.KEY, "split")

    def example_files(self, split: str | None = None) -> DataFrame:
        files_df = self.table("example_files")
        return files_df.where(files_df["split"] == split) if split else files_df

    def saved_transform(self) -> FeatureTransform:
        return import_transform(trips.PREPROCESSOR, self.table("saved_transform"))

    def saved_model(self) -> ModelExport:
        transform, model = run_concurrently(
            self.spark,
            self.saved_transform,
            lambda: import_model(
                trips.MODEL_INPUTS, self.table("saved_weights"), trips.SUFFIX
            ),
        )
        return ModelExport(
            transform, model, Signature(trips.LABEL, trips.RAW_SCHEMA, trips.OUTCOMES)
        )


def _get_table_ddl(table_name: str) -> str:
    columns_by_type = TABLES.get(table_name, {})
    return ", ".join(
        f"{name} {sql_type}"
        for sql_type, names in columns_by_type.items()
        for name in names
    )
