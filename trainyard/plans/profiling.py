"""Jobs that save statistics and inferred schemas."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote as escape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trainyard.execution import materialize, run_concurrently
from trainyard.operators.example_profile import ExampleProfile
from trainyard.operators.moments import merge_moments, moments
from trainyard.operators.schema_inference import (
    collect_features_by_split,
    infer_table_features,
    to_markdown,
    to_schema,
)
from trainyard.operators.values import unpivot_feature_values
from trainyard.plans.reports import publish_report, save_rejected
from trainyard.schema import FeatureSchema
from trainyard.sources import files as storage
from trainyard.sources.example_files import Files, list_files
from trainyard.sources.example_reader import scan_records
from trainyard.sources.identity import table_identity
from trainyard.sources.publish import is_published, publish
from trainyard.sources.result_store import ResultStore
from trainyard.sources.tables import load_table, save_table


@dataclass(frozen=True)
class SavedProfile:
    """A folder of profile tables, plus ``schemas/<split>.json`` and a Markdown summary for each split."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Load a profile table: statistics, histograms or top_values."""
        return load_table(self.spark, f"{self.folder}/{name}")

    def schema_path(self, split: str, suffix: str = "json") -> str:
        return f"{self.folder}/schemas/{escape(split, safe='')}.{suffix}"

    def schema(self, split: str) -> FeatureSchema:
        """Return the inferred schema for a split, or an empty schema if the split has no rows."""
        path = self.schema_path(split)
        if is_published(self.spark, self.folder) and not storage.exists(
            self.spark, path
        ):
            return FeatureSchema()
        return FeatureSchema.load(self.spark, path)


def profile_examples(
    spark: SparkSession, files: Files, output_folder: str
) -> SavedProfile:
    """Compute statistics and infer a schema for each split of the example files."""
    files = list_files(spark, files)

    def write(staging_folder: str) -> None:
        profile = ExampleProfile(scan_records(spark, files, merge_copies=True))

        def make_save_task(name: str, df: DataFrame) -> Callable[[], None]:
            return partial(save_table, df, f"{staging_folder}/{name}", ["split"])

        run_concurrently(
            spark,
            make_save_task("statistics", profile.statistics()),
            make_save_task("histograms", profile.histograms()),
            make_save_task("top_values", profile.top_values()),
            lambda: save_rejected(profile.damaged_files(), staging_folder),
            lambda: _save_schemas(profile.inferred_features(), staging_folder),
        )

    publish(spark, output_folder, write, {"input": files.identity})
    return SavedProfile(spark, output_folder)


def summarise_schema(
    spark: SparkSession, files: Files, report_folder: str
) -> DataFrame:
    """Return the type, presence, valency and domain of each feature in example files, without statistics."""
    files = list_files(spark, files)
    profile = ExampleProfile(
        scan_records(spark, files, merge_copies=True), with_numbers=False
    )
    publish_report(profile.damaged_files(), report_folder, input=files.identity)
    return profile.inferred_features().selectExpr(
        "split",
        "feature",
        "feature_type",
        "presence",
        "valency",
        "array_join(domain, ', ') AS domain",
    )


def infer_table_schemas(
    df: DataFrame, features: Sequence[str], output_folder: str
) -> DataFrame:
    """Infer and save a schema for each ``split`` of a table, and return the inferred features."""
    inferred_df = materialize(infer_table_features(df, ["split"], features))
    settings = {"features": features, "input": table_identity(df)}
    publish(
        df.sparkSession,
        output_folder,
        lambda staging_folder: _save_schemas(inferred_df, staging_folder),
        settings,
    )
    return inferred_df


def _save_schemas(inferred_df: DataFrame, folder: str) -> None:
    spark = inferred_df.sparkSession
    profile = SavedProfile(spark, folder)
    for split, features in collect_features_by_split(inferred_df).items():
        to_schema(features).save(spark, profile.schema_path(split))
        summary = to_markdown(split, features).encode()
        storage.write_bytes(spark, profile.schema_path(split, "md"), summary)


class PeriodProfiles:
    """Statistical moments stored per period, so that a growing table can be profiled incrementally."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = ResultStore(spark, folder, key="period", main_table="moments")

    def update(self, df: DataFrame, features: Sequence[str]) -> None:
        """Profile every ``period`` in ``df`` in one pass, overwriting only those periods."""
        values = unpivot_feature_values(df, ["period"], features, "double")
        self._store.save({"moments": moments(values, ["period", "feature"])})

    def periods(self) -> DataFrame:
        return self._store.load("moments")

    def with_total(self, total_label: str = "all") -> DataFrame:
        """Return the per-period moments plus a merged total, equivalent to profiling all their rows."""
        periods = self.periods()
        return periods.unionByName(
            merge_moments(periods, ["feature"]).withColumn("period", lit(total_label))
        )
