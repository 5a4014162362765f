"""Profiling queries for statistics, histograms and schema inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trainyard.execution import materialize
from trainyard.functions.calendar import format_period
from trainyard.operators.histograms import (
    BUCKETS,
    equal_width_histogram,
    quantile_histogram,
)
from trainyard.operators.moments import compute_numeric_stats
from trainyard.operators.quantiles import exact_quantiles
from trainyard.operators.sketches import approximate_quantiles, sketch_profile
from trainyard.operators.statistics import (
    compute_domains,
    get_top_k_values,
    compute_presence_stats,
    rank_histogram,
    compute_string_stats,
)
from trainyard.operators.values import (
    count_values,
    unpivot_feature_lengths,
    unpivot_feature_values,
)
from trainyard.plans.profiling import (
    PeriodProfiles,
    infer_table_schemas,
    profile_examples,
    summarise_schema,
)
from trainyard.presets import trips
from trainyard.queries.warehouse import (
    FLOAT_LISTS,
    INT_LISTS,
    LIST_FEATURES,
    STRING_LISTS,
    Warehouse,
)
from trainyard.session import make_scratch_path

AMOUNT_COLUMNS = ("fare", "tips", "trip_miles", "trip_seconds")

_GROUP_KEYS = ["split", "feature"]
_SUMMARY_COLUMNS = ["num_zeros", "mean", "std_dev", "min_value", "median", "max_value"]


def profile_example_files(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the example files without a schema and return the saved statistics."""
    files = Warehouse(spark, folder).example_files()
    stats_df = profile_examples(
        spark, files, make_scratch_path(spark, "profile")
    ).table("statistics")
    return stats_df.where("kind != 'none'").selectExpr(
        *_GROUP_KEYS,
        "kind",
        "num_examples",
        "num_non_missing AS num_present",
        "num_missing",
        "min_num_values AS min_values",
        "max_num_values AS max_values",
        "tot_num_values AS total_values",
        *(
            "num_nan",
            "num_zeros",
            "mean",
            "std_dev",
            "min_value",
            "max_value",
            "median",
        ),
        *("num_unique", "avg_length"),
    )


def example_file_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the example files and return the saved numeric and list-length histograms."""
    files = Warehouse(spark, folder).example_files()
    return profile_examples(spark, files, make_scratch_path(spark, "profile")).table(
        "histograms"
    )


def schema_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise type, presence, valency and domain per feature and split in the example files."""
    files = Warehouse(spark, folder).example_files()
    return summarise_schema(spark, files, make_scratch_path(spark, "summary"))


def numeric_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact counts, moments, range and median per numeric trip feature and split."""
    counts_df = materialize(
        count_values(_get_numeric_trip_values(spark, folder), _GROUP_KEYS)
    )
    stats_df = compute_numeric_stats(counts_df, _GROUP_KEYS)
    return stats_df.selectExpr(
        *_GROUP_KEYS, "num_missing", "num_nan", "num_finite", *_SUMMARY_COLUMNS
    )


def equal_width_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 10-bucket equal-width histogram per numeric trip feature and split."""
    return equal_width_histogram(_get_numeric_trip_values(spark, folder), _GROUP_KEYS)


def quantile_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 10-bucket approximate quantile histogram per numeric trip feature and split."""
    raw_df = Warehouse(spark, folder).raw_trips()
    deciles_df = approximate_quantiles(
        raw_df, ["split"], trips.NUMERIC_FEATURES, BUCKETS
    )
    return quantile_histogram(deciles_df, _GROUP_KEYS)


def string_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute missing count, distinct count and mean length per string trip column and split."""
    features = [trips.KEY, "taxi_id", *trips.VOCABULARY_FEATURES]
    counts_df = _count_string_values(Warehouse(spark, folder).split_trips(), features)
    return compute_string_stats(counts_df, _GROUP_KEYS).drop("num_not_text")


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent taxis, payment types and companies per split."""
    counts_df = _count_string_values(
        Warehouse(spark, folder).split_trips(), ["taxi_id", *trips.VOCABULARY_FEATURES]
    )
    return get_top_k_values(counts_df, _GROUP_KEYS).selectExpr(
        *_GROUP_KEYS, "rank", "value", "frequency"
    )


def approximate_trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts and medians of the source table for feature selection."""
    trips_df = Warehouse(spark, folder).table("taxi_trips").drop(trips.START_TIMESTAMP)
    return sketch_profile(trips_df, trips_df.columns)


def merge_stored_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Save one trip profile per year and merge the saved profiles into the 'all' period."""
    trips_df = Warehouse(spark, folder).table("taxi_trips")
    year_expr = format_period(trips.start_time_sql(trips_df), "yyyy")
    profiles = PeriodProfiles(spark, make_scratch_path(spark, "periods"))
    profiles.update(
        trips_df.selectExpr(f"{year_expr} AS period", *AMOUNT_COLUMNS), AMOUNT_COLUMNS
    )
    return profiles.with_total().selectExpr(
        *("period", "feature", "num_rows AS num_examples", "num_missing", "num_finite"),
        *("mean", "std_dev", "min_value", "max_value"),
    )


def presence_and_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute presence counts and list-length statistics per list feature and split."""
    return compute_presence_stats(
        unpivot_feature_lengths(
            _read_feature_lists(spark, folder), ["split"], LIST_FEATURES
        ),
        _GROUP_KEYS,
    )


def value_count_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an exact decile histogram of the number of values per example."""
    lengths_df = unpivot_feature_lengths(
        _read_feature_lists(spark, folder), ["split"], LIST_FEATURES
    )
    deciles_df = exact_quantiles(
        materialize(count_values(lengths_df, _GROUP_KEYS)), _GROUP_KEYS, BUCKETS
    )
    return quantile_histogram(deciles_df, _GROUP_KEYS)


def list_numeric_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact statistics over the flattened values of each numeric list feature."""
    values_df = unpivot_feature_values(
        _read_feature_lists(spark, folder),
        ["split"],
        [*INT_LISTS, *FLOAT_LISTS],
        "double",
    )
    return compute_numeric_stats(
        materialize(count_values(values_df, _GROUP_KEYS)), _GROUP_KEYS
    ).selectExpr(
        *_GROUP_KEYS,
        "num_rows - num_missing AS num_values",
        "num_nan",
        "num_infinite",
        *_SUMMARY_COLUMNS,
    )


def value_rank_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 1,000 most frequent values of each string list feature and their coverage."""
    return rank_histogram(
        _count_string_values(_read_feature_lists(spark, folder), STRING_LISTS),
        _GROUP_KEYS,
    )


def infer_feature_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer and save the schema of each split of the list-valued examples."""
    output_path = make_scratch_path(spark, "schemas")
    schemas_df = infer_table_schemas(
        _read_feature_lists(spark, folder), LIST_FEATURES, output_path
    )
    return schemas_df.selectExpr(
        *_GROUP_KEYS, "feature_type", "presence", "valency", "fixed_length"
    )


def infer_string_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the domain of each string list feature with at most 100 distinct values in a split."""
    domains_df = compute_domains(
        _count_string_values(_read_feature_lists(spark, folder), STRING_LISTS),
        _GROUP_KEYS,
    )
    return domains_df.selectExpr(*_GROUP_KEYS, "explode(domain) AS value")


def _read_feature_lists(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).table("trip_feature_lists")


def _get_numeric_trip_values(spark: SparkSession, folder: str) -> DataFrame:
    raw_df = Warehouse(spark, folder).raw_trips()
    return unpivot_feature_values(raw_df, ["split"], trips.NUMERIC_FEATURES, "double")


def _count_string_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return count_values(
        unpivot_feature_values(df, ["split"], features, "string"), _GROUP_KEYS
    )
