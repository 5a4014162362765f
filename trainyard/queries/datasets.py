"""Queries that build sampled, split and shuffled datasets from warehouse tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from trainyard.functions.numeric import finite_or_null
from trainyard.operators.sampling import (
    HashSplit,
    normalize_fingerprint,
    count_split_transitions,
)
from trainyard.operators.shuffling import assign_batches
from trainyard.operators.statistics import DOMAIN_LIMIT
from trainyard.plans.dataset import (
    ROW_ID,
    build_dataset,
    generate_examples,
    shuffle_table,
)
from trainyard.presets import trips
from trainyard.queries.warehouse import DATASET_SAMPLE, Warehouse
from trainyard.session import make_scratch_path
from trainyard.sources.tables import run_query

ORDER_LINES = """
    SELECT CAST(l_orderkey AS STRING) AS row_id,
           l_linenumber, l_quantity, l_extendedprice, l_discount, l_returnflag, o_orderpriority
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
"""


def project_trip_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row ID and 18 features of each trip, deriving calendar features in UTC."""
    trips_df = Warehouse(spark, folder).table("taxi_trips")
    return trips.project_features(trips_df, f"{trips.KEY} AS {ROW_ID}")


def big_tipper_label(spark: SparkSession, folder: str) -> DataFrame:
    """Label each trip by whether its tip exceeds 20% of the fare, filling null amounts with 0."""
    trips_df = Warehouse(spark, folder).table("taxi_trips")
    amount_exprs = (
        f"coalesce(float({name}), 0F) AS {name}" for name in ("fare", "tips")
    )
    return trips_df.selectExpr(trips.KEY, *amount_exprs, f"{trips.BIG_TIP} AS label")


def tip_rate_by_split_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute trip count, big-tip rate and mean fare by split and start hour (-1 if unknown)."""
    trips_df = Warehouse(spark, folder).split_trips()
    hour_expr = f"coalesce(bigint(hour({trips.start_time_sql(trips_df)})), -1L) AS trip_start_hour"
    return (
        trips_df.selectExpr(
            "split",
            hour_expr,
            f"{trips.BIG_TIP} AS label",
            "coalesce(fare, 0D) AS fare",
        )
        .groupBy("split", "trip_start_hour")
        .agg(
            count("*").alias("trips"),
            F.sum("label").alias("big_tippers"),
            avg("label").alias("big_tip_rate"),
            avg(expr(finite_or_null("fare"))).alias("mean_fare"),
        )
    )


def warehouse_hash_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sample and split trips with FarmHash so that assignments match datasets built in SQL."""
    keys_df = Warehouse(spark, folder).table("taxi_trips").select(trips.KEY)
    sampled_df = replace(DATASET_SAMPLE, key_hash="farm").assign(
        keys_df, trips.KEY, fingerprint="fingerprint"
    )
    normalized_hash = normalize_fingerprint(col("fingerprint"))
    return sampled_df.select(
        trips.KEY, "fingerprint", normalized_hash.alias("selection_chance"), "split"
    )


def split_moves_between_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips that enter the sample or move from eval to train as the rate rises to 100%."""
    sample_rates = {"split_small": 0.0001, "split_large": 0.1, "split_full": 1.0}
    splits = {name: HashSplit(rate) for name, rate in sample_rates.items()}
    transitions_df = count_split_transitions(
        Warehouse(spark, folder).table("taxi_trips"), trips.KEY, splits
    )
    return transitions_df.withColumnRenamed("rows", "trips")


def shuffle_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all trips to 16 shuffled shards and return each trip's shard and position."""
    trips_df = Warehouse(spark, folder).table("taxi_trips")
    shuffled_df = shuffle_table(trips_df, 16, make_scratch_path(spark, "shards"))
    return shuffled_df.select("shard", "position", trips.KEY, "company")


def training_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the train split to batches of 40, reshuffling for each of two epochs."""
    train_df = Warehouse(spark, folder).split_trips().where("split = 'train'")
    return assign_batches(train_df.select(trips.KEY), batch_size=40, epochs=2)


def generate_train_eval_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Write a 10% sample of trips as train and eval example files and read them back."""
    return _generate_examples_from_source(project_trip_features(spark, folder))


def generate_examples_from_query(spark: SparkSession, folder: str) -> DataFrame:
    """Generate examples from custom SQL, sampling by order key to keep line items together."""
    tables = {
        name: Warehouse(spark, folder).table(name) for name in ("lineitem", "orders")
    }
    return _generate_examples_from_source(run_query(spark, ORDER_LINES, tables))


def build_trip_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full dataset job on a 10% sample of trips and summarise its saved statistics."""
    output_path = make_scratch_path(spark, "dataset")
    _, profile = build_dataset(
        spark,
        project_trip_features(spark, folder),
        f"{output_path}/examples",
        f"{output_path}/statistics",
        DATASET_SAMPLE.rate,
        DATASET_SAMPLE.train_fraction,
    )
    return profile.table("statistics").selectExpr(
        "split",
        "feature",
        "upper(nullif(kind, 'none')) AS feature_type",
        "num_examples",
        "num_missing",
        "if(num_missing = 0, 'required', 'optional') AS presence",
        "mean",
        "std_dev",
        "num_unique",
        f"(num_unique BETWEEN 1 AND {DOMAIN_LIMIT}) IS TRUE AS has_domain",
    )


def _generate_examples_from_source(source_df: DataFrame) -> DataFrame:
    spark = source_df.sparkSession
    sample = DATASET_SAMPLE
    output_path = make_scratch_path(spark, "examples")
    return generate_examples(
        spark, source_df, sample.rate, sample.train_fraction, output_path
    ).read()
