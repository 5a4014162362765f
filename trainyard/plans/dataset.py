"""Jobs that convert tables into datasets of example files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trainyard.operators.columns import discard_columns, to_example_columns
from trainyard.operators.sampling import EVAL, TRAIN, HashSplit
from trainyard.operators.shuffling import add_shard_positions, shuffle_rows
from trainyard.plans.profiling import SavedProfile, profile_examples
from trainyard.session import estimate_partition_count
from trainyard.sources.example_folder import ExampleFolder
from trainyard.sources.example_writer import (
    estimate_payload_bytes,
    to_payloads,
    write_split_shards,
)
from trainyard.sources.identity import table_identity
from trainyard.sources.publish import publish
from trainyard.sources.tables import load_table, run_query, save_table

ROW_ID = "row_id"


def sample_examples(source: DataFrame, split: HashSplit) -> DataFrame:
    """Sample a table or stream, returning ``split`` and the features without the sampling key."""
    if "split" in source.columns:
        raise ValueError("the source has a column named split; give it another name")
    return to_example_columns(
        discard_columns(split.assign(source, ROW_ID), [ROW_ID]), ["split"]
    )


def generate_examples(
    spark: SparkSession,
    source: str | DataFrame,
    sample_rate: float,
    train_fraction: float,
    output_folder: str,
    key_hash: str = "md5",
    shards: int | None = None,
) -> ExampleFolder:
    """Sample a query by its ``row_id`` column and write shuffled train and eval example files.

    All other columns become features. Rows with the same ID are kept or dropped together and share
    a split. A missing ``row_id`` column or an unsupported type raises before anything is written.
    """
    split = HashSplit(sample_rate, train_fraction, key_hash)
    source_df = run_query(spark, source) if isinstance(source, str) else source
    examples = sample_examples(source_df, split)
    write_fn = partial(_shuffle_and_encode, examples, shards)
    return _export(
        examples,
        output_folder,
        (TRAIN, EVAL),
        write_fn,
        input=table_identity(source_df),
        **asdict(split),
    )


def export_examples(
    table: DataFrame,
    output_folder: str,
    drop_cols: Sequence[str] = (),
    splits: Sequence[str] = (TRAIN, EVAL),
    shards: int | None = None,
) -> ExampleFolder:
    """Write a table with a ``split`` column as shuffled example files, one folder per split.

    If ``shards`` is unset and most features are arrays, an extra scan estimates the shard count.
    """
    export_df = discard_columns(table, drop_cols)
    examples = to_example_columns(export_df, ["split"])
    # Arrays are smaller encoded than in a Spark row. Scalars are larger, as each carries its feature name.
    is_array = [
        dtype.startswith("array") for name, dtype in examples.dtypes if name != "split"
    ]
    if 2 * sum(is_array) > len(is_array):
        write_fn = partial(_encode_and_shuffle, export_df, shards)
    else:
        write_fn = partial(_shuffle_and_encode, examples, shards)
    return _export(
        examples, output_folder, splits, write_fn, input=table_identity(table)
    )


def _shuffle_and_encode(
    rows: DataFrame, shards: int | None, folder: str, splits: Sequence[str]
) -> dict:
    return write_split_shards(shuffle_rows(rows, shards), folder, splits)


def _encode_and_shuffle(
    rows: DataFrame, shards: int | None, folder: str, splits: Sequence[str]
) -> dict:
    # Adaptive execution sizes partitions by compressed bytes, so each task would buffer and sort more records.
    shards = shards or estimate_partition_count(
        rows.sparkSession, estimate_payload_bytes(rows.drop("split"))
    )
    return write_split_shards(
        shuffle_rows(to_payloads(rows), shards), folder, splits, encoded=True
    )


def _export(
    examples: DataFrame,
    folder: str,
    splits: Sequence[str],
    write_fn: Callable[[str, Sequence[str]], dict],
    **settings: object,
) -> ExampleFolder:
    record_counts = publish(
        examples.sparkSession,
        folder,
        lambda staging_folder: write_fn(staging_folder, splits),
        {"columns": examples.dtypes, "splits": splits, **settings},
    )
    return ExampleFolder.written_from(examples, folder, splits, record_counts)


def build_dataset(
    spark: SparkSession,
    source: str | DataFrame,
    examples_folder: str,
    statistics_folder: str,
    sample_rate: float,
    train_fraction: float,
    key_hash: str = "md5",
) -> tuple[ExampleFolder, SavedProfile]:
    """Generate example files, then profile each written split and infer its schema."""
    examples = generate_examples(
        spark, source, sample_rate, train_fraction, examples_folder, key_hash
    )
    return examples, profile_examples(spark, examples.pattern(), statistics_folder)


def shuffle_table(
    table: DataFrame, shards: int, output_folder: str, seed: int = 0
) -> DataFrame:
    """Write the table in random row order, one Parquet file per shard, and return the saved table.

    Each row includes all input columns, its ``shard`` and its ``position`` within that file.
    """
    shuffled = add_shard_positions(shuffle_rows(table, shards, seed))
    settings = {"input": table_identity(table), "shards": shards, "seed": seed}
    spark = table.sparkSession
    publish(
        spark,
        output_folder,
        lambda staging_folder: save_table(shuffled, staging_folder),
        settings,
    )
    return load_table(spark, output_folder)
