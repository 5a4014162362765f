"""Streaming jobs that build example datasets incrementally as rows or files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trainyard.models.input_schema import resolve_input_schema
from trainyard.models.persistence import load_stage
from trainyard.operators.sampling import EVAL, TRAIN, HashSplit
from trainyard.operators.shuffling import shuffle_rows
from trainyard.plans.dataset import sample_examples
from trainyard.plans.reports import (
    initialize_report,
    save_table_and_report,
    write_shards_and_report,
)
from trainyard.plans.transforming import transform_records
from trainyard.schema import FeatureSchema
from trainyard.sources.example_reader import (
    FAULT,
    FAULTY_FEATURE,
    Examples,
    create_empty_examples,
)
from trainyard.sources.example_writer import write_split_shards
from trainyard.sources.tables import write_table_schema
from trainyard.streaming.sinks import append_files


def stream_examples(
    source_df: DataFrame,
    split: HashSplit,
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append example files to train/ and eval/, with the same split assignment as ``generate_examples``."""

    def write_batch(batch_df: DataFrame, staging_folder: str) -> dict[str, int]:
        return write_split_shards(shuffle_rows(batch_df), staging_folder, (TRAIN, EVAL))

    return append_files(
        sample_examples(source_df, split), output_folder, write_batch, interval
    )


def stream_transformed(
    arriving_files: DataFrame,
    schema_path: str,
    transform_folder: str,
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Transform example files into a Parquet table partitioned by split.

    Rows retain their source file and record number. Corrupt files and invalid records go to ``_rejected``.
    """
    transform_batch, empty_df = _build_batch_transform(
        arriving_files.sparkSession, schema_path, transform_folder
    )
    write_table_schema(empty_df.drop(FAULT, FAULTY_FEATURE), output_folder)
    initialize_report(empty_df, output_folder)

    def write_batch(batch_df: DataFrame, staging_folder: str) -> None:
        save_table_and_report(transform_batch(batch_df), staging_folder, ["split"])

    return append_files(arriving_files, output_folder, write_batch, interval)


def stream_transformed_examples(
    arriving_files: DataFrame,
    schema_path: str,
    transform_folder: str,
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``stream_transformed``, but write example files to train/ and eval/ for the trainer."""
    transform_batch, empty_df = _build_batch_transform(
        arriving_files.sparkSession, schema_path, transform_folder
    )
    initialize_report(empty_df, output_folder)

    def write_batch(batch_df: DataFrame, staging_folder: str) -> None:
        write_shards_and_report(
            transform_batch(batch_df), staging_folder, (TRAIN, EVAL)
        )

    return append_files(arriving_files, output_folder, write_batch, interval)


def _build_batch_transform(
    spark: SparkSession, schema_path: str, transform_folder: str
) -> tuple[Callable[[DataFrame], DataFrame], DataFrame]:
    """Return a function mapping files to transformed and rejected rows, and an empty DataFrame with their schema."""
    transform = load_stage(spark, transform_folder)
    schema = resolve_input_schema(
        spark, FeatureSchema.load(spark, schema_path), transform.stages
    )

    def transform_batch(batch_df: DataFrame) -> DataFrame:
        return transform_records(
            Examples.read(batch_df.sparkSession, batch_df, schema).with_rejected(),
            transform,
        )

    return transform_batch, transform_records(
        create_empty_examples(spark, schema), transform
    )
