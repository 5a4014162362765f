"""Job that exports prepared splits as CSV files for tools that only support CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trainyard.sources.csv_shards import write_split_csv
from trainyard.sources.identity import table_identity
from trainyard.sources.publish import publish


def export_csv(
    df: DataFrame, output_folder: str, splits: Sequence[str], **settings: object
) -> None:
    """Write a DataFrame with a ``split`` column as headerless CSV shards, one folder per split.

    All splits are written in a single scan, without a shuffle.
    """
    publish(
        df.sparkSession,
        output_folder,
        lambda staging_folder: write_split_csv(df, staging_folder, splits),
        {"input": table_identity(df), "splits": splits, **settings},
    )
