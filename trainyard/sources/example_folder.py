"""An on-disk dataset of example files, with one folder per split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trainyard.schema import FeatureSchema
from trainyard.sources.example_files import shard_pattern
from trainyard.sources.example_reader import Examples


@dataclass(frozen=True)
class ExampleFolder:
    """A dataset folder. ``records`` holds the record count per split, if the writing job provided it."""

    spark: SparkSession
    path: str
    splits: Sequence[str]
    schema: FeatureSchema
    records: Mapping[str, int] | None = None

    @classmethod
    def written_from(
        cls,
        examples_df: DataFrame,
        path: str,
        splits: Sequence[str],
        record_counts: Mapping[str, int] | None = None,
    ) -> ExampleFolder:
        schema = FeatureSchema.of_columns(examples_df.drop("split").schema)
        return cls(examples_df.sparkSession, path, splits, schema, record_counts)

    def pattern(self, split: str | None = None) -> str:
        """Return the glob pattern for one split, or for all splits by default."""
        return shard_pattern(
            f"{self.path}/{split or '{' + ','.join(self.splits) + '}'}"
        )

    def read(self) -> DataFrame:
        """Read the ``split`` and feature columns of every valid record."""
        return Examples.read(self.spark, self.pattern(), self.schema).records(["split"])
