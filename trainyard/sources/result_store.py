"""Versioned result tables with upsert semantics: saving a key replaces only that key's rows."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from trainyard.execution import broadcast_if_small, run_concurrently
from trainyard.sources import files
from trainyard.sources.publish import publish

_REVISION_PREFIX = "revision-"


@dataclass(frozen=True)
class ResultStore:
    """A store that writes one revision folder per save and reads the latest revision of each key.

    All tables in a save are committed atomically, and earlier revisions stay on disk as history.
    A revision supersedes earlier ones for the keys in its ``main_table``.
    """

    spark: SparkSession
    folder: str
    key: str
    main_table: str

    def save(self, tables: Mapping[str, DataFrame]) -> None:
        if self.main_table not in tables:
            raise ValueError(f"every save needs the table {self.main_table}")
        revision = max(self.revisions(), default=0) + 1

        def write_revision(staging_folder: str) -> None:
            versioned_tables = {
                n: df.withColumn("_revision", lit(revision)) for n, df in tables.items()
            }
            writes = (
                partial(df.write.parquet, f"{staging_folder}/{n}")
                for n, df in versioned_tables.items()
            )
            run_concurrently(self.spark, *writes)

        # The unique save ID makes the slower of two concurrent saves fail instead of being silently skipped.
        publish(
            self.spark,
            self._folder_of(revision),
            write_revision,
            {"save": uuid.uuid4().hex},
        )

    def load(self, table: str) -> DataFrame:
        """Return the rows of ``table`` from the latest revision of each key."""
        revisions = self.revisions()
        df = self._read(table, revisions)
        if len(revisions) > 1:
            latest_revisions_df = (
                self._read(self.main_table, revisions)
                .groupBy(col(self.key).alias("_key"))
                .agg(F.max("_revision").alias("_newest"))
            )
            is_current = expr(f"{self.key} <=> _key AND _revision = _newest")
            df = df.join(
                broadcast_if_small(latest_revisions_df), is_current, "left_semi"
            )
        return df.drop("_revision")

    def has(self, table: str) -> bool:
        return any(
            files.exists(self.spark, f"{self._folder_of(rev)}/{table}")
            for rev in self.revisions()
        )

    def revisions(self) -> list[int]:
        names = files.children(self.spark, self.folder)
        return sorted(
            int(n.removeprefix(_REVISION_PREFIX))
            for n in names
            if n.startswith(_REVISION_PREFIX)
        )

    def _folder_of(self, revision: int) -> str:
        return f"{self.folder}/{_REVISION_PREFIX}{revision:06d}"

    def _read(self, table: str, revisions: list[int]) -> DataFrame:
        paths = [f"{self._folder_of(revision)}/{table}" for revision in revisions]
        paths = [path for path in paths if files.exists(self.spark, path)]
        if not paths:
            raise FileNotFoundError(f"{self.folder} holds no table {table}")
        return self.spark.read.option("mergeSchema", len(paths) > 1).parquet(*paths)
