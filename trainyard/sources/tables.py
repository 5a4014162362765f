"""Parquet tables and SQL queries as sources."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trainyard.functions.syntax import quote
from trainyard.sources import files

_COLUMNS = "_COLUMNS.json"


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet file or folder. Passing ``schema`` avoids a schema inference job."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def write_table_schema(df: DataFrame, folder: str) -> None:
    """Write the schema of ``df`` to a table's folder, so the table can be loaded even when empty."""
    files.write_bytes_atomic(
        df.sparkSession, f"{folder}/{_COLUMNS}", df.schema.json().encode()
    )


def save_table(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet with a schema file. The folder must not already contain a table."""
    files.write_bytes(
        df.sparkSession, f"{folder}/{_COLUMNS}", df.schema.json().encode()
    )
    df.write.mode("append").partitionBy(*partition_by).parquet(folder)


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet table, using its saved schema if present."""
    if not files.exists(spark, f"{folder}/{_COLUMNS}"):
        return spark.read.parquet(folder)
    schema = StructType.fromJson(files.read_json(spark, f"{folder}/{_COLUMNS}"))
    return (
        spark.read.schema(schema).parquet(folder).selectExpr(*map(quote, schema.names))
    )


def stream_table(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder as a file stream. If ``path`` is a single file, it is read once."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not files.is_folder(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, "{" + name + "}")
    return reader.parquet(path)


def run_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Run a Spark SQL query against the session catalog and the named ``tables``.

    The tables are exposed as CTEs scoped to this query, so existing session views are unaffected.
    """
    query = re.sub(r"[;\s]+\Z", "", query)
    if not tables:
        return spark.sql(query)

    def escape_braces(text: str) -> str:
        return text.replace("{", "{{").replace("}", "}}")

    bindings = {f"table_{i}": df for i, df in enumerate(tables.values())}
    ctes = (
        f"{escape_braces(quote(name))} AS (TABLE {{{param}}})"
        for name, param in zip(tables, bindings)
    )
    return spark.sql(
        f"WITH {', '.join(ctes)} SELECT * FROM (\n{escape_braces(query)}\n)", **bindings
    )
