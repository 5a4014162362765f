"""Headerless, unquoted CSV shards with one folder per split and Python-style value formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trainyard.functions.syntax import string_literal
from trainyard.functions.text import NULL_TEXT, to_csv_line
from trainyard.sources import files

_SPLIT_FROM_PATH_EXPR = (
    "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1) AS split"
)


def to_csv_lines(df: DataFrame) -> DataFrame:
    """Return ``split`` and a CSV ``line`` of the other columns, which must have no commas or line breaks."""
    fields = [field for field in df.schema if field.name != "split"]
    return df.selectExpr("split", f"{to_csv_line(fields)} AS line")


def write_split_csv(df: DataFrame, folder: str, splits: Sequence[str]) -> None:
    """Write all splits in one pass, as ``<folder>/<split>/part*.csv`` in a new folder."""
    spark = df.sparkSession
    splits_sql = ", ".join(map(string_literal, splits))
    error_expr = "raise_error(concat('unknown split ', coalesce(split, 'null')))"
    indexed_df = to_csv_lines(df).selectExpr(
        f"if(split IN ({splits_sql}), array_position(array({splits_sql}), split), {error_expr}) AS number",
        "line",
    )
    with files.work_folder(spark, folder) as staging_dir:
        indexed_df.write.partitionBy("number").csv(
            f"{staging_dir}/lines",
            # Each line is written as one field. Use a delimiter it cannot contain to prevent quoting.
            sep="\x1f",
            escapeQuotes=False,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        for split_index, split in enumerate(splits, 1):
            partition_dir = f"{staging_dir}/lines/number={split_index}"
            files.make_folder(spark, partition_dir)
            files.rename(spark, partition_dir, f"{folder}/{split}")


def read_split_lines(
    spark: SparkSession, folder: str, splits: Sequence[str]
) -> DataFrame:
    """Read the shards as text, returning each ``line`` with its ``split``."""
    lines_df = spark.read.text([f"{folder}/{split}" for split in splits])
    return lines_df.selectExpr(_SPLIT_FROM_PATH_EXPR, "value AS line")


def read_split_csv(
    spark: SparkSession, folder: str, splits: Sequence[str], schema_ddl: str
) -> DataFrame:
    """Read the shards with the given DDL schema, failing on any malformed line."""
    df = spark.read.csv(
        [f"{folder}/{split}" for split in splits],
        schema=schema_ddl,
        header=False,
        quote="",
        mode="FAILFAST",
        nullValue=NULL_TEXT,
        nanValue="nan",
        positiveInf="inf",
        negativeInf="-inf",
    )
    return df.selectExpr(_SPLIT_FROM_PATH_EXPR, "*")
