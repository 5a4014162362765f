"""Batch scoring with an exported model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trainyard.functions.syntax import quote
from trainyard.plans.model_folder import get_export_identity, load_model
from trainyard.plans.reports import REPORT_COLUMNS, save_table_and_report
from trainyard.sources.example_files import Files, list_files
from trainyard.sources.example_reader import FAULT, Examples
from trainyard.sources.identity import table_identity
from trainyard.sources.publish import publish
from trainyard.sources.tables import load_table, save_table

SCORES = ("logit", "probability", "prediction")


def score_table(
    input_df: DataFrame,
    passthrough_columns: Sequence[str],
    model_folder: str,
    output_folder: str,
) -> DataFrame:
    """Score unlabelled raw rows and write ``passthrough_columns`` and ``SCORES`` to a Parquet table."""
    spark = input_df.sparkSession

    def write(staging_folder: str) -> None:
        scored_df = load_model(spark, model_folder).score(input_df)
        save_table(
            scored_df.selectExpr(*map(quote, passthrough_columns), *SCORES),
            staging_folder,
        )

    settings = {
        "model": get_export_identity(spark, model_folder),
        "input": table_identity(input_df),
        "keep": passthrough_columns,
    }
    publish(spark, output_folder, write, settings)
    return load_table(spark, output_folder)


def score_examples(
    spark: SparkSession, files: Files, model_folder: str, output_folder: str
) -> DataFrame:
    """Score every record in the example files and write a Parquet table, skipping corrupt files.

    ``status`` is 'ok' or the reason a record has no scores: 'misfit' (schema violation) or 'no_score'.
    """
    files = list_files(spark, files)

    def write(staging_folder: str) -> None:
        export = load_model(spark, model_folder)
        examples = Examples.read(spark, files, export.signature.serving_schema)
        scored_df = export.score(examples.with_rejected()).selectExpr(
            *REPORT_COLUMNS,
            f"if({FAULT} IS NULL, nvl2(logit, 'ok', 'no_score'), 'misfit') AS status",
            *(f"if({FAULT} IS NULL, {column}, NULL) AS {column}" for column in SCORES),
        )
        save_table_and_report(scored_df, staging_folder, kept="record_no IS NOT NULL")

    publish(
        spark,
        output_folder,
        write,
        {"model": get_export_identity(spark, model_folder), "input": files.identity},
    )
    return load_table(spark, output_folder)
