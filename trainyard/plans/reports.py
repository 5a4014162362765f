"""Reports of rejected records and files, stored in the ``_rejected`` Parquet table of a job's output."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from trainyard.execution import run_concurrently
from trainyard.sources import files
from trainyard.sources.example_reader import FAULT, FAULTY_FEATURE, ORIGIN_COLUMNS
from trainyard.sources.example_writer import SideTable, write_shards, write_split_shards
from trainyard.sources.publish import publish
from trainyard.sources.tables import write_table_schema, load_table, save_table

REJECTED = "_rejected"
REPORT_COLUMNS = (*ORIGIN_COLUMNS, FAULT, FAULTY_FEATURE)

_log = logging.getLogger(__name__)


def save_table_and_report(
    df: DataFrame,
    staging_folder: str,
    partition_by: Sequence[str] = (),
    kept: str = f"{FAULT} IS NULL",
) -> None:
    """Write rows matching ``kept`` to a table and invalid rows to its rejection report, in one pass.

    ``df`` must contain the ``REPORT_COLUMNS``, and ``staging_folder`` must be empty. Both tables are
    partitions of a single write, and each partition folder is then renamed to its destination.
    """
    spark = df.sparkSession
    routing_expr = f"if({FAULT} IS NULL, array('kept'), if({kept}, array('kept', 'report'), array('report')))"
    with files.work_folder(spark, posixpath.dirname(staging_folder)) as temp_folder:
        routed_df = df.withColumn("_table", expr(f"explode({routing_expr})"))
        routed_df.write.partitionBy("_table", *partition_by).parquet(
            f"{temp_folder}/both"
        )
        for table, target in (
            ("kept", staging_folder),
            ("report", f"{staging_folder}/{REJECTED}"),
        ):
            if files.exists(spark, f"{temp_folder}/both/_table={table}"):
                files.rename(spark, f"{temp_folder}/both/_table={table}", target)
    write_table_schema(df.drop(FAULT, FAULTY_FEATURE), staging_folder)
    _finalize_report(df, staging_folder)


def write_shards_and_report(
    df: DataFrame, staging_folder: str, splits: Sequence[str] = ()
) -> None:
    """Write valid rows to example files and invalid rows to the rejection report, in one pass.

    ``REPORT_COLUMNS`` are not written as features. If ``splits`` is given, each split gets its own folder.
    """
    report = SideTable(
        when(col(FAULT).isNotNull(), struct(*REPORT_COLUMNS)),
        f"{staging_folder}/{REJECTED}",
    )
    if splits:
        write_split_shards(
            df, staging_folder, splits, skip=REPORT_COLUMNS, aside=report
        )
    else:
        write_shards(df, staging_folder, skip=REPORT_COLUMNS, aside=report)
    _finalize_report(df, staging_folder)


def write_with_rejected_report(
    write: Callable[[], object], rejected: DataFrame, folder: str
) -> None:
    """Write a multi-pass job's output and its rejection report concurrently."""
    run_concurrently(
        rejected.sparkSession, write, lambda: save_rejected(rejected, folder)
    )


def save_rejected(rejected: DataFrame, output_folder: str) -> None:
    # Rebalance to avoid many small files, since nearly every partition has a few rejected rows.
    save_table(rejected.hint("rebalance"), f"{output_folder}/{REJECTED}")
    _log_rejected_count(rejected.sparkSession, output_folder)


def initialize_report(df: DataFrame, output_folder: str) -> None:
    """Write the report schema so the report is readable even before any rejected rows are appended."""
    write_table_schema(df.select(*REPORT_COLUMNS), f"{output_folder}/{REJECTED}")


def load_rejected(spark: SparkSession, output_folder: str) -> DataFrame:
    report = load_table(spark, f"{output_folder}/{REJECTED}")
    return report.withColumnsRenamed({FAULT: "fault", FAULTY_FEATURE: "feature"})


def publish_report(rejected: DataFrame, folder: str, **settings: object) -> None:
    """Publish a folder containing only a rejection report."""
    publish(
        rejected.sparkSession,
        folder,
        lambda staging_folder: save_rejected(rejected, staging_folder),
        settings,
    )


def _finalize_report(df: DataFrame, staging_folder: str) -> None:
    initialize_report(df, staging_folder)
    _log_rejected_count(df.sparkSession, staging_folder)


def _log_rejected_count(spark: SparkSession, output_folder: str) -> None:
    if _log.isEnabledFor(logging.INFO):
        count = load_rejected(spark, output_folder).count()
        _log.info("%d damaged files or unfit records are listed in %s", count, REJECTED)
