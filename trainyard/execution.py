"""Helpers for safely checkpointing, repartitioning and broadcasting DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length, struct

from trainyard.session import get_shared_folder
from trainyard.sources.files import NewFolder

SMALL_TABLE_ROWS = 100_000
BROADCAST_BYTES = 32 << 20


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss.

    With ``free_shuffles``, upstream shuffle files are removed immediately instead of at a later
    garbage collection. A job with many large steps then needs disk space for only one at a time.
    """
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if free_shuffles:
        df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df


def stage(df: DataFrame, parent_folder: str | None = None) -> DataFrame:
    """Stage ``df`` as Parquet, which is smaller than a checkpoint and supports pruning and pushdown.

    The table is written to a new folder under ``parent_folder`` (the shared folder by default).
    The new folder is removed on exit.
    """
    spark = df.sparkSession
    folder = NewFolder(
        spark, f"{parent_folder or get_shared_folder(spark)}/staged-{uuid.uuid4().hex}"
    )
    df.write.parquet(folder.path, compression="zstd")
    folder.remove_at_exit()
    return spark.read.schema(df.schema).parquet(folder.path)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it has too few partitions to use the cores.

    Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism)


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Materialize the aggregated side of a join and add a broadcast hint if it is small enough.

    Its size is measured on the executors. Larger tables fall back to a shuffle join, where
    adaptive query execution splits skewed partitions.
    """
    df = materialize(df)
    head_df = df.coalesce(1).limit(max_rows + 1)
    n_rows, n_bytes = head_df.agg(
        count("*"), F.sum(octet_length(struct("*").cast("string")))
    ).first()
    return (
        broadcast(df)
        if n_rows <= max_rows and (n_bytes or 0) <= BROADCAST_BYTES
        else df
    )


def collect_small(
    df: DataFrame, description: str, max_rows: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a metadata table to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
