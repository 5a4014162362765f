"""Spark session setup and shared storage for intermediate data."""

from __future__ import annotations

import logging
import math
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from trainyard.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_log = logging.getLogger(__name__)


def build_session(
    app_name: str = "trainyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. No job depends on these defaults, so any session works."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            # Let Spark clean up checkpoints that are no longer referenced by any DataFrame.
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # A single profiling or model job generates more classes than the default codegen cache holds.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Recording the call site of every Column triples the time it takes to build a plan.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITIONS_SETTING))


def estimate_partition_count(spark: SparkSession, size_bytes: int) -> int:
    """Estimate the shuffle partition count for ``size_bytes`` from the AQE partition size settings."""

    def count_partitions(size_setting: str) -> int:
        java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
        return math.ceil(
            size_bytes
            / java_utils.byteStringAsBytes(
                spark.conf.get(f"spark.sql.adaptive.{size_setting}")
            )
        )

    coalesced_count = min(
        count_partitions("coalescePartitions.minPartitionSize"),
        get_shuffle_partitions(spark),
    )
    return max(count_partitions("advisoryPartitionSizeInBytes"), coalesced_count, 1)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="trainyard-")
        _log.warning(
            "%s is not set, so intermediate data is left in %s",
            SHARED_FOLDER_SETTING,
            folder,
        )
    # Spark reads this setting only at session startup, so apply later changes explicitly.
    if not (checkpoint_dir or "").startswith(files.qualify(spark, folder)):
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
