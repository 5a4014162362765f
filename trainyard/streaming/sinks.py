"""Idempotent sinks that commit each micro-batch exactly once, even if Spark replays it after a restart."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from trainyard.execution import collect_small, materialize
from trainyard.operators.joins import join_null_safe
from trainyard.session import get_shuffle_partitions
from trainyard.sources import files
from trainyard.sources.publish import (
    COMMIT_MARKER,
    append_once,
    is_append_committed,
    is_published,
    publish,
)
from trainyard.sources.tables import write_table_schema, load_table

SNAPSHOTS_TO_RETAIN = 3

_SNAPSHOT_PREFIX = "snapshot-"
_EMPTY = "empty"
_PARTITION_COLUMN = "_part"

# Maps each table partition to the snapshot that contains its current rows.
_PartitionMap = dict[str, str]


def append_files(
    stream_df: DataFrame,
    folder: str,
    write: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Append the completed ``part*`` files from ``write(batch_df, staging_folder)`` to ``folder``.

    Without a trigger ``interval`` such as '1 minute', the query processes all available data and stops.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"part-b{batch_id:08d}"
        if is_append_committed(batch_df.sparkSession, folder, batch_name):
            _drain_replayed_batch(batch_df)
        append_once(
            batch_df.sparkSession,
            folder,
            batch_name,
            lambda staging_folder: write(batch_df, staging_folder),
        )

    return _start(stream_df, "append", folder, append_batch, interval)


def upsert_aggregates(
    aggregates_df: DataFrame,
    keys: Sequence[str],
    period_col: str | None,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation into the table in ``folder``, with one row per ``keys``.

    The table is partitioned by a hash of ``period_col``, such as a date. Each micro-batch rewrites
    only the affected partitions and commits them as a snapshot that references the unchanged ones,
    so ``read_latest_snapshot`` never sees a partial update. Snapshots created by this run are deleted
    once none of the last ``SNAPSHOTS_TO_RETAIN`` snapshots references them.
    """
    spark = aggregates_df.sparkSession
    created_snapshots = {}
    recent_manifests: deque[_PartitionMap] = deque(
        [_get_latest_partitions(spark, folder)], SNAPSHOTS_TO_RETAIN
    )
    partition_expr = xxhash64(period_col or lit(0))

    def write_snapshot(
        updates_df: DataFrame, name: str, staging_folder: str
    ) -> _PartitionMap:
        if manifest := recent_manifests[-1]:
            updates_df = materialize(updates_df)
            period_hashes = collect_small(
                updates_df.select(partition_expr).distinct(), "periods"
            )
            affected_partitions = manifest.keys() & {
                f"{_PARTITION_COLUMN}={value}" for (value,) in period_hashes
            }
            existing_df = _read_partitions(
                updates_df.sparkSession,
                folder,
                {p: manifest[p] for p in affected_partitions},
            )
            updates_df = updates_df.unionByName(
                join_null_safe(existing_df, updates_df.select(*keys), keys, "left_anti")
            )
        partitioned_df = updates_df.withColumn(
            _PARTITION_COLUMN, partition_expr
        ).repartition(get_shuffle_partitions(spark), _PARTITION_COLUMN)
        partitioned_df.write.parquet(staging_folder, "append", _PARTITION_COLUMN)
        return manifest | {
            p: name
            for p in files.children(spark, staging_folder)
            if p.startswith(_PARTITION_COLUMN)
        }

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        name = f"{_SNAPSHOT_PREFIX}{batch_id:010d}"
        if is_published(spark, f"{folder}/{name}"):
            _drain_replayed_batch(updates_df)
            return
        created_snapshots[name] = files.NewFolder(spark, f"{folder}/{name}")
        recent_manifests.append(
            publish(
                spark,
                f"{folder}/{name}",
                lambda staging_folder: write_snapshot(updates_df, name, staging_folder),
            )
        )
        referenced_snapshots = {name}.union(
            *(manifest.values() for manifest in recent_manifests)
        )
        for expired_snapshot in created_snapshots.keys() - referenced_snapshots:
            created_snapshots.pop(expired_snapshot).remove()

    publish(
        spark,
        f"{folder}/{_EMPTY}",
        lambda staging_folder: write_table_schema(aggregates_df, staging_folder),
    )
    return _start(aggregates_df, "update", folder, upsert_batch, interval)


def read_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot of a table written by ``upsert_aggregates``."""
    return _read_partitions(spark, folder, _get_latest_partitions(spark, folder))


def _get_latest_partitions(spark: SparkSession, folder: str) -> _PartitionMap:
    snapshots = [
        name
        for name in files.children(spark, folder)
        if name.startswith(_SNAPSHOT_PREFIX)
    ]
    return (
        files.read_json(spark, f"{folder}/{max(snapshots)}/{COMMIT_MARKER}")["result"]
        if snapshots
        else {}
    )


def _read_partitions(
    spark: SparkSession, folder: str, manifest: _PartitionMap
) -> DataFrame:
    empty_df = load_table(spark, f"{folder}/{_EMPTY}")
    paths = [
        f"{folder}/{snapshot}/{partition}" for partition, snapshot in manifest.items()
    ]
    return spark.read.schema(empty_df.schema).parquet(*paths) if paths else empty_df


def _drain_replayed_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink, since Spark commits its state only if it is fully consumed."""
    batch_df.write.format("noop").mode("append").save()


def _start(
    stream_df: DataFrame,
    output_mode: str,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        # Batch IDs are scoped to a checkpoint, so store the checkpoint with the output.
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
