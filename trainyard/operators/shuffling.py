"""Random row shuffling for output shards and training batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    pmod,
    rand,
    row_number,
)

from trainyard.execution import broadcast_if_small, materialize
from trainyard.functions.syntax import quote
from trainyard.session import get_shuffle_partitions

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_POSITION_BITS = 33
_LANES_PER_PARTITION = 4


def shuffle_rows(df: DataFrame, shards: int | None = None, seed: int = 0) -> DataFrame:
    """Repartition rows round-robin and randomise their order within each partition.

    Unlike hash partitioning, round-robin also spreads duplicate rows, and Spark keeps it
    deterministic across task retries. Without ``shards``, adaptive execution sizes the partitions.
    """
    if (
        not shards
        and df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() != "true"
    ):
        shards = get_shuffle_partitions(df.sparkSession)
    repartitioned = df.repartition(shards) if shards else df.hint("rebalance")
    return repartitioned.sortWithinPartitions(rand(seed))


def add_shard_positions(shuffled: DataFrame) -> DataFrame:
    """Add each row's ``shard`` and its ``position`` within that shard, both 0-based."""
    return shuffled.selectExpr(
        "bigint(spark_partition_id()) AS shard",
        f"monotonically_increasing_id() & {2**_POSITION_BITS - 1} AS position",
        "*",
    )


def assign_batches(
    df: DataFrame, batch_size: int = 200, epochs: int = 1, seed: int = 0
) -> DataFrame:
    """Repeat and reshuffle the rows for each ``epoch``, assigning a ``batch`` and ``position``.

    Only the last batch of an epoch may be partial, which requires a global row number. To compute
    it, rows are hashed into buckets, numbered within each bucket, and offset by the total size of
    the preceding buckets.
    """
    if batch_size < 1 or epochs < 1:
        raise ValueError("the batch size and the number of epochs must be positive")
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Materialized IDs distinguish duplicate rows and stay consistent across both branches below.
    with_ids = materialize(df.withColumn("_id", monotonically_increasing_id()))
    repeated = with_ids.selectExpr(
        "*", f"explode(sequence(0L, {epochs - 1}L)) AS epoch"
    )
    sort_hash = expr(f"xxhash64(_id, epoch, {int(seed)}L)")
    bucket = pmod(sort_hash, _LANES_PER_PARTITION * num_partitions)
    offset_window = Window.partitionBy("epoch").orderBy("_lane")
    bucket_offsets = (
        repeated.groupBy("epoch", bucket.alias("_lane"))
        .count()
        .withColumn("_start", F.sum("count").over(offset_window) - col("count"))
        .drop("count")
    )
    # Hashes do not compress, so recompute them after the shuffle instead of shuffling them.
    # A fixed partition count stops adaptive execution from coalescing more of the smaller rows into one sort.
    repartitioned = repeated.repartition(num_partitions, "epoch", bucket)
    hashed = repartitioned.select("*", sort_hash.alias("_draw"), bucket.alias("_lane"))
    bucket_window = Window.partitionBy("epoch", "_lane").orderBy("_draw", "_id")
    return (
        hashed.withColumn("_rank", row_number().over(bucket_window))
        .join(broadcast_if_small(bucket_offsets), ["epoch", "_lane"])
        .selectExpr(
            "epoch",
            f"(_start + _rank - 1) DIV {batch_size} AS batch",
            f"(_start + _rank - 1) % {batch_size} AS position",
            *map(quote, df.columns),
        )
    )
