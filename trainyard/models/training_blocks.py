"""Partition training rows into one block per shard and averaging period of a pass.

Rows are assigned to blocks by content hash, and duplicates are distributed round-robin over the
following blocks. A restarted run therefore gets the same blocks regardless of input order or
partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, xxhash64

from trainyard.execution import materialize
from trainyard.functions.syntax import quote
from trainyard.models.inputs import ModelInputs

_COLUMNS = "shard int, matrix binary, period int"
# Target a block size this many standard deviations below the row limit, so that no block reaches it.
_HEADROOM = 8


@dataclass(frozen=True)
class TrainingBlocks:
    """Partitioned training data.

    The ``matrix`` column holds each block's slots, dense inputs and labels as sorted rows of doubles.
    """

    blocks: DataFrame
    shards: int
    periods: int
    rows: int
    checksum: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        inputs: ModelInputs,
        shards: int,
        parts: int,
        max_rows: int,
        folder: str,
    ) -> TrainingBlocks:
        """Partition ``df`` into blocks and write them to ``folder``.

        The number of periods is a multiple of ``parts``, large enough to keep blocks within ``max_rows``.
        """
        exprs = [*inputs.slots(), *map(quote, inputs.dense), inputs.checked_label()]
        columns = [f"_{i}" for i in range(len(exprs))]
        numeric_df = df.where(inputs.is_trainable()).selectExpr(
            *(f"double({sql})" for sql in exprs)
        )
        distinct_df = (
            numeric_df.toDF(*columns).groupBy(*columns).agg(count("*").alias("copies"))
        )
        distinct_df = materialize(distinct_df.withColumn("hash", xxhash64(*columns)))
        num_rows, checksum = distinct_df.selectExpr(
            "sum(copies)", "bit_xor(xxhash64(hash, copies))"
        ).first()

        target_block_rows = (
            math.sqrt(max_rows + _HEADROOM**2 / 4) - _HEADROOM / 2
        ) ** 2
        num_periods = parts * math.ceil(
            (num_rows or 1) / (shards * parts * target_block_rows)
        )
        num_blocks = shards * num_periods
        (
            distinct_df.withColumn(
                "copy", expr(f"explode(sequence(0, least(copies, {num_blocks}) - 1))")
            )
            .selectExpr(
                *columns,
                f"(pmod(hash, {num_blocks}) + copy) % {num_blocks} AS cell",
                f"(copies - copy - 1) DIV {num_blocks} + 1 AS copies",
            )
            .groupBy("cell")
            .applyInArrow(
                lambda block: _pack_block(block, columns, num_periods), _COLUMNS
            )
            .write.partitionBy("period")
            .parquet(folder)
        )
        blocks_df = df.sparkSession.read.schema(_COLUMNS).parquet(folder)
        return cls(
            blocks_df, shards, num_periods, num_rows or 0, f"{num_rows} {checksum}"
        )

    def of_period(self, period: int) -> DataFrame:
        """Return a period's blocks, one per partition. Partition pruning skips all other periods."""
        return self.blocks.where(col("period") == period).repartitionById(
            self.shards, "shard"
        )


def _pack_block(block: pa.Table, columns: list[str], num_periods: int) -> pa.Table:
    block = block.sort_by([(name, "ascending") for name in columns])
    matrix = np.column_stack([block[name].to_numpy() for name in columns])
    shard, period = np.divmod(block["cell"][:1].to_numpy(), num_periods)
    return pa.table(
        {
            "shard": shard.astype(np.int32),
            "matrix": [matrix.repeat(block["copies"].to_numpy(), axis=0).tobytes()],
            "period": period.astype(np.int32),
        }
    )
