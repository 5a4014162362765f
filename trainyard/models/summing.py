"""Tree aggregation for summing per-task vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PARTIAL_SUM_SCHEMA = "part bigint, vector binary"
BYTES_PER_SUM = 128 << 20


def encode_partial_sum(part_id: int, vector: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": [part_id], "vector": [vector.astype(float).tobytes()]}
    )


def tree_sum(
    summands: DataFrame,
    num_parts: int,
    vector_size: int,
    bytes_per_sum: int = BYTES_PER_SUM,
) -> np.ndarray:
    """Sum vectors with part ids below ``num_parts`` by tree reduction. ``bytes_per_sum`` sets the fan-in."""
    fan_in = max(2, bytes_per_sum // (8 * vector_size))
    while num_parts > fan_in:
        rekeyed_df = summands.selectExpr(f"part DIV {fan_in} AS part", "vector")
        summands = rekeyed_df.groupBy("part").applyInArrow(
            _merge_partial_sums, PARTIAL_SUM_SCHEMA
        )
        num_parts = math.ceil(num_parts / fan_in)
    return np.zeros(vector_size) + _sum_vectors(summands.toArrow())


def _merge_partial_sums(summands: pa.Table) -> pa.Table:
    return pa.Table.from_batches(
        [encode_partial_sum(summands["part"][0].as_py(), _sum_vectors(summands))]
    )


def _sum_vectors(summands: pa.Table) -> np.ndarray:
    # Sort first so that the floating-point sum does not depend on task completion order.
    return sum(
        np.frombuffer(vector) for vector in sorted(summands["vector"].to_pylist())
    )
