"""Serialize training rows as NumPy matrices to avoid row-by-row conversion on every pass."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trainyard.execution import materialize


def pack_rows(numeric_df: DataFrame) -> DataFrame:
    """Materialize non-null columns of one type as one matrix per Arrow batch, preserving partitions."""
    return materialize(numeric_df.mapInArrow(_pack_batches, "matrix binary"))


def unpack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize a partition's packed rows into matrices."""
    for batch in batches:
        for serialized in batch["matrix"]:
            yield np.load(io.BytesIO(serialized.as_py()))


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer = io.BytesIO()
        np.save(
            buffer, np.column_stack([column.to_numpy() for column in batch.columns])
        )
        yield pa.record_batch({"matrix": [buffer.getvalue()]})
