"""Helpers for processing Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20
_BATCH_ROWS = 512


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` to bound memory usage, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = find_run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes)
    for start, stop in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, stop)
        # Workers are reused across tasks and would otherwise retain unused memory in Arrow's pool.
        pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` of text in ``text_col``."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[text_col], max_bytes):
            yield batch[row_slice]


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield the texts as Python strings, converting one slice at a time. Nulls become empty strings."""
    for row_slice in iter_text_slices(texts):
        yield from texts[row_slice].fill_null("").to_pylist()


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Stream the rows of each partition through a generator, transferring them in small Arrow batches."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_ROWS):
                yield from batch.slice(start, _BATCH_ROWS).to_pylist()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_chars = [], 0
        for row in func(iter_rows(batches)):
            buffered_rows.append(row)
            buffered_chars += sum(
                len(value) for value in row.values() if isinstance(value, str)
            )
            if len(buffered_rows) >= _BATCH_ROWS or buffered_chars >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_chars = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
