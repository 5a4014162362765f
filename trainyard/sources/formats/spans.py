"""Convert between Arrow binary arrays and offsets into a contiguous byte buffer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array of the slices between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges into a binary array. Ranges must be ascending and non-overlapping."""
    boundaries = np.append(np.column_stack([starts, ends]), len(data))
    return cut(data, boundaries).take(np.arange(len(starts)) * 2)


def layout(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a ``large_binary`` array; the inverse of ``cut``."""
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_fixed_width_bytes(values: np.ndarray) -> pa.Array:
    """Return a binary array of each number's raw in-memory bytes."""
    return cut(values.view(np.uint8), np.arange(len(values) + 1) * values.itemsize)


def join(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate the parts element-wise. A row is null if any of its parts is null."""
    parts = [
        pa.scalar(p, pa.large_binary()) if isinstance(p, bytes) else p
        for p in (*parts, b"")
    ]
    return pc.binary_join_element_wise(*parts)
