"""Encode Arrow columns as Example messages, one column at a time.

The encoding is deterministic: entries are sorted by name, numbers are packed, varints use their
shortest form, and NaNs are canonicalized.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trainyard.sources.formats import spans

# Field number of each list kind in the Feature message.
BYTES_LIST, FLOAT_LIST, INT_LIST = 1, 2, 3


def encode_examples(columns: pa.StructArray) -> pa.Array:
    """Encode each row as an Example payload. Columns must be int64, float32, string, or lists of these."""
    sorted_columns = sorted(
        zip(columns.type.names, columns.flatten()), key=lambda pair: pair[0].encode()
    )
    return _encode_field(
        1,
        spans.join(*(_encode_entries(name, column) for name, column in sorted_columns)),
    )


def _encode_entries(name: str, column: pa.Array) -> pa.Array:
    """Encode one feature map entry per row. Scalars often repeat, so they are deduplicated first."""
    key = _encode_field(1, pa.array([name.encode()], pa.large_binary()))[0].as_py()

    def encode(values: pa.Array) -> pa.Array:
        return _encode_field(1, spans.join(key, _encode_field(2, _features(values))))

    if pa.types.is_nested(column.type):
        return encode(column)
    # Deduplicate floats by bit pattern to preserve signed zeros.
    dedup_keys = (
        column.view(pa.int32()) if pa.types.is_floating(column.type) else column
    )
    distinct = dedup_keys.dictionary_encode(null_encoding="encode")
    return encode(distinct.dictionary.view(column.type)).take(distinct.indices)


def _features(column: pa.Array) -> pa.Array:
    """Encode each row as a Feature message. Nulls become empty messages with no list set."""
    is_valid = column.is_valid()
    if pa.types.is_nested(column.type):
        values = column.flatten()
        lengths = column.value_lengths().fill_null(0)
    else:
        values = column.drop_null()
        lengths = is_valid.cast(pa.int64())

    if pa.types.is_integer(values.type):
        kind = INT_LIST
        items = _encode_varints(values.to_numpy())
    elif pa.types.is_floating(values.type):
        floats = values.to_numpy()
        kind = FLOAT_LIST
        items = spans.to_fixed_width_bytes(
            np.where(np.isnan(floats), np.float32("nan"), floats)
        )
    else:
        kind = BYTES_LIST
        items = _encode_field(1, values.cast(pa.large_binary()))

    data, offsets = spans.layout(items)
    lists = spans.cut(data, offsets[spans.lengths_to_offsets(lengths.to_numpy())])
    empty_bytes = pa.scalar(b"", pa.large_binary())
    if kind != BYTES_LIST:
        lists = pc.if_else(pc.greater(lengths, 0), _encode_field(1, lists), empty_bytes)
    return pc.if_else(is_valid, _encode_field(kind, lists), empty_bytes)


def _encode_field(field_number: int, values: pa.Array) -> pa.Array:
    """Encode each value as a length-delimited protobuf field."""
    lengths = _encode_varints(pc.binary_length(values).to_numpy())
    return spans.join(bytes([field_number << 3 | 2]), lengths, values)


def _encode_varints(values: np.ndarray) -> pa.Array:
    values = values.view(np.uint64)
    max_bits = int(values.max(initial=0)).bit_length()
    if max_bits <= 7:
        return spans.to_fixed_width_bytes(values.astype(np.uint8))
    shifted = values[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    byte_mask = shifted != 0
    byte_mask[:, 0] = True
    raw_bytes = shifted.astype(np.uint8) & 0x7F
    raw_bytes[:, :-1] |= byte_mask[:, 1:].view(np.uint8) << 7
    return spans.cut(
        raw_bytes[byte_mask], spans.lengths_to_offsets(byte_mask.sum(axis=1))
    )
