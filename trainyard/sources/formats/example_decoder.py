"""Decode batches of Example messages into Arrow columns, one nesting level at a time.

Standard protobuf rules apply: unknown fields are skipped, repeated messages are merged, and the
last name or kind takes precedence. The deprecated group wire types are treated as malformed.
Instead of raising, the helpers flag invalid messages in place in their ``malformed`` argument.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trainyard.sources.formats import spans
from trainyard.sources.formats.example_encoder import BYTES_LIST, FLOAT_LIST, INT_LIST

# Protocol buffer wire types.
_VARINT = 0
_FIXED64 = 1
_DELIMITED = 2
_FIXED32 = 5

_MAX_VARINT_BYTES = 10
# With fewer unfinished messages than this, a vectorized step is slower than a plain loop.
_VECTORIZE_THRESHOLD = 24


class Features(NamedTuple):
    """Distinct features: name, list kind (0 if unset), list length, and one value column per kind."""

    name_id: np.ndarray
    names: list[str]
    kind: np.ndarray
    length: np.ndarray
    lists: dict[int, pa.ListArray]


class Entries(NamedTuple):
    """Pairs of a ``record`` and an index into ``features``, unique per record and name, ordered by record."""

    record: np.ndarray
    feature: np.ndarray
    features: Features

    def where(self, selection: np.ndarray) -> Entries:
        return Entries(self.record[selection], self.feature[selection], self.features)


class _Fields(NamedTuple):
    """Parsed fields in wire order. ``parent`` is the index of each field's enclosing message."""

    record: np.ndarray
    parent: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, mask: np.ndarray) -> _Fields:
        if mask.all():
            return self
        indices = np.flatnonzero(mask)
        return _Fields(*(column[indices] for column in self))

    def has(self, field_number: int, wire_type: int = _DELIMITED) -> np.ndarray:
        return self.tag == (field_number << 3 | wire_type)


def decode_examples(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[Entries, np.ndarray]:
    """Decode each ``data[start:end]`` payload. Return the entries and a mask of malformed payloads."""
    data, fields, malformed = _open(data, starts, ends)
    fields = _parse_fields(data, fields.where(fields.has(1)), malformed)
    entries = fields.where(fields.has(1))

    # Deduplicate before parsing: most entries repeat within a batch, with the same name and values.
    distinct = spans.extract_ranges(
        data, entries.start, entries.end
    ).dictionary_encode()
    record_idx = entries.record
    feature_idx = distinct.indices.to_numpy().astype(np.intp)
    data, offsets = spans.layout(distinct.dictionary)
    data, fields, malformed_entries = _open(data, offsets[:-1], offsets[1:])
    features = Features(
        *_decode_feature_names(
            data, offsets[:-1], fields.where(fields.has(1)), malformed_entries
        ),
        *_decode_value_lists(
            data, len(malformed_entries), fields.where(fields.has(2)), malformed_entries
        ),
    )
    malformed[record_idx[malformed_entries[feature_idx]]] = True

    dedup_key = record_idx * len(features.names) + features.name_id[feature_idx]
    order = np.argsort(dedup_key, kind="stable")
    latest_idx = order[_is_run_end(dedup_key[order])]
    return Entries(record_idx, feature_idx, features).where(latest_idx), malformed


def _open(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, _Fields, np.ndarray]:
    """Return the buffer padded against overruns, the messages' top-level fields, and a malformed mask."""
    data = np.pad(data, (0, 3 * _MAX_VARINT_BYTES))
    malformed = np.zeros(len(starts), bool)
    indices = np.arange(len(starts))
    messages = _Fields(indices, indices, indices, starts, ends)
    return data, _parse_fields(data, messages, malformed), malformed


def _parse_fields(
    data: np.ndarray, messages: _Fields, malformed: np.ndarray
) -> _Fields:
    """Parse the fields of all messages, reading one field per message in each vectorized step."""
    parent = np.flatnonzero(messages.start < messages.end)
    pos, limit = messages.start[parent], messages.end[parent]
    parsed = []
    while not parsed or len(parent) >= _VECTORIZE_THRESHOLD:
        tag, start = _read_varints(data, pos)
        value, next_pos = _read_varints(data, start)
        wire_type = tag & 7
        end = next_pos + np.minimum(value.view(np.uint64), len(data)).view(np.int64)
        if (wire_type == _DELIMITED).all():
            start = next_pos
        else:
            type_masks = [
                wire_type == known_type
                for known_type in (_DELIMITED, _VARINT, _FIXED32, _FIXED64)
            ]
            end = np.select(
                type_masks, [end, next_pos, start + 4, start + 8], len(data)
            )
            start = np.where(type_masks[0], next_pos, start)
        valid = (end <= limit) & (tag >= 8) & (tag < 2**32)
        if not valid.all():
            malformed[messages.record[parent[~valid]]] = True
            parent, tag, start, end, limit = (
                c[valid] for c in (parent, tag, start, end, limit)
            )
        parsed.append((parent, tag, start, end))
        has_more = end < limit
        parent, pos, limit = parent[has_more], end[has_more], limit[has_more]
    for message_idx, message_pos, message_end in zip(
        parent.tolist(), pos.tolist(), limit.tolist()
    ):
        fields, is_valid = _parse_remaining_fields(data.data, message_pos, message_end)
        malformed[messages.record[message_idx]] |= not is_valid
        parsed.append((np.full(len(fields), message_idx), *fields.T))

    columns = parsed[0]
    if len(parsed) > 1:
        columns = [np.concatenate(column) for column in zip(*parsed)]
        order = np.argsort(columns[0], kind="stable")
        columns = [column[order] for column in columns]
    return _Fields(messages.record[columns[0]], *columns)


def _parse_remaining_fields(
    data: memoryview, pos: int, limit: int
) -> tuple[np.ndarray, bool]:
    """Return the tag, start and end of one message's remaining fields, and whether all are valid."""
    fields: list[int] = []
    while pos < limit:
        tag, start = _read_varint(data, pos)
        value, next_pos = _read_varint(data, start)
        if tag & 7 == _DELIMITED:
            start, end = next_pos, next_pos + value
        else:
            end = {_VARINT: next_pos, _FIXED32: start + 4, _FIXED64: start + 8}.get(
                tag & 7, len(data)
            )
        if end > limit or not 8 <= tag < 2**32:
            break
        fields += tag, start, end
        pos = end
    return np.array(fields, np.int64).reshape(-1, 3), pos == limit


def _read_varint(data: memoryview, pos: int) -> tuple[int, int]:
    value = data[pos]
    if value < 0x80:
        return value, pos + 1
    value = 0
    for i, byte in enumerate(data[pos : pos + _MAX_VARINT_BYTES]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value % 2**64, pos + i + 1
    return 0, len(data) - 1


def _read_varints(data: np.ndarray, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the varint at each position and return the values and next positions.

    For an overlong varint, the next position is past the end of all payloads.
    """
    raw_bytes = data[pos]
    values = (raw_bytes & 0x7F).astype(np.int64)
    next_pos = pos + 1
    pending = np.flatnonzero(raw_bytes >= 0x80)
    for shift in range(7, 7 * _MAX_VARINT_BYTES, 7):
        if not len(pending):
            break
        raw_bytes = data[next_pos[pending]]
        values[pending] |= (raw_bytes & 0x7F).astype(np.int64) << shift
        next_pos[pending] += 1
        pending = pending[raw_bytes >= 0x80]
    next_pos[pending] = len(data) - 1
    return values, next_pos


def _is_run_end(values: np.ndarray) -> np.ndarray:
    """Return a mask of the last element in each run of equal values. Values must be non-negative."""
    return np.diff(values, append=-1) != 0


def _decode_feature_names(
    data: np.ndarray, entry_starts: np.ndarray, keys: _Fields, malformed: np.ndarray
) -> tuple[np.ndarray, list[str]]:
    """Return each entry's name index and the distinct names. A missing key defaults to ''."""
    keys = keys.where(_is_run_end(keys.parent))
    start = entry_starts.copy()
    end = entry_starts.copy()
    start[keys.parent], end[keys.parent] = keys.start, keys.end
    encoded = spans.extract_ranges(data, start, end).dictionary_encode()
    name_id = encoded.indices.to_numpy()
    raw_names = encoded.dictionary.to_pylist()
    names = [name.decode(errors="replace") for name in raw_names]
    invalid_utf8 = np.array(
        [name.encode() != raw for name, raw in zip(names, raw_names)], bool
    )
    malformed |= invalid_utf8[name_id]
    return name_id, names


def _decode_value_lists(
    data: np.ndarray, num_entries: int, features: _Fields, malformed: np.ndarray
) -> tuple[np.ndarray, np.ndarray, dict[int, pa.ListArray]]:
    """Return each entry's list kind (0 if unset) and list length, and one value column per kind."""
    lists = _parse_fields(data, features, malformed)
    lists = lists.where(
        lists.has(BYTES_LIST) | lists.has(FLOAT_LIST) | lists.has(INT_LIST)
    )
    entry_idx = features.parent[lists.parent]
    list_kind = lists.tag >> 3

    # Protobuf oneof semantics: a list extends the previous one if their kinds match, or else replaces it.
    is_last_list = _is_run_end(entry_idx)
    run_ends = _is_run_end(entry_idx * 4 + list_kind)
    in_last_run = is_last_list[run_ends][np.cumsum(run_ends) - run_ends]
    kind = np.zeros(num_entries, np.int8)
    kind[entry_idx[is_last_list]] = list_kind[is_last_list]

    items = _parse_fields(data, lists, malformed)
    item_kind = list_kind[items.parent]
    is_packed = items.has(1)
    total_lengths = np.zeros(num_entries, np.int64)
    columns = {}
    for target_kind, unpacked_wire_type, read_values in (
        (BYTES_LIST, _DELIMITED, _read_bytes),
        (FLOAT_LIST, _FIXED32, _read_floats),
        (INT_LIST, _VARINT, _read_ints),
    ):
        matching_items = items.where(
            (item_kind == target_kind) & (is_packed | items.has(1, unpacked_wire_type))
        )
        values, list_idx = read_values(data, matching_items, malformed)
        keep_mask = in_last_run[list_idx]
        lengths = np.bincount(entry_idx[list_idx[keep_mask]], minlength=num_entries)
        total_lengths += lengths
        columns[target_kind] = pa.ListArray.from_arrays(
            spans.lengths_to_offsets(lengths),
            values.filter(keep_mask),
            mask=pa.array(kind != target_kind),
        )
    return kind, total_lengths, columns


def _read_bytes(
    data: np.ndarray, items: _Fields, malformed: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the field values and each value's parent list index, as the float and int readers do."""
    return (
        spans.extract_ranges(data, items.start, items.end).cast(pa.binary()),
        items.parent,
    )


def _read_floats(
    data: np.ndarray, items: _Fields, malformed: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_complete = (items.end - items.start) & 3 == 0
    malformed[items.record[~is_complete]] = True
    items = items.where(is_complete)
    raw_bytes, _ = spans.layout(spans.extract_ranges(data, items.start, items.end))
    return pa.array(raw_bytes.view("<f4")), np.repeat(
        items.parent, (items.end - items.start) >> 2
    )


def _read_ints(
    data: np.ndarray, items: _Fields, malformed: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_complete = (items.start == items.end) | (data[items.end - 1] < 0x80)
    malformed[items.record[~is_complete]] = True
    items = items.where(is_complete)
    raw_bytes, offsets = spans.layout(
        spans.extract_ranges(data, items.start, items.end)
    )
    varint_offsets = np.append(0, np.flatnonzero(raw_bytes < 0x80) + 1)
    item_idx = np.repeat(np.arange(len(items.start)), np.diff(offsets))[
        varint_offsets[:-1]
    ]
    malformed[items.record[item_idx[np.diff(varint_offsets) > _MAX_VARINT_BYTES]]] = (
        True
    )
    return (
        pa.array(_read_varints(raw_bytes, varint_offsets[:-1])[0]),
        items.parent[item_idx],
    )
