"""Pure-Python reference encoder and decoder for gzipped TFRecord files of Example protos."""

from __future__ import annotations

import gzip
import struct
import zlib
from collections.abc import Iterator

KINDS = {1: "bytes", 2: "float", 3: "int"}


def _crc_of_byte(byte: int) -> int:
    for _ in range(8):
        byte = (byte >> 1) ^ (0x82F63B78 if byte & 1 else 0)
    return byte


_CRC_TABLE = [_crc_of_byte(byte) for byte in range(256)]


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc = _CRC_TABLE[(crc ^ byte) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    crc = crc32c(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32


def encode_varint(value: int) -> bytes:
    value %= 2**64
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, content: bytes) -> bytes:
    return encode_varint(field_number << 3 | 2) + encode_varint(len(content)) + content


def feature(kind: str, values: list | None, packed: bool = True) -> bytes:
    if values is None:
        return b""
    if kind == "bytes":
        items = (
            value.encode() if isinstance(value, str) else value for value in values
        )
        return field(1, b"".join(field(1, item) for item in items))
    field_number, tag = (2, b"\x0d") if kind == "float" else (3, b"\x08")
    items = [
        struct.pack("<f", value) if kind == "float" else encode_varint(value)
        for value in values
    ]
    if packed and items:
        return field(field_number, field(1, b"".join(items)))
    return field(field_number, b"".join(tag + item for item in items))


def example(entries: list[tuple[str, bytes]]) -> bytes:
    pairs = (field(1, name.encode()) + field(2, content) for name, content in entries)
    return field(1, b"".join(field(1, pair) for pair in pairs))


def record(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join(
        part + struct.pack("<I", masked_crc(part)) for part in (length, payload)
    )


def encode_example_file(payloads: list[bytes]) -> bytes:
    return gzip.compress(b"".join(map(record, payloads)))


def read_file(content: bytes) -> tuple[str, list[bytes]]:
    """Return the file status and the valid payloads read before the first error."""
    try:
        data = gzip.decompress(content)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return "bad_gzip", []
    payloads, offset = [], 0
    while offset < len(data):
        if offset + 12 > len(data):
            return "truncated", payloads
        length, length_crc = struct.unpack_from("<QI", data, offset)
        if length_crc != masked_crc(data[offset : offset + 8]):
            return "bad_checksum", payloads
        if offset + 16 + length > len(data):
            return "truncated", payloads
        payload = data[offset + 12 : offset + 12 + length]
        if struct.unpack_from("<I", data, offset + 12 + length)[0] != masked_crc(
            payload
        ):
            return "bad_checksum", payloads
        try:
            parse_example(payload)
        except ValueError:
            return "bad_record", payloads
        payloads.append(payload)
        offset += 16 + length
    return ("ok" if content else "bad_gzip"), payloads


def parse_example(payload: bytes) -> dict[str, tuple[str, list | None]]:
    """Return each feature's kind and values. Raise ``ValueError`` if the payload is not a valid Example."""
    features = {}
    for feature_map in _read_messages(payload, 1):
        for entry in _read_messages(feature_map, 1):
            name = [b"", *_read_messages(entry, 1)][-1].decode()
            kind, values = "none", None
            for content in _read_messages(entry, 2):
                for field_number, wire_type, items in _iter_fields(content):
                    if field_number in KINDS and wire_type == 2:
                        prev_values = values if kind == KINDS[field_number] else []
                        kind = KINDS[field_number]
                        values = prev_values + _values(KINDS[field_number], items)
            features[name] = kind, values
    return features


def _values(kind: str, data: bytes) -> list:
    values = []
    for field_number, wire_type, content in _iter_fields(data):
        if field_number != 1:
            continue
        if kind == "bytes" and wire_type == 2:
            values.append(content)
        elif kind == "float" and wire_type in (2, 5):
            if len(content) % 4:
                raise ValueError("incomplete float")
            values += struct.unpack(f"<{len(content) // 4}f", content)
        elif kind == "int" and wire_type in (0, 2):
            offset = 0
            while offset < len(content):
                value, offset = _read_varint(content, offset)
                values.append((value + 2**63) % 2**64 - 2**63)
    return values


def _read_messages(data: bytes, field_number: int) -> list[bytes]:
    return [content for *tag, content in _iter_fields(data) if tag == [field_number, 2]]


def _iter_fields(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    offset = 0
    while offset < len(data):
        tag, start = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        if not 0 < field_number < 2**29 or wire_type not in (0, 1, 2, 5):
            raise ValueError("bad tag")
        if wire_type == 2:
            length, start = _read_varint(data, start)
            offset = start + length
        elif wire_type == 0:
            offset = _read_varint(data, start)[1]
        else:
            offset = start + (8 if wire_type == 1 else 4)
        if offset > len(data):
            raise ValueError("incomplete field")
        yield field_number, wire_type, data[start:offset]


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value % 2**64, offset + index + 1
    raise ValueError("incomplete varint")
