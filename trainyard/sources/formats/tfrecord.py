"""Gzip TFRecord framing: length (8 bytes), length checksum (4), payload, payload checksum (4)."""

from __future__ import annotations

import gzip
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from trainyard.sources.formats import spans
from trainyard.sources.formats.checksum import masked_crc32c

SUFFIX = ".tfrecord.gz"

BAD_GZIP = "bad_gzip"
TRUNCATED = "truncated"
BAD_CHECKSUM = "bad_checksum"
BAD_RECORD = "bad_record"

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
HEADER_BYTES = LENGTH_BYTES + CHECKSUM_BYTES


class RecordChunk(NamedTuple):
    """Consecutive complete records from a file. Only the last chunk can have ``fault`` set."""

    data: bytes
    record_sizes: list[int]
    last: bool
    fault: str | None = None


def compute_checksums(values: pa.Array) -> np.ndarray:
    data, offsets = spans.layout(values)
    return masked_crc32c(data, offsets[:-1], offsets[1:])


def frame(payloads: pa.Array) -> pa.Array:
    """Frame each payload as a TFRecord by adding its length and checksums."""
    lengths = spans.to_fixed_width_bytes(np.diff(spans.layout(payloads)[1]))
    length_crcs, payload_crcs = (
        spans.to_fixed_width_bytes(compute_checksums(p)) for p in (lengths, payloads)
    )
    return spans.join(lengths, length_crcs, payloads, payload_crcs)


def verify_checksums(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each byte range matches the checksum stored immediately after it."""
    stored_crcs = data[ends[:, None] + np.arange(CHECKSUM_BYTES)].view("<u4").ravel()
    return stored_crcs == masked_crc32c(data, starts, ends)


def read_pieces(stream: BinaryIO, piece_bytes: int) -> Iterator[RecordChunk]:
    """Decompress a file incrementally, yielding chunks of about ``piece_bytes``."""
    pending, fault = b"", None
    try:
        with gzip.GzipFile(fileobj=stream, mode="rb") as gzip_file:
            while True:
                data = pending + gzip_file.read(max(piece_bytes, len(pending)))
                sizes = _get_complete_record_sizes(data)
                consumed_bytes = sum(sizes)
                data, pending = data[:consumed_bytes], data[consumed_bytes:]
                # Avoid buffering the rest of the file as one record if the length is corrupt.
                if len(pending) >= HEADER_BYTES and not _is_header_valid(pending):
                    fault = BAD_CHECKSUM
                    while gzip_file.read(piece_bytes):
                        pass
                if not gzip_file.peek(1):
                    break
                yield RecordChunk(data, sizes, last=False)
            if gzip_file.mtime is None:
                raise EOFError("no gzip header")
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield RecordChunk(b"", [], last=True, fault=BAD_GZIP)
    else:
        yield RecordChunk(
            data, sizes, last=True, fault=fault or (TRUNCATED if pending else None)
        )


def _get_complete_record_sizes(data: bytes) -> list[int]:
    sizes, offset, total_bytes = [], 0, len(data)
    while offset + HEADER_BYTES <= total_bytes:
        size = HEADER_BYTES + struct.unpack_from("<Q", data, offset)[0] + CHECKSUM_BYTES
        offset += size
        if offset > total_bytes:
            break
        sizes.append(size)
    return sizes


def _is_header_valid(record: bytes) -> bool:
    header = np.frombuffer(record, np.uint8, HEADER_BYTES)
    return verify_checksums(header, np.array([0]), np.array([LENGTH_BYTES]))[0]
