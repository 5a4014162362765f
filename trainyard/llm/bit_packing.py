"""Shard file format for the token store: bit-packed token ids in independently readable blocks.

All numbers are little-endian. A file contains, in order:

- data blocks: byte-aligned, starting with the least significant bit of the first id;
- block index, plus an end sentinel: byte offset, position of the first id, and CRC-32;
- document index, plus an end sentinel: position of the first id, key, and key validity flag;
- footer: bits per id, block count, document count, and magic bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

_MAGIC = b"TYIDS\x00\x00\x01"
_FOOTER_FORMAT = "<QQQ8s"
_BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("start", "<i8"), ("crc", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("start", "<i8"), ("key", "<i8"), ("has_key", "?")])

# A group of eight ids is byte-aligned at any bit width, so each lane has a fixed byte offset and shift.
_LANES = 8


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width for ids below ``vocabulary_size``."""
    if not 0 < vocabulary_size <= 1 << 32:
        raise ValueError("a vocabulary has between 1 and 2**32 ids")
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, bits: int) -> bytes:
    if int(ids.max(initial=0)) >> bits:
        raise ValueError(f"id {ids.max()} does not fit into {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _LANES)).reshape(-1, _LANES)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(packed: bytes, count: int, bits: int) -> np.ndarray:
    n_groups = -(-count // _LANES)
    padded = packed.ljust((n_groups + 1) * bits + 8, b"\0")
    ids = np.empty((n_groups, _LANES), np.uint32)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(n_groups, "<u8", padded, offset=byte_offset, strides=bits)
        ids[:, lane] = (words >> shift) & ((1 << bits) - 1)
    return ids.reshape(-1)[:count]


class ShardWriter:
    """Streams documents into a shard, keeping only the block and document indexes in memory."""

    def __init__(self, stream: pa.NativeFile, bits: int, block_ids: int):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._blocks: list[tuple[int, int, int]] = []
        self._documents: list[np.ndarray] = []
        self._bytes = self.n_tokens = self.n_documents = 0

    def add(self, keys: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Append documents whose token ids are delimited by consecutive ``offsets``."""
        index_entries = np.empty(len(keys), _DOCUMENT_DTYPE)
        index_entries["start"] = self.n_tokens + offsets[:-1]
        index_entries["key"] = keys.fill_null(0).to_numpy()
        index_entries["has_key"] = keys.is_valid().to_numpy(zero_copy_only=False)
        self._documents.append(index_entries)
        for start in range(0, len(ids), self._block_ids):
            block = pack(ids[start : start + self._block_ids], self._bits)
            self._blocks.append((self._bytes, self.n_tokens + start, zlib.crc32(block)))
            self._bytes += self._stream.write(block)
        self.n_tokens += len(ids)
        self.n_documents += len(keys)

    def finish(self) -> None:
        block_index = np.array(
            [*self._blocks, (self._bytes, self.n_tokens, 0)], _BLOCK_DTYPE
        )
        for index in (
            block_index,
            *self._documents,
            np.array([(self.n_tokens, 0, False)], _DOCUMENT_DTYPE),
        ):
            self._stream.write(index.tobytes())
        self._stream.write(
            struct.pack(
                _FOOTER_FORMAT, self._bits, len(self._blocks), self.n_documents, _MAGIC
            )
        )


class ShardReader:
    """Provides random access to a shard's token ids. Raises ``ValueError`` if the file is corrupt."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_bytes = struct.calcsize(_FOOTER_FORMAT)
        footer = file.read_at(footer_bytes, max(file.size() - footer_bytes, 0))
        if len(footer) < footer_bytes or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        self.bits, n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        self._document_bytes = (n_documents + 1) * _DOCUMENT_DTYPE.itemsize
        self._documents_at = file.size() - footer_bytes - self._document_bytes
        block_bytes = (n_blocks + 1) * _BLOCK_DTYPE.itemsize
        self._blocks = np.frombuffer(
            file.read_at(block_bytes, self._documents_at - block_bytes), _BLOCK_DTYPE
        )

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document keys and the offsets that delimit their token ids."""
        index = np.frombuffer(
            self._file.read_at(self._document_bytes, self._documents_at),
            _DOCUMENT_DTYPE,
        )
        return (
            pa.array(index["key"][:-1].copy(), mask=~index["has_key"][:-1]),
            index["start"].copy(),
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        starts = self._blocks["start"]
        start, stop = max(start, 0), min(stop, starts[-1])
        if start >= stop:
            return np.empty(0, np.uint32)
        first_block = np.searchsorted(starts, start, "right") - 1
        end_block = np.searchsorted(starts, stop)
        offsets = self._blocks["offset"] - self._blocks["offset"][first_block]
        data = self._file.read_at(
            int(offsets[end_block]), int(self._blocks["offset"][first_block])
        )
        unpacked = []
        for i in range(first_block, end_block):
            block = data[offsets[i] : offsets[i + 1]]
            if zlib.crc32(block) != self._blocks["crc"][i]:
                raise ValueError(f"block {i} of a token shard is damaged")
            unpacked.append(unpack(block, int(starts[i + 1] - starts[i]), self.bits))
        return np.concatenate(unpacked)[
            start - starts[first_block] : stop - starts[first_block]
        ]
