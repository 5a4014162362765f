"""Vectorized CRC32C over many byte ranges. Spark's ``crc32`` uses a different polynomial.

CRCs are linear, so each range is split into blocks and all block CRCs in a batch are computed
together. Each is then advanced by its distance from the end of its range and combined with XOR.
"""

from __future__ import annotations

import numpy as np

from trainyard.sources.formats.spans import lengths_to_offsets

# The reflected Castagnoli polynomial, and the offset that TFRecord adds to a rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_OFFSET = 0xA282EAD8

_BLOCK = 64
# Row n is a mask that selects the last n bytes of a block.
_TRAILING_BYTE_MASKS = np.tri(_BLOCK, k=-1, dtype=np.uint8)[:, ::-1].copy()


def _build_byte_step_table() -> np.ndarray:
    """Build the table that advances a CRC register by one zero byte, indexed by byte position and value."""
    table = np.arange(256, dtype="<u4") << np.arange(0, 32, 8, dtype="<u4")[:, None]
    for _ in range(8):
        table = (table >> 1) ^ ((table & 1) * _POLYNOMIAL)
    return table


def _advance(registers: np.ndarray, step_table: np.ndarray) -> np.ndarray:
    """Advance CRC registers by the number of zero bytes that ``step_table`` represents.

    Applying a table to itself doubles its step size.
    """
    b0, b1, b2, b3 = registers.view(np.uint8).reshape(-1, 4).T
    advanced = (
        step_table[0].take(b0)
        ^ step_table[1].take(b1)
        ^ step_table[2].take(b2)
        ^ step_table[3].take(b3)
    )
    return advanced.reshape(registers.shape)


def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word and block step tables, and the initial CRC advanced by 0 to 63 bytes."""
    step_tables = {1: _build_byte_step_table()}
    initial_crcs = np.array([0xFFFFFFFF], "<u4")
    while len(initial_crcs) < _BLOCK:
        step_table = step_tables[len(initial_crcs)]
        initial_crcs = np.append(initial_crcs, _advance(initial_crcs, step_table))
        step_tables[len(initial_crcs)] = _advance(step_table, step_table)
    return step_tables[4], step_tables[_BLOCK], initial_crcs


_WORD_STEP, _BLOCK_STEP, _START = _build_lookup_tables()


def crc32c(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the CRC32C checksum of each ``data[start:end]`` range."""
    num_full_blocks, leading_bytes = np.divmod(ends - starts, _BLOCK)
    offsets = lengths_to_offsets(num_full_blocks + 1)
    first_block_idx = offsets[:-1]
    blocks_to_end = np.repeat(offsets[1:] - 1, num_full_blocks + 1) - np.arange(
        offsets[-1]
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (_BLOCK, 0)), _BLOCK
    )
    blocks = windows[np.repeat(ends, num_full_blocks + 1) - blocks_to_end * _BLOCK]
    blocks[first_block_idx] *= _TRAILING_BYTE_MASKS[leading_bytes]

    crcs = np.zeros(len(blocks), "<u4")
    low_table, high_table = (
        _WORD_STEP[1::2, :, None] ^ _WORD_STEP[::2, None, :]
    ).reshape(2, -1)
    for word in blocks.view("<u4").T.copy():
        crcs ^= word
        halfwords = crcs.view("<u2")
        crcs = low_table.take(halfwords[::2], mode="wrap") ^ high_table.take(
            halfwords[1::2], mode="wrap"
        )
    crcs[first_block_idx] ^= _START[leading_bytes]

    step_table = _BLOCK_STEP
    for bit in range(int(num_full_blocks.max(initial=0)).bit_length()):
        to_advance = np.flatnonzero(blocks_to_end & (1 << bit) != 0)
        crcs[to_advance] = _advance(crcs[to_advance], step_table)
        step_table = _advance(step_table, step_table)
    return ~np.bitwise_xor.reduceat(crcs, first_block_idx)


def masked_crc32c(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the masked CRC32C checksums stored in TFRecord files."""
    crcs = crc32c(data, starts, ends)
    return ((crcs >> 15) | (crcs << 17)) + _MASK_OFFSET
