"""FarmHash Fingerprint64, used by several SQL warehouses to hash keys.

Implemented as an Arrow UDF because Spark has no built-in equivalent and ANSI mode rejects the
integer overflow that the hash relies on. Hashing is vectorized over matrices of equal-length keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The three multipliers and the seed of the published algorithm.
_K0 = 0xC3A5C85C97CB3127
_K1 = 0xB492B66FBE98F273
_K2 = 0x9AE16A3B2F90404F
_SEED = 81


def farm_fingerprint(key: Column) -> Column:
    """Return a Column with the signed fingerprint of the key's UTF-8 string, or null for a null key."""
    return arrow_udf(_fingerprint_batch, "bigint")(key.cast("string").cast("binary"))


def _fingerprint_batch(keys: pa.Array) -> pa.Array:
    lengths = pc.binary_length(keys).fill_null(-1).to_numpy()
    hashes = np.full(len(keys), _K2, np.uint64)
    for length in np.unique(lengths[lengths > 0]).tolist():
        indices = np.flatnonzero(lengths == length)
        data = np.frombuffer(
            keys.take(indices).buffers()[2], np.uint8, len(indices) * length
        )
        hashes[indices] = (_hash_short if length <= 64 else _hash_long)(
            data.reshape(-1, length)
        )
    return pa.array(hashes.view(np.int64), mask=lengths < 0)


def _read_word(keys: np.ndarray, offset: int, width: int = 8) -> np.ndarray:
    """Read a little-endian integer at byte ``offset`` of each key; negative offsets count from the end."""
    return (
        keys[:, offset:][:, :width].copy().view(f"<u{width}").ravel().astype(np.uint64)
    )


def _rotate(value, bits):
    return (value >> bits) | (value << (64 - bits))


def _shift_mix(value):
    return value ^ (value >> 47)


def _hash_len_16(first, second, mul):
    return _shift_mix((second ^ _shift_mix((first ^ second) * mul)) * mul) * mul


def _hash_short(keys: np.ndarray) -> np.ndarray:
    length = keys.shape[1]
    mul = _K2 + 2 * length
    if length < 4:
        first_and_middle = _read_word(keys, 0, 1) + (
            _read_word(keys, length // 2, 1) << 8
        )
        return (
            _shift_mix(
                first_and_middle * _K2 ^ (length + (_read_word(keys, -1, 1) << 2)) * _K0
            )
            * _K2
        )
    if length < 8:
        return _hash_len_16(
            length + (_read_word(keys, 0, 4) << 3), _read_word(keys, -4, 4), mul
        )
    if length <= 16:
        a = _read_word(keys, 0) + _K2
        b = _read_word(keys, -8)
        return _hash_len_16(_rotate(b, 37) * mul + a, (_rotate(a, 25) + b) * mul, mul)

    def mix_words(a, b, c, d, salt):
        carry = _rotate(a + b, 43) + _rotate(c, 30) + d
        return carry, _hash_len_16(carry, a + _rotate(b + salt, 18) + c, mul)

    head = _read_word(keys, 0) * (_K1 if length <= 32 else _K2)
    carry, mixed = mix_words(
        head,
        _read_word(keys, 8),
        _read_word(keys, -8) * mul,
        _read_word(keys, -16) * _K2,
        _K2,
    )
    if length <= 32:
        return mixed
    tail = (carry + _read_word(keys, -32)) * mul, (mixed + _read_word(keys, -24)) * mul
    return mix_words(_read_word(keys, 16) * mul, _read_word(keys, 24), *tail, head)[1]


def _hash_long(keys: np.ndarray) -> np.ndarray:
    def weak_hash_len_32(words, a, b):
        a = a + words[0]
        total = a + words[1] + words[2]
        return total + words[3], _rotate(b + a + words[3], 21) + _rotate(total, 44) + a

    length = keys.shape[1]
    v0 = v1 = w0 = w1 = np.zeros(len(keys), np.uint64)
    x = (v0 + _SEED) * _K2 + _read_word(keys, 0)
    y = (v0 + _SEED) * _K1 + 113
    z = _shift_mix(y * _K2 + 113) * _K2
    mul, weight = _K1, 1
    for start in [*range(0, length - 64, 64), -64]:
        if start < 0:
            mul, weight = _K1 + ((z & 0xFF) << 1), 9
            w0 = w0 + (length - 1) % 64
            v0 = v0 + w0
            w0 = w0 + v0
        words = [_read_word(keys, start + offset) for offset in range(0, 64, 8)]
        x = _rotate(x + y + v0 + words[1], 37) * mul ^ w1 * weight
        y = _rotate(y + v1 + words[6], 42) * mul + v0 * weight + words[5]
        z = _rotate(z + w0, 33) * mul
        v0, v1 = weak_hash_len_32(words[:4], v1 * mul, x + w0)
        w0, w1 = weak_hash_len_32(words[4:], z + w1, y + words[2])
        x, z = z, x
    return _hash_len_16(
        _hash_len_16(v0, w0, mul) + _shift_mix(y) * _K0 + z,
        _hash_len_16(v1, w1, mul) + x,
        mul,
    )
