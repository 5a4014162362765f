"""Hashes that any SQL engine can reproduce."""

from __future__ import annotations

import math

_HASH_SPACE_SIZE = 16**13


def md5_to_int(key: str) -> str:
    """Convert the first 13 hex digits of the key string's MD5 to an integer (52 bits, exact as a double)."""
    return f"bigint(conv(substring(md5(string({key})), 1, 13), 16, 10))"


def selection_chance(key: str) -> str:
    """Hash ``key`` to a deterministic fraction in [0, 1), or null for a null key."""
    return f"({md5_to_int(key)} / {_HASH_SPACE_SIZE}D)"


def hash_fraction_below(key: str, threshold: float) -> str:
    """Check ``selection_chance(key) < threshold`` by comparing hex strings, which is four times as fast."""
    hash_cutoff = max(math.ceil(threshold * _HASH_SPACE_SIZE), 0)
    if hash_cutoff >= _HASH_SPACE_SIZE:
        return f"nvl2({key}, true, NULL)"
    return f"(md5(string({key})) < '{hash_cutoff:013x}')"
