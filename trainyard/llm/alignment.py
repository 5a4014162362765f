"""Longest common subsequence (LCS) alignment in linear space."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def lcs_positions(source: Sequence[Hashable], target: Sequence[Hashable]) -> list[int]:
    """Return the ascending positions in ``source`` of a longest common subsequence with ``target``."""
    codes = {item: code for code, item in enumerate(set(source) & set(target))}
    positions = [position for position, item in enumerate(source) if item in codes]
    if not positions:
        return []
    left = np.array([codes[source[position]] for position in positions])
    right = np.array([codes[item] for item in target if item in codes])
    return [positions[index] for index in _align(left, right, 0)]


def is_unmatched_weight_below(
    source: Sequence[tuple[Hashable, int]], target: Sequence[Hashable], limit: int
) -> bool:
    """Check whether some common subsequence leaves an unmatched weight in ``source`` below ``limit``."""
    codes = {item: code for code, item in enumerate(target)}
    if sum(weight for item, weight in source if item not in codes) >= limit:
        return False
    shared_items = [(item, weight) for item, weight in source if item in codes]
    target_iter = iter(target)
    if all(item in target_iter for item, _ in shared_items):
        return True
    right = np.array([codes[item] for item in target])
    dp_row = np.zeros(len(target) + 1, np.int64)
    for item, weight in shared_items:
        np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + weight * (right == codes[item])),
            out=dp_row[1:],
        )
    return sum(weight for _, weight in source) - int(dp_row[-1]) < limit


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> Iterator[int]:
    """Yield LCS positions by matching the common prefix and suffix, then applying Hirschberg's algorithm."""
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    yield from range(offset, offset + prefix_len)
    start = offset + prefix_len
    end = offset + len(left) - suffix_len
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    if len(left) == 1 and left[0] in right:
        yield start
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split = np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        yield from _align(left[:mid], right[:split], start)
        yield from _align(left[mid:], right[split:], start + mid)
    yield from range(end, end + suffix_len)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.argmax(np.append(left[:size] != right[:size], True)))


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    dp_row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == item)), out=dp_row[1:]
        )
    return dp_row
