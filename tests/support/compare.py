"""Helpers for comparing DataFrames with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows(
    df: DataFrame,
    expected: list[dict],
    columns: Iterable[str] | None = None,
    tolerance: float = 1e-9,
) -> None:
    """Assert that ``df`` matches ``expected`` and has exactly ``columns`` (default: the expected rows' keys).

    Doubles must match within ``tolerance`` and 32-bit floats within 1e-6; all other values must be equal.
    """
    if columns or expected:
        assert sorted(df.columns) == sorted(columns or expected[0])
    tolerances = {
        name: 1e-6 if "float" in dtype else tolerance for name, dtype in df.dtypes
    }
    sort_columns = [
        name
        for name, dtype in sorted(df.dtypes, key=lambda c: c[1] in ("float", "double"))
    ]

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows, key=lambda row: [_sort_key(row[name]) for name in sort_columns]
        )

    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for name, tol in tolerances.items():
            assert _values_match(
                row[name], expected_row[name], tol
            ), f"{name}: {expected_row[name]!r} in {row}"


def _sort_key(value) -> tuple:
    if isinstance(value, list):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, value)
    return (0,) if value is None else (2, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
