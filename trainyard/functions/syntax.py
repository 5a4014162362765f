"""Identifier quoting and literal formatting for Spark SQL."""

from __future__ import annotations

import math


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(number: float) -> str:
    """Format a double literal that round-trips exactly; a bare ``0.1`` would parse as a decimal."""
    return f"({float(number)!r}D)" if math.isfinite(number) else f"double('{number}')"
