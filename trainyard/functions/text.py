"""String formatting that is compatible with Python tools."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, StructField

from trainyard.functions.syntax import quote, string_literal

NULL_TEXT = "None"


def to_python_str(value: str, data_type: DataType) -> str:
    """Format ``value`` like Python's ``str`` (None, True, False, nan, inf). Exponents keep Spark's notation."""
    str_expr = f"string({value})"
    if isinstance(data_type, BooleanType):
        str_expr = f"CASE {value} WHEN true THEN 'True' WHEN false THEN 'False' END"
    elif isinstance(data_type, (FloatType, DoubleType)):
        non_finite_cases = " ".join(
            f"WHEN double('{name}') THEN '{name}'" for name in ("nan", "inf", "-inf")
        )
        str_expr = f"CASE {value} {non_finite_cases} ELSE {str_expr} END"
    return f"coalesce({str_expr}, '{NULL_TEXT}')"


def decode_codes(code: str, names: Mapping[int, str], default: str = "Unknown") -> str:
    """Map an integer code to its name, returning ``default`` for null or unmapped codes."""
    if not names:
        return string_literal(default)
    cases = " ".join(
        f"WHEN {int(key)} THEN {string_literal(name)}" for key, name in names.items()
    )
    return f"CASE {code} {cases} ELSE {string_literal(default)} END"


def to_csv_line(fields: Iterable[StructField]) -> str:
    """Format the columns with ``to_python_str`` and join them with commas, without quoting."""
    str_exprs = ", ".join(
        to_python_str(quote(field.name), field.dataType) for field in fields
    )
    return f"concat_ws(',', {str_exprs})"
