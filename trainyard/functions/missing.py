"""Defaults for missing feature values."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType


def fill_missing(value: str, data_type: DataType) -> str:
    """Convert an optional single-valued feature to a non-null scalar, defaulting to '' or 0.

    NaN is preserved. An array with more than one element raises an error.
    """
    if isinstance(data_type, ArrayType):
        error_expr = "raise_error('a feature of at most one value holds several')"
        scalar_expr = f"if(array_size({value}) > 1, {error_expr}, get({value}, 0))"
        return fill_missing(scalar_expr, data_type.elementType)
    default = "''" if isinstance(data_type, (StringType, BinaryType)) else "0"
    return f"coalesce({value}, CAST({default} AS {data_type.simpleString()}))"
