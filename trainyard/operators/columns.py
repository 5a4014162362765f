"""Helpers to select, validate, cast and map DataFrame columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from trainyard.functions.numeric import is_positive
from trainyard.functions.syntax import quote
from trainyard.schema import VALUE_TYPES, get_feature_kind

RowFunction = Callable[[dict[str, Any]], Mapping[str, Any]]


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"no column {', '.join(missing_cols)} among {', '.join(df.columns)}"
        )


def discard_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop metadata columns. Raise on unknown names so a typo cannot leak a key into the features."""
    require_columns(df, columns)
    return df.drop(*columns)


def drop_null_elements_sql(field: StructField) -> str:
    """Return SQL that selects the column, dropping null elements if it is an array."""
    column = quote(field.name)
    data_type = field.dataType
    if not (isinstance(data_type, ArrayType) and data_type.containsNull):
        return column
    # array_contains returns false on a miss only if the array has no nulls, and is cheaper than array_compact.
    sentinel = f"try_cast('-77' AS {data_type.elementType.simpleString()})"
    return f"if(array_contains({column}, {sentinel}) IS FALSE, {column}, array_compact({column}))"


def to_example_columns(
    df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast all columns except ``passthrough_cols`` to the types that examples support.

    Integers are widened to 64 bits, doubles are narrowed to 32-bit floats, and null array elements
    are dropped. Unsupported types are rejected based on the schema, before any rows are read.
    """
    if len(set(df.columns)) < len(df.columns):
        raise ValueError(f"column names repeat: {df.columns}")
    if not set(df.columns) - set(passthrough_cols):
        raise ValueError("there are no feature columns")

    def cast_sql(field: StructField) -> str:
        target_type = VALUE_TYPES[get_feature_kind(field)]
        if isinstance(field.dataType, ArrayType):
            target_type = f"array<{target_type}>"
        return f"CAST({drop_null_elements_sql(field)} AS {target_type}) AS {quote(field.name)}"

    return df.selectExpr(
        *(
            quote(f.name) if f.name in passthrough_cols else cast_sql(f)
            for f in df.schema
        )
    )


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` are greater than zero. Null and NaN fail the check."""
    return df.where(" AND ".join(is_positive(quote(name)) for name in columns))


def count_non_positive(
    df: DataFrame, group_cols: Sequence[str], rules: Mapping[str, str]
) -> DataFrame:
    """Report what ``filter_positive`` drops: total_rows, valid_rows and a failure count per rule.

    ``rules`` maps each output count name to the column it checks. A row is counted under every rule
    it fails.
    """
    predicates = {
        rule: f"{is_positive(quote(column))} IS TRUE" for rule, column in rules.items()
    }
    return df.groupBy(*group_cols).agg(
        count("*").alias("total_rows"),
        expr(f"count_if({' AND '.join(predicates.values())})").alias("valid_rows"),
        *(
            expr(f"count_if(NOT ({predicate}))").alias(rule)
            for rule, predicate in predicates.items()
        ),
    )


def map_rows(
    df: DataFrame, row_fn: RowFunction, output_schema: StructType | str
) -> DataFrame:
    """Apply a Python function to each row. The function takes and returns a dictionary.

    Rows are sent to Python in Arrow batches. Prefer SQL expressions where possible, as they are
    still much faster.
    """
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_names, input_values = batch.schema.names, map(
                _to_pylist, batch.columns
            )
            output_rows = [
                row_fn(dict(zip(input_names, row))) for row in zip(*input_values)
            ]
            output_values = {
                name: [row[name] for row in output_rows] for name in arrow_schema.names
            }
            yield pa.RecordBatch.from_pydict(output_values, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _to_pylist(column: pa.Array) -> list:
    """Return the equivalent of ``column.to_pylist()``, using NumPy for types where it is much faster."""
    if pa.types.is_string(column.type) or pa.types.is_boolean(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
        null_mask = column.is_null().to_numpy(zero_copy_only=False)
        return np.ma.array(column.fill_null(0).to_numpy(), mask=null_mask).tolist()
    return column.to_pylist()
