"""Long-format tables from which all statistics are computed.

A *value table* has grouping columns, ``feature``, ``value`` and ``frequency``, the number of
occurrences the row represents. Unpivoting features this way keeps the number of passes and the
query plan size independent of the number of features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer
from pyspark.sql.types import ArrayType, StructField

from trainyard.functions.syntax import quote
from trainyard.operators.columns import drop_null_elements_sql


def unpivot_feature_values(
    df: DataFrame, by: Sequence[str], features: Sequence[str], value_type: str
) -> DataFrame:
    """Unpivot features into a value table, casting the values to ``value_type``.

    Arrays are exploded to one row per element. A missing feature or empty array yields one null.
    """
    fields = [df.schema[name] for name in features]
    if not any(map(_is_list, fields)):
        return _unpivot(
            df, by, {f.name: f"CAST({quote(f.name)} AS {value_type})" for f in fields}
        )

    def build_array_sql(field: StructField) -> str:
        array_expr = (
            quote(field.name) if _is_list(field) else f"array({quote(field.name)})"
        )
        return f"CAST({array_expr} AS array<{value_type}>)"

    unpivoted = _unpivot(
        df, by, {field.name: build_array_sql(field) for field in fields}
    )
    return unpivoted.withColumn("value", explode_outer("value"))


def unpivot_feature_lengths(
    df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return a value table of feature lengths per example, with null for missing features."""

    def build_length_sql(field: StructField) -> str:
        if _is_list(field):
            return f"bigint(array_size({drop_null_elements_sql(field)}))"
        return f"if({quote(field.name)} IS NULL, NULL, 1L)"

    return _unpivot(
        df, by, {name: build_length_sql(df.schema[name]) for name in features}
    )


def count_values(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute *value counts*: a value table with one row per group and distinct value.

    Partial aggregation runs before the shuffle, so even a hot key produces only one row per task.
    """
    return values.groupBy(*by, "value").agg(F.sum("frequency").alias("frequency"))


def _is_list(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType)


def _unpivot(
    df: DataFrame, by: Sequence[str], value_exprs: dict[str, str]
) -> DataFrame:
    wide_df = df.selectExpr(
        *by, *(f"{sql} AS {quote(name)}" for name, sql in value_exprs.items())
    )
    long_df = wide_df.unpivot(
        list(by), [quote(name) for name in value_exprs], "feature", "value"
    )
    return long_df.selectExpr("*", "1L AS frequency")
