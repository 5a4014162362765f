"""Single-pass aggregation over a whole table and its slices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, to_json

from trainyard.functions.syntax import quote, string_literal

OVERALL = "Overall"
SLICE_KEY = ("slice_column", "slice_value")

# SQL that parses slice_value into an array with one element per slice column.
SLICE_VALUES = "if(contains(slice_column, ','), from_json(slice_value, 'array<string>'), array(slice_value))"

# Each entry lists the columns to slice by; an empty entry is the overall slice.
Slices = Sequence[Sequence[str]]


def build_slices_with_overall(*columns: str) -> Slices:
    return [(), *((column,) for column in columns)]


def aggregate_slices(
    df: DataFrame,
    slices: Slices,
    by: Sequence[str],
    aggregates: Mapping[str, Column | str],
) -> DataFrame:
    """Compute the named aggregates, returning one row per ``by`` group and non-empty slice.

    slice_column is 'Overall' or the comma-separated slice columns. slice_value is '', the value as
    a string, or a JSON array for multiple columns. Rows with a null in a slice's columns are
    excluded from it. Partial aggregation before the shuffle keeps the overall slice from causing skew.
    """
    slices = list(dict.fromkeys(map(tuple, slices)))
    columns = list(dict.fromkeys(name for slice_cols in slices for name in slice_cols))
    if set(columns) & set(by) or len(set(map(frozenset, slices))) < len(slices):
        raise ValueError(
            "slices must differ in their columns, and not use the grouping columns"
        )

    def build_when_clause(slice_cols: tuple[str, ...]) -> str:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(columns[::-1]) if name not in slice_cols
        )
        string_casts = ", ".join(f"string({quote(name)})" for name in slice_cols)
        value = (
            f"to_json(array({string_casts}))"
            if len(slice_cols) > 1
            else string_casts or "''"
        )
        not_null_checks = "".join(
            f" AND {quote(name)} IS NOT NULL" for name in slice_cols
        )
        name = string_literal(",".join(slice_cols) or OVERALL)
        return f"WHEN _set = {grouping_id}{not_null_checks} THEN array({name}, {value})"

    grouping_sets = [[*by, *map(quote, slice_cols)] for slice_cols in slices]
    agg_exprs = (F.expr(a) if isinstance(a, str) else a for a in aggregates.values())
    return (
        df.groupingSets(grouping_sets, *by, *map(quote, columns))
        .agg(
            F.expr("grouping_id() AS _set"),
            *(expr.alias(n) for n, expr in zip(aggregates, agg_exprs)),
        )
        .selectExpr(
            "*", f"CASE {' '.join(map(build_when_clause, slices))} END AS _slice"
        )
        .where("_slice IS NOT NULL")
        .selectExpr(
            *by,
            "_slice[0] AS slice_column",
            "_slice[1] AS slice_value",
            *map(quote, aggregates),
        )
    )


def select_slice(
    results: DataFrame, column: str | None = None, value: object = None
) -> DataFrame:
    """Filter to the overall slice, all slices of ``column``, or the one matching ``value``."""
    filtered = results.where(col("slice_column") == (column or OVERALL))
    if value is None:
        return filtered
    if isinstance(value, (list, tuple)):
        slice_value = to_json(array(*(lit(item).cast("string") for item in value)))
    else:
        slice_value = lit(value).cast("string")
    return filtered.where(col("slice_value") == slice_value)
