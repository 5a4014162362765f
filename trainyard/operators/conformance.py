"""Validate array-valued examples against a schema and convert them to typed columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trainyard.functions.missing import fill_missing
from trainyard.functions.syntax import quote, string_literal
from trainyard.operators.columns import require_columns, drop_null_elements_sql
from trainyard.schema import Feature, FeatureSchema

_NO_VIOLATION = (
    "CAST(NULL AS struct<feature: string, violation: string, num_values: bigint>)"
)


class ConformanceResult(NamedTuple):
    """Accepted and quarantined examples. Each example is in exactly one of the two DataFrames."""

    accepted: DataFrame
    set_aside: DataFrame


def violation(feature: str, rule: str, num_values: str = "NULL") -> str:
    """Return SQL for a schema violation struct with fields feature, violation and num_values."""
    fields = (
        f"'feature', {feature}, 'violation', {rule}, 'num_values', bigint({num_values})"
    )
    return f"named_struct({fields})"


def _quote_feature_column(feature: Feature) -> str:
    return quote(feature.name)


def first_violation_sql(
    features: Sequence[Feature],
    array_fn: Callable[[Feature], str] = _quote_feature_column,
) -> str:
    """Return SQL for the ``violation`` of the first rule a row fails, or null if the row is valid.

    ``array_fn`` returns the SQL for a feature's array, by default the column with the same name.
    """
    when_clauses = []
    for feature in features:
        array_sql = array_fn(feature)
        size_sql = f"array_size({array_sql})"
        rules = {}
        if feature.required:
            rules["missing"] = f"{array_sql} IS NULL"
        if feature.fixed_length is not None:
            rules["wrong_length"] = f"{size_sql} != {int(feature.fixed_length)}"
        elif feature.scalar:
            rules["too_many_values"] = f"{size_sql} > 1"
        if feature.value_type == "string":
            rules["not_text"] = (
                f"NOT is_valid_utf8(string(get({array_sql}, 0)))"
                if feature.scalar
                else f"NOT is_valid_utf8(array_join(CAST({array_sql} AS array<string>), ' '))"
            )
        name_literal = string_literal(feature.name)
        when_clauses += [
            f"WHEN {predicate} THEN {violation(name_literal, string_literal(rule), size_sql)}"
            for rule, predicate in rules.items()
        ]
    return f"CASE {' '.join(when_clauses)} END" if when_clauses else _NO_VIOLATION


def typed_value_sql(
    feature: Feature, array_fn: Callable[[Feature], str] = _quote_feature_column
) -> str:
    """Return SQL that casts the feature's array to its declared type. Missing scalars become null."""
    array_sql = array_fn(feature)
    return f"CAST({f'get({array_sql}, 0)' if feature.scalar else array_sql} AS {feature.column_type})"


def conform(
    examples_df: DataFrame, schema: FeatureSchema, passthrough_cols: Sequence[str]
) -> ConformanceResult:
    """Parse array columns into dense columns according to ``schema``, preserving ``passthrough_cols``.

    Missing optional scalars are filled with 0 or ''. Examples that violate the schema are
    quarantined with the first invalid feature, the violation and that feature's array length.
    """
    validated_df = _select_feature_lists(
        examples_df, schema, passthrough_cols
    ).withColumn("_fault", expr(first_violation_sql(schema.features)))
    typed_df = validated_df.where("_fault IS NULL").selectExpr(
        *map(quote, passthrough_cols),
        *(f"{typed_value_sql(f)} AS {quote(f.name)}" for f in schema),
    )
    fill_exprs = {
        feature.name: expr(
            fill_missing(quote(feature.name), typed_df.schema[feature.name].dataType)
        )
        for feature in schema
        if feature.scalar
    }
    quarantined_df = validated_df.where("_fault IS NOT NULL").select(
        *map(quote, passthrough_cols), "_fault.*"
    )
    return ConformanceResult(typed_df.withColumns(fill_exprs), quarantined_df)


def find_schema_violations(
    examples_df: DataFrame, schema: FeatureSchema, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per example and feature that violates ``schema``: feature, violation, num_values."""
    violations_sql = (
        ", ".join(first_violation_sql([feature]) for feature in schema) or _NO_VIOLATION
    )
    return (
        _select_feature_lists(examples_df, schema, passthrough_cols)
        .selectExpr(*map(quote, passthrough_cols), f"inline(array({violations_sql}))")
        .where("violation IS NOT NULL")
    )


def _select_feature_lists(
    examples_df: DataFrame, schema: FeatureSchema, passthrough_cols: Sequence[str]
) -> DataFrame:
    require_columns(examples_df, schema.names)
    array_exprs = (
        f"{drop_null_elements_sql(examples_df.schema[name])} AS {quote(name)}"
        for name in schema.names
    )
    return examples_df.selectExpr(*map(quote, passthrough_cols), *array_exprs)
