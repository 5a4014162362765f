"""Input schema resolution for preprocessing definitions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType

from trainyard.functions.syntax import quote
from trainyard.models.steps import Expression, Step
from trainyard.schema import FeatureSchema


def resolve_input_schema(
    spark: SparkSession, schema: FeatureSchema, stages: Sequence[Sequence[Step]]
) -> FeatureSchema:
    """Return the schema that all jobs use to decode raw examples for these stages.

    A few multi-valued records are enough for a feature to be inferred as an array. If a step needs
    a scalar, narrow the feature so that those records become schema mismatches instead of failing
    the job. Scalars are nullable because the steps impute them, and eval data may be missing a
    feature that was always present in training.
    """
    upstream_cols: list[str] = []
    for stage in stages:
        for step in stage:
            array_cols = {
                f.name
                for f in schema
                if not f.scalar and _references_column(step.source, f.name)
            }
            if array_cols and not _can_resolve_source(
                spark, step, schema, upstream_cols
            ):
                narrowed_schema = FeatureSchema(
                    (
                        replace(f, scalar=True, fixed_length=None)
                        if f.name in array_cols
                        else f
                    )
                    for f in schema
                )
                if _can_resolve_source(spark, step, narrowed_schema, upstream_cols):
                    schema = narrowed_schema
        upstream_cols += [step.name for step in stage]
    return schema.with_optional_scalars()


def _references_column(sql: str, name: str) -> bool:
    return bool(re.search(rf"(?<!\w){re.escape(name)}(?!\w)", sql, re.I))


def _can_resolve_source(
    spark: SparkSession, step: Step, schema: FeatureSchema, upstream_cols: list[str]
) -> bool:
    """Return whether the step's source resolves to a supported type, without running a Spark job."""
    columns = [
        f"CAST(NULL AS {f.column_type}) AS {quote(f.name)}"
        for f in schema.without(*upstream_cols)
    ]
    empty_df = spark.range(0).selectExpr(
        *columns, *(f"NULL AS {quote(name)}" for name in upstream_cols)
    )
    try:
        (field,) = empty_df.selectExpr(step.source).schema
    except AnalysisException:
        return False
    return isinstance(step, Expression) or not isinstance(field.dataType, ArrayType)
