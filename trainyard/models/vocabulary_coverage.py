"""Vocabulary coverage metrics for a fitted transform on a dataset."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from trainyard.functions.syntax import string_literal
from trainyard.models.steps import Vocabulary
from trainyard.models.transform import FeatureTransform, build_step_input_exprs


def compute_vocabulary_coverage(
    transform: FeatureTransform, df: DataFrame
) -> DataFrame:
    """Compute rows, distinct_values and share per feature and overflow_bucket (-1 if in vocabulary).

    Values are aggregated first, so each distinct value is looked up and hashed only once.
    """
    vocab_steps = [step for step in transform.steps if isinstance(step, Vocabulary)]
    input_exprs = build_step_input_exprs(df, vocab_steps)

    def assign_overflow_buckets(step: Vocabulary) -> DataFrame:
        counts_df = df.groupBy(expr(input_exprs[step.name]).alias("value")).count()
        indexed_df = FeatureTransform(
            [replace(step, name="id", source="value")]
        ).transform(counts_df)
        bucket_expr = f"greatest(id - {len(step.tokens)}, -1L) AS overflow_bucket"
        return indexed_df.selectExpr(
            f"{string_literal(step.source)} AS feature", bucket_expr, "count"
        )

    return (
        reduce(DataFrame.union, map(assign_overflow_buckets, vocab_steps))
        .groupBy("feature", "overflow_bucket")
        .agg(F.sum("count").alias("rows"), count("*").alias("distinct_values"))
        .withColumn(
            "share", col("rows") / F.sum("rows").over(Window.partitionBy("feature"))
        )
    )
