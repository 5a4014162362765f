"""Histograms of numeric features, as rows of bucket, low, high and sample_count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from trainyard.execution import broadcast_if_small
from trainyard.functions.numeric import is_finite
from trainyard.functions.syntax import double_literal
from trainyard.operators.joins import join_null_safe

BUCKETS = 10


def equal_width_histogram(
    values_df: DataFrame,
    group_cols: Sequence[str],
    num_buckets: int = BUCKETS,
    constant_margin: float = 0.0,
) -> DataFrame:
    """Compute exact counts of finite values in equal-width buckets from each group's minimum to maximum.

    Empty buckets are included, and the last bucket includes its upper bound. A group with a constant
    value has one bucket, unless ``constant_margin`` widens its range by that amount on each side.
    """
    margin_sql = f"if(min(value) = max(value), {double_literal(constant_margin)}, 0D)"
    bounds = expr(f"min(value) - {margin_sql} AS least"), expr(
        f"max(value) + {margin_sql} AS most"
    )
    finite_df = values_df.where(is_finite("value"))
    joined_df = join_null_safe(
        finite_df,
        broadcast_if_small(finite_df.groupBy(*group_cols).agg(*bounds)),
        group_cols,
    )
    return explode_buckets(
        count_in_buckets(joined_df, group_cols, num_buckets), group_cols, num_buckets
    )


def count_in_buckets(
    df: DataFrame, group_cols: Sequence[str], num_buckets: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate finite values into an array of bucket ``counts`` per group.

    Each input row must include its group's lower and upper bounds in ``least`` and ``most``.
    """
    index_sql = f"floor({num_buckets} * (value - least) / (most - least))"
    sums_sql = ", ".join(
        f"sum(if(bucket = {i}, frequency, 0L))" for i in range(num_buckets)
    )
    return (
        df.selectExpr(
            "*",
            f"if(least = most, 0L, least({index_sql}, {num_buckets - 1})) AS bucket",
        )
        .groupBy(*group_cols, "least", "most")
        .agg(expr(f"array({sums_sql}) AS counts"), *extra_aggs)
    )


def explode_buckets(
    counts_df: DataFrame, group_cols: Sequence[str], num_buckets: int
) -> DataFrame:
    """Explode the result of ``count_in_buckets`` into one row per bucket."""

    def bucket_edge_sql(index: str) -> str:
        return f"if({index} = {num_buckets}, most, least + {index} * (most - least) / {num_buckets})"

    explode_sql = (
        f"explode(sequence(0L, if(least = most, 0L, {num_buckets - 1}L))) AS bucket"
    )
    return counts_df.selectExpr("*", explode_sql).selectExpr(
        *group_cols,
        "bucket",
        f"{bucket_edge_sql('bucket')} AS low",
        f"{bucket_edge_sql('(bucket + 1)')} AS high",
        "counts[bucket] AS sample_count",
    )


def quantile_histogram(quantiles_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build equal-frequency buckets from the quantile boundaries in ``cuts``."""
    return quantiles_df.selectExpr(
        "*", "explode(sequence(0, array_size(cuts) - 2)) AS at"
    ).selectExpr(
        *group_cols,
        "bigint(at) AS bucket",
        "cuts[at] AS low",
        "cuts[at + 1] AS high",
        "num_finite / (array_size(cuts) - 1) AS sample_count",
    )
