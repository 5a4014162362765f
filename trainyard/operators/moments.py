"""Mergeable statistics for numeric features: counts, mean, standard deviation and range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_pop, try_divide

from trainyard.execution import broadcast_if_small
from trainyard.functions.numeric import finite_or_null
from trainyard.operators.joins import join_null_safe
from trainyard.operators.quantiles import exact_quantiles

# Maps each count column to its SQL predicate.
_COUNT_CONDITIONS = {
    "num_rows": "true",
    "num_missing": "value IS NULL",
    "num_nan": "isnan(value)",
    "num_infinite": "abs(value) = double('inf')",
    "num_finite": "finite IS NOT NULL",
    "num_zeros": "value = 0",
}


def moments(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise unaggregated doubles in a single pass. Supports streaming input.

    Returns num_rows, num_missing, num_nan, num_infinite, num_finite and num_zeros, plus the mean,
    std_dev (population), min_value and max_value of the finite values (null if there are none).
    """
    return (
        values.withColumn("finite", expr(finite_or_null("value")))
        .groupBy(*by)
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ),
            avg("finite").alias("mean"),
            stddev_pop("finite").alias("std_dev"),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
        )
    )


def merge_moments(partial_moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial moments into one row per group.

    Squared deviations are centred on the merged mean to avoid further precision loss on large values.
    """
    group_window = Window.partitionBy(*by)
    merged_mean = try_divide(
        F.sum(expr("mean * num_finite")).over(group_window),
        F.sum("num_finite").over(group_window),
    )
    sum_of_squares = "sum(num_finite * (pow(std_dev, 2) + pow(mean - merged_mean, 2)))"
    std_dev = f"sqrt(try_divide({sum_of_squares}, sum(num_finite)))"
    return (
        partial_moments.withColumn("merged_mean", merged_mean)
        .groupBy(*by)
        .agg(
            *(expr(f"sum({name}) AS {name}") for name in _COUNT_CONDITIONS),
            F.max("merged_mean").alias("mean"),
            expr(f"if(min(min_value) = max(max_value), 0D, {std_dev}) AS std_dev"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def compute_numeric_stats(
    counts: DataFrame, by: Sequence[str], num_quantiles: int = 2
) -> DataFrame:
    """Compute ``moments`` and the exact ``median`` and ``cuts`` from materialized value counts.

    Sums are centred on the median, which is always within one standard deviation of the mean.
    This keeps the standard deviation numerically stable regardless of the values' magnitude.
    """
    if num_quantiles % 2:
        raise ValueError("only an even number of parts has the median among its cuts")
    quantiles = broadcast_if_small(
        exact_quantiles(counts, by, num_quantiles).drop("num_finite")
    )
    median = f"cuts[{num_quantiles // 2}]"
    sums = (
        join_null_safe(counts, quantiles, by, "left")
        .selectExpr("*", f"{finite_or_null('value')} AS finite")
        .groupBy(*by)
        .agg(
            *(
                expr(f"sum(if({condition}, frequency, 0L)) AS {name}")
                for name, condition in _COUNT_CONDITIONS.items()
            ),
            expr(f"sum(frequency * (finite - {median})) AS offsets"),
            expr(f"sum(frequency * pow(finite - {median}, 2)) AS squares"),
        )
    )
    return join_null_safe(sums, quantiles, by, "left").selectExpr(
        *by,
        *_COUNT_CONDITIONS,
        f"{median} + try_divide(offsets, num_finite) AS mean",
        "sqrt(try_divide(squares - try_divide(pow(offsets, 2), num_finite), num_finite)) AS std_dev",
        "cuts[0] AS min_value",
        f"cuts[{num_quantiles}] AS max_value",
        f"{median} AS median",
        "cuts",
    )
