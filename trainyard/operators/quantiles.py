"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from trainyard.execution import broadcast_if_small, materialize
from trainyard.functions.numeric import BUCKET_RESOLUTIONS, is_finite, magnitude_bucket
from trainyard.operators.joins import join_null_safe

# Above this many distinct values, pruning candidates is faster than sorting them all.
ROWS_PER_SORT = 500_000


def exact_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    num_quantiles: int,
    rows_per_sort: int = ROWS_PER_SORT,
) -> DataFrame:
    """Return ``num_finite`` and the quantile boundaries ``cuts`` for each group with finite values.

    ``cuts[0]`` is the minimum. For k from 1 to ``num_quantiles``, ``cuts[k]`` is the
    ``ceil(k * n / num_quantiles)``-th smallest of the n finite values.

    ``counts`` holds value counts and should be materialized, as it is read more than once. While
    there are too many distinct values to sort in one task, they are aggregated into ordered
    buckets, and buckets without a target rank are pruned. No task sorts more than a few million
    rows, regardless of skew.
    """
    candidates = counts.where(is_finite("value")).selectExpr(
        *by, "value", "frequency", "0L AS before", "bigint(NULL) AS num_finite"
    )
    for resolution in BUCKET_RESOLUTIONS:
        if candidates.count() <= rows_per_sort:
            break
        bucketed = candidates.withColumn(
            "band", expr(magnitude_bucket("double(value)", resolution))
        )
        bucket_counts = bucketed.groupBy(*by, "before", "num_finite", "band").agg(
            F.sum("frequency").alias("frequency")
        )
        target_buckets = broadcast_if_small(
            _filter_quantile_rows(bucket_counts, by, "band", num_quantiles).drop(
                "frequency"
            )
        )
        matched = join_null_safe(
            bucketed.drop("num_finite"), target_buckets, [*by, "before", "band"]
        )
        candidates = materialize(
            matched.selectExpr(
                *by, "value", "frequency", "start AS before", "num_finite"
            )
        )
    return (
        _filter_quantile_rows(candidates, by, "value", num_quantiles)
        .groupBy(*by, "num_finite")
        .agg(
            expr(
                "sort_array(flatten(collect_list(array_repeat(value, cuts_held)))) AS cuts"
            )
        )
    )


def _filter_quantile_rows(
    df: DataFrame, by: Sequence[str], order_col: str, num_quantiles: int
) -> DataFrame:
    """Return the rows whose rank range contains a quantile boundary.

    Rows with the same ``before`` offset (the count of all smaller values) are contiguous in sort order.
    """
    window = Window.partitionBy(*by, "before").orderBy(order_col)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = df.withColumns(
        {
            "start": F.sum("frequency").over(cumulative_window)
            + expr("before - frequency"),
            "num_finite": coalesce("num_finite", F.sum("frequency").over(full_window)),
        }
    )
    cuts_crossed = f"(start + frequency) * {num_quantiles} DIV num_finite - start * {num_quantiles} DIV num_finite"
    num_cuts = expr(f"int({cuts_crossed}) + if(start = 0, 1, 0)")
    return ranked.withColumn("cuts_held", num_cuts).where("cuts_held > 0")
