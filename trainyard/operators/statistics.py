"""Presence statistics for all features, and frequency statistics for string features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, expr

from trainyard.operators.ranking import top_k

TOP_VALUES = 20
RANKED_VALUES = 1000
DOMAIN_LIMIT = 100


def list_aggregates(length_expr: str) -> list[Column]:
    """Build list count and length aggregates. An empty list counts as present, with length 0."""
    total_values = f"sum({length_expr} * frequency)"
    return [
        expr(f"{_non_null_count_sql(length_expr)} AS num_non_missing"),
        expr(f"min({length_expr}) AS min_num_values"),
        expr(f"max({length_expr}) AS max_num_values"),
        expr(
            f"try_divide({total_values}, {_non_null_count_sql(length_expr)}) AS avg_num_values"
        ),
        expr(f"coalesce({total_values}, 0L) AS tot_num_values"),
    ]


def text_aggregates(value_expr: str) -> list[Column]:
    """Build distinct count, mean length and invalid UTF-8 count over string or binary value counts."""
    total_bytes = f"sum(octet_length({value_expr}) * frequency)"
    return [
        expr(f"count({value_expr}) AS num_unique"),
        expr(
            f"try_divide({total_bytes}, {_non_null_count_sql(value_expr)}) AS avg_length"
        ),
        expr(
            f"sum(if(NOT is_valid_utf8(string({value_expr})), frequency, 0L)) AS num_not_text"
        ),
    ]


def compute_presence_stats(lengths: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute feature presence and length statistics from a value table of list lengths."""
    return lengths.groupBy(*by).agg(
        expr("sum(frequency) AS num_examples"),
        expr(f"sum(frequency) - {_non_null_count_sql('value')} AS num_missing"),
        *list_aggregates("value"),
    )


def compute_string_stats(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute missing, non-missing and distinct counts and the mean byte length from value counts."""
    return counts.groupBy(*by).agg(
        expr(f"sum(frequency) - {_non_null_count_sql('value')} AS num_missing"),
        expr(f"{_non_null_count_sql('value')} AS num_non_missing"),
        *text_aggregates("value"),
    )


def get_top_k_values(
    counts: DataFrame, by: Sequence[str], k: int = TOP_VALUES
) -> DataFrame:
    """Return the ``k`` most frequent non-null values with their ``rank``.

    Ties are broken by value, in descending byte order.
    """
    return top_k(
        counts.where("value IS NOT NULL"), by, [desc("frequency"), desc("value")], k
    )


def rank_histogram(
    counts: DataFrame, by: Sequence[str], k: int = RANKED_VALUES
) -> DataFrame:
    """Return ``get_top_k_values`` with the ``cumulative_share`` of all non-null values at each rank."""
    counts = counts.where("value IS NOT NULL")
    totals = counts.groupBy(*by).agg(F.sum("frequency").alias("total"))
    # The total row has a null rank, so it sorts first in its group and is in every running sum.
    cumulative_window = Window.partitionBy(*by).orderBy("rank")
    return (
        get_top_k_values(counts, by, k)
        .unionByName(totals, allowMissingColumns=True)
        .withColumn(
            "cumulative_share",
            F.sum("frequency").over(cumulative_window)
            / F.sum("total").over(cumulative_window),
        )
        .where("rank IS NOT NULL")
        .select(*by, "rank", "value", "frequency", "cumulative_share")
    )


def compute_domains(
    counts: DataFrame, by: Sequence[str], limit: int = DOMAIN_LIMIT
) -> DataFrame:
    """Return the sorted ``domain`` of each group with 1 to ``limit`` distinct values.

    At most ``limit + 1`` values are collected per group, enough to detect that it exceeds the limit.
    """
    candidates = top_k(counts.where("value IS NOT NULL"), by, [asc("value")], limit + 1)
    domains = candidates.groupBy(*by).agg(
        expr("sort_array(collect_list(value)) AS domain")
    )
    return domains.where(f"size(domain) <= {limit}")


def domain_aggregate(value_expr: str, limit: int = DOMAIN_LIMIT) -> Column:
    """Aggregate distinct string or binary values into a sorted ``domain`` of valid UTF-8 strings.

    The result is null unless there are 1 to ``limit`` values. The sketch is exact until it reaches
    capacity, which only happens for groups well above the limit.
    """
    string_expr = f"string({value_expr})"
    top_values = f"approx_top_k({string_expr}, {limit}, {2 * limit}) FILTER (WHERE is_valid_utf8({string_expr}))"
    return expr(
        f"if(count({value_expr}) BETWEEN 1 AND {limit}, sort_array(({top_values}).item), NULL) AS domain"
    )


def _non_null_count_sql(value_expr: str) -> str:
    return f"sum(if({value_expr} IS NULL, 0L, frequency))"
