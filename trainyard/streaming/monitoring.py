"""Incrementally updated statistics and metrics. Streaming state is one small row per group.

The last grouping column should be a period, such as a date: a micro-batch rewrites only the affected periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trainyard.operators.metrics import compute_slice_metrics, filter_valid_predictions
from trainyard.operators.moments import moments
from trainyard.operators.slicing import SLICE_KEY, Slices
from trainyard.operators.values import unpivot_feature_values
from trainyard.streaming.sinks import upsert_aggregates


def stream_moments(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running ``moments`` for each numeric feature per group, such as a month."""
    values_df = unpivot_feature_values(df, group_cols, features, "double")
    keys = [*group_cols, "feature"]
    return upsert_aggregates(
        moments(values_df, keys),
        keys,
        _get_period_column(group_cols),
        output_folder,
        interval,
    )


def stream_metrics(
    scores_df: DataFrame,
    slices: Slices,
    group_cols: Sequence[str],
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``compute_slice_metrics`` results for a score log per group, such as model and day."""
    metrics = compute_slice_metrics(
        filter_valid_predictions(scores_df), slices, group_cols
    )
    return upsert_aggregates(
        metrics,
        [*group_cols, *SLICE_KEY],
        _get_period_column(group_cols),
        output_folder,
        interval,
    )


def _get_period_column(group_cols: Sequence[str]) -> str | None:
    return group_cols[-1] if group_cols else None
