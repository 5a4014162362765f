"""Model metrics by slice.

*Predictions* are rows with a ``label`` of 0 or 1, a finite ``logit`` and a ``probability``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number
from pyspark.sql.types import FloatType

from trainyard.functions.numeric import (
    BUCKET_RESOLUTIONS,
    is_finite,
    log_loss,
    magnitude_bucket,
)
from trainyard.functions.syntax import quote
from trainyard.operators.joins import join_null_safe
from trainyard.operators.slicing import SLICE_KEY, Slices, aggregate_slices

# The ``loss`` metric is the average total loss of a batch of this size.
LOSS_BATCH_SIZE = 40

# Additive totals that can be merged across partitions, and the metrics derived from them.
TOTALS = {
    "example_count": "count(*)",
    "positives": "count_if(label = 1)",
    "flagged": "count_if(probability > 0.5D)",
    "hits": "count_if(probability > 0.5D AND label = 1)",
    "sum_prediction": "sum(double(probability))",
    "sum_loss": f"sum({log_loss('double(logit)', 'label')})",
}
METRICS = {
    "example_count": "example_count",
    "label_mean": "positives / example_count",
    "prediction_mean": "sum_prediction / example_count",
    "average_loss": "sum_loss / example_count",
    "loss": f"{LOSS_BATCH_SIZE} * (sum_loss / example_count)",
    "accuracy": "(example_count - positives - flagged + 2 * hits) / example_count",
    "accuracy_baseline": "greatest(positives, example_count - positives) / example_count",
    "precision": "coalesce(try_divide(hits, flagged), 0D)",
    "recall": "coalesce(try_divide(hits, positives), 0D)",
}

# A metric that depends on score order. Takes the positive and negative counts per distinct
# probability and the grouping column names, and returns the grouping columns and ``value``.
RankMetric = Callable[[DataFrame, Sequence[str]], DataFrame]
ExtraMetrics = Mapping[str, Column | str | RankMetric]


def filter_valid_predictions(score_log: DataFrame) -> DataFrame:
    """Return the valid predictions in a score log, dropping unlabelled and malformed rows."""
    return score_log.where(
        f"label IN (0, 1) AND probability BETWEEN 0 AND 1 AND {is_finite('logit')}"
    )


def compute_metrics_from_totals(
    totals: DataFrame, keys: Sequence[str], *extra_exprs: str
) -> DataFrame:
    return totals.selectExpr(
        *keys, *(f"{sql} AS {name}" for name, sql in METRICS.items()), *extra_exprs
    )


def compute_slice_metrics(
    predictions: DataFrame,
    slices: Slices,
    by: Sequence[str] = (),
    extra: ExtraMetrics | None = None,
) -> DataFrame:
    """Compute ``METRICS`` per group and slice, plus a column for each ``extra`` metric.

    An extra metric is any aggregate, as SQL or a Column, or a ``RankMetric`` such as ``exact_auc``.
    Streaming input is supported when there are no rank metrics.
    """
    keys = [*by, *SLICE_KEY]
    aggregates = {
        n: m for n, m in (extra or {}).items() if isinstance(m, (Column, str))
    }
    rank_metrics = {n: m for n, m in (extra or {}).items() if n not in aggregates}
    totals = aggregate_slices(predictions, slices, by, {**TOTALS, **aggregates})
    metrics = compute_metrics_from_totals(totals, keys, *map(quote, aggregates))
    if not rank_metrics:
        return metrics

    label_counts = {
        "positives": "count_if(label = 1)",
        "negatives": "count_if(label = 0)",
    }
    scores = aggregate_slices(predictions, slices, [*by, "probability"], label_counts)
    for name, metric in rank_metrics.items():
        metrics = join_null_safe(
            metrics, metric(scores, keys).withColumnRenamed("value", name), keys, "left"
        )
    return metrics


def exact_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC: the fraction of correctly ranked positive-negative pairs.

    Ties count as half. Pairs are counted without being materialized, first within fine-grained
    score buckets and then across progressively coarser ones, so no task sorts an entire slice.
    """
    is_float32 = isinstance(scores.schema["probability"].dataType, FloatType)
    resolutions = BUCKET_RESOLUTIONS[:1] if is_float32 else BUCKET_RESOLUTIONS[::-1]
    bucket_exprs = [
        magnitude_bucket("double(probability)", resolution)
        for resolution in resolutions
    ]
    bucket_window = Window.partitionBy(*keys, "band").orderBy("probability")
    pair_counts = scores.withColumn("won", expr("0.5D * positives * negatives"))
    for bucket_expr in [*bucket_exprs, "0"]:
        pair_counts = (
            pair_counts.withColumn("band", expr(bucket_expr))
            .withColumn("so_far", F.sum("negatives").over(bucket_window))
            .groupBy(*keys, "band")
            .agg(
                expr("min(probability) AS probability"),
                expr("sum(won + double(positives) * (so_far - negatives)) AS won"),
                expr("sum(positives) AS positives"),
                expr("sum(negatives) AS negatives"),
            )
        )
    return pair_counts.selectExpr(
        *keys, "try_divide(won, double(positives) * negatives) AS value"
    )


def regression_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute example_count, label_mean, prediction_mean and rmse from label and prediction."""
    return scored.groupBy(*by).agg(
        expr("count(*) AS example_count"),
        expr("avg(label) AS label_mean"),
        expr("avg(prediction) AS prediction_mean"),
        expr("sqrt(avg(pow(prediction - label, 2))) AS rmse"),
    )


def rank_models(metrics: DataFrame, model_col: str) -> DataFrame:
    """Add each slice's ``best_loss`` and each model's 1-based ``loss_rank`` within the slice."""
    loss_window = Window.partitionBy(*SLICE_KEY).orderBy("average_loss", model_col)
    return metrics.withColumns(
        {
            "best_loss": F.min("average_loss").over(loss_window),
            "loss_rank": row_number().over(loss_window).cast("bigint"),
        }
    )
