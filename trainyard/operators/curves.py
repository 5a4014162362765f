"""Threshold curves, AUC and calibration per slice.

Scores are first binned on a fixed grid. This limits each slice to a few tens of thousands of rows
regardless of its size, and window functions run only on these aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lead

from trainyard.operators.metrics import METRICS, TOTALS, compute_metrics_from_totals
from trainyard.operators.slicing import SLICE_KEY, Slices, aggregate_slices

AUC_THRESHOLDS = 200
CURVE_STEPS = 10_000
CALIBRATION_BUCKETS = 10_000


def _threshold_index_sql(num_steps: int) -> str:
    """Return SQL for the smallest k with ``probability <= k / num_steps``.

    The ceiling of the product alone can be off by one due to floating-point rounding.
    """
    estimate = f"ceil(double(probability) * {num_steps})"
    return (
        f"CASE WHEN probability > {estimate} / {num_steps}D THEN {estimate} + 1 "
        f"WHEN probability > ({estimate} - 1) / {num_steps}D THEN {estimate} ELSE {estimate} - 1 END"
    )


# The first AUC threshold is just below 0, so that even a probability of 0 exceeds it.
GRIDS = {
    "area_step": f"greatest({_threshold_index_sql(AUC_THRESHOLDS - 1)}, 1L)",
    "step": _threshold_index_sql(CURVE_STEPS),
    "bucket": (
        f"CASE WHEN probability < 0 THEN 0L WHEN probability >= 1 THEN {CALIBRATION_BUCKETS + 1}L "
        f"ELSE floor(double(probability) * {CALIBRATION_BUCKETS}) + 1 END"
    ),
}


@dataclass(frozen=True)
class ScoreHistogram:
    """``TOTALS`` aggregated by group, slice and score bin for one or more of the ``GRIDS``."""

    rows: DataFrame
    keys: Sequence[str]
    grids: Sequence[str]

    @classmethod
    def of(
        cls,
        predictions: DataFrame,
        slices: Slices,
        group_cols: Sequence[str] = (),
        grids: Sequence[str] = tuple(GRIDS),
    ) -> ScoreHistogram:
        # Prefix the bin columns with an underscore to avoid name collisions with raw features.
        bin_cols = {f"_{grid}": expr(GRIDS[grid]) for grid in grids}
        totals_df = aggregate_slices(
            predictions.withColumns(bin_cols), slices, [*group_cols, *bin_cols], TOTALS
        )
        return cls(
            totals_df.withColumnsRenamed(dict(zip(bin_cols, grids))),
            [*group_cols, *SLICE_KEY],
            grids,
        )

    def metrics(self) -> DataFrame:
        """Compute the ``METRICS``, positives, negatives, auc and auc_precision_recall.

        Both AUCs use the trapezoidal rule over ``AUC_THRESHOLDS`` thresholds, with precision 1 where
        there are no predicted positives. They are null unless both classes are present.
        """
        descending_window = Window.partitionBy(*self.keys).orderBy(desc("area_step"))
        cumulative_df = self._cells("area_step").withColumns(
            {
                "tp": F.sum("positives").over(descending_window),
                "passed": F.sum("example_count").over(descending_window),
            }
        )
        previous_precision = (
            "coalesce(try_divide(tp - positives, passed - example_count), 1D)"
        )
        totals_df = cumulative_df.groupBy(*self.keys).agg(
            expr("sum((example_count - positives) * (tp - positives / 2)) AS roc"),
            expr(f"sum(positives * (tp / passed + {previous_precision}) / 2) AS pr"),
            expr("sum(example_count - positives) AS negatives"),
            *(expr(f"sum({name}) AS {name}") for name in TOTALS),
        )
        return compute_metrics_from_totals(
            totals_df,
            self.keys,
            "positives",
            "negatives",
            "try_divide(roc, double(positives) * negatives) AS auc",
            "if(negatives > 0, try_divide(pr, positives), NULL) AS auc_precision_recall",
        )

    def curves(self) -> DataFrame:
        """Compute tp, fp, tn, fn, precision and recall at step 0 and at each step where they change.

        At ``step`` k, a row is predicted positive if its probability exceeds ``k / CURVE_STEPS``.
        """
        ascending_window = Window.partitionBy(*self.keys).orderBy("step")
        unbounded_window = ascending_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        positives = F.sum("positives")
        negatives = expr("sum(example_count - positives)")
        cumulative_df = self._cells("step").withColumns(
            {
                "missed": positives.over(ascending_window),
                "dismissed": negatives.over(ascending_window),
                "all_positives": positives.over(unbounded_window),
                "all_negatives": negatives.over(unbounded_window),
            }
        )
        point = "named_struct('step', step, 'fn', missed, 'tn', dismissed)"
        origin = "named_struct('step', 0L, 'fn', 0L, 'tn', 0L)"
        needs_origin = "step > 0 AND missed + dismissed = example_count"
        points = f"inline(if({needs_origin}, array({origin}, {point}), array({point})))"
        return (
            cumulative_df.selectExpr(
                *self.keys, "all_positives", "all_negatives", points
            )
            .selectExpr(
                *self.keys,
                "step",
                "all_positives - fn AS tp",
                "all_negatives - tn AS fp",
                "tn",
                "fn",
            )
            .selectExpr(
                "*",
                "try_divide(tp, tp + fp) AS precision",
                "try_divide(tp, tp + fn) AS recall",
            )
        )

    def calibration(self) -> DataFrame:
        """Return the example count, label sum and prediction sum for each non-empty ``bucket``.

        Buckets include their lower bound. The first holds scores below 0, the last 1 and above.
        """
        return self._cells("bucket").selectExpr(
            *self.keys,
            "bucket",
            "example_count",
            "positives AS sum_label",
            "sum_prediction",
        )

    def _cells(self, grid: str) -> DataFrame:
        if list(self.grids) == [grid]:
            return self.rows
        sum_exprs = (expr(f"sum({name}) AS {name}") for name in TOTALS)
        return self.rows.groupBy(*self.keys, grid).agg(*sum_exprs)


def compute_metrics_with_auc(
    predictions: DataFrame, slices: Slices, group_cols: Sequence[str] = ()
) -> DataFrame:
    return ScoreHistogram.of(predictions, slices, group_cols, ["area_step"]).metrics()


def compute_threshold_curves(
    predictions: DataFrame, slices: Slices, group_cols: Sequence[str] = ()
) -> DataFrame:
    return ScoreHistogram.of(predictions, slices, group_cols, ["step"]).curves()


def compute_calibration_histogram(
    predictions: DataFrame, slices: Slices, group_cols: Sequence[str] = ()
) -> DataFrame:
    return ScoreHistogram.of(predictions, slices, group_cols, ["bucket"]).calibration()


def classifier_metrics(predictions: DataFrame) -> DataFrame:
    """Return the overall metrics and AUCs as exactly one row, even if ``predictions`` is empty."""
    metric_names = [*METRICS, "auc", "auc_precision_recall"]
    return compute_metrics_with_auc(predictions, [()]).selectExpr(
        "coalesce(max(example_count), 0L) AS example_count",
        *(f"max({name}) AS {name}" for name in metric_names if name != "example_count"),
    )


def fill_missing_steps(
    curves_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill the steps where a curve does not change, and add each step's ``threshold``."""
    ascending_window = Window.partitionBy(*group_cols, *SLICE_KEY).orderBy("step")
    return (
        curves_df.withColumn(
            "_next", lead("step", default=CURVE_STEPS + 1).over(ascending_window)
        )
        .withColumn("step", expr("explode(sequence(step, _next - 1))"))
        .withColumn("threshold", expr(f"step / {CURVE_STEPS}"))
        .drop("_next")
    )
