import json
import math
import random

import pytest

from tests.support import plain
from trainyard.operators import curves
from trainyard.operators.metrics import exact_auc, compute_slice_metrics
from trainyard.operators.slicing import aggregate_slices, select_slice

OVERALL_SLICE = [()]


def predictions(spark, labels, scores):
    logits = (
        math.log(score / (1 - score)) if 0 < score < 1 else 0.0 for score in scores
    )
    schema = "label bigint, probability double, logit double"
    return spark.createDataFrame(list(zip(labels, scores, logits)), schema)


def test_classifier_metrics_match_hand_computed_values(spark):
    row = curves.classifier_metrics(
        predictions(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8])
    ).first()
    assert (row.accuracy, row.precision, row.recall, row.auc) == (0.75, 1, 0.5, 0.75)
    assert row.average_loss == pytest.approx(0.472288, abs=1e-6)


def test_empty_predictions_return_one_metrics_row(spark):
    (row,) = curves.classifier_metrics(predictions(spark, [], [])).collect()
    assert row[0] == 0 and set(row[1:]) == {None}


def test_score_equal_to_threshold_is_predicted_negative(spark):
    thresholds = [step / 10_000 for step in range(10_001)]
    just_above = [math.nextafter(threshold, 1) for threshold in thresholds[:-1]]
    df = predictions(spark, [0] * 10_001 + [1] * 10_000, thresholds + just_above)
    actual = (
        curves.compute_threshold_curves(df, OVERALL_SLICE)
        .select("step", "tn", "fn")
        .collect()
    )
    assert sorted(actual) == [(step, step + 1, step) for step in range(10_001)]


def test_slice_column_can_share_name_with_output_column(spark):
    df = predictions(spark, [1], [0.25]).selectExpr("*", "'gold' AS bucket")
    actual = curves.compute_calibration_histogram(df, [("bucket",)]).collect()
    assert actual == [("bucket", "gold", 2501, 1, 1, 0.25)]


def test_exact_auc_distinguishes_nearly_equal_scores(spark):
    rng = random.Random(2)
    scores = [
        rng.choice([0.0, 0.3, rng.random()]) + rng.randrange(5) * 1e-15
        for _ in range(900)
    ]
    labels = [int(rng.random() < 0.2 + score / 2) for score in scores]
    metrics_df = compute_slice_metrics(
        predictions(spark, labels, scores), OVERALL_SLICE, extra={"area": exact_auc}
    )
    assert metrics_df.first().area == pytest.approx(
        plain.roc_auc(labels, scores), abs=1e-14
    )


def test_crossed_slices_do_not_collide_when_values_contain_delimiter(spark):
    df = spark.createDataFrame(
        [("x,y", "z"), ("x", "y,z"), ("x", None)], "a string, b string"
    )
    counts_df = aggregate_slices(df, [(), ("a",), ("a", "b")], [], {"rows": "count(*)"})

    def get_counts(*selection):
        return sorted(row.rows for row in select_slice(counts_df, *selection).collect())

    assert (get_counts(), get_counts("a"), get_counts("a", "x")) == ([3], [1, 2], [2])
    assert (get_counts("a,b"), get_counts("a,b", ("x", "y,z"))) == ([1, 1], [1])
