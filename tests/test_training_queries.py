"""Evaluate trained models on holdout data and compare convex models with their exact optimum."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import plain
from tests.support.compare import assert_rows, collect_rows
from trainyard.queries import tabular, training

LABEL_COLUMNS = ["unique_key", "label"]


@pytest.fixture
def learnable(data_folder):
    """Return the path of a warehouse with enough trips to train a useful model."""
    return str(data_folder / "sf0.01")


def label_scorable_trips(trips):
    rows = [
        t
        for t in trips
        if all(
            math.isfinite(plain.get_or_default(t, name))
            for name in plain.NUMERIC_FEATURES
        )
    ]
    return [trip | {"label": plain.label(trip)} for trip in rows]


def clipped_log_loss(labels, probabilities):
    clipped = np.clip(probabilities, 1e-7, 1 - 1e-7)
    return -np.log(np.where(labels, clipped, 1 - clipped)).mean()


def compute_baselines(train, holdout):
    """Return the ROC AUC of predicting the big-tip rate per payment type, and the log loss of the overall rate."""
    labels_by_payment = defaultdict(list)
    for trip in train:
        labels_by_payment[trip["payment_type"]].append(trip["label"])
    base_rate = np.mean([trip["label"] for trip in train])
    rate_by_payment = {
        payment: np.mean(labels) for payment, labels in labels_by_payment.items()
    }
    labels = [trip["label"] for trip in holdout]
    auc = plain.roc_auc(
        labels,
        [rate_by_payment.get(trip["payment_type"], base_rate) for trip in holdout],
    )
    return auc, clipped_log_loss(labels, base_rate)


def compute_trip_baselines(folder):
    return compute_baselines(
        *(
            label_scorable_trips(plain.raw_trips(folder, split))
            for split in ("train", "eval")
        )
    )


def test_wide_deep_outperforms_baselines(spark, learnable):
    result = training.train_wide_deep(spark, learnable).toArrow().to_pydict()
    baseline_auc, baseline_loss = compute_trip_baselines(learnable)
    assert plain.roc_auc(result["label"], result["probability"]) > baseline_auc + 0.02
    assert (
        clipped_log_loss(result["label"], result["probability"]) < baseline_loss - 0.1
    )


def test_wide_deep_scores_every_scorable_eval_trip(spark, warehouse):
    result = training.train_wide_deep(spark, warehouse).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_rows(
        result.drop("probability"),
        label_scorable_trips(plain.raw_trips(warehouse, "eval")),
        LABEL_COLUMNS,
    )


def test_warm_start_improves_on_saved_model(spark, learnable):
    result = training.warm_start_training(spark, learnable)
    saved_predictions = plain.SavedModel(learnable).predictions(
        plain.raw_trips(learnable, "eval")
    )
    expected = [
        row | {"start_probability": row["probability"]} for row in saved_predictions
    ]
    assert_rows(
        result.drop("probability"), expected, [*LABEL_COLUMNS, "start_probability"]
    )
    columns = result.toArrow().to_pydict()
    loss_before, loss_after = (
        clipped_log_loss(columns["label"], columns[name])
        for name in result.columns[-2:]
    )
    assert loss_after < loss_before - 0.05


def test_training_resumes_from_checkpoint(spark, learnable):
    stages = {
        row["stage"]: row
        for row in collect_rows(training.resume_stopped_training(spark, learnable))
    }
    saved_metrics = plain.metrics(
        plain.SavedModel(learnable).predictions(plain.raw_trips(learnable, "train"))
    )
    passes = {stage: row["passes_done"] for stage, row in stages.items()}
    loss = {stage: row["average_loss"] for stage, row in stages.items()}
    assert passes == {"initial": 0, "stopped": 2, "restored": 2, "finished": 4}
    assert {row["example_count"] for row in stages.values()} == {
        saved_metrics["example_count"]
    }
    assert loss["initial"] == pytest.approx(saved_metrics["average_loss"], abs=1e-9)
    assert loss["finished"] < loss["restored"] == loss["stopped"] < loss["initial"]


def test_training_history_records_each_quarter_pass_and_loss_improves(spark, learnable):
    history = sorted(training.training_history(spark, learnable).collect())
    model = plain.SavedModel(learnable)
    train_size = len(label_scorable_trips(plain.raw_trips(learnable, "train")))
    saved_metrics = plain.metrics(model.predictions(plain.raw_trips(learnable, "eval")))
    assert [row.quarter for row in history] == list(range(9))
    assert [row.examples_seen for row in history[::4]] == [
        0,
        train_size,
        2 * train_size,
    ]
    assert all(
        abs(row.examples_seen - row.quarter * train_size / 4) <= 0.05 * train_size
        for row in history
    )
    assert {row.eval_count for row in history} == {saved_metrics["example_count"]}
    initial_loss, *later_losses = (row.average_loss for row in history)
    assert initial_loss == pytest.approx(saved_metrics["average_loss"], abs=1e-9)
    assert (
        len(set(later_losses)) == 8
        and max(later_losses) < initial_loss
        and later_losses[-1] < 0.9 * initial_loss
    )


@pytest.mark.parametrize("tables", ["learnable", "awkward_warehouse"])
def test_model_is_refreshed_from_streamed_files(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows_by_split = {
        row.split: row for row in training.stream_refresh_model(spark, folder).collect()
    }
    assert sorted(rows_by_split) == ["eval", "train"]
    for split, row in rows_by_split.items():
        records = plain.read_valid_records(folder, split)
        expected = plain.metrics(plain.SavedModel(folder).predictions(records))
        assert (row.num_written, row.example_count) == (
            len(records),
            expected["example_count"],
        )
        assert (row.label_mean, row.start_loss) == pytest.approx(
            (expected["label_mean"], expected["average_loss"])
        )
        assert row.average_loss < (
            0.95 * row.start_loss if tables == "learnable" else math.inf
        )


def fit_logistic_regression(x, y):
    """Return weights minimizing mean log loss + 0.0005 * squared L2 norm; the first is an unregularized bias."""
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0] + [0.001] * (x.shape[1] - 1))
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)
    return weights


def test_custom_classifier_and_metric(spark, learnable):
    hasher = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    trips = plain.raw_trips(learnable)
    keys = [
        trip["unique_key"] if trip["company"] is None else trip["company"]
        for trip in trips
    ]
    normalized_hashes = {
        key: abs(hasher.hashBytes(key.encode()).asLong()) / (2**63 - 1)
        for key in set(keys)
    }
    is_train = np.array([normalized_hashes[key] <= 0.75 for key in keys])
    columns = [np.ones(len(trips)), [trip["payment_type"] == "Cash" for trip in trips]]
    for name in ("trip_miles", "fare"):
        values = np.array([plain.get_or_default(trip, name) for trip in trips])
        train_values = values[is_train & np.isfinite(values)]
        columns.append((values - train_values.mean()) / train_values.std())
    x = np.column_stack(columns)
    y = np.array(list(map(plain.label, trips)))
    is_finite = np.isfinite(x).all(axis=1)
    logits = x @ fit_logistic_regression(
        x[is_finite & is_train], y[is_finite & is_train]
    )
    holdout = [
        trips[index] | {"row": index} for index in np.flatnonzero(is_finite & ~is_train)
    ]
    expected = []
    for key, slice_trips in plain.slice_by_hour(holdout):
        z, labels = (
            values[[trip["row"] for trip in slice_trips]] for values in (logits, y)
        )
        metrics = {
            "example_count": len(slice_trips),
            "label_mean": labels.mean(),
            "average_loss": (np.logaddexp(0, z) - labels * z).mean(),
            "brier_score": ((1 / (1 + np.exp(-z)) - labels) ** 2).mean(),
        }
        expected.append(key | metrics)
    assert_rows(
        training.query_to_custom_model(spark, learnable), expected, tolerance=1e-6
    )


def test_wide_only_converges_to_optimum(spark, warehouse):
    model = plain.SavedModel(warehouse)
    feature_names = [
        *plain.VOCAB_FEATURES,
        *plain.COORDINATE_FEATURES,
        *plain.CALENDAR_FEATURES,
    ]
    trips = [model.scored(trip) for trip in plain.raw_trips(warehouse)]
    feature_blocks = [np.ones((len(trips), 1))]
    for name in feature_names:
        ids = np.array([trip[f"{name}_xf"] for trip in trips])
        ids[ids >= len(model.layers[name][0])] = 0
        feature_blocks.append(ids[:, None] == np.unique(ids))
    inputs = np.hstack(feature_blocks)
    is_train = np.array([trip["split"] == "train" for trip in trips])
    x = inputs[is_train]
    y = np.array([trip["label"] for trip in trips])[is_train]
    probabilities = 1 / (1 + np.exp(-inputs @ fit_logistic_regression(x, y)))
    expected = [
        t | {"probability": p}
        for t, p in zip(trips, probabilities)
        if t["split"] == "eval"
    ]
    assert_rows(
        training.train_wide_only(spark, warehouse),
        expected,
        [*LABEL_COLUMNS, "probability"],
        1e-7,
    )


def label_stats_by_slice(trips):
    return [
        key
        | {
            "example_count": len(rows),
            "label_mean": np.mean([row["label"] for row in rows]),
        }
        for key, rows in plain.slice_by_hour(trips)
    ]


def test_model_job_learns_from_example_files(spark, learnable):
    train, holdout = (
        label_scorable_trips(plain.read_valid_records(learnable, s))
        for s in ("train", "eval")
    )
    result = training.build_tip_model(spark, learnable)
    assert_rows(result.drop("average_loss", "auc"), label_stats_by_slice(holdout))
    overall = result.where("slice_column = 'Overall'").first()
    baseline_auc, baseline_loss = compute_baselines(train, holdout)
    assert overall.auc >= baseline_auc - 0.02
    assert overall.average_loss < baseline_loss


def test_trainer_job_learns_from_transformed_files(spark, learnable):
    train, holdout = (
        label_scorable_trips(plain.read_valid_records(learnable, s))
        for s in ("train", "eval")
    )
    (row,) = training.train_on_transformed_examples(spark, learnable).collect()
    baseline_auc, baseline_loss = compute_baselines(train, holdout)
    assert row.example_count == len(holdout)
    assert row.auc >= baseline_auc - 0.02
    assert row.average_loss < baseline_loss


def test_model_job_tolerates_corrupt_files(spark, awkward_warehouse):
    result = training.build_tip_model(spark, awkward_warehouse).where(
        "NOT isnan(average_loss)"
    )
    holdout = label_scorable_trips(plain.read_valid_records(awkward_warehouse, "eval"))
    assert_rows(result.drop("average_loss", "auc"), label_stats_by_slice(holdout))


def test_trips_to_evaluated_model(spark, warehouse):
    train, holdout = (plain.raw_trips(warehouse, split) for split in ("train", "eval"))
    (row,) = training.trips_to_evaluated_model(spark, warehouse).collect()
    assert row[:3] == (len(train), len(holdout), len(label_scorable_trips(holdout)))
    assert row.label_mean == pytest.approx(
        np.mean([trip["label"] for trip in label_scorable_trips(holdout)])
    )
    assert row.auc > 0.6


def test_end_to_end_pipeline_outperforms_baselines(spark, learnable):
    (row,) = training.trips_to_evaluated_model(spark, learnable).collect()
    baseline_auc, baseline_loss = compute_trip_baselines(learnable)
    assert row.auc >= baseline_auc
    assert row.average_loss < baseline_loss


def test_birth_weight_model_matches_least_squares_fit(spark, warehouse):
    rows = collect_rows(
        tabular.read_birth_csv(spark, warehouse).where("weight_pounds < double('inf')")
    )
    columns = ("is_male", "mother_age", "plurality", "gestation_weeks")
    x = np.array([[1.0, *(row[name] or 0 for name in columns)] for row in rows])
    y, splits = (
        np.array([row[name] for row in rows]) for name in ("weight_pounds", "split")
    )
    predictions = x @ np.linalg.lstsq(x[splits == "train"], y[splits == "train"])[0]
    expected = [
        {
            "split": split,
            "example_count": (split_mask := splits == split).sum(),
            "label_mean": y[split_mask].mean(),
            "prediction_mean": predictions[split_mask].mean(),
            "rmse": np.sqrt(((predictions - y)[split_mask] ** 2).mean()),
        }
        for split in set(splits)
    ]
    assert_rows(tabular.custom_trainer_birth_weight(spark, warehouse), expected)
