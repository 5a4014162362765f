"""Python reference implementations of the trip features, saved model and evaluation metrics."""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta
from functools import cache

import numpy as np
import pyarrow.parquet as pq

from tests.support import wire

NUMERIC_FEATURES = ["trip_miles", "fare", "trip_seconds"]
VOCAB_FEATURES = ["payment_type", "company"]
COORDINATE_FEATURES = [
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
]
CALENDAR_FEATURES = ["trip_start_hour", "trip_start_day", "trip_start_month"]
LOCATION_FEATURES = [
    f"{prefix}_{area}"
    for area in ("census_tract", "community_area")
    for prefix in ("pickup", "dropoff")
]
RAW_FEATURE_KINDS = {
    **dict.fromkeys(
        [
            "trip_start_timestamp",
            "trip_seconds",
            *CALENDAR_FEATURES,
            *LOCATION_FEATURES,
        ],
        "int",
    ),
    **dict.fromkeys(["trip_miles", "fare", "tips", *COORDINATE_FEATURES], "float"),
    **dict.fromkeys(VOCAB_FEATURES, "bytes"),
}
TRANSFORMED_COLUMNS = [
    f"{name}_xf" for name in RAW_FEATURE_KINDS if name != "trip_start_timestamp"
]
RECORD_KEY_COLUMNS = ["file_path", "record_no"]
SCORE_COLUMNS = ["logit", "probability", "prediction"]
SLICE_COLUMNS = ["slice_column", "slice_value"]


@cache
def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def to_float32(number: float | None) -> float | None:
    with np.errstate(over="ignore"):
        return None if number is None else float(np.float32(number))


def md5_to_int(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:13], 16)


def extract_raw_features(trip: dict) -> dict:
    start = trip["trip_start_timestamp"]
    trip = trip | {
        "trip_start_timestamp": start
        and (start - datetime(1970, 1, 1)) // timedelta(seconds=1),
        "trip_start_month": start and start.month,
        "trip_start_hour": start and start.hour,
        "trip_start_day": start and start.isoweekday() % 7 + 1,
    }
    return {
        n: to_float32(trip[n]) if kind == "float" else trip[n]
        for n, kind in RAW_FEATURE_KINDS.items()
    }


@cache
def raw_trips(folder: str, split: str | None = None) -> list[dict]:
    rows = []
    for trip in table(folder, "taxi_trips"):
        trip_split = (
            "train" if md5_to_int(trip["unique_key"]) / 2**52 <= 0.75 else "eval"
        )
        if split in (None, trip_split):
            rows.append(
                {
                    "unique_key": trip["unique_key"],
                    "split": trip_split,
                    **extract_raw_features(trip),
                }
            )
    return rows


@cache
def file_records(folder: str) -> list[dict]:
    """Return all parsed records from the example files, skipping corrupt files."""
    records = []
    for file in table(folder, "example_files"):
        status, payloads = wire.read_file(file["file_bytes"])
        for record_no, payload in enumerate(payloads if status == "ok" else []):
            metadata = {
                "file_path": file["file_path"],
                "record_no": record_no,
                "split": file["split"],
            }
            records.append({**metadata, "features": wire.parse_example(payload)})
    return records


def parse_trip(features: dict, ignore: str = "") -> dict | None:
    """Return the raw features of a parsed record, or None if it does not match the schema."""
    trip = {}
    for name, expected_kind in RAW_FEATURE_KINDS.items():
        kind, values = features.get(name, ("none", None))
        if not values or name == ignore:
            trip[name] = None
        elif (
            kind != expected_kind
            or len(values) > 1
            or (kind == "bytes" and not is_text(values[0]))
        ):
            return None
        else:
            trip[name] = values[0].decode() if kind == "bytes" else values[0]
    return trip


def is_text(value: bytes) -> bool:
    return value.decode(errors="replace").encode() == value


def read_valid_records(folder: str, split: str | None = None) -> list[dict]:
    pairs = (
        (record, parse_trip(record["features"])) for record in file_records(folder)
    )
    return [
        record | trip
        for record, trip in pairs
        if trip and split in (None, record["split"])
    ]


def get_or_default(trip: dict, name: str):
    return (
        ("" if name in VOCAB_FEATURES else 0) if trip.get(name) is None else trip[name]
    )


def finite_values(rows: list[dict], name: str) -> list[float]:
    return sorted(
        value for row in rows if math.isfinite(value := get_or_default(row, name))
    )


def label(trip: dict) -> int:
    return int(
        np.float32(get_or_default(trip, "tips"))
        > np.float32(get_or_default(trip, "fare")) * np.float32(0.2)
    )


def vocabulary(rows: list[dict], name: str) -> list[str]:
    counts = Counter(
        row[name] for row in rows if row[name] and not set(row[name]) & {"\r", "\n"}
    )
    return sorted(
        counts, key=lambda token: (counts[token], token.encode()), reverse=True
    )[:1000]


def transform_trip(trip: dict, constants: dict[str, list]) -> dict:
    """Transform a trip using per-feature ``constants``: mean and variance, vocabulary or bucket boundaries."""
    result = {
        name: get_or_default(trip, name)
        for name in RAW_FEATURE_KINDS
        if name != "trip_start_timestamp"
    }
    for name in NUMERIC_FEATURES:
        mean, variance = constants[name]
        result[name] = (result[name] - mean) / (math.sqrt(variance) or 1)
    for name in VOCAB_FEATURES:
        token, vocab = result[name], constants[name]
        result[name] = (
            vocab.index(token)
            if token in vocab
            else len(vocab) + md5_to_int(token) % 10
        )
    for name in COORDINATE_FEATURES:
        result[name] = sum(not result[name] < boundary for boundary in constants[name])
    return {
        f"{name}_xf": value for name, value in (result | {"tips": label(trip)}).items()
    }


class SavedModel:
    def __init__(self, folder: str):
        rows = table(folder, "saved_transform")
        self.constants = {
            row["feature"]: row["constants"] or row["tokens"] for row in rows
        }
        self.layers = {
            row["layer"]: (np.array(row["weights"]), np.array(row["biases"]))
            for row in table(folder, "saved_weights")
        }

    def scored(self, trip: dict) -> dict:
        """Return the trip with its transformed features, label, logit, probability and prediction."""
        row = trip | transform_trip(trip, self.constants) | {"label": label(trip)}
        activations = np.array([row[f"{name}_xf"] for name in NUMERIC_FEATURES])
        if not np.isfinite(activations).all():
            return row | dict.fromkeys(["logit", "probability", "prediction"])
        for layer_no in range(1, 6):
            weights, biases = self.layers[f"deep_{layer_no}"]
            activations = activations if layer_no == 1 else np.maximum(activations, 0)
            activations = activations @ weights.reshape(len(activations), -1) + biases
        logit = activations.item()
        for name in [*VOCAB_FEATURES, *COORDINATE_FEATURES, *CALENDAR_FEATURES]:
            weights = self.layers[name][0]
            index = row[f"{name}_xf"]
            logit += weights[index if 0 <= index < len(weights) else 0].item()
        probability = math.exp(-np.logaddexp(0, -logit))
        return row | {
            "logit": logit,
            "probability": probability,
            "prediction": int(probability > 0.5),
        }

    def predictions(self, trips: list[dict]) -> list[dict]:
        return [row for row in map(self.scored, trips) if row["logit"] is not None]


def metrics(rows: list[dict]) -> dict:
    labels, logits, scores = (
        np.array([r[n] for r in rows]) for n in ("label", "logit", "probability")
    )
    predictions = scores > 0.5
    has_both_classes = 0 < labels.sum() < len(labels)
    above_threshold = (
        scores > np.array([-1e-7, *(i / 199 for i in range(1, 199)), 1 + 1e-7])[:, None]
    )
    tp = above_threshold @ labels
    fp = above_threshold @ (1 - labels)
    precision = np.where(tp + fp > 0, tp / np.maximum(tp + fp, 1), 1)
    loss = (np.logaddexp(0, logits) - labels * logits).mean()
    return {
        "example_count": len(rows),
        "label_mean": labels.mean(),
        "prediction_mean": scores.mean(),
        "average_loss": loss,
        "loss": 40 * loss,
        "accuracy": (predictions == labels).mean(),
        "precision": labels[predictions].mean() if predictions.any() else 0.0,
        "recall": predictions[labels == 1].mean() if labels.any() else 0.0,
        "auc": -np.trapezoid(tp / tp[0], fp / fp[0]) if has_both_classes else None,
        "auc_precision_recall": (
            -np.trapezoid(precision, tp / tp[0]) if has_both_classes else None
        ),
    }


def slice_by_hour(rows: list[dict]) -> list[tuple[dict, list[dict]]]:
    """Return (slice key, rows) pairs for the overall slice and each trip start hour."""
    slices = [({"slice_column": "Overall", "slice_value": ""}, rows)]
    for hour in {row["trip_start_hour"] for row in rows} - {None}:
        hour_rows = [row for row in rows if row["trip_start_hour"] == hour]
        slices.append(
            ({"slice_column": "trip_start_hour", "slice_value": str(hour)}, hour_rows)
        )
    return slices


def roc_auc(labels: list[int], scores: list[float]) -> float:
    negatives = sorted(score for label, score in zip(labels, scores) if not label)
    positives = [score for label, score in zip(labels, scores) if label]
    twice_u_statistic = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    )
    return twice_u_statistic / 2 / len(positives) / len(negatives)


def is_approx_quantile(
    value: float, sorted_values: list[float], quantile: float
) -> bool:
    """Return whether ``value`` occurs within ``0.01 * len(sorted_values) + 1`` of the quantile's rank."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = quantile * len(sorted_values)
    tolerance = 0.01 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank <= target_rank + tolerance
        and max_rank >= target_rank - tolerance
    )


def are_approx_deciles(boundaries: list[float], sorted_values: list[float]) -> bool:
    """Return whether ``boundaries`` are the sorted, deduplicated values of nine approximate deciles."""
    matches = np.array(
        [
            [is_approx_quantile(b, sorted_values, k / 10) for k in range(1, 10)]
            for b in boundaries
        ]
    )
    is_well_formed = boundaries == sorted(set(boundaries)) and len(boundaries) <= 9
    return is_well_formed and matches.any(axis=0).all() and matches.any(axis=1).all()
