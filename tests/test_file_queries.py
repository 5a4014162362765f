"""Tests that compare example file queries with the pure-Python reference reader."""

import math
from collections import Counter, defaultdict
from functools import partial
from itertools import pairwise

import numpy as np
import pytest

from tests.support import plain, wire
from tests.support.compare import assert_rows, collect_rows
from trainyard.operators import sketches
from trainyard.queries import examples, features, profiles, streams
from trainyard.queries.warehouse import FLOAT_LISTS, INT_LISTS, LIST_FEATURES
from trainyard.schema import FLOAT, INT, Feature, FeatureSchema
from trainyard.sources import example_files, example_reader
from trainyard.sources.formats.example_scan import ExampleScan


@pytest.fixture(params=["whole files", "blocks"])
def either_route(request, monkeypatch):
    """Run with whole-file and block reads, forcing the latter by lowering the large-file thresholds."""
    if request.param == "blocks":
        monkeypatch.setattr(example_files, "OUTSIZED_BOUNDS", (100, 100))
        monkeypatch.setattr(
            example_reader, "ExampleScan", partial(ExampleScan, piece_bytes=3000)
        )


def test_read_example_files(spark, warehouse, either_route):
    columns = [*plain.RECORD_KEY_COLUMNS, "split", *plain.RAW_FEATURE_KINDS]
    assert_rows(
        examples.read_example_files(spark, warehouse),
        plain.read_valid_records(warehouse),
        columns,
    )


def test_spark_selects_features_and_validates_kinds(spark, monkeypatch):
    count = wire.feature("int", [3])
    rate = wire.feature("float", [0.5])
    records = [
        [("other", count), ("a.rate", rate), ("count", count)],
        [("count", rate), ("a.rate", rate)],
        [("count", rate), ("a.rate", count)],
        [("count", wire.feature("float", [])), ("Count", count)],
        [("count", rate), ("count", count)],
        [],
    ]
    content = wire.encode_example_file([wire.example(entries) for entries in records])
    files_schema = "file_path string, split string, file_bytes binary"
    files_df = spark.createDataFrame([("part", "train", content)], files_schema)
    # Stub the scan so the reader receives records decoded without a schema.
    untyped_df = example_reader.scan_records(spark, files_df)
    monkeypatch.setattr(example_reader, "scan_files", lambda *_: untyped_df)

    schema = FeatureSchema([Feature("count", INT), Feature("a.rate", FLOAT)])
    dataset = example_reader.Examples.read(spark, files_df, schema)
    expected_valid = [(0, 3, 0.5), (3, None, None), (4, 3, None), (5, None, None)]
    assert sorted(dataset.records(["record_no"]).collect()) == expected_valid
    rejected_df = dataset.rejected().select("record_no", "fault", "feature")
    assert sorted(rejected_df.collect()) == [
        (1, "wrong_kind", "count"),
        (2, "wrong_kind", "a.rate"),
    ]


def test_size_check_does_not_read_file_bytes_from_small_parquet_files(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(example_files, "OUTSIZED_BOUNDS", (5000, 5000))
    spark.range(0, 20, 1, 20).selectExpr(
        "string(id) AS file_path", "'train' AS split"
    ).write.parquet(folder)
    fail_on_read = (
        "if(split = 'train', raise_error('opened'), binary(split)) AS file_bytes"
    )
    scanned_df = example_reader.scan_records(
        spark, spark.read.parquet(folder).selectExpr("*", fail_on_read)
    )
    assert "features" in scanned_df.columns


def test_scan_examples_untyped(spark, warehouse, either_route):
    null_values = dict.fromkeys(["int_values", "float_values", "bytes_values"])
    columns = [*plain.RECORD_KEY_COLUMNS, "feature", "kind", *null_values]
    expected = [
        {
            **record,
            **null_values,
            "feature": name,
            "kind": kind,
            f"{kind}_values": values,
        }
        for record in plain.file_records(warehouse)
        for name, (kind, values) in record["features"].items()
    ]
    assert_rows(examples.scan_examples_untyped(spark, warehouse), expected, columns)


def test_verify_example_files(spark, warehouse, either_route):
    expected = []
    for file in plain.table(warehouse, "example_files"):
        status, payloads = wire.read_file(file["file_bytes"])
        mismatch_count = sum(
            plain.parse_trip(wire.parse_example(payload)) is None
            for payload in payloads
        )
        sizes = {
            "good_records": len(payloads),
            "payload_bytes": sum(map(len, payloads)),
        }
        file_key = {"file_path": file["file_path"], "split": file["split"]}
        expected.append(
            {**file_key, **sizes, "status": status, "misfit_records": mismatch_count}
        )
    assert_rows(examples.verify_example_files(spark, warehouse), expected)


def test_serialize_examples(spark, warehouse):
    def encode_feature(name, values):
        kind = (
            "int" if name in INT_LISTS else "float" if name in FLOAT_LISTS else "bytes"
        )
        if values is not None:
            values = [
                plain.to_float32(v) if kind == "float" else v
                for v in values
                if v is not None
            ]
        return name, wire.feature(kind, values)

    expected = []
    for row in plain.table(warehouse, "trip_feature_lists"):
        payload = wire.example(
            [encode_feature(name, row[name]) for name in sorted(LIST_FEATURES)]
        )
        expected.append(
            {**row, "payload": payload, "payload_crc": wire.masked_crc(payload)}
        )
    assert_rows(
        examples.serialize_examples(spark, warehouse),
        expected,
        ["example_id", "payload", "payload_crc"],
    )


def collect_feature_values(warehouse):
    feature_values = defaultdict(lambda: defaultdict(list))
    for record in plain.file_records(warehouse):
        for name, (kind, values) in record["features"].items():
            if kind != "none":
                feature_values[record["split"], name][kind].append(values)
    return feature_values, Counter(
        record["split"] for record in plain.file_records(warehouse)
    )


def expected_quantile(actual, sorted_values, decile):
    """Return the exact quantile, or ``actual`` if the sketch is over capacity and it is within tolerance."""
    if len(sorted_values) > 2000 and plain.is_approx_quantile(
        actual, list(sorted_values), decile / 10
    ):
        return actual
    return sorted_values[max(-(-decile * len(sorted_values) // 10) - 1, 0)]


@pytest.mark.parametrize("merge_steps", [1, 2])
def test_profile_example_files(spark, warehouse, monkeypatch, merge_steps):
    if merge_steps == 2:
        monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 0)

    def compute_stats(kind, values, median):
        if kind == "bytes":
            mean_length = np.mean([len(value) for value in values]) if values else None
            return {"num_unique": len(set(values)), "avg_length": mean_length}
        finite = np.sort([float(value) for value in values if math.isfinite(value)])
        stats = {"num_nan": sum(map(math.isnan, values)), "num_zeros": values.count(0)}
        if len(finite):
            stats |= {
                "mean": finite.mean(),
                "min_value": finite[0],
                "max_value": finite[-1],
            }
            stats |= {
                "std_dev": (finite - finite[0]).std(),
                "median": expected_quantile(median, finite, 5),
            }
        return stats

    result_df = profiles.profile_example_files(spark, warehouse)
    medians = {
        (row.split, row.feature, row.kind): row.median for row in result_df.collect()
    }
    feature_values, record_counts = collect_feature_values(warehouse)
    expected = [
        dict.fromkeys(
            "num_nan num_zeros mean std_dev min_value max_value median num_unique avg_length".split()
        )
        | {
            "split": split,
            "feature": name,
            "kind": kind,
            "num_examples": record_counts[split],
            "num_present": len(lists),
            "num_missing": record_counts[split] - len(lists),
            "min_values": min(map(len, lists)),
            "max_values": max(map(len, lists)),
            "total_values": sum(map(len, lists)),
            **compute_stats(
                kind,
                [v for values in lists for v in values],
                medians[split, name, kind],
            ),
        }
        for (split, name), lists_by_kind in feature_values.items()
        for kind, lists in lists_by_kind.items()
    ]
    assert_rows(result_df, expected)


def test_example_file_histograms(spark, warehouse):
    result_df = profiles.example_file_histograms(spark, warehouse)
    quantile_rows = result_df.where("histogram = 'quantile'").collect()
    lower_bounds = {
        (row.split, row.feature, row.kind, row.bucket): row.low for row in quantile_rows
    }

    def build_quantile_buckets(values, *key):
        edges = [values[max(-(-k * len(values) // 10) - 1, 0)] for k in range(11)]
        if key:
            edges[1:-1] = [
                expected_quantile(lower_bounds[*key, k], values, k)
                for k in range(1, 10)
            ]
        return [(low, high, len(values) / 10) for low, high in pairwise(edges)]

    def build_equal_width_buckets(values):
        low, high = values[0], values[-1]
        if low == high:
            return [(low, high, len(values))]
        counts = Counter(
            min(int(10 * (value - low) / (high - low)), 9) for value in values
        )
        edges = [*(low + k * (high - low) / 10 for k in range(10)), high]
        return [(*bounds, counts[k]) for k, bounds in enumerate(pairwise(edges))]

    expected = []
    for (split, name), lists_by_kind in collect_feature_values(warehouse)[0].items():
        for kind, lists in lists_by_kind.items():
            histograms = {
                "value_count": build_quantile_buckets(sorted(map(len, lists)))
            }
            values = (
                []
                if kind == "bytes"
                else [float(value) for value_list in lists for value in value_list]
            )
            if finite_values := sorted(filter(math.isfinite, values)):
                histograms["quantile"] = build_quantile_buckets(
                    finite_values, split, name, kind
                )
                histograms["equal_width"] = build_equal_width_buckets(finite_values)
            key = {"split": split, "feature": name, "kind": kind}
            expected += [
                key
                | {
                    "histogram": histogram_type,
                    "bucket": k,
                    "low": low,
                    "high": high,
                    "sample_count": n,
                }
                for histogram_type, buckets in histograms.items()
                for k, (low, high, n) in enumerate(buckets)
            ]
    assert_rows(result_df, expected)


def test_schema_summary(spark, warehouse):
    feature_values, record_counts = collect_feature_values(warehouse)
    expected = []
    for (split, name), lists_by_kind in feature_values.items():
        lists = [
            values for kind_lists in lists_by_kind.values() for values in kind_lists
        ]
        kind = "MIXED" if len(lists_by_kind) > 1 else next(iter(lists_by_kind)).upper()
        distinct = sorted(
            {value for values in lists_by_kind.get("bytes", []) for value in values}
        )
        has_domain = (
            kind == "BYTES"
            and 0 < len(distinct) <= 100
            and all(map(plain.is_text, distinct))
        )
        expected.append(
            {
                "split": split,
                "feature": name,
                "feature_type": kind,
                "presence": (
                    "required" if len(lists) == record_counts[split] else "optional"
                ),
                "valency": "single" if set(map(len, lists)) == {1} else "variable",
                "domain": b", ".join(distinct).decode() if has_domain else None,
            }
        )
    assert_rows(profiles.schema_summary(spark, warehouse), expected)


def compute_exact_constants(train):
    numeric_values = {
        name: plain.finite_values(train, name) for name in plain.NUMERIC_FEATURES
    }
    moments = {
        name: [np.mean(values), np.var(values)]
        for name, values in numeric_values.items()
    }
    return moments | {
        name: plain.vocabulary(train, name) for name in plain.VOCAB_FEATURES
    }


def test_fit_feature_transform(spark, warehouse):
    train = plain.read_valid_records(warehouse, "train")
    fitted = {
        row["feature"]: row
        for row in collect_rows(features.fit_feature_transform(spark, warehouse))
    }
    assert len(fitted) == 9
    for name, constants in compute_exact_constants(train).items():
        row = fitted[name]
        if name in plain.VOCAB_FEATURES:
            assert (row["tokens"], row["mean"], row["boundaries"]) == (
                constants,
                None,
                None,
            )
        else:
            assert [row["mean"], row["variance"]] == pytest.approx(constants, rel=1e-9)
    for name in plain.COORDINATE_FEATURES:
        assert plain.are_approx_deciles(
            fitted[name]["boundaries"], plain.finite_values(train, name)
        )


def test_fit_and_transform_examples(spark, warehouse):
    train = plain.read_valid_records(warehouse, "train")
    result_df = features.fit_and_transform_examples(spark, warehouse)
    rows_by_key = {
        (row["file_path"], row["record_no"]): row for row in collect_rows(result_df)
    }
    constants = compute_exact_constants(train)
    columns = [*plain.RECORD_KEY_COLUMNS, *plain.TRANSFORMED_COLUMNS]
    # Each boundary is an input value, so it can be recovered as the minimum of the bucket above it.
    for name in plain.COORDINATE_FEATURES:
        bucket_values = defaultdict(list)
        for trip in train:
            if math.isfinite(value := plain.get_or_default(trip, name)):
                bucket_values[
                    rows_by_key[trip["file_path"], trip["record_no"]][f"{name}_xf"]
                ].append(value)
        constants[name] = sorted(
            min(values) for bucket, values in bucket_values.items() if bucket
        )
        assert plain.are_approx_deciles(
            constants[name], plain.finite_values(train, name)
        )
    assert_rows(
        result_df,
        [trip | plain.transform_trip(trip, constants) for trip in train],
        columns,
    )


@pytest.mark.parametrize(
    "query, split",
    [
        (features.apply_saved_transform, "eval"),
        (streams.stream_transform_example_files, None),
    ],
)
def test_saved_transform_on_files(spark, warehouse, query, split):
    constants = plain.SavedModel(warehouse).constants
    trips = plain.read_valid_records(warehouse, split)
    result_df = query(spark, warehouse)
    columns = [
        *plain.RECORD_KEY_COLUMNS,
        *plain.TRANSFORMED_COLUMNS,
        *([] if split else ["split"]),
    ]
    assert_rows(
        result_df,
        [trip | plain.transform_trip(trip, constants) for trip in trips],
        columns,
    )
