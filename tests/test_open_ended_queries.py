"""Invariant tests for queries that have more than one valid result."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.support import plain
from tests.support.compare import assert_rows, collect_rows
from trainyard.queries import datasets, features, profiles, tabular


def finite(rows, name):
    return sorted(
        float(r[name]) for r in rows if r[name] is not None and math.isfinite(r[name])
    )


def test_warehouse_hash_split_matches_guava(spark, warehouse):
    hasher = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    expected = []
    for key, count in Counter(
        trip["unique_key"] for trip in plain.raw_trips(warehouse)
    ).items():
        fingerprint = hasher.hashBytes(key.encode()).asLong()
        if (hash_fraction := abs(fingerprint) / (2**63 - 1)) < 0.1:
            row = {
                "unique_key": key,
                "fingerprint": fingerprint,
                "selection_chance": hash_fraction,
            }
            expected += [
                row | {"split": "eval" if hash_fraction > 0.075 else "train"}
            ] * count
    assert_rows(datasets.warehouse_hash_split(spark, warehouse), expected)


def test_shards_are_balanced_and_contain_each_row_once(spark, warehouse):
    sharded_df = datasets.shuffle_into_shards(spark, warehouse)
    trips = plain.table(warehouse, "taxi_trips")
    assert_rows(
        sharded_df.select("unique_key", "company"), trips, ["unique_key", "company"]
    )
    positions_by_shard = defaultdict(list)
    for row in collect_rows(sharded_df):
        positions_by_shard[row["shard"]].append(row["position"])
    assert sorted(positions_by_shard) == list(range(16))
    for positions in positions_by_shard.values():
        assert sorted(positions) == list(range(len(positions)))
        assert len(positions) == pytest.approx(len(trips) / 16, rel=0.05)


def test_shards_are_not_ordered_by_time_or_skewed_by_company(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    start_times = {
        trip["unique_key"]: trip["trip_start_timestamp"]
        for trip in plain.raw_trips(folder)
    }
    rows = collect_rows(
        datasets.shuffle_into_shards(spark, folder).orderBy("shard", "position")
    )
    timestamps = [
        start_times[row["unique_key"]] for row in rows if start_times[row["unique_key"]]
    ]
    assert 0.45 < np.mean([a < b for a, b in pairwise(timestamps) if a != b]) < 0.55
    totals = Counter(row["company"] for row in rows)
    for shard in range(16):
        counts = Counter(row["company"] for row in rows if row["shard"] == shard)
        assert all(
            count / counts.total() <= totals[name] / len(rows) + 0.1
            for name, count in counts.items()
        )


def test_batches_are_full_and_cover_each_epoch(spark, warehouse):
    train_key_counts = Counter(
        trip["unique_key"] for trip in plain.raw_trips(warehouse, "train")
    )
    rows = collect_rows(datasets.training_batches(spark, warehouse))
    assert len(rows) == 2 * train_key_counts.total()
    for epoch in (0, 1):
        epoch_rows = [row for row in rows if row["epoch"] == epoch]
        assert Counter(row["unique_key"] for row in epoch_rows) == train_key_counts
        batch_positions = sorted((row["batch"], row["position"]) for row in epoch_rows)
        assert batch_positions == [
            divmod(index, 40) for index in range(len(epoch_rows))
        ]


def test_batches_are_reshuffled_each_epoch(spark, data_folder):
    folder = str(data_folder / "sf0.01")
    rows = collect_rows(datasets.training_batches(spark, folder))
    batch_ids = {(row["epoch"], row["unique_key"]): row["batch"] for row in rows}
    observations = [
        (
            trip["trip_start_timestamp"],
            batch_ids[0, trip["unique_key"]],
            batch_ids[1, trip["unique_key"]],
        )
        for trip in plain.raw_trips(folder, "train")
        if trip["trip_start_timestamp"]
    ]
    assert np.abs(np.corrcoef(observations, rowvar=False) - np.eye(3)).max() < 0.1


def test_preview_returns_up_to_100_valid_rows_per_split(spark, warehouse):
    splits = {
        year: "train" if year < 2005 else "eval" for year in range(1980, 2008)
    } | {2008: "test"}
    measures = ["weight_pounds", "mother_age", "plurality", "gestation_weeks"]
    fields = [*measures, "is_male", "mother_race"]
    valid_rows = Counter(
        (splits[birth["year"]], *(birth[name] for name in fields))
        for birth in plain.table(warehouse, "births")
        if birth["year"] in splits
        and all((birth[name] or 0) > 0 for name in (*measures, "month"))
    )
    preview = Counter(
        map(
            tuple,
            tabular.preview_birth_splits(spark, warehouse)
            .select("split", *fields)
            .collect(),
        )
    )
    assert preview <= valid_rows
    split_sizes = Counter(row[0] for row in valid_rows.elements())
    assert Counter(row[0] for row in preview.elements()) == {
        s: min(n, 100) for s, n in split_sizes.items()
    }


def test_quantile_histograms(spark, warehouse):
    histograms = defaultdict(list)
    for row in collect_rows(
        profiles.quantile_histograms(spark, warehouse).orderBy("bucket")
    ):
        histograms[row["split"], row["feature"]].append(row)
    for split in ("train", "eval"):
        for name in set(plain.RAW_FEATURE_KINDS) - set(plain.VOCAB_FEATURES):
            values, rows = (
                finite(plain.raw_trips(warehouse, split), name),
                histograms[split, name],
            )
            assert [row["bucket"] for row in rows] == list(range(10 if values else 0))
            if values:
                assert (rows[0]["low"], rows[-1]["high"]) == (values[0], values[-1])
            for prev_row, row in pairwise(rows):
                assert prev_row["low"] <= prev_row["high"] == row["low"]
                assert plain.is_approx_quantile(row["low"], values, row["bucket"] / 10)
                assert row["sample_count"] == len(values) / 10


def test_approximate_trip_profile(spark, warehouse):
    trips = plain.table(warehouse, "taxi_trips")
    rows = collect_rows(profiles.approximate_trip_profile(spark, warehouse))
    assert sorted(row["feature"] for row in rows) == sorted(
        set(trips[0]) - {"trip_start_timestamp"}
    )
    for row in rows:
        non_null_values = [
            trip[row["feature"]] for trip in trips if trip[row["feature"]] is not None
        ]
        distinct_count = len(
            {value if value == value else "NaN" for value in non_null_values}
        )
        assert row["num_missing"] == len(trips) - len(non_null_values)
        assert abs(row["approx_unique"] - distinct_count) <= 0.05 * distinct_count + 2
        if not non_null_values or isinstance(non_null_values[0], str):
            assert row["approx_median"] is None
        else:
            assert plain.is_approx_quantile(
                row["approx_median"], finite(trips, row["feature"]), 0.5
            )


def test_approximate_bucket_boundaries(spark, warehouse):
    rows = collect_rows(features.approximate_bucket_boundaries(spark, warehouse))
    assert [row["feature"] for row in rows] == plain.COORDINATE_FEATURES
    for row in rows:
        values = plain.finite_values(
            plain.raw_trips(warehouse, "train"), row["feature"]
        )
        assert row["num_values"] == len(values)
        assert plain.are_approx_deciles(row["boundaries"], values)
