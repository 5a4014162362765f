"""Tests for empty input tables: reports return empty results and training jobs raise an error."""

import pytest

from tests.support.awkward import write_warehouse
from trainyard.queries import (
    datasets,
    examples,
    features,
    profiles,
    streams,
    tabular,
    training,
)


@pytest.fixture(scope="module")
def empty_warehouse(data_folder, tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("empty"), data_folder / "sf0.001", empty=True
    )


@pytest.mark.parametrize(
    "query",
    [
        datasets.build_trip_dataset,
        datasets.training_batches,
        examples.read_example_files,
        examples.check_eval_against_train_schema,
        profiles.numeric_feature_stats,
        profiles.quantile_histograms,
        tabular.read_birth_csv,
        streams.stream_score_requests,
        streams.stream_feature_stats,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_warehouse, query):
    assert query(spark, empty_warehouse).collect() == []


def test_approximate_profile_lists_all_columns_on_empty_input(spark, empty_warehouse):
    rows = profiles.approximate_trip_profile(spark, empty_warehouse).collect()
    assert [row[1:] for row in rows] == [(0, 0, None)] * 16


def test_fit_feature_transform_returns_defaults_on_empty_input(spark, empty_warehouse):
    rows = features.fit_feature_transform(spark, empty_warehouse).collect()
    constants = {row.feature: row[1:] for row in rows}
    assert constants["fare"] == (0, 0, None, None)
    assert constants["company"] == (None, None, [], None)
    assert constants["pickup_latitude"] == (None, None, None, [])


@pytest.mark.parametrize(
    "query",
    [
        training.train_wide_deep,
        tabular.custom_preprocessing,
        tabular.custom_trainer_birth_weight,
    ],
)
def test_training_raises_on_empty_input(spark, empty_warehouse, query):
    with pytest.raises(ValueError, match="rows"):
        query(spark, empty_warehouse)
