"""Test streaming jobs over multiple micro-batches, including replay of a written but uncommitted batch."""

import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import plain
from tests.support.compare import assert_rows, collect_rows
from trainyard.operators.metrics import compute_slice_metrics, filter_valid_predictions
from trainyard.operators.moments import moments
from trainyard.operators.sampling import HashSplit
from trainyard.operators.values import unpivot_feature_values
from trainyard.plans.model_folder import export_model
from trainyard.plans.reports import load_rejected
from trainyard.plans.transforming import OUTPUT_SCHEMA, save_transform
from trainyard.presets import trips
from trainyard.queries.warehouse import Warehouse
from trainyard.schema import FeatureSchema
from trainyard.sources.example_folder import ExampleFolder
from trainyard.sources.example_reader import Examples
from trainyard.sources.tables import load_table, stream_table
from trainyard.streaming.examples import (
    stream_examples,
    stream_transformed,
    stream_transformed_examples,
)
from trainyard.streaming.monitoring import stream_metrics, stream_moments
from trainyard.streaming.scoring import stream_scores
from trainyard.streaming.sinks import SNAPSHOTS_TO_RETAIN, read_latest_snapshot


@pytest.fixture
def source(spark, awkward_warehouse):
    return Warehouse(spark, awkward_warehouse)


@pytest.fixture
def run_in_parts(spark, source, tmp_path, folder):
    """Stream a table in ``num_batches`` micro-batches, deleting the first commit to force a replay on restart."""

    def run(table_name, start_query, num_batches=3):
        table = pq.read_table(f"{source.folder}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def write_and_process(batch_ids):
            for batch_id in batch_ids:
                rows = table.take(list(range(batch_id, len(table), num_batches)))
                pq.write_table(rows, input_dir / f"{batch_id}.parquet")
            schema_ddl = source.table(table_name).schema.toDDL()
            start_query(
                stream_table(spark, str(input_dir), schema_ddl, files_per_batch=1)
            ).awaitTermination()

        write_and_process([0])
        for commit in list(Path(folder, "_checkpoint/commits").iterdir()):
            commit.unlink()
        write_and_process(range(1, num_batches))

    return run


def test_stream_examples(spark, source, run_in_parts, folder):
    def start_query(stream_df):
        features_df = trips.project_features(stream_df, "unique_key AS row_id")
        return stream_examples(features_df, HashSplit(), folder)

    run_in_parts("taxi_trips", start_query)
    output = ExampleFolder(spark, folder, ["train", "eval"], trips.RAW_SCHEMA)
    assert_rows(
        output.read(),
        plain.raw_trips(source.folder),
        ["split", *plain.RAW_FEATURE_KINDS],
    )


@pytest.mark.parametrize("job", [stream_transformed, stream_transformed_examples])
def test_stream_transformed_files(spark, source, run_in_parts, folder, tmp_path, job):
    schema_path = trips.RAW_SCHEMA.save(spark, f"{tmp_path}/schema.json")
    transform_path = save_transform(
        spark, source.saved_transform(), f"{tmp_path}/transform", trips.RAW_SCHEMA
    )
    run_in_parts(
        "example_files", lambda files: job(files, schema_path, transform_path, folder)
    )

    expected = list(
        map(
            plain.SavedModel(source.folder).scored,
            plain.read_valid_records(source.folder),
        )
    )
    if job is stream_transformed:
        assert_rows(
            load_table(spark, folder),
            expected,
            [*plain.RECORD_KEY_COLUMNS, "split", *plain.TRANSFORMED_COLUMNS],
        )
    else:
        output_schema = FeatureSchema.load(spark, f"{transform_path}/{OUTPUT_SCHEMA}")
        output = ExampleFolder(spark, folder, ["train", "eval"], output_schema)
        assert_rows(output.read(), expected, ["split", *plain.TRANSFORMED_COLUMNS])
    rejected_df = Examples.read(
        spark, source.example_files(), trips.RAW_SCHEMA
    ).rejected()
    assert Counter(load_rejected(spark, folder).collect()) == Counter(
        rejected_df.collect()
    )


def test_stream_scores_deduplicates_requests_across_batches(
    spark, source, run_in_parts, folder, tmp_path
):
    model_path = export_model(spark, source.saved_model(), f"{tmp_path}/model")
    run_in_parts(
        "score_requests", lambda df: stream_scores(df, "request_id", model_path, folder)
    )
    requests_by_id = {
        row["request_id"]: row for row in plain.table(source.folder, "score_requests")
    }
    expected = map(plain.SavedModel(source.folder).scored, requests_by_id.values())
    assert_rows(
        load_table(spark, folder), list(expected), ["request_id", *plain.SCORE_COLUMNS]
    )


def test_stream_moments(spark, source, run_in_parts, folder):
    group_cols = ["payment_type"]
    features = ["fare", "trip_seconds"]
    run_in_parts(
        "taxi_trips", lambda df: stream_moments(df, group_cols, features, folder)
    )
    values = unpivot_feature_values(
        source.table("taxi_trips"), group_cols, features, "double"
    )
    assert_rows(
        read_latest_snapshot(spark, folder),
        collect_rows(moments(values, [*group_cols, "feature"])),
    )


def test_late_row_rewrites_only_its_partition_and_unused_snapshots_are_deleted(
    spark, tmp_path, folder
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    batches = [
        [("a", "Monday"), ("b", "Monday"), ("a", "Tuesday")],
        *[[("a", "Monday")]] * 5,
    ]
    for batch_id, rows in enumerate(batches):
        shops, days = map(list, zip(*rows))
        pq.write_table(
            pa.table({"shop": shops, "day": days, "x": [1.0] * len(rows)}),
            input_dir / f"{batch_id}.parquet",
        )
        os.utime(input_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    stream_df = stream_table(
        spark, str(input_dir), "shop string, day string, x double", files_per_batch=1
    )
    stream_moments(stream_df, ["shop", "day"], ["x"], folder).awaitTermination()

    counts = sorted(
        read_latest_snapshot(spark, folder).select("shop", "day", "num_rows").collect()
    )
    assert counts == [("a", "Monday", 6), ("a", "Tuesday", 1), ("b", "Monday", 1)]
    partition_counts = [
        len(list(snapshot.glob("_part=*")))
        for snapshot in sorted(Path(folder).glob("snapshot-*"))
    ]
    assert partition_counts == [2] + [1] * SNAPSHOTS_TO_RETAIN


def test_stream_metrics(spark, source, run_in_parts, folder):
    run_in_parts(
        "prediction_log",
        lambda df: stream_metrics(df, trips.SLICES, ["model_id"], folder),
    )
    predictions = filter_valid_predictions(source.table("prediction_log"))
    expected = compute_slice_metrics(predictions, trips.SLICES, ["model_id"])
    assert_rows(read_latest_snapshot(spark, folder), collect_rows(expected))
