"""Compare scoring queries with a row-by-row reference implementation of the saved model."""

import pytest

from tests.support import plain
from tests.support.compare import assert_rows
from trainyard.queries import scoring, streams


@pytest.fixture
def model(warehouse):
    return plain.SavedModel(warehouse)


def test_score_raw_requests(spark, warehouse, model):
    expected = [
        model.scored(request) for request in plain.table(warehouse, "score_requests")
    ]
    assert_rows(
        scoring.score_raw_requests(spark, warehouse),
        expected,
        ["request_id", *plain.SCORE_COLUMNS],
    )


def test_stream_score_requests(spark, warehouse, model):
    requests_by_id = {
        row["request_id"]: row for row in plain.table(warehouse, "score_requests")
    }
    expected = [model.scored(request) for request in requests_by_id.values()]
    assert_rows(
        streams.stream_score_requests(spark, warehouse),
        expected,
        ["request_id", *plain.SCORE_COLUMNS],
    )


def test_score_example_files(spark, warehouse, model):
    expected = []
    for record in plain.file_records(warehouse):
        if trip := plain.parse_trip(record["features"], ignore="tips"):
            row = model.scored(trip)
            expected.append(
                record | row | {"status": "no_score" if row["logit"] is None else "ok"}
            )
        else:
            expected.append(
                record | {"status": "misfit", "probability": None, "prediction": None}
            )
    columns = [*plain.RECORD_KEY_COLUMNS, "status", "probability", "prediction"]
    assert_rows(scoring.score_example_files(spark, warehouse), expected, columns)


def test_score_for_evaluation(spark, warehouse, model):
    result = scoring.score_for_evaluation(spark, warehouse)
    columns = [
        "unique_key",
        *plain.RAW_FEATURE_KINDS,
        *plain.TRANSFORMED_COLUMNS,
        "logit",
        "probability",
    ]
    assert_rows(
        result, [model.scored(trip) for trip in plain.raw_trips(warehouse)], columns
    )
