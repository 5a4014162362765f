"""Tests for exporting tables with array-valued features."""

from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from tests.support import wire
from tests.support.plans import settings, get_shuffled_columns
from trainyard.plans import dataset
from trainyard.plans.dataset import export_examples
from trainyard.sources.example_writer import write_split_shards

COLUMNS = "split string, key int, `a.b` array<bigint>, features array<double>, payload array<string>"


def read_shards(folder, split="train"):
    return [
        wire.read_file(path.read_bytes())[1]
        for path in sorted(Path(folder, split).iterdir())
    ]


@pytest.mark.parametrize(
    "features, shuffled",
    [
        (["id", "array(id) AS a", "array(string(id)) AS b"], ["split", "payload"]),
        (["id", "array(id) AS a", "string(id) AS b"], ["split", "id", "a", "b"]),
    ],
)
def test_array_heavy_table_is_serialized_before_shuffle(
    spark, folder, monkeypatch, features, shuffled
):
    shuffled_columns = []

    def write_spy(df, *args, **kwargs):
        shuffled_columns.extend(get_shuffled_columns(df))
        return write_split_shards(df, *args, **kwargs)

    monkeypatch.setattr(dataset, "write_split_shards", write_spy)
    source_df = spark.range(10).selectExpr(
        "if(id < 7, 'train', 'eval') AS split", *features
    )
    assert export_examples(source_df, folder).records == {"train": 7, "eval": 3}
    assert shuffled_columns == [shuffled]


def test_null_empty_and_duplicate_rows_serialize_to_exact_bytes(spark, folder):
    def encode_payload(key, ints, floats, strings):
        features = {
            "a.b": ("int", ints),
            "features": ("float", floats),
            "key": ("int", key),
            "payload": ("bytes", strings),
        }
        return wire.example(
            [(name, wire.feature(*values)) for name, values in features.items()]
        )

    rows = [
        *[
            (
                "train",
                1,
                [-1, None, 2**62],
                [0.1, None, float("inf"), -0.0],
                ["", None, "é"],
            )
        ]
        * 2,
        ("train", None, None, None, None),
        ("eval", 1, [], [None], []),
    ]
    export_examples(spark.createDataFrame(rows, COLUMNS), folder)
    assert Counter(sum(read_shards(folder), [])) == {
        encode_payload([1], [-1, 2**62], [0.1, float("inf"), -0.0], ["", "é"]): 2,
        encode_payload(None, None, None, None): 1,
    }
    assert read_shards(folder, "eval") == [[encode_payload([1], [], [], [])]]


def test_empty_table_writes_one_empty_shard_per_split(spark, folder):
    assert (
        export_examples(spark.createDataFrame([], COLUMNS), folder).read().collect()
        == []
    )
    assert read_shards(folder) == read_shards(folder, "eval") == [[]]


@pytest.mark.parametrize("split", ["holdout", None])
def test_unknown_split_raises_and_leaves_no_output(spark, folder, split):
    with pytest.raises(Exception, match=f"split is {split!r}"):
        export_examples(
            spark.createDataFrame([(split, 1, [1], [1.0], ["a"])], COLUMNS), folder
        )
    assert not Path(folder).exists()


def test_shards_are_balanced_and_shuffled(spark, folder):
    df = spark.range(3000, numPartitions=3).selectExpr(
        "'train' AS split", "array(id) AS ids"
    )
    export_examples(df, folder, shards=4)
    shards = [
        [wire.parse_example(record)["ids"][1][0] for record in shard]
        for shard in read_shards(folder)
    ]
    assert list(map(len, shards)) == [750] * 4
    for ids in shards:
        assert (
            0.45
            < np.mean([prev_id < next_id for prev_id, next_id in pairwise(ids)])
            < 0.55
        )
        assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.15


@pytest.mark.parametrize(
    "count, values",
    [
        (4000, "array(id)"),
        (100, "array_repeat(id << 40, 200)"),
        (100, "array(space(1000))"),
    ],
)
def test_shard_size_stays_bounded_as_row_count_or_array_size_grows(
    spark, folder, count, values
):
    df = spark.range(count, numPartitions=2).selectExpr(
        "'train' AS split", f"{values} AS feature"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        assert export_examples(df, folder).records["train"] == count
    assert max(len(b"".join(shard)) for shard in read_shards(folder)) < 20_000
