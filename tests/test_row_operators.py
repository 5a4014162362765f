"""Tests for column operations, schema validation, sampling and shuffling."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import avg, col, expr

from tests.support.plans import get_shuffled_columns
from trainyard.operators.columns import discard_columns, map_rows, to_example_columns
from trainyard.operators.conformance import conform, find_schema_violations
from trainyard.operators.sampling import KEY_HASHES, HashSplit, split_by_range
from trainyard.operators.shuffling import (
    assign_batches,
    add_shard_positions,
    shuffle_rows,
)
from trainyard.presets.births import SPLIT_YEARS
from trainyard.schema import BYTES, FLOAT, INT, Feature, FeatureSchema
from trainyard.session import get_shuffle_partitions


def test_discard_columns_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="no column row_id"):
        discard_columns(spark.range(1), ["row_id"])


def test_to_example_columns_casts_types_and_drops_null_elements(spark):
    df = spark.sql("SELECT 7Y AS `a.b`, 0.1D AS c, array(1, NULL, -77) AS d, 'x' AS e")
    cast_df = to_example_columns(df)
    assert [dtype for _, dtype in cast_df.dtypes] == [
        "bigint",
        "float",
        "array<bigint>",
        "string",
    ]
    assert cast_df.first() == (7, pytest.approx(0.1), [1, -77], "x")


@pytest.mark.parametrize(
    "kind", ["boolean", "decimal(9,2)", "timestamp", "binary", "array<array<int>>"]
)
def test_unsupported_types_are_rejected_even_when_all_null(spark, kind):
    with pytest.raises(TypeError, match="column x has type"):
        to_example_columns(spark.sql(f"SELECT CAST(NULL AS {kind}) AS x"))


def test_map_rows_passes_native_python_values(spark):
    schema = "a bigint, b double, c boolean, d string, e date, f array<int>"
    rows = [
        (2**62 + 1, float("nan"), True, "é", date(2020, 1, 2), [1, None]),
        (None,) * 6,
    ]
    df = spark.createDataFrame(rows, schema).coalesce(1)
    mapped_df = map_rows(
        df, lambda row: {"text": repr(tuple(row.values()))}, "text string"
    )
    assert [row.text for row in mapped_df.collect()] == [repr(row) for row in rows]


def test_conform_splits_examples_into_valid_and_rejected(spark):
    schema = FeatureSchema(
        [
            Feature("point", FLOAT, scalar=False, required=True, fixed_length=2),
            Feature("name", BYTES),
        ]
    )
    examples = spark.createDataFrame(
        [
            (1, [1.0, None, 2.0], None),
            (2, None, ["a", "b"]),
            (3, [], []),
            (4, [1.0, 2.0], ["a", "b"]),
        ],
        "id int, point array<double>, name array<string>",
    )
    valid_df, rejected_df = conform(examples, schema, ["id"])
    assert valid_df.collect() == [(1, [1.0, 2.0], "")]
    assert rejected_df.collect() == [
        (2, "point", "missing", None),
        (3, "point", "wrong_length", 0),
        (4, "name", "too_many_values", 2),
    ]
    assert find_schema_violations(examples, schema, ["id"]).count() == 4
    assert find_schema_violations(examples, FeatureSchema(), ["id"]).isEmpty()


def test_schema_save_load_round_trip(spark, folder):
    schema = FeatureSchema(
        [Feature("a", INT, required=True), Feature("b", BYTES, domain=("", "é"))]
    )
    assert (
        FeatureSchema.load(spark, schema.save(spark, f"{folder}/schema.json")) == schema
    )


@pytest.mark.parametrize("key_hash", KEY_HASHES)
def test_samples_are_nested_and_independent_of_partitioning(spark, key_hash):
    keys_df = spark.range(4000).selectExpr("nullif(id % 2000, 0) AS key")

    def count_sampled_rows(rate, df=keys_df):
        return Counter(HashSplit(rate, 0.75, key_hash).assign(df, "key").collect())

    small = count_sampled_rows(0.2)
    large = count_sampled_rows(0.5)
    full = count_sampled_rows(1.0)
    assert large == count_sampled_rows(0.5, keys_df.repartition(3))
    assert set(large.values()) == {2}
    assert len(full) == 1999
    assert len(large) == pytest.approx(1000, rel=0.1)
    assert sum(row.split == "train" for row in large) == pytest.approx(750, rel=0.1)
    assert {row.key for row in small} <= {
        row.key for row in large if row.split == "train"
    }


def test_value_on_split_boundary_is_assigned_to_train(spark):
    df = spark.createDataFrame([(0.0,), (0.375,), (0.3750001,)], "chance double")
    split_col = HashSplit(0.5, 0.75).place(lambda bound: col("chance") < bound)
    assert [split for (split,) in df.select(split_col).collect()] == [
        "train",
        "train",
        "eval",
    ]


@pytest.mark.parametrize("arguments", [(1.5, 0.5), (0.5, -0.1), (0.5, 0.5, "sha")])
def test_hash_split_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        HashSplit(*arguments)


def test_split_by_range_bounds_are_inclusive(spark):
    years = [(year,) for year in (1979, 1980, 2004, 2005, 2007, 2008, 2009, None)]
    year_to_split = dict(
        split_by_range(
            spark.createDataFrame(years, "year int"), "year", SPLIT_YEARS
        ).collect()
    )
    assert year_to_split == {
        1980: "train",
        2004: "train",
        2005: "eval",
        2007: "eval",
        2008: "test",
    }


def test_duplicate_rows_are_distributed_evenly_across_shards_and_batches(spark):
    df = spark.range(6000, numPartitions=2).selectExpr("if(id < 2000, 0, id) AS key")
    hot_key_fraction = avg(expr("int(key = 0)"))
    by_shard = (
        add_shard_positions(shuffle_rows(df, 6)).groupBy("shard").agg(hot_key_fraction)
    )
    by_batch = (
        assign_batches(df, batch_size=1000).groupBy("batch").agg(hot_key_fraction)
    )
    for groups in (by_shard, by_batch):
        assert [fraction for _, fraction in groups.collect()] == pytest.approx(
            [1 / 3] * 6, abs=0.06
        )


def test_batching_adds_only_id_and_epoch_to_shuffled_columns(spark):
    batches = assign_batches(spark.range(100).toDF("key"), batch_size=7, epochs=2)
    assert get_shuffled_columns(batches) == [["key", "_id", "epoch"]]


@pytest.mark.parametrize("keys", [[], [None], [None, "a", "a", "", None, "b"] * 9])
def test_null_and_duplicate_rows_are_batched_in_hash_order(spark, keys):
    df = spark.createDataFrame([(key,) for key in keys], "key string").coalesce(1)
    num_buckets = 4 * get_shuffle_partitions(spark)
    expected = []
    for epoch in range(3):
        hashed_rows = (
            spark.range(len(keys))
            .selectExpr("id", f"xxhash64(id, {epoch}L, 5L) AS draw")
            .collect()
        )
        hashed_rows.sort(key=lambda row: (row.draw % num_buckets, row.draw))
        expected += [
            (epoch, *divmod(index, 4), keys[row.id])
            for index, row in enumerate(hashed_rows)
        ]
    assert (
        sorted(assign_batches(df, batch_size=4, epochs=3, seed=5).collect()) == expected
    )
