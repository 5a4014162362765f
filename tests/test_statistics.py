"""Tests for statistics operators, including code paths used only for very large inputs."""

import math
import random

import pytest
from pyspark.sql.functions import asc, lit

from tests.support.compare import assert_rows, collect_rows
from trainyard.execution import broadcast_if_small, collect_small
from trainyard.operators.histograms import equal_width_histogram
from trainyard.operators.moments import merge_moments, moments
from trainyard.operators.quantiles import exact_quantiles
from trainyard.operators.ranking import top_k
from trainyard.operators.sketches import approximate_quantiles
from trainyard.operators.statistics import domain_aggregate, compute_domains
from trainyard.operators.values import (
    count_values,
    unpivot_feature_lengths,
    unpivot_feature_values,
)


def make_frequency_df(spark, groups):
    rows = [(name, value, 1) for name, values in groups.items() for value in values]
    return spark.createDataFrame(rows, "name string, value double, frequency bigint")


@pytest.mark.parametrize("rows_per_sort", [10**6, 1000, 1])
def test_exact_quantiles_are_unchanged_by_range_narrowing(spark, rows_per_sort):
    rng = random.Random(1)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(701)
        ],
        "tight": [46.1 + rng.random() * 1e-7 for _ in range(500)],
        "hot": [0.0] * 300 + [-0.0] * 100 + [rng.gauss(0, 1) for _ in range(400)],
        "dirty": [1.0, math.nan, math.inf, None],
        None: [3.0, 1.0, 2.0],
        "nothing": [None],
    }
    counts = count_values(make_frequency_df(spark, groups), ["name"])
    actual = exact_quantiles(counts, ["name"], 10, rows_per_sort).collect()
    assert len(actual) == 5
    for row in actual:
        values = sorted(
            v for v in groups[row.name] if v is not None and math.isfinite(v)
        )
        ranks = [max(-(-k * len(values) // 10), 1) for k in range(11)]
        assert (row.num_finite, row.cuts) == (
            len(values),
            [values[rank - 1] for rank in ranks],
        )


def test_approximate_quantiles_are_within_one_percent_on_large_input(spark):
    (row,) = approximate_quantiles(spark.range(1_000_000), [], ["id"], 10).collect()
    assert row.cuts == pytest.approx(list(range(0, 1_000_001, 100_000)), abs=10_000)
    assert (row.cuts[0], row.cuts[-1]) == (0, 999_999)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_with_and_without_salting(spark, k):
    df = spark.range(200_000).selectExpr("id % 2 AS parity", "id")
    actual = top_k(df, ["parity"], [asc("id")], k).collect()
    assert sorted(actual) == [
        (parity, 2 * n + parity, n + 1) for parity in (0, 1) for n in range(k)
    ]


def test_domain_aggregate_is_exact_up_to_limit(spark):
    values = spark.range(0, 5000, 1, 7).selectExpr(
        "explode(array(1, 100, 101, 5000)) AS size", "id"
    )
    values = (
        values.where("id < size")
        .selectExpr("size", "binary(concat('é', id)) AS value")
        .repartition(5)
    )
    actual = dict(values.groupBy("size").agg(domain_aggregate("value")).collect())
    assert actual == {
        1: ["é0"],
        100: sorted(f"é{number}" for number in range(100)),
        101: None,
        5000: None,
    }


def test_compute_domains_omits_domains_over_limit(spark):
    counts = make_frequency_df(
        spark, {"fits": [3.0, 1.0, 2.0, None], "too many": [1.0, 2.0, 3.0, 4.0]}
    )
    assert compute_domains(counts, ["name"], limit=3).collect() == [
        ("fits", [1.0, 2.0, 3.0])
    ]


def test_histogram_includes_upper_bound_and_uses_one_bucket_for_constant(spark):
    values = make_frequency_df(
        spark, {"steps": map(float, range(11)), "same": [5.0, 5.0]}
    )
    actual = sorted(equal_width_histogram(values, ["name"]).collect())
    assert actual == [
        ("same", 0, 5, 5, 2),
        *(("steps", n, n, n + 1, 1 + n // 9) for n in range(10)),
    ]


def test_histogram_margin_centers_constant_value(spark):
    values = make_frequency_df(spark, {"same": [40.0, 40.0]})
    actual = sorted(
        equal_width_histogram(values, ["name"], constant_margin=0.5).collect()
    )
    assert [row.sample_count for row in actual] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
    assert (actual[0].low, actual[-1].high) == (39.5, 40.5)


def test_merged_moments_match_direct_computation(spark):
    groups = {
        "a": [1e9 + 1, 1e9 + 4, math.nan],
        "b": [None, -math.inf],
        "c": [1e9, 0.0],
    }
    values = make_frequency_df(spark, groups).withColumn("feature", lit("x"))
    merged = merge_moments(moments(values, ["name", "feature"]), ["feature"])
    assert_rows(merged, collect_rows(moments(values, ["feature"])), tolerance=1e-12)


def test_unpivot_handles_mixed_scalar_and_array_columns(spark):
    df = spark.createDataFrame(
        [(1, [2, None]), (None, [])], "`one.x` int, many array<int>"
    )

    def collect_sorted_pairs(unpivoted_df):
        return sorted((row.feature, str(row.value)) for row in unpivoted_df.collect())

    expected_values = [
        ("many", "2"),
        ("many", "None"),
        ("many", "None"),
        ("one.x", "1"),
        ("one.x", "None"),
    ]
    assert (
        collect_sorted_pairs(unpivot_feature_values(df, [], df.columns, "int"))
        == expected_values
    )
    expected_lengths = [("many", "0"), ("many", "1"), ("one.x", "1"), ("one.x", "None")]
    assert (
        collect_sorted_pairs(unpivot_feature_lengths(df, [], df.columns))
        == expected_lengths
    )


def test_large_table_is_neither_broadcast_nor_truncated(spark):
    def has_broadcast_hint(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    small_df, large_df = (
        broadcast_if_small(spark.range(size), max_rows=10) for size in (10, 50)
    )
    assert (has_broadcast_hint(small_df), small_df.count()) == (True, 10)
    assert (has_broadcast_hint(large_df), large_df.count()) == (False, 50)
    with pytest.raises(ValueError, match="more than 10 things"):
        collect_small(spark.range(11), "things", max_rows=10)
