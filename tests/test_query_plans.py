"""Tests for physical plan properties that affect query scalability."""

import pytest

from trainyard.queries import datasets, features, profiles, scoring, tabular


@pytest.fixture
def plan_of(spark, data_folder, capsys):
    def explain(query):
        query(spark, str(data_folder / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return plan.count(f") {name}")


@pytest.mark.parametrize(
    "query",
    [
        datasets.tip_rate_by_split_and_hour,
        datasets.training_batches,
        profiles.equal_width_histograms,
        profiles.presence_and_value_counts,
        profiles.value_rank_histogram,
        features.assemble_model_inputs,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(plan_of, query):
    plan = plan_of(query)
    for forbidden in (
        "Python",
        "MapInArrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
    ):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "query",
    [
        datasets.project_trip_features,
        features.apply_vocabularies,
        scoring.score_for_evaluation,
    ],
)
def test_row_wise_queries_do_not_shuffle(plan_of, query):
    assert count_operators(plan_of(query), "Exchange") == 0


@pytest.mark.parametrize(
    "query",
    [datasets.warehouse_hash_split, scoring.score_for_evaluation],
)
def test_plan_has_single_arrow_udf_operator(plan_of, query):
    assert count_operators(plan_of(query), "ArrowEvalPython") == 1


def test_scan_prunes_unused_columns(plan_of):
    plan = plan_of(datasets.big_tipper_label)
    assert "ReadSchema: struct<unique_key:string,fare:double,tips:double>" in plan


def test_year_and_validity_filters_are_pushed_down(plan_of):
    plan = plan_of(tabular.preview_birth_splits)
    assert "GreaterThanOrEqual(year,2005)" in plan
    assert "GreaterThan(weight_pounds,0.0)" in plan


@pytest.mark.parametrize("query", [profiles.top_values, profiles.infer_string_domains])
def test_top_k_applies_partial_limit_before_shuffle(plan_of, query):
    assert ", Partial\n" in plan_of(query)
