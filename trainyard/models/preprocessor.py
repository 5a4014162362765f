"""Estimator that fits preprocessing steps on a full dataset."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial
from typing import Any

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trainyard.execution import materialize, run_concurrently
from trainyard.functions.numeric import finite_or_null
from trainyard.functions.syntax import quote
from trainyard.models.persistence import JsonStage
from trainyard.models.steps import Buckets, Step, Vocabulary, ZScore
from trainyard.models.transform import (
    FeatureTransform,
    stages_from_json,
    stages_to_json,
    build_step_input_exprs,
)
from trainyard.operators.quantiles import exact_quantiles
from trainyard.operators.sketches import (
    QUANTILE_SKETCH,
    TASK_GROUP,
    inner_quantiles_sql,
)
from trainyard.operators.statistics import get_top_k_values
from trainyard.operators.values import count_values, unpivot_feature_values


class Preprocessor(Estimator, JsonStage):
    """Fit preprocessing steps in stages. Later stages can reference the outputs of earlier ones.

    >>> Preprocessor([ZScore("z", "weight / weeks")], [ZScore("gap", "abs(z)")]).fit(train)

    All steps in a stage are fitted together in at most three passes, regardless of the number of
    steps: one for moments and sketches, one for vocabularies and one for exact quantiles.
    """

    def __init__(self, *stages: Iterable[Step]):
        super().__init__()
        self.stages = [list(stage) for stage in stages]
        names = [step.name for stage in self.stages for step in stage]
        if len(set(names)) < len(names):
            raise ValueError(f"step names repeat: {names}")

    def _fit(self, dataset: DataFrame) -> FeatureTransform:
        fitted_stages = []
        for stage in filter(None, self.stages):
            fitted_stages.append(
                _fit_stage(FeatureTransform(*fitted_stages).transform(dataset), stage)
            )
        return FeatureTransform(*fitted_stages)

    def to_json(self) -> dict[str, Any]:
        return stages_to_json(self.stages)

    @classmethod
    def from_json(cls, state: dict[str, Any]) -> Preprocessor:
        return cls(*stages_from_json(state))


def _fit_stage(df: DataFrame, stage: list[Step]) -> list[Step]:
    inputs = df.selectExpr(
        *(
            f"{sql} AS {quote(name)}"
            for name, sql in build_step_input_exprs(df, stage).items()
        )
    )
    steps_by_fit_fn = defaultdict(list)
    for step in stage:
        if fit_fn := _get_fit_function(step):
            steps_by_fit_fn[fit_fn].append(step)
    results = run_concurrently(
        df.sparkSession,
        *(partial(fn, inputs, steps) for fn, steps in steps_by_fit_fn.items()),
    )
    fitted_by_name = {step.name: step for steps in results for step in steps}
    return [fitted_by_name.get(step.name, step) for step in stage]


def _get_fit_function(step: Step) -> Callable[[DataFrame, list], list[Step]] | None:
    match step:
        case Vocabulary():
            return _fit_vocabularies
        case Buckets(exact=True):
            return _fit_exact_buckets
        case Buckets() | ZScore():
            return _fit_from_summaries
    return None


def _fit_from_summaries(inputs: DataFrame, steps: list[ZScore | Buckets]) -> list[Step]:
    """Fit z-scores and approximate buckets by merging partial aggregates from each task group."""
    finite_exprs = []
    partial_aggs = []
    merge_exprs = []
    for index, step in enumerate(steps):
        value_col = f"value_{index}"
        partial_col = f"part_{index}"
        finite_exprs.append(
            f"{finite_or_null(f'double({quote(step.name)})')} AS {value_col}"
        )
        if isinstance(step, ZScore):
            summary_sql = f"avg({value_col}), var_pop({value_col})"
            merge_exprs.append(
                f"sort_array(collect_list({partial_col}) FILTER (WHERE {partial_col}.size > 0))"
            )
        else:
            summary_sql = f"{QUANTILE_SKETCH.format(number=value_col)} AS sketch"
            quantiles_sql = inner_quantiles_sql(
                f"kll_merge_agg_double({partial_col}.sketch)", step.count
            )
            merge_exprs.append(
                f"if(sum({partial_col}.size) > 0, struct({quantiles_sql}, sum({partial_col}.size)), NULL)"
            )
        partial_aggs.append(
            expr(f"struct(count({value_col}) AS size, {summary_sql}) AS {partial_col}")
        )
    partials_df = (
        inputs.selectExpr(f"{TASK_GROUP} AS tasks", *finite_exprs)
        .groupBy("tasks")
        .agg(*partial_aggs)
    )
    (summaries,) = partials_df.selectExpr(*merge_exprs).collect()
    return [
        (
            _with_moments(step, summary)
            if isinstance(step, ZScore)
            else _with_boundaries(step, *(summary or ([], 0)))
        )
        for step, summary in zip(steps, summaries)
    ]


def _with_moments(step: ZScore, group_stats: list[tuple[int, float, float]]) -> ZScore:
    counts, means, variances = np.array(group_stats or [(1, 0.0, 0.0)]).T
    mean = means[0] + np.average(means - means[0], weights=counts)
    variance = np.average(variances + (means - mean) ** 2, weights=counts)
    return replace(step, mean=float(mean), variance=float(variance))


def _fit_exact_buckets(inputs: DataFrame, steps: list[Buckets]) -> list[Step]:
    values_df = unpivot_feature_values(
        inputs, [], [step.name for step in steps], "double"
    )
    counts_df = materialize(count_values(values_df, ["feature"]))
    summaries_by_feature = {}
    for num_buckets in {step.count for step in steps}:
        features = [step.name for step in steps if step.count == num_buckets]
        feature_counts_df = counts_df.where(counts_df["feature"].isin(features))
        for row in exact_quantiles(
            feature_counts_df, ["feature"], num_buckets
        ).collect():
            summaries_by_feature[row.feature] = row.cuts[1:-1], row.num_finite
    return [
        _with_boundaries(step, *summaries_by_feature.get(step.name, ([], 0)))
        for step in steps
    ]


def _with_boundaries(
    step: Buckets, cut_points: list[float], num_values: int
) -> Buckets:
    # Adding zero normalizes -0.0 to 0.0.
    return replace(
        step,
        boundaries=sorted({cut + 0.0 for cut in cut_points}),
        num_values=num_values,
    )


def _fit_vocabularies(inputs: DataFrame, steps: list[Vocabulary]) -> list[Step]:
    tokens_df = unpivot_feature_values(
        inputs, [], [step.name for step in steps], "string"
    ).where(r"value != '' AND NOT contains(value, '\n') AND NOT contains(value, '\r')")
    max_top_k = max(step.top_k for step in steps)
    top_tokens_df = get_top_k_values(
        count_values(tokens_df, ["feature"]), ["feature"], max_top_k
    )
    ranked_by_feature = defaultdict(list)
    for row in top_tokens_df.toArrow().sort_by("rank").to_pylist():
        ranked_by_feature[row["feature"]].append(row)
    return [
        replace(
            step,
            tokens=[row["value"] for row in ranked_by_feature[step.name][: step.top_k]],
            frequencies=[
                row["frequency"] for row in ranked_by_feature[step.name][: step.top_k]
            ],
        )
        for step in steps
    ]
