"""Approximate statistics for scalar columns, computed in one scan that shuffles only small sketches.

The quantile sketch is randomised, so results may vary between runs within its error bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from trainyard.functions.numeric import finite_or_null
from trainyard.functions.syntax import quote, string_literal

# A KLL sketch of this size has a rank error of about 0.1%.
_QUANTILE_SKETCH_SIZE = 2000
# 2^15 HyperLogLog registers give a distinct count with a standard error of about 0.6%.
_DISTINCT_SKETCH_BITS = 15
_TASKS_PER_MERGE = 500

# Sketches are first merged within each task group, so no single task receives them all.
TASK_GROUP = f"spark_partition_id() DIV {_TASKS_PER_MERGE}"
QUANTILE_SKETCH = f"kll_sketch_agg_double({{number}}, {_QUANTILE_SKETCH_SIZE})"

# Maps each statistic to its (partial aggregate SQL template, merge function).
_NUMERIC_AGGREGATES = {
    "num_finite": ("count({number})", "sum"),
    "numbers": (QUANTILE_SKETCH, "kll_merge_agg_double"),
}
_RANGE_AGGREGATES = {
    "least": ("min({number})", "min"),
    "most": ("max({number})", "max"),
}
_CARDINALITY_AGGREGATES = {
    "num_missing": ("count_if({identity} IS NULL)", "sum"),
    "seen": (f"hll_sketch_agg({{identity}}, {_DISTINCT_SKETCH_BITS})", "hll_union_agg"),
}


def approximate_quantiles(
    df: DataFrame, by: Sequence[str], features: Sequence[str], parts: int
) -> DataFrame:
    """Approximate ``exact_quantiles`` per group and ``feature``. Only the min and max are exact."""
    summaries = _aggregate_sketches(
        df, by, features, _NUMERIC_AGGREGATES | _RANGE_AGGREGATES
    ).where("num_finite > 0")
    cuts = f"concat(array(least), {inner_quantiles_sql('numbers', parts)}, array(most)) AS cuts"
    return summaries.selectExpr(*by, "feature", "num_finite", cuts)


def sketch_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute a lightweight profile per ``feature``: num_missing, approx_unique and approx_median."""
    return _aggregate_sketches(
        df, [], features, _NUMERIC_AGGREGATES | _CARDINALITY_AGGREGATES
    ).selectExpr(
        "feature",
        "coalesce(num_missing, 0L) AS num_missing",
        "hll_sketch_estimate(seen) AS approx_unique",
        f"if(num_finite > 0, {inner_quantiles_sql('numbers', 2)}[0], NULL) AS approx_median",
    )


def _aggregate_sketches(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    aggregate_specs: dict[str, tuple[str, str]],
) -> DataFrame:
    """Aggregate features in wide format, which suits sketches, then unpivot to one row per feature.

    Each task builds partial sketches, which are merged in two stages so no task receives them all.
    """
    input_exprs = []
    aggregates = []
    feature_structs = []
    for i, feature in enumerate(features):
        column = quote(feature)
        is_numeric = isinstance(df.schema[feature].dataType, NumericType)
        input_exprs.append(
            f"double({finite_or_null(column) if is_numeric else 'NULL'}) AS number_{i}"
        )
        # Hashing lets the sketch count doubles and empty strings, and treats all NaNs as one value.
        input_exprs.append(
            f"if({column} IS NULL, NULL, xxhash64({column})) AS identity_{i}"
        )
        fields = [f"'feature', {string_literal(feature)}"]
        for name, (template, merge_fn) in aggregate_specs.items():
            sql = template.format(number=f"number_{i}", identity=f"identity_{i}")
            aggregates.append(expr(f"{sql} AS {name}_{i}"))
            fields.append(f"'{name}', {merge_fn}({name}_{i})")
        feature_structs.append(f"named_struct({', '.join(fields)})")
    return (
        df.selectExpr(*by, f"{TASK_GROUP} AS tasks", *input_exprs)
        .groupBy(*by, "tasks")
        .agg(*aggregates)
        .groupBy(*by)
        .agg(expr(f"array({', '.join(feature_structs)}) AS rows"))
        .selectExpr(*by, "inline(rows)")
    )


def fits_one_task_group(df: DataFrame) -> bool:
    """Return whether a scan has few enough partitions to merge its sketches in a single stage."""
    return df.rdd.getNumPartitions() <= _TASKS_PER_MERGE


def inner_quantiles_sql(sketch: str, parts: int) -> str:
    """Build SQL for the quantiles that split a non-empty sketch into ``parts`` equal-frequency bins."""
    fractions = ", ".join(f"{k}D / {parts}" for k in range(1, parts))
    return (
        f"kll_sketch_get_quantile_double({sketch}, array({fractions}))"
        if fractions
        else "array()"
    )
