"""Data profiling for example files with an unknown schema."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, first, lit

from trainyard.execution import SMALL_TABLE_ROWS, materialize, run_concurrently, stage
from trainyard.functions.numeric import finite_or_null, is_finite
from trainyard.operators.histograms import (
    BUCKETS,
    explode_buckets,
    count_in_buckets,
    quantile_histogram,
)
from trainyard.operators.joins import join_null_safe
from trainyard.operators.schema_inference import infer_features
from trainyard.operators.sketches import (
    QUANTILE_SKETCH,
    TASK_GROUP,
    fits_one_task_group,
    inner_quantiles_sql,
)
from trainyard.operators.statistics import (
    RANKED_VALUES,
    domain_aggregate,
    list_aggregates,
    get_top_k_values,
    text_aggregates,
)

_GROUP_KEYS = ["split", "feature", "kind"]
_BUCKET_COLUMNS = ("least", "most", "counts")


class ExampleProfile:
    """Statistics per split, feature and feature kind.

    The scanned records are decoded once. Bytes values and list lengths are counted exactly. Numeric
    values are never shuffled: one pass merges their ranges and quantile sketches, and a second
    merges their bucket counts and moments about the median.
    """

    def __init__(self, records_df: DataFrame, with_numbers: bool = True):
        """Build the profile. ``with_numbers=False`` skips staging but only supports ``inferred_features``."""
        values_df = stage(_values(records_df)) if with_numbers else _values(records_df)
        self._tally, numeric_summaries = run_concurrently(
            records_df.sparkSession,
            lambda: materialize(_tally(values_df)),
            lambda: _summarise_numbers(values_df) if with_numbers else [],
        )
        dfs = [_summarise_lists(self._tally), *numeric_summaries]
        self._summary = _to_single_partition(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        )

    def damaged_files(self) -> DataFrame:
        return self._tally.where("fault IS NOT NULL").selectExpr(
            "file_path", "split", "fault"
        )

    def statistics(self) -> DataFrame:
        """Return summary statistics for each feature.

        Includes presence counts for all kinds, moments and median for numeric features, and distinct
        count and length for bytes features. The median is approximate; everything else is exact. A
        feature that never has a value list is reported with kind 'none'.
        """
        count_exprs = {
            name: expr(f"if(kind IN ('int', 'float'), coalesce({name}, 0L), NULL)")
            for name in ("num_nan", "num_zeros")
        }
        stats_df = self._features().withColumns(
            {**count_exprs, "median": col("cuts")[BUCKETS // 2]}
        )
        return stats_df.drop(
            "num_not_text", "num_finite", "cuts", "lengths", "domain", *_BUCKET_COLUMNS
        )

    def histograms(self) -> DataFrame:
        """Return histogram buckets for each feature, with the type in the ``histogram`` column.

        The types are 'equal_width' and 'quantile' for numeric values, and 'value_count' for list
        lengths. The 'quantile' histogram is approximate; the other two are exact.
        """
        numeric_df = self._summary.where("num_finite > 0")
        lengths_df = self._summary.where("num_non_missing > 0").selectExpr(
            *_GROUP_KEYS,
            "num_non_missing AS num_finite",
            f"{_exact_deciles_sql('lengths', 'num_non_missing')} AS cuts",
        )
        return (
            explode_buckets(
                self._summary.where("counts IS NOT NULL"), _GROUP_KEYS, BUCKETS
            )
            .withColumn("histogram", lit("equal_width"))
            .unionByName(
                quantile_histogram(numeric_df, _GROUP_KEYS).withColumn(
                    "histogram", lit("quantile")
                )
            )
            .unionByName(
                quantile_histogram(lengths_df, _GROUP_KEYS).withColumn(
                    "histogram", lit("value_count")
                )
            )
        )

    def top_values(self) -> DataFrame:
        """Return the most frequent bytes values by rank. Invalid UTF-8 is replaced with U+FFFD."""
        keys = ["split", "feature"]
        ranked_df = get_top_k_values(
            self._tally.selectExpr(*keys, "bytes AS value", "frequency"),
            keys,
            RANKED_VALUES,
        )
        totals_df = self._summary.where("num_unique > 0").select(
            *keys, "tot_num_values"
        )
        cumulative_frequency = F.sum("frequency").over(
            Window.partitionBy(*keys).orderBy("rank")
        )
        return join_null_safe(ranked_df, broadcast(totals_df), keys).select(
            *keys,
            "rank",
            expr("make_valid_utf8(string(value)) AS value"),
            "frequency",
            (cumulative_frequency / col("tot_num_values")).alias("cumulative_share"),
        )

    def inferred_features(self) -> DataFrame:
        """Run ``infer_features``, adding a text ``domain`` and a ``binary`` flag for mostly non-text bytes."""
        is_all_text = "every(kind = 'bytes' AND num_not_text = 0)"
        text_exprs = {
            "domain": f"if({is_all_text}, max(domain), NULL)",
            "binary": "max_by(2 * num_not_text > tot_num_values, struct(num_non_missing, kind))",
        }
        return infer_features(
            self._features().where("kind != 'none'"), ["split"], text_exprs
        )

    def _features(self) -> DataFrame:
        agg_exprs = (
            first(name, ignorenulls=True).alias(name)
            for name in self._summary.drop(*_GROUP_KEYS).columns
        )
        split_window = Window.partitionBy("split")
        feature_window = Window.partitionBy("split", "feature")
        return (
            self._summary.groupBy(*_GROUP_KEYS)
            .agg(*agg_exprs)
            .withColumns(
                {
                    "num_examples": F.sum("records").over(split_window),
                    "kinds": count("*").over(feature_window),
                }
            )
            .where("feature IS NOT NULL AND (kind != 'none' OR kinds = 1)")
            .selectExpr(
                "* EXCEPT (records, kinds, num_unique)",
                "num_examples - num_non_missing AS num_missing",
                "if(kind = 'bytes', num_unique, NULL) AS num_unique",
            )
        )


def _values(records_df: DataFrame) -> DataFrame:
    """Explode feature lists into one row per ``number`` or ``bytes`` value, weighted by ``frequency``.

    The first row of each list also holds the list's ``length``, and the first row of each record
    has ``records`` set to 1. Empty lists, empty records and corrupt files (with their ``fault``)
    also produce one row each.
    """
    sizes_sql = ", ".join(
        f"array_size(entry.{kind}_values)" for kind in ("int", "float", "bytes")
    )
    return (
        records_df.selectExpr(
            "split",
            "fault",
            "file_path",
            "record_no",
            "posexplode_outer(features) AS (entry_no, entry)",
        )
        .selectExpr("* EXCEPT (entry)", "entry.*", f"coalesce({sizes_sql}) AS length")
        .selectExpr("*", "explode(sequence(0, greatest(length - 1, 0))) AS at")
        .selectExpr(
            *_GROUP_KEYS,
            "if(at = 0, bigint(length), NULL) AS length",
            "coalesce(double(get(int_values, at)), double(get(float_values, at))) AS number",
            "get(bytes_values, at) AS bytes",
            "fault",
            "nvl2(fault, file_path, NULL) AS file_path",
            "copies AS frequency",
            "int(record_no IS NOT NULL AND coalesce(entry_no, 0) = 0 AND at = 0) AS records",
        )
    )


def _tally(values_df: DataFrame) -> DataFrame:
    """Compute the ``frequency`` of each list ``length``, ``bytes`` value and corrupt file's ``fault``.

    Lengths and bytes values are counted per feature. The non-null column identifies a row's
    grouping set. The ``records`` column sums to the number of records in each split.
    """
    grouping_sets = [
        [*_GROUP_KEYS, "length"],
        [*_GROUP_KEYS, "bytes"],
        ["split", "fault", "file_path"],
    ]
    return values_df.groupingSets(
        grouping_sets, *_GROUP_KEYS, "length", "bytes", "fault", "file_path"
    ).agg(
        expr("sum(frequency) AS frequency"),
        expr("if(grouping(fault) = 0, sum(records), 0L) AS records"),
    )


def _summarise_lists(frequencies_df: DataFrame) -> DataFrame:
    lengths_sql = "collect_list(struct(length AS value, frequency)) FILTER (WHERE length IS NOT NULL)"
    return frequencies_df.groupBy(*_GROUP_KEYS).agg(
        expr("sum(records) AS records"),
        *list_aggregates("length"),
        *text_aggregates("bytes"),
        domain_aggregate("bytes"),
        expr(f"sort_array({lengths_sql}) AS lengths"),
    )


def _summarise_numbers(values_df: DataFrame) -> list[DataFrame]:
    """Compute quantiles, bucket counts and moments for numeric values.

    Sums are centred on the median to keep the standard deviation numerically stable for large values.
    """
    numeric_df = values_df.selectExpr(
        *_GROUP_KEYS, "number + 0D AS value", "frequency"
    ).where("value IS NOT NULL")
    quantiles_df = _to_single_partition(_sketch_numbers(numeric_df))
    ranges_df = quantiles_df.selectExpr(
        *_GROUP_KEYS,
        "min_value AS least",
        "max_value AS most",
        f"cuts[{BUCKETS // 2}] AS median",
    )
    moment1, moment2 = (
        f"sum(frequency * pow(value - median, {power})) / sum(frequency)"
        for power in (1, 2)
    )
    counts_df = count_in_buckets(
        join_null_safe(
            numeric_df.where(is_finite("value")), broadcast(ranges_df), _GROUP_KEYS
        ),
        _GROUP_KEYS,
        BUCKETS,
        expr(f"max(median) + {moment1} AS mean"),
        expr(f"sqrt({moment2} - pow({moment1}, 2)) AS std_dev"),
    )
    return [quantiles_df, counts_df]


def _sketch_numbers(numeric_df: DataFrame) -> DataFrame:
    """Compute counts, range and approximate deciles, merging within task groups and then across them."""
    exploded_df = numeric_df.selectExpr(
        *_GROUP_KEYS,
        f"{TASK_GROUP} AS tasks",
        "value",
        f"{finite_or_null('value')} AS finite",
        "explode(array_repeat(0, int(frequency)))",
    )
    # Output column -> (aggregate expression, function that merges its partial results).
    agg_specs = {
        "num_nan": ("count_if(isnan(value))", "sum"),
        "num_zeros": ("count_if(value = 0)", "sum"),
        "num_finite": ("count(finite)", "sum"),
        "min_value": ("min(finite)", "min"),
        "max_value": ("max(finite)", "max"),
        "sketch": (QUANTILE_SKETCH.format(number="finite"), "kll_merge_agg_double"),
    }
    cuts_sql = f"concat(array(min_value), {inner_quantiles_sql('sketch', BUCKETS)}, array(max_value))"
    agg_exprs = [
        expr(f"{agg_sql} AS {name}") for name, (agg_sql, _) in agg_specs.items()
    ]
    merge_exprs = [
        expr(f"{merge_fn}({name}) AS {name}")
        for name, (_, merge_fn) in agg_specs.items()
    ]
    if fits_one_task_group(numeric_df):
        merged_df = exploded_df.groupBy(*_GROUP_KEYS).agg(*agg_exprs)
    else:
        merged_df = (
            exploded_df.groupBy(*_GROUP_KEYS, "tasks")
            .agg(*agg_exprs)
            .groupBy(*_GROUP_KEYS)
            .agg(*merge_exprs)
        )
    return merged_df.selectExpr(
        "* EXCEPT (sketch)", f"if(num_finite > 0, {cuts_sql}, NULL) AS cuts"
    )


def _exact_deciles_sql(value_counts: str, total: str) -> str:
    """Return SQL for the exact deciles of a sorted array of (``value``, ``frequency``) structs.

    The frequencies must sum to ``total``.
    """
    rank_sql = f"greatest((k * {total} + {BUCKETS - 1}) DIV {BUCKETS}, 1)"
    merge_sql = f"if(at.seen >= {rank_sql}, at, named_struct('seen', at.seen + next.frequency, 'value', next.value))"
    decile_sql = f"aggregate({value_counts}, named_struct('seen', 0L, 'value', 0L), (at, next) -> {merge_sql}).value"
    return f"transform(sequence(0, {BUCKETS}), k -> double({decile_sql}))"


def _to_single_partition(summary_df: DataFrame) -> DataFrame:
    """Collect the summary and recreate it as a single partition to avoid further shuffles.

    The summary has only a few rows per feature, so its size scales with the schema.
    """
    arrow_table = summary_df.limit(SMALL_TABLE_ROWS + 1).toArrow()
    if arrow_table.num_rows > SMALL_TABLE_ROWS:
        raise ValueError(
            f"the summaries of the features fill more than {SMALL_TABLE_ROWS} rows"
        )
    return summary_df.sparkSession.createDataFrame(
        arrow_table, summary_df.schema
    ).coalesce(1)
