"""Feature schema inference from statistics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from trainyard.execution import collect_small
from trainyard.functions.syntax import string_literal
from trainyard.operators.statistics import compute_presence_stats
from trainyard.operators.values import unpivot_feature_lengths
from trainyard.schema import Feature, FeatureSchema, get_feature_kind


def infer_features(
    presence_stats: DataFrame,
    by: Sequence[str],
    extra_aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Infer each feature's properties from its presence statistics (one row per ``kind``).

    - feature_type: the kind in upper case, or 'MIXED', in which case ``kind`` is the most frequent.
    - presence: 'required' if the feature is present in every example, else 'optional'.
    - valency: 'single' if every list has exactly one value, else 'variable'.
    - fixed_length: the list length of a required feature, if it is constant and non-zero.
    - scalar: whether the maximum list length is 1.
    - ``extra_aggregates``: additional aggregates across kinds, keyed by output column name.
    """
    is_required = "sum(num_non_missing) = max(num_examples)"
    min_length = "min(min_num_values)"
    max_length = "max(max_num_values)"
    is_fixed_length = (
        f"{is_required} AND {min_length} = {max_length} AND {max_length} > 0"
    )
    return presence_stats.groupBy(*by, "feature").agg(
        expr("if(count(*) > 1, 'MIXED', upper(max(kind))) AS feature_type"),
        expr(f"if({is_required}, 'required', 'optional') AS presence"),
        expr(
            f"if({min_length} = 1 AND {max_length} = 1, 'single', 'variable') AS valency"
        ),
        expr(f"if({is_fixed_length}, {max_length}, NULL) AS fixed_length"),
        expr("max_by(kind, struct(num_non_missing, kind)) AS kind"),
        expr(f"{max_length} <=> 1 AS scalar"),
        *(expr(sql).alias(name) for name, sql in (extra_aggregates or {}).items()),
    )


def infer_table_features(
    df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Run ``infer_features`` on a table's columns, independently for each group."""
    kinds = ", ".join(
        f"{string_literal(n)}, '{get_feature_kind(df.schema[n])}'" for n in features
    )
    presence_stats = compute_presence_stats(
        unpivot_feature_lengths(df, by, features), [*by, "feature"]
    )
    return infer_features(
        presence_stats.selectExpr("*", f"map({kinds})[feature] AS kind"), by
    )


def collect_features_by_split(inferred: DataFrame) -> dict[str, list[Row]]:
    """Collect inferred features to the driver, grouped by split and sorted by name."""
    features_by_split = defaultdict(list)
    for row in sorted(collect_small(inferred, "features"), key=lambda row: row.feature):
        features_by_split[row.split].append(row)
    return dict(features_by_split)


def to_schema(features: Sequence[Row]) -> FeatureSchema:
    return FeatureSchema(
        Feature(
            row.feature,
            row.kind,
            scalar=row.scalar,
            required=row.presence == "required",
            fixed_length=row.fixed_length,
            binary=bool(row.asDict().get("binary")),
            domain=row.asDict().get("domain"),
        )
        for row in features
    )


def to_markdown(split: str, features: Sequence[Row]) -> str:
    """Render the inferred features as a Markdown table."""

    def escape_cell(text: str) -> str:
        return repr(text)[1:-1].replace("|", "\\|")

    lines = [f"# Inferred schema of {split}", ""]
    lines += [
        "| Feature | Type | Presence | Valency | Domain |",
        "|---|---|---|---|---|",
    ]
    for row in features:
        domain = ", ".join(
            f"'{escape_cell(value)}'" for value in row.asDict().get("domain") or []
        )
        cells = [
            escape_cell(row.feature),
            row.feature_type,
            row.presence,
            row.valency,
            domain,
        ]
        lines.append(f"| {' | '.join(cells)} |")
    return "\n".join(lines) + "\n"
