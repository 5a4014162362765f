"""Mix data sources to target weights using capped water-filling.

The plan holds a few numbers per weighted source. Whether a document gets an extra copy depends only
on those numbers and a seeded hash of its key, so applying the plan requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    regexp_count,
    shiftright,
    struct,
)

from trainyard.execution import materialize
from trainyard.functions.syntax import quote

Source = str | None

# Bit width of a document's random sample key (``turn``). Cutoffs are searched one byte at a time.
_SAMPLE_KEY_BITS = 56


@dataclass(frozen=True)
class SourcePlan:
    """Sampling plan for one source: ``epochs`` copies of every document, plus a fractional epoch.

    The fractional epoch adds one copy of each document whose sample key is below ``first_cut``,
    leaving a shortfall of ``gap``; of each further document below ``second_cut`` that is no larger
    than ``gap``; and of the document at ``last_turn``, whose size is closest to the final remainder.
    """

    source_size: int = 0
    target: float = 0.0
    epochs: int = 0
    first_cut: int = 0
    gap: float = 0.0
    second_cut: int = 0
    last_turn: int = -1


@dataclass(frozen=True)
class Mixture:
    """The result of ``plan_mixture``. Apply it to the same documents that it was planned on."""

    sources: Mapping[Source, SourcePlan]
    seed: int
    key: str
    source: str
    size: str

    def annotate(self, documents: DataFrame) -> DataFrame:
        """Add ``copies``, and the ``source_size`` and ``target`` of the document's source."""
        planned_df = _with_plan(
            documents.withColumn("_draw", self.draw()), "_draw.source", self.sources
        )
        has_extra_copy = _extra_copy_condition("_draw.turn", "_draw.size")
        return planned_df.withColumns(
            {
                "source_size": col("_plan.source_size"),
                "target": expr("coalesce(_plan.target, 0D)"),
                "copies": expr(
                    f"coalesce(_plan.epochs, 0) + if({has_extra_copy}, 1, 0)"
                ),
            }
        ).drop("_draw", "_plan")

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the mixed dataset, with one row per planned copy and the columns unchanged."""
        nested_df = documents.select(
            struct("*").alias("row"), self.draw().alias("draw")
        )
        mixture = replace(self, key="key", source="source", size="size")
        annotated_df = mixture.annotate(
            nested_df.select("row", "draw.key", "draw.source", "draw.size")
        )
        return annotated_df.select(
            "row", expr("explode(array_repeat(0, int(copies)))")
        ).select("row.*")

    def draw(self) -> Column:
        """Return a struct of the sampling inputs: key, source, size and seeded sample key (``turn``)."""
        return expr(
            f"struct({quote(self.key)} AS key, string({quote(self.source)}) AS source,"
            f" greatest(bigint({quote(self.size)}), 0L) AS size,"
            f" xxhash64({int(self.seed)}L, {quote(self.key)}) & {2**_SAMPLE_KEY_BITS - 1}L AS turn)"
        )


def word_count(text: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(col(quote(text)), lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("long")


def plan_mixture(
    documents: DataFrame,
    weights: Mapping[Source, float],
    size: str,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> Mixture:
    """Allocate ``budget`` across sources by ``weights``. It defaults to the weighted sources' total size.

    ``size`` names a column of word, token or byte counts. No document appears more than
    ``max_epochs`` times, and a source misses its target by at most half its largest document. The
    plan depends on the seed, but not on row order or partitioning.

    Null is treated as a regular source, and sources without a weight are excluded. A null or negative
    size counts as 0. Rows with a duplicate or null key all count towards the size and are sampled
    together as one document. Empty input produces an empty mixture.
    """
    mixture = Mixture({name: SourcePlan() for name in weights}, seed, key, source, size)
    keys_df = documents.select(mixture.draw().alias("draw"))
    keys_df = materialize(keys_df.select("draw.source", "draw.size", "draw.turn"))
    weighted_df = _with_plan(keys_df, "source", mixture.sources).where(
        "_plan IS NOT NULL"
    )
    sizes = dict(weighted_df.groupBy("source").sum("size").collect())

    plans = {}
    for name, target in water_fill(sizes, weights, budget, max_epochs).items():
        epochs, remainder = divmod(target, sizes[name] or 1)
        plans[name] = SourcePlan(
            sizes[name], float(target), int(epochs), gap=float(remainder)
        )
    for name, (sample_key, size_before) in _find_cutoffs(keys_df, plans).items():
        plans[name] = replace(
            plans[name], first_cut=sample_key, gap=plans[name].gap - size_before
        )

    eligible_df = _with_plan(keys_df, "source", plans).where(
        "turn >= _plan.first_cut AND size <= _plan.gap"
    )
    cutoffs = {
        name: sample_key
        for name, (sample_key, _) in _find_cutoffs(eligible_df, plans).items()
    }
    for name, plan in plans.items():
        plans[name] = replace(
            plan, second_cut=cutoffs.get(name, 2**_SAMPLE_KEY_BITS if plan.gap else 0)
        )
    for name, sample_key in _find_closest_to_remainder(keys_df, plans).items():
        plans[name] = replace(plans[name], last_turn=sample_key)
    return replace(mixture, sources=plans)


def water_fill(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float | None,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Compute exact targets by repeatedly clamping sources to their cap and redistributing the excess.

    If the caps add up to less than the budget, every source with a positive weight gets its cap.
    """
    if (
        not all(0 <= value < math.inf for value in (*weights.values(), budget or 0))
        or max_epochs < 1
    ):
        raise ValueError(
            "weights and budget must be finite and not negative, and max_epochs at least 1"
        )
    remaining_budget = Fraction(sum(sizes.values()) if budget is None else budget)
    targets = dict.fromkeys(sizes, Fraction(0))
    uncapped = {name: Fraction(weights[name]) for name in sizes if weights[name]}
    while uncapped:
        scale = remaining_budget / sum(uncapped.values())
        over_cap = [
            name
            for name, weight in uncapped.items()
            if scale * weight > max_epochs * sizes[name]
        ]
        if not over_cap:
            return targets | {name: scale * weight for name, weight in uncapped.items()}
        for name in over_cap:
            targets[name] = Fraction(max_epochs * sizes[name])
            remaining_budget -= targets[name]
            del uncapped[name]
    return targets


def _extra_copy_condition(sample_key: str, size: str) -> str:
    fills_gap = f"{sample_key} < _plan.second_cut AND {size} <= _plan.gap"
    return f"({sample_key} < _plan.first_cut OR ({fills_gap}) OR {sample_key} = _plan.last_turn)"


def _find_closest_to_remainder(
    keys_df: DataFrame, plans: Mapping[Source, SourcePlan]
) -> dict[Source, int]:
    """Return the sample key of the additional document that brings each source closest to its target.

    A source is omitted if no document brings it closer.
    """
    has_extra_copy = _extra_copy_condition("turn", "size")
    shortfall = expr(
        f"max(_plan.target) - sum(size * (_plan.epochs + int({has_extra_copy})))"
    )
    planned_df = _with_plan(keys_df, "source", plans).where("_plan.gap > 0")
    gaps = {
        name: _CutoffSearch(gap)
        for name, gap in planned_df.groupBy("source").agg(shortfall).collect()
    }
    if not gaps:
        return {}
    return dict(
        _with_plan(planned_df.where(f"NOT {has_extra_copy}"), "source", gaps)
        .where("size > 0 AND size < 2 * _plan.gap")
        .groupBy("source", "turn", "_plan.gap")
        .agg(F.sum("size").alias("size"))
        .where("size < 2 * gap")
        .groupBy("source")
        .agg(expr("min(struct(abs(size - gap), turn)).turn"))
        .collect()
    )


@dataclass(frozen=True)
class _CutoffSearch:
    """Search state: the cutoff starts with ``prefix``; ``before`` is the total size below that prefix."""

    gap: float = 0.0
    prefix: int = 0
    before: int = 0


def _find_cutoffs(
    keys_df: DataFrame, plans: Mapping[Source, SourcePlan]
) -> dict[Source, tuple[int, int]]:
    """Return the sample key where each source's cumulative size exceeds its gap, and the size before it.

    Each pass sums sizes over 256 key buckets and narrows the search to one bucket, so a source's
    documents are never sorted or collected. Sources that never exceed their gap are omitted.
    """
    searches = {
        name: _CutoffSearch(plan.gap) for name, plan in plans.items() if plan.gap
    }
    cumsum_window = (
        Window.partitionBy("source")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cutoffs, shift = {}, _SAMPLE_KEY_BITS
    while searches:
        shift -= 8
        buckets = (
            _with_plan(keys_df, "source", searches)
            .where(f"shiftright(turn, {shift + 8}) = _plan.prefix")
            .groupBy(
                "source",
                "_plan.gap",
                "_plan.before",
                shiftright("turn", shift).alias("band"),
            )
            .agg(
                F.sum("size").alias("amount"),
                F.min("turn").alias("low"),
                F.max("turn").alias("high"),
            )
            .withColumn(
                "before",
                col("before") + F.sum("amount").over(cumsum_window) - col("amount"),
            )
            .where("before <= gap AND before + amount > gap")
            .collect()
        )
        cutoffs |= {
            row.source: (row.low, row.before) for row in buckets if row.low == row.high
        }
        searches = {
            row.source: _CutoffSearch(row.gap, row.band, row.before)
            for row in buckets
            if row.low < row.high
        }
    return cutoffs


def _with_plan(
    df: DataFrame, source: str, plans: Mapping[Source, SourcePlan | _CutoffSearch]
) -> DataFrame:
    """Add the ``_plan`` struct by broadcast join. The lookup has at most one row per weighted source."""
    records = [asdict(plan) for plan in plans.values()]
    plan_type = pa.infer_type(records or [asdict(SourcePlan())])
    table = pa.table(
        {
            "_source": pa.array(list(plans), pa.string()),
            "_plan": pa.array(records, plan_type),
        }
    )
    plans_df = broadcast(df.sparkSession.createDataFrame(table))
    return (
        df.drop("_source", "_plan")
        .join(plans_df, expr(f"{source} <=> _source"), "left")
        .drop("_source")
    )
