"""Deterministic sampling and splitting. Rows are assigned independently, so no shuffle is needed."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, when

from trainyard.functions.fingerprint import farm_fingerprint
from trainyard.functions.hashing import hash_fraction_below
from trainyard.functions.syntax import quote, string_literal
from trainyard.operators.columns import require_columns

TRAIN, EVAL = "train", "eval"

Ranges = Mapping[str, tuple[int, int]]


def normalize_fingerprint(fingerprint: Column) -> Column:
    """Scale the absolute value of a signed 64-bit hash to [0, 1]."""
    return F.abs(fingerprint.cast("double")) / float(2**63 - 1)


# Signed 64-bit key hashes. "farm" selects the same rows as datasets sampled in a data warehouse,
# and "xxhash" is the fastest. The default, "md5", can be reproduced in any SQL engine.
_FINGERPRINTS: dict[str, Callable[[str], Column]] = {
    "farm": lambda key: farm_fingerprint(expr(key)),
    "xxhash": lambda key: expr(f"nvl2({key}, xxhash64(string({key})), NULL)"),
}
KEY_HASHES = ("md5", *_FINGERPRINTS)


@dataclass(frozen=True)
class HashSplit:
    """Sample keys whose normalized hash is below ``rate``; the lowest ``train_fraction`` go to train.

    Samples are nested: a higher rate includes every key of a lower one. It also moves eval keys to
    train, so a model must not be evaluated on the eval split of a smaller sample.
    """

    rate: float = 1.0
    train_fraction: float = 0.75
    key_hash: str = "md5"

    def __post_init__(self) -> None:
        if not (0 <= self.rate <= 1 and 0 <= self.train_fraction <= 1):
            raise ValueError(
                "the sample rate and the train fraction must be between 0 and 1"
            )
        if self.key_hash not in KEY_HASHES:
            raise ValueError(f"the key hash must be one of {list(KEY_HASHES)}")

    def place(self, is_below: Callable[[float], Column]) -> Column:
        """Return a sampled key's split, given its hash threshold predicate. Ties go to train."""
        eval_threshold = math.nextafter(self.rate * self.train_fraction, math.inf)
        return when(is_below(eval_threshold), TRAIN).otherwise(EVAL)

    def chance_test(self, key: str) -> Callable[[float], Column]:
        """Build a predicate testing if the normalized hash of ``key`` (SQL) is below a threshold."""
        if self.key_hash == "md5":
            return lambda threshold: expr(hash_fraction_below(key, threshold))
        return (
            lambda threshold: normalize_fingerprint(_FINGERPRINTS[self.key_hash](key))
            < threshold
        )

    def assign(
        self,
        df: DataFrame,
        key: str,
        split_col: str = "split",
        fingerprint: str | None = None,
    ) -> DataFrame:
        """Return the sampled rows with their split in ``split_col``. Null keys are never sampled.

        For 64-bit hashes, ``fingerprint`` names an optional output column for the hash.
        """
        require_columns(df, [key])
        if self.key_hash == "md5":
            is_below = self.chance_test(quote(key))
            return df.where(is_below(self.rate)).withColumn(
                split_col, self.place(is_below)
            )
        hash_col = fingerprint or "_fingerprint"
        # Filters are not pushed down through a generator, so the hash is computed only once.
        hashed = df.withColumn(
            hash_col, explode(array(_FINGERPRINTS[self.key_hash](quote(key))))
        )
        hash_fraction = normalize_fingerprint(col(quote(hash_col)))
        split = self.place(lambda threshold: hash_fraction < threshold)
        sampled = hashed.where(hash_fraction < self.rate).withColumn(split_col, split)
        return sampled if fingerprint else sampled.drop(hash_col)


def count_split_transitions(
    df: DataFrame, key: str, splits: Mapping[str, HashSplit]
) -> DataFrame:
    """Count rows and distinct keys by their assignment ('out', 'train' or 'eval') under each split."""

    def assign_split(split: HashSplit) -> Column:
        is_below = split.chance_test("key")
        return when(is_below(split.rate), split.place(is_below)).otherwise("out")

    key_counts = df.groupBy(expr(quote(key)).alias("key")).count()
    return key_counts.groupBy(
        *(assign_split(split).alias(name) for name, split in splits.items())
    ).agg(F.sum("count").alias("rows"), count("key").alias("distinct_keys"))


def assign_range_name(column: str, ranges: Ranges) -> Column:
    """Return the name of the first inclusive range containing the column's value, or null."""
    cases = (
        f"WHEN {_between_sql(column, bounds)} THEN {string_literal(n)}"
        for n, bounds in ranges.items()
    )
    return expr(f"CASE {' '.join(cases)} END")


def split_by_range(
    df: DataFrame, column: str, ranges: Ranges, limit: int | None = None
) -> DataFrame:
    """Return the rows within any of the named ranges, with the range name as ``split``.

    With ``limit``, return up to that many arbitrary rows per split, letting each scan stop early.
    """
    with_split = df.withColumn("split", assign_range_name(column, ranges))
    if limit is None:
        return with_split.where(
            " OR ".join(_between_sql(column, bounds) for bounds in ranges.values())
        )
    limited_splits = (
        with_split.where(
            f"{_between_sql(column, bounds)} AND split = {string_literal(name)}"
        ).limit(limit)
        for name, bounds in ranges.items()
    )
    return reduce(DataFrame.unionByName, limited_splits)


def _between_sql(column: str, bounds: tuple[int, int]) -> str:
    return f"{quote(column)} BETWEEN {int(bounds[0])} AND {int(bounds[1])}"
