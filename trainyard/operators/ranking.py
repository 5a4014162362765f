"""Top-k rows per group, without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, pmod, row_number, xxhash64

from trainyard.session import get_shuffle_partitions

_CANDIDATES_PER_TASK = 1_000_000
_NUM_SALTS = 64


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``rank``. Expects distinct rows.

    For a small ``k``, Spark limits each partition to its top ``k`` before the shuffle. If that
    optimization does not apply or leaves too many candidates, a salted top-k pass runs first.
    """
    spark = df.sparkSession
    uses_group_limit = k <= int(
        spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    num_candidates = k * get_shuffle_partitions(spark)

    def rank_and_limit(input_df: DataFrame, *keys: str | Column) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).where(f"rank <= {int(k)}")

    if not uses_group_limit or num_candidates > _CANDIDATES_PER_TASK:
        df = rank_and_limit(df, *by, pmod(xxhash64(*df.columns), _NUM_SALTS)).drop(
            "rank"
        )
    return rank_and_limit(df, *by).withColumn("rank", expr("bigint(rank)"))
