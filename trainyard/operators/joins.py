"""Null-safe join of per-group aggregates back to their source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_null_safe(
    df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, so null keys match as they do in ``groupBy``."""
    key_aliases = {key: f"_group_{i}" for i, key in enumerate(join_keys)}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
