"""Helpers that validate operator input columns and cast them to the types tasks expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, make_valid_utf8

from trainyard.functions.syntax import quote


def as_key(col_name: str) -> Column:
    return col(quote(col_name)).cast("long")


def as_text(col_name: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(quote(col_name)).cast("string"))


def select_id_and_text(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(as_key(key).alias("doc_id"), as_text(text).alias("text"))


def is_finite(col_name: str) -> Column:
    """Check that a vector is non-null and contains only finite values. The result is never null."""
    all_finite = (
        f"forall({quote(col_name)}, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    return expr(f"coalesce({all_finite}, false)")
