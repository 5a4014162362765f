"""Arithmetic that follows IEEE rules for NaN, which Spark sorts above every other number."""

from __future__ import annotations

from collections.abc import Sequence

from trainyard.functions.syntax import double_literal

# Buckets per power of two, coarse then fine. All doubles fall into about 2 million coarse buckets,
# each spanning about 4 million fine buckets of about 3 million doubles each.
BUCKET_RESOLUTIONS = (2**9, 2**31)


def is_finite(value: str) -> str:
    """Check whether ``value`` is finite: false for NaN and infinities, null for null."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def is_positive(value: str) -> str:
    """Check whether ``value`` is greater than zero: false for NaN, null for null."""
    return f"({value} > 0 AND NOT isnan({value}))"


def ratio_label(numerator: str, denominator: str, threshold: float) -> str:
    """Return 1 if ``numerator > denominator * threshold``, else 0. Nulls count as 0 and NaN yields 0.

    The comparison uses 32-bit floats to match the precision of example files, so that a row on the
    boundary has the same label before and after export.
    """
    numerator, denominator = (
        f"coalesce(float({operand}), 0F)" for operand in (numerator, denominator)
    )
    return f"if(NOT isnan({numerator}) AND {numerator} > {denominator} * float({double_literal(threshold)}), 1L, 0L)"


def bucketize(value: str, boundaries: Sequence[float]) -> str:
    """Return the bucket index: the count of ascending ``boundaries`` <= ``value``. NaN gets the last bucket."""
    cases = " ".join(
        f"WHEN {value} < {double_literal(b)} THEN {i}L"
        for i, b in enumerate(boundaries)
    )
    return f"CASE {cases} ELSE {len(boundaries)}L END" if boundaries else "0L"


def sigmoid(logit: str) -> str:
    return f"(1 / (1 + exp(-({logit}))))"


def log_loss(logit: str, label: str) -> str:
    """Compute ``ln(1 + e^logit) - label * logit`` in a form that is numerically stable for large logits."""
    return f"(greatest({logit}, 0D) - {logit} * {label} + log1p(exp(-abs({logit}))))"


def magnitude_bucket(value: str, resolution: int) -> str:
    """Map the finite double ``value`` to a monotonically non-decreasing, log-scale bucket index.

    The buckets partition any set of numbers into ordered, bounded ranges without scanning the data.
    """
    # The log2 of a positive double is at least -1074, so the offset preserves the bucket's sign.
    bucket = f"floor((log2(abs({value})) + 1075) * {resolution})"
    return f"CASE WHEN {value} > 0 THEN {bucket} WHEN {value} < 0 THEN -{bucket} ELSE 0L END"
