"""Feature preprocessing steps.

Each step derives the column ``name`` from ``source``, a column name or SQL expression. All steps
except ``Expression`` first impute missing values with 0 or '', so imputed values affect the fit.
Fields that default to None are parameters populated during fitting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from trainyard.functions.hashing import md5_to_int
from trainyard.functions.numeric import bucketize
from trainyard.functions.syntax import double_literal, quote, string_literal

# Limit the vocabulary size because it is held in memory and saved as a single document.
MAX_TOKENS = 1_000_000
# Up to this size, a linear search in descending frequency order is faster than a join.
_MAX_SEARCHED_TOKENS = 100


@dataclass(frozen=True)
class Step:
    name: str
    source: str

    @property
    def is_fitted(self) -> bool:
        return True

    def sql(self, input_expr: str) -> str:
        """Return the SQL expression that applies this step to ``input_expr``."""
        return input_expr


@dataclass(frozen=True)
class Expression(Step):
    """Evaluate the source expression without imputing missing values."""


@dataclass(frozen=True)
class Filled(Step):
    """Evaluate the source expression and impute missing values."""


@dataclass(frozen=True)
class ZScore(Step):
    """Standardize by the population moments of the finite values. Constant features are only centred."""

    mean: float | None = None
    variance: float | None = None

    @property
    def is_fitted(self) -> bool:
        return self.variance is not None

    def sql(self, input_expr: str) -> str:
        stddev = math.sqrt(self.variance) or 1.0
        return f"(double({input_expr}) - {double_literal(self.mean)}) / {double_literal(stddev)}"


@dataclass(frozen=True)
class Buckets(Step):
    """Map values to quantile bucket indices. Lower bounds are inclusive, and NaN maps to the last bucket.

    Frequent values can produce duplicate boundaries, which are merged, so there may be fewer than
    ``count`` buckets. Boundaries are estimated with a sketch unless ``exact`` is set, which makes
    them deterministic at the cost of a shuffle.
    """

    count: int = 10
    exact: bool = False
    boundaries: Sequence[float] | None = None
    num_values: int | None = None

    def __post_init__(self) -> None:
        if self.count < 2:
            raise ValueError(f"{self.name}: there must be at least two buckets")

    @property
    def is_fitted(self) -> bool:
        return self.boundaries is not None

    def sql(self, input_expr: str) -> str:
        return bucketize(f"double({input_expr})", self.boundaries)


@dataclass(frozen=True)
class Vocabulary(Step):
    """Map each token to its index among the ``top_k`` most frequent, with ties in descending byte order.

    Out-of-vocabulary (OOV) tokens are hashed into ``overflow_buckets`` ids after the last index.
    This includes '' and tokens with line breaks, which cannot be stored in a vocabulary file.
    """

    top_k: int = 1000
    overflow_buckets: int = 10
    tokens: Sequence[str] | None = None
    frequencies: Sequence[int] | None = None

    def __post_init__(self) -> None:
        if not 1 <= self.top_k <= MAX_TOKENS or self.overflow_buckets < 1:
            raise ValueError(
                f"{self.name}: needs 1 to {MAX_TOKENS} tokens and an overflow bucket"
            )

    @property
    def is_fitted(self) -> bool:
        return self.tokens is not None

    @property
    def needs_join(self) -> bool:
        return len(self.tokens) > _MAX_SEARCHED_TOKENS

    @property
    def position_column(self) -> str:
        """Name of the temporary token index column added by the vocabulary join."""
        return f"_position_{self.name}"

    def sql(self, input_expr: str) -> str:
        token_index = quote(self.position_column)
        if not self.needs_join:
            tokens = f"CAST(array({', '.join(map(string_literal, self.tokens))}) AS array<string>)"
            token_index = (
                f"nullif(array_position({tokens}, string({input_expr})), 0) - 1"
            )
        oov_index = (
            f"{len(self.tokens)} + {md5_to_int(input_expr)} % {self.overflow_buckets}"
        )
        return f"coalesce({token_index}, {oov_index})"


STEP_CLASSES = {
    cls.__name__: cls for cls in (Expression, Filled, ZScore, Buckets, Vocabulary)
}
