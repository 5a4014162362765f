"""Mapping of transformed columns to wide-and-deep model inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from trainyard.functions.numeric import is_finite
from trainyard.functions.syntax import quote


@dataclass(frozen=True)
class ModelInputs:
    """Model input columns: ``wide`` maps id columns to slot counts, and ``dense`` lists the deep inputs.

    The wide input concatenates the one-hot encodings of all ids, stored as active slot indices.
    """

    wide: Mapping[str, int]
    dense: Sequence[str]
    label: str

    def __post_init__(self) -> None:
        if self.label in (*self.wide, *self.dense):
            raise ValueError(f"the label {self.label} cannot also be an input")
        if not (self.wide or self.dense) or min(self.wide.values(), default=1) < 1:
            raise ValueError(
                "a model needs inputs, and each wide one at least one slot"
            )

    @property
    def columns(self) -> list[str]:
        return [*self.wide, *self.dense, self.label]

    @property
    def slot_count(self) -> int:
        return sum(self.wide.values())

    def slots(self) -> list[str]:
        """Return SQL for each wide feature's active slot index. Null or out-of-range ids map to id 0."""
        offsets = accumulate(self.wide.values(), initial=0)
        return [
            f"{offset} + if({quote(name)} BETWEEN 0 AND {num_slots - 1}, bigint({quote(name)}), 0L)"
            for offset, (name, num_slots) in zip(offsets, self.wide.items())
        ]

    def is_usable(self) -> str:
        """Return a SQL predicate for scorable rows, whose dense inputs must all be finite."""
        return " AND ".join(is_finite(quote(name)) for name in self.dense) or "true"

    def is_trainable(self) -> str:
        return f"{self.is_usable()} AND {quote(self.label)} IS NOT NULL"

    def checked_label(self) -> str:
        label = quote(self.label)
        return f"if({label} IN (0, 1), {label}, raise_error('labels must be 0 or 1'))"

    def assemble(
        self, df: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Select ``passthrough_cols``, the ``wide_slots`` array, the dense columns and ``label``."""
        return df.selectExpr(
            *map(quote, passthrough_cols),
            f"CAST(array({', '.join(self.slots())}) AS array<bigint>) AS wide_slots",
            *(f"double({quote(name)}) AS {quote(name)}" for name in self.dense),
            f"{quote(self.label)} AS label",
        )
