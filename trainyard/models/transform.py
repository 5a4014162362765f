"""A feature transform that applies fitted parameters row by row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict
from typing import Any

import pyarrow as pa
from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trainyard.execution import BROADCAST_BYTES
from trainyard.functions.missing import fill_missing
from trainyard.models.persistence import JsonStage
from trainyard.models.steps import STEP_CLASSES, Expression, Step, Vocabulary

_CONSTANTS_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "source": pa.string(),
        "mean": pa.float64(),
        "variance": pa.float64(),
        "tokens": pa.list_(pa.string()),
        "frequencies": pa.list_(pa.int64()),
        "boundaries": pa.list_(pa.float64()),
        "num_values": pa.int64(),
    }
)


class FeatureTransform(Model, JsonStage):
    """Adds one column per step. The transform is stateless, so it also supports streaming DataFrames.

    No shuffle is needed unless a vocabulary is too large to broadcast. Steps are grouped into
    stages, and each step can read the output columns of earlier stages.
    """

    def __init__(self, *stages: Iterable[Step]):
        super().__init__()
        self.stages = [list(stage) for stage in stages]
        if unfitted := [step.name for step in self.steps if not step.is_fitted]:
            raise ValueError(f"steps have no constants yet: {unfitted}")

    @property
    def steps(self) -> list[Step]:
        return [step for stage in self.stages for step in stage]

    @property
    def outputs(self) -> list[str]:
        """Output column names, excluding helper columns prefixed with '_'."""
        return [step.name for step in self.steps if not step.name.startswith("_")]

    def without(self, *names: str) -> FeatureTransform:
        """Return a copy without the named steps, so that their sources are no longer required."""
        return FeatureTransform(
            *([s for s in stage if s.name not in names] for stage in self.stages)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for stage in filter(None, self.stages):
            input_exprs = build_step_input_exprs(dataset, stage)
            join_steps = [
                step
                for step in stage
                if isinstance(step, Vocabulary) and step.needs_join
            ]
            for step in join_steps:
                dataset = _join_vocabulary(dataset, step, input_exprs[step.name])
            output_cols = {
                step.name: expr(step.sql(input_exprs[step.name])) for step in stage
            }
            dataset = dataset.withColumns(output_cols).drop(
                *(v.position_column for v in join_steps)
            )
        return dataset

    def constants(self, spark: SparkSession) -> DataFrame:
        """Return one row per step with fitted parameters. Columns for other step types are null."""
        rows = [
            vars(step) for step in self.steps if vars(step).keys() - {"name", "source"}
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows, _CONSTANTS_SCHEMA))

    def to_json(self) -> dict[str, Any]:
        return stages_to_json(self.stages)

    @classmethod
    def from_json(cls, state: dict[str, Any]) -> FeatureTransform:
        return cls(*stages_from_json(state))


def build_step_input_exprs(df: DataFrame, steps: Sequence[Step]) -> dict[str, str]:
    """Return each step's SQL input expression, keyed by step name."""
    fields = df.selectExpr(*(step.source for step in steps)).schema
    input_exprs = {}
    for step, field in zip(steps, fields):
        source = f"({step.source})"
        preserve_nulls = isinstance(step, Expression)
        input_exprs[step.name] = (
            source if preserve_nulls else fill_missing(source, field.dataType)
        )
    return input_exprs


def stages_to_json(stages: Iterable[Iterable[Step]]) -> dict[str, Any]:
    return {
        "stages": [
            [{"step": type(s).__name__, **asdict(s)} for s in stage] for stage in stages
        ]
    }


def stages_from_json(state: dict[str, Any]) -> list[list[Step]]:
    def build_step(step: str, **fields: Any) -> Step:
        return STEP_CLASSES[step](**fields)

    return [[build_step(**step) for step in stage] for stage in state["stages"]]


def _join_vocabulary(df: DataFrame, step: Vocabulary, input_expr: str) -> DataFrame:
    vocab_table = pa.table(
        {
            "_token": pa.array(step.tokens, pa.string()),
            step.position_column: pa.array(range(len(step.tokens)), pa.int64()),
        }
    )
    vocab_df = df.sparkSession.createDataFrame(vocab_table)
    # Use a sort-merge join if the vocabulary is too large to broadcast. AQE handles skewed join keys.
    vocab_df = vocab_df.hint(
        "broadcast" if vocab_table.nbytes <= BROADCAST_BYTES else "merge"
    )
    return df.join(vocab_df, expr(f"string({input_expr}) = _token"), "left").drop(
        "_token"
    )
