"""Folder layout of a training run: transform, checkpoint, history, export and metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trainyard.models.description import describe_stage
from trainyard.models.export import ModelExport
from trainyard.models.persistence import JsonStage
from trainyard.sources import files
from trainyard.sources.publish import COMMIT_MARKER, publish


@dataclass(frozen=True)
class ModelFolder:
    """Paths to the artifacts of a training run."""

    path: str

    @property
    def transform(self) -> str:
        return f"{self.path}/transform"

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"

    @property
    def history(self) -> str:
        return f"{self.path}/history"

    @property
    def export(self) -> str:
        return f"{self.path}/export"

    @property
    def metrics(self) -> str:
        return f"{self.path}/metrics.json"


def publish_export(
    spark: SparkSession,
    model_folder: str,
    build_export: Callable[[], ModelExport],
    settings: Mapping[str, Any],
) -> None:
    """Call ``build_export`` and save the result, unless an export with these settings already exists."""

    def write(staging_folder: str) -> str:
        build_export().save(spark, staging_folder)
        return uuid.uuid4().hex

    publish(spark, ModelFolder(model_folder).export, write, settings)


def export_model(spark: SparkSession, export: ModelExport, model_folder: str) -> str:
    """Save a model that was trained elsewhere, and return its model folder."""
    # Built-in Spark ML models do not include their weights in their params, but every fit gets a new uid.
    model_identity = (
        describe_stage(export.model)
        if isinstance(export.model, JsonStage)
        else export.model.uid
    )
    settings = {
        "model": model_identity,
        **describe_stage(
            {"transform": export.transform, "signature": export.signature}
        ),
    }
    publish_export(spark, model_folder, lambda: export, settings)
    return model_folder


def load_model(spark: SparkSession, model_folder: str) -> ModelExport:
    return ModelExport.load(spark, ModelFolder(model_folder).export)


def get_export_identity(spark: SparkSession, model_folder: str) -> str:
    """Return the export's unique ID, which stays the same if the export is moved."""
    return files.read_json(
        spark, f"{ModelFolder(model_folder).export}/{COMMIT_MARKER}"
    )["result"]


def load_history(spark: SparkSession, model_folder: str) -> DataFrame:
    """Load the learning curve: passes_done, examples_seen, steps_done and the metrics at each point."""
    return spark.read.parquet(f"{ModelFolder(model_folder).history}/period-*")
