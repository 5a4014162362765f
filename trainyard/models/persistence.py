"""Persistence for ML pipeline stages whose state fits in a small JSON document."""

from __future__ import annotations

import importlib
import time
from typing import Any, Self

from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from trainyard.sources import files


class JsonStage(MLWritable, MLReadable):
    """JSON persistence mixin. Uses the ``pyspark.ml`` directory layout so it works in a saved Pipeline."""

    def to_json(self) -> dict[str, Any]:
        raise NotImplementedError

    @classmethod
    def from_json(cls, state: dict[str, Any]) -> Self:
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


def load_stage(spark: SparkSession, path: str) -> Any:
    """Load a saved stage of any class, including built-in Spark ML stages."""
    qualified_name = _metadata(spark, path)["class"].replace(
        "org.apache.spark.", "pyspark."
    )
    module_name, _, class_name = qualified_name.rpartition(".")
    return (
        getattr(importlib.import_module(module_name), class_name)
        .read()
        .session(spark)
        .load(path)
    )


def _metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    for filename in files.children(spark, f"{path}/metadata"):
        if filename.startswith("part-"):
            return files.read_json(spark, f"{path}/metadata/{filename}")
    raise FileNotFoundError(f"{path} holds no saved stage")


class _Writer(MLWriter):
    def __init__(self, stage: JsonStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        stage_class = type(self._stage)
        metadata = {
            "class": f"{stage_class.__module__}.{stage_class.__name__}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": self.sparkSession.version,
            "uid": self._stage.uid,
            "paramMap": {},
            "state": self._stage.to_json(),
        }
        files.write_json(
            self.sparkSession, f"{path}/metadata/part-00000", metadata, indent=None
        )


class _Reader(MLReader):
    def __init__(self, stage_class: type[JsonStage]):
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> JsonStage:
        return self._stage_class.from_json(_metadata(self.sparkSession, path)["state"])
