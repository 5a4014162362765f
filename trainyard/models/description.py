"""Deterministic descriptions that identify an estimator, model or transformer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, is_dataclass
from typing import Any

from pyspark.ml.param import Param, Params

from trainyard.models.persistence import JsonStage
from trainyard.models.wide_deep import RUN_CONTROL_PARAMS
from trainyard.sources.identity import digest


def describe_stage(value: Any) -> Any:
    """Return a JSON-serializable description that is identical for equivalent stages across sessions.

    A stage is identified by its class, params and public attributes, including nested stages.
    """
    match value:
        case JsonStage():
            return digest(value.to_json())
        case Params():
            params = {
                param.name: param_value
                for param, param_value in value.extractParamMap().items()
            }
            if value.hasParam("seed") and params.get("seed") == hash(
                type(value).__name__
            ):
                # Ignore Spark's default seed, which varies between Python processes.
                del params["seed"]
            fields = vars(value) | params | {"class": type(value).__name__}
            return describe_stage(
                {
                    name: item
                    for name, item in fields.items()
                    if _affects_identity(name, item, value.uid)
                }
            )
        case Mapping():
            return {str(name): describe_stage(item) for name, item in value.items()}
        case list() | tuple():
            return [describe_stage(item) for item in value]
        case None | bool() | int() | str():
            return value
        case _ if is_dataclass(value):
            return describe_stage(asdict(value))
    return getattr(value, "__qualname__", None) or repr(value).partition(" at 0x")[0]


def _affects_identity(name: str, value: Any, uid: str) -> bool:
    # Exclude the randomly generated uid and the default column names that contain it.
    contains_uid = isinstance(value, str) and uid in value
    return not (
        name.startswith("_")
        or name in RUN_CONTROL_PARAMS
        or isinstance(value, Param)
        or contains_uid
    )
