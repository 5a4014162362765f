"""Atomic, write-once outputs that make jobs idempotent across restarts.

Each job writes to its own staging folder and commits by renaming it to the output path, so an
output is either absent or complete. Committed outputs are reused and never overwritten.
"""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

from trainyard.sources import files

COMMIT_MARKER = "_FINISHED.json"

_PARALLEL_MOVES = 64

_log = logging.getLogger(__name__)


def is_published(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/{COMMIT_MARKER}")


def publish(
    spark: SparkSession,
    folder: str,
    write: Callable[[str], Any],
    settings: Mapping[str, Any] | None = None,
) -> Any:
    """Create ``folder`` atomically with ``write(staging_folder)``, unless it is already committed.

    Returns the result of ``write`` from the run that created the folder; it must be JSON-serializable.
    Raises ``FileExistsError`` if the folder was created with different ``settings`` or by another writer.
    """
    folder = files.qualify(spark, folder)
    settings = json.loads(json.dumps(settings or {}))
    if is_published(spark, folder):
        commit_metadata = files.read_json(spark, f"{folder}/{COMMIT_MARKER}")
        if commit_metadata["settings"] != settings:
            raise FileExistsError(
                f"{folder} was made from other input or with other settings: {commit_metadata['settings']}"
            )
        _log.info("%s is already complete and is kept", folder)
        return commit_metadata["result"]
    _require_empty_folder(spark, folder)
    with files.work_folder(spark, posixpath.dirname(folder)) as work_folder:
        staging_folder = f"{work_folder}/output"
        files.make_folder(spark, staging_folder)
        result = write(staging_folder)
        files.write_json(
            spark,
            f"{staging_folder}/{COMMIT_MARKER}",
            {"settings": settings, "result": result},
        )
        _require_empty_folder(spark, folder)
        files.rename(spark, staging_folder, folder)
    return result


def append_once(
    spark: SparkSession,
    folder: str,
    batch_name: str,
    write: Callable[[str], Any],
    settings: Mapping[str, Any] | None = None,
) -> Any:
    """Append the ``part*`` files produced by ``write`` to a shared folder exactly once.

    The batch is first committed to a hidden staging folder. Its files are then moved in parallel to
    the matching subfolders of ``folder``, with the ``part`` prefix replaced by ``batch_name``.
    A retry moves only the remaining files.
    """
    staging_folder = _get_staging_folder(folder, batch_name)
    result = publish(spark, staging_folder, write, settings)
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(
            pool.map(
                lambda move: files.move(spark, *move),
                _plan_moves(spark, staging_folder, folder, batch_name),
            )
        )
    return result


def is_append_committed(spark: SparkSession, folder: str, batch_name: str) -> bool:
    """Return whether a batch is fully written, even if some of its files are still in staging."""
    return is_published(spark, _get_staging_folder(folder, batch_name))


def _get_staging_folder(folder: str, batch_name: str) -> str:
    return f"{folder}/_deliveries/{batch_name}"


def _plan_moves(
    spark: SparkSession, source: str, target: str, batch_name: str
) -> Iterator[tuple[str, str]]:
    files.make_folder(spark, target)
    for child, is_folder in files.children(spark, source).items():
        if is_folder:
            yield from _plan_moves(
                spark, f"{source}/{child}", f"{target}/{child}", batch_name
            )
        elif child.startswith("part"):
            yield f"{source}/{child}", f"{target}/{batch_name}{child.removeprefix('part')}"


def _require_empty_folder(spark: SparkSession, folder: str) -> None:
    if files.children(spark, folder):
        raise FileExistsError(f"{folder} holds files that this job did not write")
