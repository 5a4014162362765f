"""Utilities for small files and folders on the Spark session's configured filesystem."""

from __future__ import annotations

import atexit
import json
import os
import posixpath
import shutil
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from trainyard.sources.formats.file_access import split_path


class _MountedPath:
    """A ``file:`` path. Bypassing Hadoop is much faster and avoids checksum sidecar files."""

    def __init__(self, path: str):
        self._path = Path(os.path.abspath(path))
        self.uri = f"file:{self._path}"
        self.exists, self.is_folder = self._path.exists, self._path.is_dir
        self.read = self._path.read_bytes

    def children(self) -> dict[str, bool]:
        return {child.name: child.is_dir() for child in self._path.iterdir()}

    def make_folder(self) -> None:
        self._path.mkdir(parents=True, exist_ok=True)

    def create(self, content: bytes) -> None:
        self._path.parent.mkdir(parents=True, exist_ok=True)
        with self._path.open("xb") as file:
            file.write(content)

    def rename(self, target: _MountedPath) -> None:
        self._path.replace(target._path)

    def remove(self) -> None:
        shutil.rmtree(self._path, ignore_errors=True)

    def remove_at_exit(self) -> None:
        atexit.register(self.remove)


class _HadoopPath:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri = self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def children(self) -> dict[str, bool]:
        statuses = self._system.listStatus(self._path)
        return {status.getPath().getName(): status.isDirectory() for status in statuses}

    def matching_folders(self) -> list[str]:
        matches = self._system.globStatus(self._path) or []
        return [match.getPath().toString() for match in matches if match.isDirectory()]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read(self) -> bytes:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, content: bytes) -> None:
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def rename(self, target: _HadoopPath) -> None:
        if not target.exists():
            if not self._system.rename(self._path, target._path):
                raise OSError(f"cannot rename {self.uri} to {target.uri}")
            return
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._path, target._path, options)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def _resolve_path(spark: SparkSession, path: str) -> _MountedPath | _HadoopPath:
    scheme, _, fs_path = split_path(path)
    if scheme is None:
        scheme, _, _ = split_path(spark._jsc.hadoopConfiguration().get("fs.defaultFS"))
    return _MountedPath(fs_path) if scheme == "file" else _HadoopPath(spark, path)


def qualify(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and host so that it resolves identically on every node."""
    return _resolve_path(spark, path).uri


def exists(spark: SparkSession, path: str) -> bool:
    return _resolve_path(spark, path).exists()


def is_folder(spark: SparkSession, path: str) -> bool:
    return _resolve_path(spark, path).is_folder()


def children(spark: SparkSession, folder: str) -> dict[str, bool]:
    """List a folder as ``{name: is_folder}``. Return an empty dict if it does not exist."""
    location = _resolve_path(spark, folder)
    return location.children() if location.exists() else {}


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    return _HadoopPath(spark, pattern).matching_folders()


def make_folder(spark: SparkSession, folder: str) -> None:
    _resolve_path(spark, folder).make_folder()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename in a single operation. The target may be an existing file or an empty folder."""
    _resolve_path(spark, source).rename(_resolve_path(spark, target))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a path, raising ``FileExistsError`` if the target already exists."""
    if exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    rename(spark, source, target)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    return _resolve_path(spark, path).read()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file, which must not exist yet."""
    _resolve_path(spark, path).create(content)


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Write or overwrite a file atomically so that readers never see partial content."""
    folder, name = posixpath.split(path)
    staging_path = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.partial")
    write_bytes(spark, staging_path, content)
    rename(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_json(
    spark: SparkSession, path: str, content: Any, indent: int | None = 2
) -> None:
    write_bytes(spark, path, (json.dumps(content, indent=indent) + "\n").encode())


class NewFolder:
    """A folder owned by this run, which must not exist yet. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, path: str):
        self._location = _resolve_path(spark, path)
        if self._location.exists():
            raise FileExistsError(f"{path} is not new")
        self.path = self._location.uri

    def remove(self) -> None:
        self._location.remove()

    def remove_at_exit(self) -> None:
        self._location.remove_at_exit()


@contextmanager
def work_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary folder under ``parent`` and remove it when the context exits."""
    temp_folder = NewFolder(spark, f"{parent}/_work-{uuid.uuid4().hex}")
    make_folder(spark, temp_folder.path)
    try:
        yield temp_folder.path
    finally:
        temp_folder.remove()
