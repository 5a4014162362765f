"""Reaching a file from inside a task."""

from __future__ import annotations

import re

from pyarrow import fs

# Hadoop's names of object stores that Arrow spells differently.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def split_path(path: str) -> tuple[str | None, str | None, str]:
    """The scheme, host and rest of a Hadoop path. Unlike a URL, it has no escapes."""
    return re.fullmatch(r"(?:([\w+.-]+):(?://([^/]*))?)?(.*)", path, re.S).groups()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a fully qualified Hadoop path, and the path within it."""
    scheme, host, inner = split_path(path)
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), inner
    system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/"
    )
    return system, root.rstrip("/") + inner
