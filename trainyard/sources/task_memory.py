"""Utilities that bound Python worker memory regardless of task input size."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from tempfile import SpooledTemporaryFile

import pyarrow as pa


@contextmanager
def held_back(
    batches: Iterable[pa.RecordBatch], memory_bytes: int
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Buffer all input batches, then yield an iterator over them.

    Batches are compressed and, above ``memory_bytes``, spill to an anonymous, task-scoped temp file.
    """
    write_options, num_batches = (
        pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False),
        0,
    )
    with SpooledTemporaryFile(max(memory_bytes, 1), dir=_get_spill_folder()) as buffer:
        # Use one IPC stream per batch: a shared stream treats dictionaries differing only in signed zeros as equal.
        for batch in batches:
            with pa.ipc.new_stream(
                buffer, batch.schema, options=write_options
            ) as writer:
                writer.write_batch(batch)
            num_batches += 1
        buffer.seek(0)
        read_options = pa.ipc.IpcReadOptions(use_threads=False)
        yield (
            batch
            for _ in range(num_batches)
            for batch in pa.ipc.open_stream(buffer, options=read_options)
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes``. An oversized row gets its own batch."""
    for batch in batches:
        if batch.nbytes <= max_bytes or batch.num_rows <= 1:
            yield batch
        else:
            midpoint = batch.num_rows // 2
            yield from slice_batches([batch[:midpoint], batch[midpoint:]], max_bytes)


def release_memory() -> None:
    """Release unused Arrow pool memory, which a reused worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()


def _get_spill_folder() -> str | None:
    """Return one of the executor's spill folders, or None to use the system temp folder."""
    folders = list(
        filter(os.path.isdir, os.environ.get("SPARK_LOCAL_DIRS", "").split(","))
    )
    return folders[os.getpid() % len(folders)] if folders else None
