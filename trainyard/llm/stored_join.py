"""Join a narrow table to a stored wide table without shuffling the wide rows.

A narrow table that grows with the input cannot be broadcast, and a regular join would shuffle both
sides. Instead, only the key and file position of each wide row take part in the join. The matches
are then partitioned by file, and each task streams its file and merges the matches in row order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter
from posixpath import basename
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from trainyard.llm.batches import map_rows
from trainyard.sources.formats.file_access import resolve_filesystem

_READ_BATCH_SIZE = 256
_READ_BUFFER_BYTES = 1 << 20


def map_joined_rows(
    staged_df: DataFrame,
    narrow_df: DataFrame,
    join_key: str,
    func: Callable[[Iterator[dict]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Return the same rows as ``map_rows(staged_df.join(narrow_df, join_key, "left"), func, schema)``.

    ``staged_df`` must contain every row of a table from ``stage``, but may omit columns. ``narrow_df``
    must have at most one row per key. A task fails if its joined row count differs from its file's.
    """
    paths = sorted(staged_df.inputFiles())
    columns = staged_df.columns
    file_lookup = pa.table(
        {
            "_name": pa.array(map(basename, paths), pa.string()),
            "_file": pa.array(range(len(paths)), pa.int32()),
        }
    )
    # With one row per key the narrow side has no skew, and a hash join uses less memory than sort-merge.
    matches = (
        staged_df.select(
            join_key,
            expr("_metadata.file_name AS _name"),
            expr("_metadata.row_index AS _row"),
        )
        .join(broadcast(staged_df.sparkSession.createDataFrame(file_lookup)), "_name")
        .join(narrow_df.hint("shuffle_hash"), join_key, "left")
        .drop(join_key, "_name")
        .repartitionById(len(paths) or 1, "_file")
        .sortWithinPartitions("_file", "_row")
    )

    def merge_stored_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for file_index, file_matches in groupby(rows, itemgetter("_file")):
            for row, match in zip(
                _read_parquet_rows(paths[file_index], columns),
                file_matches,
                strict=True,
            ):
                del match["_file"], match["_row"]
                yield row | match

    return map_rows(matches, lambda rows: func(merge_stored_rows(rows)), schema)


def _read_parquet_rows(uri: str, columns: list[str]) -> Iterator[dict]:
    filesystem, path = resolve_filesystem(unquote(uri))
    with pq.ParquetFile(
        path, filesystem=filesystem, buffer_size=_READ_BUFFER_BYTES, pre_buffer=False
    ) as file:
        for batch in file.iter_batches(
            _READ_BATCH_SIZE, columns=columns, use_threads=False
        ):
            yield from batch.to_pylist()
