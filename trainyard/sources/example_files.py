"""List example files and distribute their reads across tasks."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cached_property, partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from trainyard.execution import broadcast_if_small, materialize, repartition_if_needed
from trainyard.session import get_shuffle_partitions
from trainyard.sources import files as storage
from trainyard.sources.formats import file_access, tfrecord
from trainyard.sources.formats.example_scan import (
    BLOCK_COLUMNS,
    SCAN_COLUMNS,
    ExampleScan,
)
from trainyard.sources.identity import table_identity

# A file is oversized if it exceeds twice the input size per core, clamped to these bounds in bytes.
OUTSIZED_BOUNDS = (4 << 20, 4 << 30)
# At this average size, files take seconds to decode, which justifies one task per file.
OWN_TASK_BYTES = 4 << 20


def shard_pattern(folder: str) -> str:
    return f"{folder}/*{tfrecord.SUFFIX}"


@dataclass(frozen=True)
class FileList:
    """A reusable file listing. ``rows`` has file_path, split and size, derived from ``source``."""

    rows: DataFrame
    source: DataFrame

    @cached_property
    def identity(self) -> str:
        """The input fingerprint that a job records in its output settings."""
        return table_identity(self.source)

    @cached_property
    def sizes(self) -> tuple[int, int, int]:
        """The file count, total size and maximum file size."""
        return tuple(
            self.rows.agg(count("*"), F.sum("size"), F.max("size")).fillna(0).first()
        )


# Either a glob pattern or folder, where each file's split is its parent folder name, or a table with
# file_path, split and file_bytes (the content). An optional file_size column avoids computing lengths.
Files = str | DataFrame | FileList


def list_files(spark: SparkSession, files: Files) -> FileList:
    if isinstance(files, FileList):
        return files
    if isinstance(files, str):
        return _list_matching_files(
            spark, shard_pattern(files) if storage.is_folder(spark, files) else files
        )
    size_expr = "file_size" if "file_size" in files.columns else "length(file_bytes)"
    files_df = files.selectExpr(
        "file_path", "split", "file_bytes", f"{size_expr} AS size"
    )
    return FileList(files_df, files_df)


def scan_files(
    spark: SparkSession, files: Files, scan: ExampleScan, features_type: str
) -> DataFrame:
    """Apply ``scan`` to all files and return the decoded rows.

    A regular file is read by one task without shuffling records. An oversized file would be a straggler,
    and gzip is not splittable, so one task decompresses it into blocks that are decoded in parallel.
    """
    files = list_files(spark, files)
    output_ddl = f"{SCAN_COLUMNS}, features {features_type}"
    files_df, (threshold, has_oversized) = files.rows, _detect_oversized_files(files)
    regular_df = files_df.where(f"size <= {threshold}")
    partitioned_df = (
        repartition_if_needed(regular_df)
        if "file_bytes" in files_df.columns
        else _repartition_by_file_size(regular_df, files)
    )
    scanned_df = partitioned_df.mapInArrow(scan, output_ddl)
    if not has_oversized:
        return scanned_df
    blocks_df = files_df.where(f"size > {threshold}").mapInArrow(
        scan.cut_into_blocks, BLOCK_COLUMNS
    )
    shuffled_df = blocks_df.repartition(
        get_shuffle_partitions(spark), "file_path", "first_record"
    )
    decoded_df = materialize(shuffled_df.mapInArrow(scan, output_ddl))
    return scanned_df.unionByName(_merge_file_blocks(decoded_df, scan.keep_damaged))


def _repartition_by_file_size(files_df: DataFrame, files: FileList) -> DataFrame:
    """Repartition large files to one task each, largest first. Only the file listing is shuffled.

    Spark bin-packs files into tasks as if they were as cheap to read as Parquet. Decoding makes those
    tasks take minutes, which would leave most cores idle while the stragglers finish.
    """
    file_count, total_bytes, _ = files.sizes
    if file_count < 2 or total_bytes < file_count * OWN_TASK_BYTES:
        return files_df
    return files_df.repartitionByRange(file_count, desc("size"), "file_path")


def _detect_oversized_files(files: FileList) -> tuple[int, bool]:
    """Return the oversized-file threshold in bytes and whether any file exceeds it.

    Gzip data does not compress further, so a file stored in a table is never larger than its part
    file. Spark gets part file sizes from its listing and opens only those above the threshold.
    """
    num_cores = files.rows.sparkSession.sparkContext.defaultParallelism
    table_bytes = (
        _get_source_table_bytes(files.rows)
        if "file_bytes" in files.rows.columns
        else None
    )
    total_bytes = files.sizes[1] if table_bytes is None else table_bytes
    threshold = min(
        max(2 * total_bytes // num_cores, OUTSIZED_BOUNDS[0]), OUTSIZED_BOUNDS[1]
    )
    if table_bytes is None:
        return threshold, files.sizes[2] > threshold
    oversized_df = files.rows.where(
        f"_metadata.file_size > {threshold} AND size > {threshold}"
    )
    return threshold, table_bytes > threshold and not oversized_df.isEmpty()


def _get_source_table_bytes(table: DataFrame) -> int | None:
    """Return the source table's size on disk, or None unless the query reads one file-based table."""
    plan = table._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    metadata_columns = plan.metadataOutput()
    if leaves.size() != 1 or leaves.head().nodeName() != "LogicalRelation":
        return None
    if metadata_columns.isEmpty() or metadata_columns.head().name() != "_metadata":
        return None
    return int(str(leaves.head().stats().sizeInBytes()))


def _merge_file_blocks(rows: DataFrame, keep_damaged: bool) -> DataFrame:
    """Merge block summary rows into one per file and drop records invalidated by its first error."""
    priority_expr = f"CASE WHEN fault = '{tfrecord.BAD_GZIP}' THEN -1 WHEN fault IS NOT NULL THEN good_records END"
    summary_df = (
        rows.where("record_no IS NULL")
        .groupBy("file_path", "split")
        .agg(
            expr(f"min_by(fault, {priority_expr}) AS fault"),
            expr(
                "coalesce(min(nvl2(fault, good_records, NULL)), max(good_records)) AS good_records"
            ),
        )
    )
    corrupt_df = summary_df.where("fault IS NOT NULL").selectExpr(
        "file_path AS damaged_path",
        f"{'good_records' if keep_damaged else '0L'} AS first_void",
    )
    is_invalid = expr("file_path = damaged_path AND record_no >= first_void")
    records_df = rows.where("record_no IS NOT NULL").join(
        broadcast_if_small(corrupt_df), is_invalid, "left_anti"
    )
    return records_df.unionByName(summary_df, allowMissingColumns=True)


def _list_matching_files(spark: SparkSession, pattern: str) -> FileList:
    folder_pattern, name_pattern = posixpath.split(pattern)
    folders = storage.matching_folders(spark, folder_pattern or ".")
    source_df = spark.read.load(folders, "binaryFile", pathGlobFilter=name_pattern)
    match_count = len(source_df._jdf.inputFiles())
    if not match_count:
        raise FileNotFoundError(f"no files match {pattern}")
    select_exprs = (
        "path AS file_path",
        "element_at(split(path, '/'), -2) AS split",
        "length AS size",
    )
    listing = FileList(source_df.selectExpr(*select_exprs), source_df)
    if listing.sizes[0] == match_count:
        return listing
    # Spark lists zero-byte files but skips them when scanning. They are corrupt and must be reported.
    empty_files_df = spark.createDataFrame(pa.table({"folder": folders})).mapInArrow(
        partial(_list_empty_files, _expand_braces(name_pattern)),
        "path string, length bigint",
    )
    return FileList(
        listing.rows.union(empty_files_df.selectExpr(*select_exprs)), source_df
    )


def _list_empty_files(
    patterns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            filesystem, fs_path = file_access.resolve_filesystem(folder)
            empty_files = [
                file.base_name
                for file in filesystem.get_file_info(FileSelector(fs_path))
                if file.size == 0
            ]
            for name in empty_files:
                if not name.startswith(("_", ".")) and any(
                    fnmatchcase(name, pattern) for pattern in patterns
                ):
                    yield pa.record_batch({"path": [f"{folder}/{name}"], "length": [0]})


def _expand_braces(pattern: str) -> list[str]:
    """Expand the ``{a,b}`` alternatives in a glob into a list of brace-free patterns."""
    match = re.search(r"\{([^{}]*)\}", pattern)
    if not match:
        return [pattern]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return [
        expanded
        for option in match[1].split(",")
        for expanded in _expand_braces(prefix + option + suffix)
    ]
