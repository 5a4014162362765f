"""Write DataFrames as gzip-compressed TFRecord files of Example messages."""

from __future__ import annotations

import gzip
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, StructField

from trainyard.functions.syntax import quote
from trainyard.operators.columns import to_example_columns
from trainyard.schema import BYTES, get_feature_kind
from trainyard.sources import files
from trainyard.sources.formats import file_access, spans, tfrecord
from trainyard.sources.formats.example_encoder import encode_examples
from trainyard.sources.task_memory import slice_batches, release_memory

_GZIP_LEVEL = 3
# Limit batches by bytes: encoding uses many times the input's memory, and batch size grows with list length.
_ENCODE_BATCH_BYTES = 2 << 20
# Approximate encoded size of one number, or of the tag and length overhead of a feature or string.
_ITEM_BYTES = 8


def serialize(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns, the rest serialized as an Example ``payload``, and its ``payload_crc``."""

    def encode(columns: pa.Array) -> pa.Array:
        payloads = encode_examples(columns)
        checksums = pa.array(tfrecord.compute_checksums(payloads), pa.int64())
        return pa.StructArray.from_arrays(
            [payloads.cast(pa.binary()), checksums], ["payload", "payload_crc"]
        )

    features = struct(*(quote(name) for name in df.columns if name not in keep))
    encoded = arrow_udf(encode, "payload binary, payload_crc bigint")(features)
    passthrough_columns = [quote(name) for name in keep]
    return (
        to_example_columns(df, keep)
        .select(*passthrough_columns, encoded.alias("_encoded"))
        .select(*passthrough_columns, "_encoded.*")
    )


def to_payloads(df: DataFrame) -> DataFrame:
    """Return each row's ``split`` and its other columns encoded as the Example ``payload`` stored in shards."""
    features = struct(*(quote(name) for name in df.columns if name != "split")).alias(
        "features"
    )
    features_df = to_example_columns(df, ["split"]).select(
        col("split").cast("string"), features
    )
    return features_df.mapInArrow(_encode_partition, "split string, payload binary")


def _encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _ENCODE_BATCH_BYTES):
        payloads = encode_examples(batch["features"]).cast(pa.binary())
        yield pa.record_batch({"split": batch["split"], "payload": payloads})
    release_memory()


def estimate_payload_bytes(features: DataFrame) -> int:
    """Estimate the total payload size of all rows. Scans the DataFrame without encoding it."""

    def estimate_field_bytes(field: StructField) -> Column:
        column = col(quote(field.name))
        num_values = (
            coalesce(array_size(column), lit(0))
            if isinstance(field.dataType, ArrayType)
            else 1
        )
        string_bytes = (
            octet_length(concat_ws("", column))
            if get_feature_kind(field) == BYTES
            else 0
        )
        return (
            lit(len(field.name.encode()))
            + _ITEM_BYTES * (1 + num_values)
            + string_bytes
        )

    totals = features.agg(
        *(F.sum(estimate_field_bytes(field)) for field in features.schema)
    ).first()
    return sum(total or 0 for total in totals)


@dataclass(frozen=True)
class SideTable:
    """Side output: a non-null ``rows`` struct is written to a Parquet table instead of an Example."""

    rows: Column
    folder: str


def write_shards(
    df: DataFrame, folder: str, skip: Sequence[str] = (), aside: SideTable | None = None
) -> int:
    """Write one shard per partition to a new folder and return the record count.

    Every column not in ``skip`` is written as a feature.
    """
    return _write(df, lit(""), skip, folder, {"": folder}, aside)[""]


def write_split_shards(
    df: DataFrame,
    folder: str,
    splits: Sequence[str],
    split_column: str = "split",
    skip: Sequence[str] = (),
    aside: SideTable | None = None,
    encoded: bool = False,
) -> dict[str, int]:
    """Write each split to its own subfolder in a single pass and return the record count per split.

    If ``encoded`` is true, ``df`` has a ``payload`` column instead of features; see ``to_payloads``.
    """
    targets = {split: f"{folder}/{split}" for split in splits}
    return _write(
        df,
        col(quote(split_column)),
        [split_column, *skip],
        folder,
        targets,
        aside,
        encoded,
    )


def _write(
    df: DataFrame,
    target: Column,
    skip: Sequence[str],
    folder: str,
    targets: Mapping[str, str],
    aside: SideTable | None,
    encoded: bool = False,
) -> dict[str, int]:
    spark = df.sparkSession
    if encoded:
        content = col("payload")
    else:
        content = struct(
            *(quote(name) for name in df.columns if name not in skip)
        ).alias("features")
        df = to_example_columns(df, skip)
    output_df = df.select(
        target.alias("target"), content, *([aside.rows.alias("aside")] if aside else [])
    )
    targets = {name: files.qualify(spark, path) for name, path in targets.items()}
    side_folder = aside and files.qualify(spark, aside.folder)
    for path in filter(None, [*targets.values(), side_folder]):
        files.make_folder(spark, path)
    with files.work_folder(spark, folder) as staging_folder:
        write_partition = partial(
            _write_partition, targets, side_folder, staging_folder
        )
        counts_df = output_df.mapInArrow(
            write_partition, "target string, records bigint"
        )
        record_counts = Counter(
            dict(counts_df.groupBy("target").sum("records").collect())
        )
    # Write an empty shard for splits with no rows so that the usual glob pattern still matches.
    for name, path in targets.items():
        if not record_counts[name]:
            files.write_bytes(
                spark, f"{path}/{_shard_name(0)}", gzip.compress(b"", mtime=0)
            )
    return {name: record_counts[name] for name in targets}


def _shard_name(partition_id: int) -> str:
    return f"part-{partition_id:05d}{tfrecord.SUFFIX}"


def _write_partition(
    targets: Mapping[str, str],
    side_folder: str | None,
    drafts: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to staging files under ``drafts``, then commit them by renaming.

    A failed task attempt leaves only staging files. Final names are based on the partition ID, so
    retries do not create duplicates.
    """
    task_context = TaskContext.get()
    if side_folder:
        batches = _divert_side_rows(batches, side_folder, drafts)
    filesystem, drafts = file_access.resolve_filesystem(drafts)
    staging_paths = {
        name: f"{drafts}/{task_context.taskAttemptId()}-{i}"
        for i, name in enumerate(targets)
    }
    writers, record_counts = {}, Counter()
    with ExitStack() as open_files:
        for batch in slice_batches(batches, _ENCODE_BATCH_BYTES):
            framed = tfrecord.frame(_encode_payloads(batch))
            for name in batch["target"].unique().to_pylist():
                if name not in targets:
                    raise ValueError(
                        f"a row's split is {name!r}, not one of {list(targets)}"
                    )
                if name not in writers:
                    stream = open_files.enter_context(
                        filesystem.open_output_stream(staging_paths[name])
                    )
                    gzip_file = gzip.GzipFile("", "wb", _GZIP_LEVEL, stream, mtime=0)
                    writers[name] = open_files.enter_context(gzip_file)
                target_records = framed.filter(pc.equal(batch["target"], name))
                writers[name].write(spans.layout(target_records)[0])
                record_counts[name] += len(target_records)
    release_memory()
    for name in writers:
        _, folder = file_access.resolve_filesystem(targets[name])
        filesystem.move(
            staging_paths[name], f"{folder}/{_shard_name(task_context.partitionId())}"
        )
        yield pa.record_batch({"target": [name], "records": [record_counts[name]]})


def _encode_payloads(batch: pa.RecordBatch) -> pa.Array:
    if "payload" in batch.schema.names:
        return batch["payload"].cast(pa.large_binary())
    return encode_examples(batch["features"])


def _divert_side_rows(
    batches: Iterator[pa.RecordBatch], folder: str, drafts: str
) -> Iterator[pa.RecordBatch]:
    """Write the partition's side table rows to Parquet and yield the remaining rows."""
    task_context, writer = TaskContext.get(), None
    filesystem, staging_path = file_access.resolve_filesystem(
        f"{drafts}/{task_context.taskAttemptId()}-aside"
    )
    for batch in batches:
        if len(side_rows := batch["aside"].drop_null()):
            side_batch = pa.RecordBatch.from_struct_array(side_rows)
            writer = writer or pq.ParquetWriter(
                staging_path, side_batch.schema, filesystem=filesystem
            )
            writer.write_batch(side_batch)
        if len(side_rows) < batch.num_rows:
            yield batch.filter(batch["aside"].is_null())
    if writer:
        writer.close()
        filesystem.move(
            staging_path,
            file_access.resolve_filesystem(
                f"{folder}/part-{task_context.partitionId():05d}.parquet"
            )[1],
        )
