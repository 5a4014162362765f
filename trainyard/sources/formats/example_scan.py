"""Scan a partition of Example files inside a Spark task.

The scan yields one row per record, plus one summary row per file with a null ``record_no`` and the
file's ``fault``, if any. Small files are decoded in batches and large files in chunks, so memory
use is bounded regardless of file size.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterable, Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from trainyard.sources.formats import file_access, spans, tfrecord
from trainyard.sources.formats.example_decoder import Entries, decode_examples
from trainyard.sources.formats.example_encoder import BYTES_LIST, FLOAT_LIST, INT_LIST
from trainyard.sources.formats.tfrecord import RecordChunk
from trainyard.sources.task_memory import held_back, release_memory

SCAN_COLUMNS = (
    "file_path string, split string, record_no bigint, payload_bytes bigint, "
    "fault string, good_records bigint"
)
BLOCK_COLUMNS = "file_path string, split string, file_bytes binary, first_record bigint, fault string"

# List kind names, indexed by field number.
_KINDS = ("none", "bytes", "float", "int")


def all_features(entries: Entries, records: int) -> pa.Array:
    """Return the full list of features for each record."""
    return _build_feature_lists(
        entries, records, copies=np.ones(len(entries.features.kind), np.int64)
    )


def merged_features(entries: Entries, records: int) -> pa.Array:
    """Like ``all_features``, but deduplicate features across the batch and count occurrences in ``copies``."""
    copies = np.bincount(entries.feature, minlength=len(entries.features.kind))
    representative_idx = np.zeros(len(copies), np.intp)
    representative_idx[entries.feature] = np.arange(len(entries.feature))
    return _build_feature_lists(
        entries.where(np.sort(representative_idx[copies > 0])), records, copies
    )


def _build_feature_lists(
    entries: Entries, records: int, copies: np.ndarray
) -> pa.Array:
    features = entries.features
    columns = {
        "feature": pa.array(features.names, pa.string()).take(features.name_id),
        "kind": pa.array(_KINDS).take(features.kind),
        "int_values": features.lists[INT_LIST],
        "float_values": features.lists[FLOAT_LIST],
        "bytes_values": features.lists[BYTES_LIST],
        "copies": pa.array(copies),
    }
    offsets = spans.lengths_to_offsets(np.bincount(entries.record, minlength=records))
    dictionary_array = pa.DictionaryArray.from_arrays(
        entries.feature.astype(np.int32), _to_struct_array(columns)
    )
    return pa.ListArray.from_arrays(offsets, dictionary_array)


def _expand_shared_features(records: pa.RecordBatch) -> pa.RecordBatch:
    """Decode features into the plain values Spark requires. They stay dictionary-encoded while buffered."""
    lists = records["features"]
    features = pa.ListArray.from_arrays(lists.offsets, lists.values.dictionary_decode())
    return records.drop_columns("features").append_column("features", features)


def _to_struct_array(columns: dict[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


@dataclass
class _FileScanState:
    """Scan state of one file. ``records`` is the number of valid records read so far."""

    path: str
    split: str
    content: bytes | None
    records: int = 0
    fault: str | None = None

    def pieces(self, piece_bytes: int) -> Iterator[RecordChunk]:
        if self.content is None:
            filesystem, fs_path = file_access.resolve_filesystem(self.path)
            stream = filesystem.open_input_stream(
                fs_path, compression=None, buffer_size=1 << 20
            )
        else:
            stream = io.BytesIO(self.content)
        with stream:
            yield from tfrecord.read_pieces(stream, piece_bytes)

    def advance(
        self, chunk: RecordChunk, checksum_ok: np.ndarray, malformed: np.ndarray
    ) -> int:
        """Update the state for a chunk and return how many of its records precede the file's first error."""
        num_valid = 0
        if self.fault is None:
            corrupt_idx = np.flatnonzero(~checksum_ok | malformed)
            num_valid, self.fault = len(checksum_ok), chunk.fault
            if len(corrupt_idx):
                num_valid = int(corrupt_idx[0])
                self.fault = (
                    tfrecord.BAD_RECORD
                    if checksum_ok[num_valid]
                    else tfrecord.BAD_CHECKSUM
                )
        if chunk.fault == tfrecord.BAD_GZIP:
            self.fault = chunk.fault
        self.records += num_valid
        return num_valid

    def block(self, records: bytes, fault: str | None = None) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "file_path": [self.path],
                "split": pa.array([self.split], pa.string()),
                "file_bytes": [gzip.compress(records, compresslevel=0, mtime=0)],
                "first_record": [self.records],
                "fault": pa.array([fault], pa.string()),
            }
        )


def _files(batches: Iterable[pa.RecordBatch]) -> Iterator[_FileScanState]:
    for batch in batches:
        # A batch can hold the contents of thousands of files, so copy only one row at a time.
        for row_idx in range(batch.num_rows):
            (row,) = batch.slice(row_idx, 1).to_pylist()
            initial_state = row.get("first_record", 0), row.get("fault")
            yield _FileScanState(
                row["file_path"], row["split"], row.get("file_bytes"), *initial_state
            )


@dataclass(frozen=True)
class ExampleScan:
    """Maps batches of files (file_path, split and optional file_bytes) to batches of records.

    A corrupt file yields no records unless ``keep_damaged`` is set, which keeps those before the
    first error. Records of a large file are therefore buffered until the whole file is validated.
    The buffer is compressed and spills to the executor's disk beyond ``hold_bytes``. Each file is
    read and decoded only once.
    """

    shape: Callable[[Entries, int], pa.Array]
    keep_damaged: bool = False
    piece_bytes: int = 4 << 20
    hold_bytes: int = 1 << 20

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small_files, buffered_bytes = [], 0
        for file in _files(batches):
            chunks = file.pieces(self.piece_bytes)
            first_chunk = next(chunks)
            if not first_chunk.last:
                yield from self._large_file(file, chain([first_chunk], chunks))
                continue
            small_files.append((file, first_chunk))
            buffered_bytes += len(first_chunk.data)
            if buffered_bytes >= self.piece_bytes:
                yield from self._small_files(small_files)
                small_files, buffered_bytes = [], 0
        if small_files:
            yield from self._small_files(small_files)
        release_memory()

    def cut_into_blocks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split each file into record-aligned gzip blocks, followed by an empty block reporting any error."""
        for file in _files(batches):
            for chunk in file.pieces(self.piece_bytes):
                yield file.block(chunk.data)
                file.records += len(chunk.record_sizes)
            yield file.block(b"", chunk.fault)

    def _small_files(
        self, file_chunks: list[tuple[_FileScanState, RecordChunk]]
    ) -> Iterator[pa.RecordBatch]:
        # Emit one batch per split so that features are never merged across splits.
        for split in dict.fromkeys(file.split for file, _ in file_chunks):
            records = _expand_shared_features(
                self._decode(
                    [
                        (file, chunk)
                        for file, chunk in file_chunks
                        if file.split == split
                    ]
                )
            )
            yield records
        yield _build_file_summary_rows(
            [file for file, _ in file_chunks], records.schema
        )

    def _large_file(
        self, file: _FileScanState, chunks: Iterable[RecordChunk]
    ) -> Iterator[pa.RecordBatch]:
        decoded = (self._decode([(file, chunk)]) for chunk in chunks)
        with (
            nullcontext(decoded)
            if self.keep_damaged
            else held_back(decoded, self.hold_bytes)
        ) as batches:
            for records in map(_expand_shared_features, batches):
                if file.fault and not self.keep_damaged:
                    break
                yield records
        yield _build_file_summary_rows([file], records.schema)

    def _decode(
        self, file_chunks: list[tuple[_FileScanState, RecordChunk]]
    ) -> pa.RecordBatch:
        """Decode the chunks into one batch, filtering corrupt files' records according to ``keep_damaged``."""
        data = np.frombuffer(b"".join(chunk.data for _, chunk in file_chunks), np.uint8)
        record_offsets = spans.lengths_to_offsets(
            [size for _, chunk in file_chunks for size in chunk.record_sizes]
        )
        header_starts = record_offsets[:-1]
        starts = header_starts + tfrecord.HEADER_BYTES
        ends = record_offsets[1:] - tfrecord.CHECKSUM_BYTES
        checksum_ok = tfrecord.verify_checksums(
            data, header_starts, header_starts + tfrecord.LENGTH_BYTES
        )
        checksum_ok &= tfrecord.verify_checksums(data, starts, ends)
        entries, malformed = decode_examples(
            data, starts, np.where(checksum_ok, ends, starts)
        )

        counts = [len(chunk.record_sizes) for _, chunk in file_chunks]
        record_no = np.full(len(header_starts), -1)
        for (file, chunk), offset, count in zip(
            file_chunks, spans.lengths_to_offsets(counts), counts
        ):
            chunk_slice = slice(offset, offset + count)
            first_record_no = file.records
            num_valid = file.advance(
                chunk, checksum_ok[chunk_slice], malformed[chunk_slice]
            )
            if self.keep_damaged or file.fault is None:
                record_no[offset : offset + num_valid] = first_record_no + np.arange(
                    num_valid
                )

        file_idx = np.repeat(np.arange(len(file_chunks)), counts)
        keep_mask = record_no >= 0
        records = pa.record_batch(
            {
                "file_path": pa.array(
                    [file.path for file, _ in file_chunks], pa.string()
                ).take(file_idx),
                "split": pa.array(
                    [file.split for file, _ in file_chunks], pa.string()
                ).take(file_idx),
                "record_no": record_no,
                "payload_bytes": ends - starts,
                "fault": pa.nulls(len(header_starts), pa.string()),
                "good_records": pa.nulls(len(header_starts), pa.int64()),
                "features": self.shape(
                    entries.where(keep_mask[entries.record]), len(header_starts)
                ),
            }
        )
        return records if keep_mask.all() else records.filter(keep_mask)


def _build_file_summary_rows(
    files: list[_FileScanState], schema: pa.Schema
) -> pa.RecordBatch:
    rows = [
        {
            "file_path": file.path,
            "split": file.split,
            "fault": file.fault,
            "good_records": file.records,
        }
        for file in files
    ]
    return pa.RecordBatch.from_pylist(rows, schema)
