"""Test per-task memory usage when reading and writing example files. All file corruption here is synthetic."""

import gzip
import math
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.support import wire
from trainyard.sources import example_writer
from trainyard.sources.formats import example_scan, tfrecord
from trainyard.sources.formats.example_scan import (
    ExampleScan,
    all_features,
    merged_features,
)

RECORD = wire.record(
    wire.example([(f"feature {n}", wire.feature("int", [n])) for n in range(20)])
)


def make_file_batch(*contents):
    paths = [f"part-{index}" for index in range(len(contents))]
    return pa.record_batch(
        {"file_path": paths, "split": ["train"] * len(paths), "file_bytes": contents}
    )


def test_scan_memory_does_not_scale_with_file_size():
    def measure_peak_memory(num_records):
        files = make_file_batch(gzip.compress(RECORD * num_records))
        num_read = 0
        peak_bytes = 0
        baseline_bytes = pa.total_allocated_bytes()
        for batch in ExampleScan(all_features, piece_bytes=1 << 18)([files]):
            num_read += len(batch["record_no"].drop_null())
            peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        assert num_read == num_records
        return peak_bytes

    assert measure_peak_memory(40_000) < 1.5 * measure_peak_memory(4_000)


@pytest.mark.parametrize(
    "ending, fault", [(b"", None), (RECORD[:-1], "truncated")], ids=["whole", "cut"]
)
def test_oversized_file_is_read_once_and_leaves_no_spill_files(
    monkeypatch, tmp_path, ending, fault
):
    read_calls, read_pieces = [], tfrecord.read_pieces
    monkeypatch.setattr(
        tfrecord,
        "read_pieces",
        lambda *args: read_calls.append(1) or read_pieces(*args),
    )
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    scan = ExampleScan(all_features, piece_bytes=5000, hold_bytes=0)
    table = pa.Table.from_batches(
        scan([make_file_batch(gzip.compress(RECORD * 100 + ending))])
    )
    assert table["record_no"].to_pylist() == [*range(0 if fault else 100), None]
    assert table["fault"][-1].as_py() == fault
    assert len(read_calls) == 1 and not list(tmp_path.iterdir())


def test_buffered_records_preserve_signed_zero():
    zeros = [
        wire.record(wire.example([("x", wire.feature("float", [zero]))]))
        for zero in (0.0, -0.0, 0.0)
    ]
    scan = ExampleScan(all_features, piece_bytes=len(zeros[0]))
    *records, _ = pa.Table.from_batches(
        scan([make_file_batch(gzip.compress(b"".join(zeros)))])
    ).to_pylist()
    assert [
        math.copysign(1, row["features"][0]["float_values"][0]) for row in records
    ] == [1, -1, 1]


def test_scan_does_not_copy_entire_file_batch():
    content = gzip.compress(RECORD * 100, compresslevel=0)

    def measure_peak_memory(num_files):
        files = make_file_batch(*[content] * num_files)
        tracemalloc.start()
        try:
            assert (
                sum(map(len, ExampleScan(all_features, piece_bytes=1 << 17)([files])))
                == num_files * 101
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(300) < 1.5 * measure_peak_memory(30)


def test_write_memory_does_not_scale_with_batch_size_for_long_lists(
    monkeypatch, tmp_path
):
    task_context = SimpleNamespace(taskAttemptId=lambda: 0, partitionId=lambda: 0)
    monkeypatch.setattr(
        example_writer, "TaskContext", SimpleNamespace(get=lambda: task_context)
    )
    values = np.arange(500) << 40
    record = wire.record(wire.example([("ids", wire.feature("int", values.tolist()))]))

    def measure_peak_memory(num_rows):
        lists = pa.ListArray.from_arrays(
            np.arange(num_rows + 1) * len(values), np.tile(values, num_rows)
        )
        features = pa.StructArray.from_arrays([lists], ["ids"])
        batch = pa.record_batch({"target": ["train"] * num_rows, "features": features})
        tracemalloc.start()
        try:
            list(
                example_writer._write_partition(
                    {"train": str(tmp_path)}, None, str(tmp_path), [batch]
                )
            )
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert (
            gzip.decompress((tmp_path / "part-00000.tfrecord.gz").read_bytes())
            == record * num_rows
        )
        return peak_bytes

    assert measure_peak_memory(4000) < 1.5 * measure_peak_memory(500)


def test_shuffle_encoding_memory_does_not_scale_with_batch_size_for_long_lists():
    values = np.arange(500) << 40

    def measure_peak_memory(num_rows):
        lists = pa.ListArray.from_arrays(
            np.arange(num_rows + 1) * len(values), np.tile(values, num_rows)
        )
        features = pa.StructArray.from_arrays([lists], ["ids"])
        batch = pa.record_batch({"split": ["train"] * num_rows, "features": features})
        tracemalloc.start()
        try:
            assert sum(map(len, example_writer._encode_partition([batch]))) == num_rows
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(4000) < 1.5 * measure_peak_memory(500)


@pytest.mark.parametrize("shape", [all_features, merged_features])
@pytest.mark.parametrize("records", [20, 2000])
def test_each_record_is_decoded_once(monkeypatch, shape, records):
    decoded_counts = []
    decode_examples = example_scan.decode_examples

    def count_and_decode(data, starts, ends):
        decoded_counts.append(len(starts))
        return decode_examples(data, starts, ends)

    monkeypatch.setattr(example_scan, "decode_examples", count_and_decode)
    scan = ExampleScan(shape, piece_bytes=9000, hold_bytes=20_000)
    assert (
        sum(map(len, scan([make_file_batch(gzip.compress(RECORD * records))])))
        == records + 1
    )
    assert sum(decoded_counts) == records
