"""Tests for the binary format of example files. All corrupt data here is synthetic."""

import gzip
import struct
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import plain, wire
from trainyard.sources.formats import spans
from trainyard.sources.formats.checksum import crc32c
from trainyard.sources.formats.example_decoder import decode_examples
from trainyard.sources.formats.example_encoder import encode_examples
from trainyard.sources.formats.example_scan import ExampleScan, all_features
from trainyard.sources.formats.file_access import split_path

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

VALUES = {
    "int": st.integers(-(2**63), 2**63 - 1),
    "float": st.floats(width=32, allow_nan=False),
    "bytes": st.text(max_size=150),
}
features = st.one_of(
    st.builds(
        wire.feature,
        st.just(kind),
        st.none() | st.lists(values, max_size=3),
        st.booleans(),
    )
    for kind, values in VALUES.items()
)
entries = st.tuples(
    st.sampled_from(["a", "b", "é", ""]), st.lists(features, max_size=3).map(b"".join)
)
payloads = st.lists(st.lists(entries, max_size=4).map(wire.example), max_size=2).map(
    b"".join
)


@st.composite
def maybe_garbled(draw):
    payload = bytearray(draw(payloads))
    for _ in range(draw(st.integers(0, 2)) if payload else 0):
        payload[draw(st.integers(0, len(payload) - 1))] = draw(st.integers(0, 255))
    return bytes(payload)


def to_buffer_and_offsets(items):
    offsets = spans.lengths_to_offsets([len(item) for item in items])
    return np.frombuffer(b"".join(items), np.uint8), offsets[:-1], offsets[1:]


def index_features_by_name(decoded_features):
    return {
        f["feature"]: (f["kind"], f.get(f"{f['kind']}_values"))
        for f in decoded_features
    }


def canonical_repr(features):
    return repr(sorted(features.items()))


def test_crc32c_matches_standard_test_vector():
    assert crc32c(*to_buffer_and_offsets([b"123456789"])).tolist() == [0xE3069283]


def test_crc32c_matches_reference_for_short_and_long_inputs():
    rng = np.random.default_rng(0)
    items = [rng.bytes(length) for length in [*range(140), 70_001]]
    assert crc32c(*to_buffer_and_offsets(items)).tolist() == [
        wire.crc32c(item) for item in items
    ]


@thorough_settings
@given(st.lists(maybe_garbled(), max_size=5))
def test_decoder_matches_reference_parser(batch):
    parsed, malformed = decode_examples(*to_buffer_and_offsets(batch))
    for payload, decoded, is_malformed in zip(
        batch, all_features(parsed, len(batch)).to_pylist(), malformed
    ):
        if is_malformed:
            with pytest.raises(ValueError):
                wire.parse_example(payload)
        else:
            assert canonical_repr(index_features_by_name(decoded)) == canonical_repr(
                wire.parse_example(payload)
            )


ARROW_TYPES = {"int": pa.int64(), "float": pa.float32(), "bytes": pa.string()}
ROW_TYPE = pa.struct(
    ARROW_TYPES | {f"{kind} list": pa.list_(t) for kind, t in ARROW_TYPES.items()}
)
rows = st.fixed_dictionaries(
    {kind: st.none() | values for kind, values in VALUES.items()}
    | {
        f"{kind} list": st.none() | st.lists(values, max_size=40)
        for kind, values in VALUES.items()
    }
)


@thorough_settings
@given(st.lists(rows, min_size=1, max_size=5))
def test_encoder_produces_canonical_bytes(batch):
    def encode_feature(name, value):
        is_scalar = name in VALUES and value is not None
        return name, wire.feature(name.split()[0], [value] if is_scalar else value)

    expected = [
        wire.example([encode_feature(*pair) for pair in sorted(row.items())])
        for row in batch
    ]
    assert encode_examples(pa.array(batch, ROW_TYPE)).to_pylist() == expected
    assert encode_examples(pa.array(batch, ROW_TYPE)[1:]).to_pylist() == expected[1:]


def test_encoder_normalizes_nan_and_preserves_signed_zero():
    bits = np.array([0xFFC00001, 0x7FC00000, 0x80000000, 0], np.uint32)
    encoded = encode_examples(
        pa.StructArray.from_arrays([pa.array(bits.view("f4"))], ["x"])
    )
    encoded_bits = [
        struct.unpack("<I", payload[-4:])[0] for payload in encoded.to_pylist()
    ]
    assert encoded_bits == [0x7FC00000, 0x7FC00000, 0x80000000, 0]


def test_payload_round_trips_through_protobuf_library():
    descriptors = pytest.importorskip("google.protobuf.descriptor_pb2")
    factory = pytest.importorskip("google.protobuf.message_factory")
    messages = {
        "Bytes": [("value", "REPEATED", "BYTES")],
        "Floats": [("value", "REPEATED", "FLOAT")],
        "Ints": [("value", "REPEATED", "INT64")],
        "Feature": [
            (name.lower(), "OPTIONAL", name) for name in ("Bytes", "Floats", "Ints")
        ],
        "Entry": [("name", "OPTIONAL", "STRING"), ("feature", "OPTIONAL", "Feature")],
        "Features": [("entry", "REPEATED", "Entry")],
        "Example": [("features", "OPTIONAL", "Features")],
    }
    file_proto = descriptors.FileDescriptorProto(name="example.proto", syntax="proto3")
    for message_name, fields in messages.items():
        message = file_proto.message_type.add(name=message_name)
        for number, (name, label, field_type) in enumerate(fields, 1):
            type_args = (
                {"type": f"TYPE_{field_type}"}
                if field_type.isupper()
                else {"type_name": field_type}
            )
            message.field.add(
                name=name, number=number, label=f"LABEL_{label}", **type_args
            )

    row = {"int": -3, "float list": [1.5, -2.0], "bytes": "é", "int list": []}
    (payload,) = encode_examples(pa.array([row], ROW_TYPE)).to_pylist()
    example = factory.GetMessages([file_proto])["Example"].FromString(payload)
    decoded = {entry.name: entry.feature for entry in example.features.entry}
    assert decoded["int"].ints.value == [-3]
    assert decoded["float list"].floats.value == [1.5, -2.0]
    assert decoded["bytes"].bytes.value == ["é".encode()]
    assert decoded["int list"].HasField("ints") and not decoded["float"].ListFields()
    assert example.SerializeToString() == payload


@pytest.mark.parametrize("keep_damaged", [False, True])
@pytest.mark.parametrize(
    "piece_bytes, hold_bytes", [(1 << 22, 1 << 28), (9000, 20_000), (300, 0)]
)
def test_scan_result_is_independent_of_buffer_sizes(
    awkward_warehouse, keep_damaged, piece_bytes, hold_bytes
):
    files = plain.table(awkward_warehouse, "example_files")
    scan = ExampleScan(all_features, keep_damaged, piece_bytes, hold_bytes)
    rows = pa.Table.from_batches(scan([pa.RecordBatch.from_pylist(files)])).to_pylist()
    for file in files:
        status, valid_payloads = wire.read_file(file["file_bytes"])
        *records, status_row = (
            row for row in rows if row["file_path"] == file["file_path"]
        )
        assert (status_row["record_no"], status_row["fault"] or "ok") == (None, status)
        if status != "ok" and not keep_damaged:
            assert not records
        elif status != "bad_gzip":
            actual = [
                (
                    row["record_no"],
                    canonical_repr(index_features_by_name(row["features"])),
                )
                for row in records
            ]
            assert actual == list(
                enumerate(canonical_repr(wire.parse_example(p)) for p in valid_payloads)
            )


def test_gzip_error_takes_precedence_over_earlier_record_error():
    content = gzip.compress(wire.record(b"no example") + wire.record(b"") * 500)[:-2]
    files = pa.record_batch(
        {"file_path": ["f"], "split": ["train"], "file_bytes": [content]}
    )
    scanned = pa.Table.from_batches(ExampleScan(all_features, piece_bytes=100)([files]))
    assert scanned["fault"].to_pylist() == ["bad_gzip"]


def test_missing_file_raises_instead_of_being_reported_as_corrupt(tmp_path):
    files = pa.record_batch(
        {"file_path": [f"file:{tmp_path}/gone"], "split": ["train"]}
    )
    with pytest.raises(FileNotFoundError):
        list(ExampleScan(all_features)([files]))


@pytest.mark.parametrize(
    "path, parts",
    [
        ("/data/a b", (None, None, "/data/a b")),
        ("file:/data/100%", ("file", None, "/data/100%")),
        ("file:///data", ("file", "", "/data")),
        ("hdfs://host:8020/data", ("hdfs", "host:8020", "/data")),
    ],
)
def test_split_path(path, parts):
    assert split_path(path) == parts


def test_record_with_long_list_decodes_quickly():
    words = [f"word {number}" for number in range(100_000)]
    payload = np.frombuffer(
        wire.example([("words", wire.feature("bytes", words))]), np.uint8
    )
    start_time = time.process_time()
    entries, malformed = decode_examples(
        payload, np.array([0]), np.array([len(payload)])
    )
    assert time.process_time() - start_time < 0.5
    assert not malformed.any() and entries.features.length.tolist() == [len(words)]
