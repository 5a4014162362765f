import json
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.support import table, thorough_settings
from trainyard.llm import corpus, queries, token_store
from trainyard.llm.bit_packing import ShardReader, ShardWriter, bits_for, pack, unpack
from trainyard.llm.token_store import write_token_store
from trainyard.llm.tokenization import Encoder, SharedTokenizer

COLUMNS = "doc_id long, text string"
# Text fragments that exercise word-boundary edge cases in pre-tokenization.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\raBéİßΣж.,;!'1×中😀\u0301\xa0\u3000\x85\x1c",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def ids_of(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.fixture(scope="module")
def tokenizer(spark):
    return corpus.tokenizer(spark, corpus.STORE_TOKENIZER)


@pytest.mark.parametrize("name", [corpus.STORE_TOKENIZER, corpus.PACKING_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(spark, plain_encoder, name):
    shared_tokenizer = corpus.tokenizer(spark, name)
    encode = plain_encoder(name)
    encoder = Encoder(shared_tokenizer)

    @thorough_settings
    @for_all(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == list(map(encode, texts))

    assert shared_tokenizer.by_word
    assert_matches_reference()


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(
    spark, tmp_path, plain_encoder
):
    definition = json.loads(
        corpus.tokenizer(spark, corpus.PACKING_TOKENIZER).definition.value
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    shared_tokenizer = SharedTokenizer.load(
        spark, str(tmp_path / "prefixed.json"), special_strings_as_text=True
    )
    ids, offsets = Encoder(shared_tokenizer).encode(
        pa.array(["one, two.\nthree", "<|endoftext|>"])
    )
    assert not shared_tokenizer.by_word and offsets[2] - offsets[1] > 1
    assert ids[: offsets[1]].tolist() == plain_encoder(corpus.PACKING_TOKENIZER)(
        " one, two.\nthree"
    )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_little_endian_integer_encoding(bits):
    for count in (0, 1, 8, 21):
        ids = np.random.default_rng(count).integers(0, 2**bits, count).astype(np.uint32)
        packed_int = sum(
            int(token_id) << bits * index for index, token_id in enumerate(ids)
        )
        assert pack(ids, bits) == packed_int.to_bytes((count * bits + 7) // 8, "little")
        assert unpack(pack(ids, bits), count, bits).tolist() == ids.tolist()


def test_uses_minimum_bit_width_and_rejects_overflow():
    assert list(map(bits_for, [1, 2, 3, 32_000, 32_768, 49_408, 65_537])) == [
        1,
        1,
        2,
        15,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_shard_supports_range_reads_and_detects_corruption():
    ids = np.arange(100, dtype=np.uint32)
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, bits=7, block_ids=9)
    writer.add(pa.array([5, None]), ids[:40], np.array([0, 1, 40]))
    writer.add(pa.array([9]), ids[40:], np.array([0, 60]))
    writer.finish()
    content = stream.getvalue().to_pybytes()
    reader = ShardReader(pa.BufferReader(content))
    assert [part.tolist() for part in reader.documents()] == [
        [5, None, 9],
        [0, 1, 40, 100],
    ]
    for start in range(0, 105, 3):
        for stop in range(start, 105, 4):
            assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()

    # Simulate corruption by overwriting the first byte.
    corrupt_reader = ShardReader(pa.BufferReader(b"\xff" + content[1:]))
    assert corrupt_reader.ids(9, 12).tolist() == [9, 10, 11]
    with pytest.raises(ValueError, match="damaged"):
        corrupt_reader.ids(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(pa.BufferReader(content[:-1]))


def test_edge_case_rows_round_trip_in_key_order(
    spark, tokenizer, plain_encoder, folder
):
    rows = [
        (7, "twice"),
        (3, None),
        (-2, ""),
        (7, "twice"),
        (None, "no key"),
        (5, "A long text. " * 400_000),
    ]
    rows += [(6, "after the long one")]
    documents_df = table(spark, COLUMNS, rows, "start", "ids", "file")
    store = write_token_store(documents_df, tokenizer, folder, end_id=1, shard_ids=1000)
    encode = plain_encoder(corpus.STORE_TOKENIZER)
    expected = [
        encode("no key"),
        [],
        [],
        encode("A long text. ") * 400_000,
        encode(rows[-1][1]),
    ]
    expected = [[*ids, 1] for ids in (*expected, encode("twice"), encode("twice"))]

    actual = sorted(store.documents().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in actual] == [None, -2, 3, 5, 6, 7, 7]
    assert list(map(ids_of, actual)) == expected
    stream = [token_id for ids in expected for token_id in ids]
    assert store.shards().count() > 1
    assert store.ids(len(stream) - 50, len(stream) + 5).tolist() == stream[-50:]
    with pytest.raises(FileExistsError):
        write_token_store(documents_df.limit(1), tokenizer, folder, end_id=1)


def test_write_task_retry_causes_no_data_loss_or_duplicates(
    spark, tokenizer, folder, monkeypatch
):
    class FailOnceWriter(ShardWriter):
        def finish(self):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")
            super().finish()

    monkeypatch.setattr(token_store, "ShardWriter", FailOnceWriter)
    store = write_token_store(
        spark.range(50).selectExpr("id AS doc_id", "'a' AS text"), tokenizer, folder, 1
    )
    assert sorted(store.documents().select("doc_id", "start").collect()) == [
        (n, 2 * n) for n in range(50)
    ]
    assert len(list(Path(folder).rglob("*.ids"))) == store.shards().count()


def test_empty_input_produces_empty_store(spark, tokenizer, folder):
    store = write_token_store(table(spark, COLUMNS, []), tokenizer, folder, end_id=1)
    assert store.documents().collect() == [] and len(store.ids(0, 9)) == 0


def test_bit_packed_tokens_query_matches_reference_tokenizer(
    spark, corpus_folder, given, plain_encoder
):
    encode = plain_encoder(corpus.STORE_TOKENIZER)
    expected = []
    start = 0
    for row in sorted(given("documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*encode(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.bit_packed_tokens(spark, corpus_folder).collect()) == expected
