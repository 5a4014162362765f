import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st

from tests.llm.support import table, thorough_settings
from trainyard.llm import corpus, queries
from trainyard.llm.packing import solve_subset_sum, pack_documents, plan_windows

COLUMNS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer(spark):
    return corpus.tokenizer(spark, corpus.PACKING_TOKENIZER)


def total_packed_length(histogram):
    return sum(length * count for length, count in histogram.items())


@thorough_settings
@for_all(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_maximizes_length_within_capacity(histogram, capacity):
    totals = (
        total_packed_length(dict(zip(histogram, counts)))
        for counts in product(*(range(n + 1) for n in histogram.values()))
    )
    subset = solve_subset_sum(histogram, capacity)
    assert total_packed_length(subset) == max(
        total for total in totals if total <= capacity
    )
    assert Counter(subset) <= Counter(histogram)


@thorough_settings
@for_all(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_once_with_bounded_pattern_count(histogram):
    patterns = plan_windows(histogram, 64)
    assigned = Counter()
    for pattern in patterns:
        assert total_packed_length(pattern.copies) <= 64
        assigned.update(
            {
                length: count * pattern.windows
                for length, count in pattern.copies.items()
            }
        )
    assert assigned == histogram and len(patterns) <= 8 * len(histogram)


def test_plan_beats_first_fit_decreasing():
    assert (
        sum(pattern.windows for pattern in plan_windows({5: 1, 4: 2, 3: 1, 2: 2}, 10))
        == 2
    )


def test_edge_case_rows_round_trip(spark, tokenizer, plain_encoder):
    rows = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no key"),
        (4, "Very long. " * 3000),
        (5, "a " * 15),
    ]
    documents = table(spark, COLUMNS, rows, "length", "offset", "ids", "piece_id")
    sequences = sorted(
        pack_documents(documents, tokenizer, end_id=0, window=16).collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))

    chunks = Counter()
    for row in sequences:
        *token_chunks, padding = np.split(
            np.frombuffer(row.ids, "<u4"), list(accumulate(row.lengths))
        )
        chunks.update(
            zip(row.doc_ids, row.starts, (tuple(ids) for ids in token_chunks))
        )
        assert padding.tolist() == [0] * row.n_padding
        assert row.n_padding == (
            0 if row.n_tokens in (1, 2, 4, 8) else 16 - row.n_tokens
        )
    encode = plain_encoder(corpus.PACKING_TOKENIZER)
    encoded = [(doc_id, (*encode(text), 0)) for doc_id, text in rows]
    assert chunks == Counter(
        (doc_id, start, ids[start : start + 16])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 16)
    )


@pytest.mark.parametrize("texts, sizes", [(0, []), (4, [(4, 0)]), (5, [(5, 11)])])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, texts, sizes
):
    sequences = pack_documents(
        table(spark, COLUMNS, [(1, "")] * texts), tokenizer, end_id=0, window=16
    )
    assert sequences.select("n_tokens", "n_padding").collect() == sizes


def test_query_packs_each_token_once_with_low_padding(
    spark, corpus_folder, given, plain_encoder
):
    encode = plain_encoder(corpus.PACKING_TOKENIZER)
    token_ids = {
        row["doc_id"]: np.array([*encode(row["text"]), 0], "<u4")
        for row in given("documents")
    }
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for chunk in queries.packed_pieces(spark, corpus_folder).collect():
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(token_ids[chunk.doc_id])
        spans_by_doc[chunk.doc_id].append((chunk.start, chunk.length))
        spans_by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))

    def sum_contiguous_lengths(spans):
        starts, lengths = zip(*sorted(spans))
        assert list(starts) == list(accumulate(lengths, initial=0))[:-1]
        return sum(lengths)

    assert {
        doc_id: sum_contiguous_lengths(spans) for doc_id, spans in spans_by_doc.items()
    } == {k: len(v) for k, v in token_ids.items()}
    sizes = list(map(sum_contiguous_lengths, spans_by_sequence.values()))
    assert max(sizes) == 1024 and sum(sizes) > 0.99 * 1024 * len(sizes)
