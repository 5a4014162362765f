import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import table
from trainyard.execution import stage
from trainyard.llm import corpus

COLUMNS = corpus.TABLES["documents"]
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages_in_order(spark, given, plain_encoder, tmp_path):
    documents = given("documents")
    clean_docs = {
        row["text"]: row
        for row in documents
        if row["n_chars"] > 500 and not re.search(r"[\d|]", row["text"])
    }
    rows = [
        (row["doc_id"], text, row["lang"], "web", len(text))
        for text, row in list(clean_docs.items())[:40]
    ]
    _, text, lang, *_ = max(rows, key=lambda row: row[4])
    # The injected documents and the email address are synthetic.
    injected_docs = {
        2001: text,
        2002: f"{text} end",
        2003: "1 2 3",
        2004: None,
        2005: f"{text[:300]} jo@example.com",
    }
    rows += [
        (doc_id, doc_text, lang, "wiki", 0)
        for doc_id, doc_text in injected_docs.items()
    ]
    table(spark, COLUMNS, rows).write.parquet(str(tmp_path / "documents.parquet"))

    chunks = Counter()
    for sequence in corpus_pipeline.run(spark, str(tmp_path)).collect():
        token_chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        chunks.update(zip(sequence.doc_ids, sequence.starts, map(tuple, token_chunks)))
    copy_counts = Counter(
        doc_id for doc_id, start, _ in chunks.elements() if start == 0
    )
    assert {
        doc_id: count
        for doc_id, count in copy_counts.items()
        if doc_id in injected_docs
    } == {2005: 3}
    assert (
        chunks[
            2005,
            0,
            (*plain_encoder(corpus.PACKING_TOKENIZER)(f"{text[:300]} [EMAIL]"), 0),
        ]
        == 3
    )
    assert len(copy_counts) >= 35


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, 4, 5, None]),
        ("jaccard_join", [1, 2, 3, 5, None]),
        ("pii", [1, 2, 3, 3, 4, 5, None]),
        ("mixing", [2, 2, 2, 3, 3, 3, 3, 3, 3, 4, 4, 4, 5, None, None, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, name, kept):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        *[(3, "the thing", "en", "a", 9)] * 2,
    ]
    rows += [
        (4, "the thing", None, "a", 9),
        (5, "the other one " * 50_000, "en", "b", 7),
        (None, "x", "en", "a", 1),
    ]
    documents = table(
        spark,
        COLUMNS,
        rows,
        "score",
        "document",
        "words",
        "spans",
        "component_id",
        "copies",
    )
    result = stage(STAGES[name](spark, documents, ""))
    assert result.dtypes == documents.dtypes
    assert Counter(row.doc_id for row in result.collect()) == Counter(kept)
    assert {row[5:] for row in result.collect()} == {("clash",) * 6}


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    documents = table(spark, COLUMNS, [(1, "words"), (2, "123"), (3, None)])
    assert STAGES["language_id"](spark, documents, "").select("doc_id").collect() == [
        (1,)
    ]


def test_redaction_changes_only_rows_with_pii(spark):
    # The email address is synthetic.
    documents = table(
        spark,
        COLUMNS,
        [(1, "clean", "en", "a", None), (2, "jo@example.com", "en", "a", 14)],
    )
    actual = sorted(STAGES["pii"](spark, documents, "").collect())
    assert actual == [(1, "clean", "en", "a", None), (2, "[EMAIL]", "en", "a", 7)]


@pytest.mark.parametrize("name", ["language_id", "packing"])
def test_stage_handles_invalid_utf8(spark, name):
    # The malformed text is synthetic.
    documents = spark.sql(
        "SELECT 1L AS doc_id, string(X'61FF62') AS text, 'en' AS lang"
    )
    assert STAGES[name](spark, documents, "").toArrow().num_rows == 1


def test_empty_corpus_returns_no_sequences_and_rerun_skips_completed_stages(
    spark, tmp_path, folder, monkeypatch
):
    table(spark, COLUMNS, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_into(spark, str(tmp_path), folder).collect() == []
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name in STAGES])
    assert corpus_pipeline.run_into(spark, str(tmp_path), folder).collect() == []
