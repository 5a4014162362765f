"""Tests for language identification. The languages defined here are synthetic."""

import zlib
from random import Random

import numpy as np
import pytest

from tests.llm.support import table
from trainyard.llm import queries
from trainyard.llm.language_id import (
    LanguageIdentifier,
    OneVsOneClassifier,
    fit_language_identifier,
    fit_svm,
)

COLUMNS = "text string, lang string"
# Three closely related languages that differ by one syllable, and two unrelated languages.
SYLLABLES = {
    "da": "ka lo mi su ten or æg",
    "nb": "ka lo mi su ten or øy",
    "sv": "ka lo mi su ten or äk",
    "ru": "да но ст ви ше",
    "xx": "zu qwa xi yo bb",
}


def generate_sentences(count, seed):
    rng = Random(seed)

    def make_sentence(syllables):
        return " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(12))

    return [
        (make_sentence(syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_sentences(40, seed=0),
        (None, "de"),
        ("123", "fr"),
        ("unlabelled", None),
        *generate_sentences(1, seed=0) * 50,
    ]
    return fit_language_identifier(
        table(spark, COLUMNS, rows, "language", "rank"), texts_per_language=30
    )


def test_svm_minimizes_regularized_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(0, 0.1, (200, 5)).astype(np.float32)
    labels = np.where(np.arange(200) % 2, 1.0, -1.0)
    features[:, 0] += 0.2 * labels
    weights = fit_svm([(np.arange(5), row) for row in features], labels > 0, 5)

    def loss(w):
        return w @ w / 2 + 4 * (np.maximum(1 - labels * (features @ w), 0) ** 2).sum()

    assert all(
        loss(weights) < 1.001 * loss(weights + delta)
        for delta in rng.normal(0, 0.1, (200, 5))
    )


def test_model_classifies_by_family_then_one_vs_one_within_family(model):
    assert len(model.between_families.weights) == 3
    pair_counts = {
        classifier.classes: len(classifier.weights)
        for classifier in model.within_family.values()
    }
    assert pair_counts == {("da", "nb", "sv"): 3, ("ru",): 0, ("xx",): 0}
    held_out = generate_sentences(40, seed=1)
    assert np.mean([model.identify(text)[0] == lang for text, lang in held_out]) > 0.98


def test_tie_resolves_to_first_class():
    assert OneVsOneClassifier(("a", "b", "c"), np.zeros((3, 2))).winner(np.ones(2)) == (
        "a",
        0.5,
    )


def test_reloaded_model_handles_edge_case_rows(spark, model, folder):
    model.save(spark, f"{folder}/model.json")
    mostly_russian = "zuqwaxi yobb " * 1000 + "даност више " * 400_000
    texts = [
        None,
        "",
        "12 + ² = ?",
        "даност више",
        "даност више",
        mostly_russian,
        "kalomi",
    ]
    documents = table(spark, "text string", zip(texts), "lang_pred", "score", "lang")
    actual = (
        LanguageIdentifier.load(spark, f"{folder}/model.json")
        .transform(documents)
        .collect()
    )
    assert [row.lang_pred for row in actual[:6]] == ["und"] * 3 + ["ru"] * 3
    assert [row.score for row in actual[:3]] == [0] * 3 and actual[3] == actual[4]
    assert 0 < actual[6].score < actual[5].score <= 1
    assert model.transform(documents.limit(0)).collect() == []


@pytest.mark.parametrize(
    "rows, answer",
    [
        ([], "und"),
        ([("one", "en")], "en"),
        ([("one more", "en"), ("zwölf", "de")], "en"),
    ],
)
def test_fit_handles_empty_or_minimal_training_data(spark, rows, answer):
    assert (
        fit_language_identifier(table(spark, COLUMNS, rows)).identify("one")[0]
        == answer
    )


def test_query_is_accurate_on_held_out_documents(spark, corpus_folder, given):
    labels = {row["doc_id"]: row["lang"] for row in given("documents")}
    rows = queries.identify_languages(spark, corpus_folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        k: zlib.crc32(b"%d" % k) % 4 == 2 for k in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)
