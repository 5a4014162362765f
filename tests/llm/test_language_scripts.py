"""Tests for language scores on scripts the model was not trained on. All sentences are synthetic."""

import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import table
from trainyard.llm import language_id
from trainyard.llm.language_id import (
    LanguageIdentifier,
    fit_language_identifier,
    ngram_features,
    script_fractions,
)

COLUMNS = "doc_id long, text string, lang string"
ENGLISH = "the weather is fine and the children play outside"
GREEK = "ο καιρός είναι καλός και τα παιδιά παίζουν έξω"
UNSEEN_SCRIPT_TEXTS = [
    "погода хорошая и дети играют на улице",
    "天气很好，孩子们在外面玩",
]
LABELLED = [
    *((key, f"{ENGLISH} {key}", "en") for key in range(30)),
    *((key, f"{GREEK} {key}", "el") for key in range(30, 60)),
    (60, f"{ENGLISH}, or {UNSEEN_SCRIPT_TEXTS[0]}", "en"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_identifier(table(spark, COLUMNS, LABELLED))


def test_script_fractions_ignores_non_letters():
    assert script_fractions("") == script_fractions("12 € — ?") == {}
    assert script_fractions("Aé, я 7 天!") == {
        "LATIN": 0.5,
        "CYRILLIC": 0.25,
        "CJK": 0.25,
    }


def test_fit_ignores_script_seen_only_in_one_quotation(model):
    assert model.scripts == {"el": ["GREEK"], "en": ["LATIN"]}


@pytest.mark.parametrize("text", UNSEEN_SCRIPT_TEXTS)
def test_unseen_script_scores_zero_but_text_with_loanword_scores_high(model, text):
    language, score = model.identify(text)
    assert language in model.languages and score == 0
    language, score = model.identify(f"{ENGLISH} {text[:3]}")
    assert language == "en" and score > 0.75


def test_save_and_load_preserves_scripts(spark, model, folder):
    model.save(spark, folder)
    loaded = LanguageIdentifier.load(spark, folder)
    assert all(
        loaded.identify(text) == model.identify(text)
        for text in (ENGLISH, GREEK, *UNSEEN_SCRIPT_TEXTS)
    )


def test_pipeline_drops_unseen_scripts(spark):
    unlabelled = [
        (key, text, None)
        for key, text in enumerate([ENGLISH, GREEK, *UNSEEN_SCRIPT_TEXTS], 100)
    ]
    filtered = corpus_pipeline.keep_known_languages(
        spark, table(spark, COLUMNS, LABELLED[:60] + unlabelled), ""
    )
    assert sorted(row.doc_id for row in filtered.collect()) == [*range(60), 100, 101]


@pytest.mark.parametrize("size", [1, 2, 3, 7])
@pytest.mark.parametrize(
    "text", ["", "a", f"  {ENGLISH} ...  12  {GREEK}İ{UNSEEN_SCRIPT_TEXTS[1]}"]
)
def test_features_are_independent_of_chunk_size(monkeypatch, text, size):
    features = ngram_features(text)
    fractions = script_fractions(text)
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", size)
    assert (
        np.array_equal(ngram_features(text), features)
        and script_fractions(text) == fractions
    )


def test_peak_memory_is_bounded_for_long_text(model):
    text = f"{ENGLISH} " * 200_000
    tracemalloc.start()
    try:
        language, _ = model.identify(text)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert language == "en" and peak < 3 * len(text)
