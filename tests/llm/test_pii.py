"""Tests for PII detection. All addresses, numbers and credentials in this file are synthetic."""

import hashlib
import re
import time
from random import Random

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from tests.llm.support import table, thorough_settings
from trainyard.llm import queries
from trainyard.llm.calibration import fit_sigmoid, sigmoid
from trainyard.llm.pii.boosting import fit_boosted_trees
from trainyard.llm.pii.detector import (
    PiiDetector,
    fit_default_detector,
    fit_detector,
    redact_text,
)
from trainyard.llm.pii.patterns import Span, find_base_spans
from trainyard.llm.pii.synthetic import (
    generate_synthetic_example,
    generate_synthetic_examples,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_matches(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            digit if index % 2 == 0 else digit * 2 % 9 or digit
            for index, digit in enumerate(digits[::-1])
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    candidates = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in candidates if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_default_detector(spark)


def detect_and_redact(detector, text):
    return redact_text(text, detector.spans_of([text])[0])


@settings(thorough_settings, max_examples=1500)
@for_all(
    st.lists(
        st.sampled_from(
            [
                *"a@.-+ (é07",
                "b.c",
                "@x.y",
                "255",
                "256",
                "1.2.",
                "+1 234",
                "4111111111111111",
            ]
        )
    )
)
def test_linear_time_search_matches_reference_regexes(fragments):
    assert [
        span[:3] for span in find_base_spans("".join(fragments))
    ] == find_reference_matches("".join(fragments))


def test_boosted_trees_learn_feature_interaction_and_can_be_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (6000, 4)).astype(np.float32)
    true_labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.1)
    margins = fit_boosted_trees(
        features[:4000], noisy_labels[:4000], trees=20, depth=3
    ).margins(features[4000:])
    assert ((margins > 0) == true_labels[4000:]).mean() > 0.99
    slope, intercept = fit_sigmoid(margins, noisy_labels[4000:])
    assert sigmoid(slope * margins + intercept)[
        true_labels[4000:]
    ].mean() == pytest.approx(0.9, abs=0.03)


def test_precision_and_recall_on_unseen_synthetic_texts(detector):
    examples = [generate_synthetic_example(Random(f"unseen {i}")) for i in range(1000)]
    expected = {
        (i, span["start"], span["end"])
        for i, example in enumerate(examples)
        for span in example["spans"]
    }
    predictions = detector.spans_of([example["text"] for example in examples])
    detected = {
        (i, span.start, span.end)
        for i, spans in enumerate(predictions)
        for span in spans
    }
    model_spans = {
        (i, span.start, span.end)
        for i, spans in enumerate(predictions)
        for span in spans
        if span.probability < 1
    }
    assert len(detected & expected) > 0.95 * len(expected) and len(
        model_spans & expected
    ) > 0.95 * len(model_spans)


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Write to jo.doe [at] example [dot] org today",
            "Write to [EMAIL_ADDRESS] today",
        ),
        (
            "Ring (212) 555-0187 or 020 7946 0958.",
            "Ring [PHONE_NUMBER] or [PHONE_NUMBER].",
        ),
        (
            "so +1 (269) 555-3296 4111111111111111 too",
            "so [PHONE_NUMBER] [CARD_NUMBER] too",
        ),
        ("from 38.211.12.43 4111111111111111 on", "from [IP] [CARD_NUMBER] on"),
        (
            "Amex 3782 822463 10005, SSN 219-09-9999",
            "Amex [CARD_NUMBER], SSN [NATIONAL_ID]",
        ),
        ("IBAN GB82 WEST 1234 5698 7654 32 please", "IBAN [BANK_ACCOUNT] please"),
        ("host 2001:db8:85a3::7334 is down", "host [IP_ADDRESS] is down"),
        ("set password=b7db7aa4a5fcc78305 now", "set password=[SECRET] now"),
    ],
)
def test_model_detects_pii_missed_by_base_patterns(detector, text, expected):
    assert detect_and_redact(detector, text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "Released on 2021-03-15 at 10:32:45 as version 2.10.4, under the Apache License, Version 2.0.",
        "The war of 1914-1918 cost 186 000 000 marks, or 1.250.000 a day; see ISBN 978-3-16-148410-0.",
        "Order 48213377 shipped with commit 9fceb02d0ae598e95dc970b74767f19372d61af8.",
        "Have a look at example.com or https://example.org/posts/12345 for mode=automatic and std::vector.",
    ],
)
def test_hard_negatives_are_not_redacted(detector, text):
    assert detect_and_redact(detector, text) == text


def test_redaction_merges_overlapping_spans():
    spans = [Span("ip", 4, 11), Span("email", 2, 11), Span("card", 9, 13)]
    assert redact_text("a x@1.2.3.4-5 b", spans) == "a [EMAIL] b"


@pytest.mark.parametrize("unit", ["a", "1", "@", "a@", "+1 ", "A", ":", "=x", "a."])
def test_detection_takes_linear_time_on_repetitive_input(detector, unit):
    start_time = time.process_time()
    detector.spans_of([unit * 100_000])
    assert time.process_time() - start_time < 10


def test_reloaded_detector_handles_edge_case_rows(spark, detector, folder):
    detector.save(spark, f"{folder}/detector.json")
    reloaded = PiiDetector.load(spark, f"{folder}/detector.json")
    long_text = "😀 word " * 700_000
    rows = [
        (1, None),
        (2, ""),
        (3, "é a@b.c"),
        (3, "é a@b.c"),
        (None, "clean"),
        (4, f"{long_text}(212) 555-0187"),
    ]
    documents_df = table(spark, "doc_id long, body string", rows, "spans", "text")
    actual = [
        [span[:3] for span in row.spans]
        for row in reloaded.find(documents_df, "body").collect()
    ]
    email = ("email", 2, 7)
    phone = ("phone_number", len(long_text), len(long_text) + 14)
    assert actual == [[], [], [email], [email], [], [phone]]
    expected = [
        None,
        "",
        "é [EMAIL]",
        "é [EMAIL]",
        "clean",
        f"{long_text}[PHONE_NUMBER]",
    ]
    assert [row[1:] for row in reloaded.redact(documents_df, "body").collect()] == [
        (t, "clash", "clash") for t in expected
    ]
    assert reloaded.find(documents_df.limit(0), "body").collect() == []


def test_fit_detector_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_detector(generate_synthetic_examples(spark, 0))


def test_personal_data_query_preserves_base_spans_and_does_not_flag_clean_text(
    spark, corpus_folder, given
):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, corpus_folder).collect()
    }
    for document in given("documents"):
        row, matches = rows_by_id.pop(document["doc_id"]), find_reference_matches(
            document["text"]
        )
        serialized = ",".join(":".join(map(str, match)) for match in matches)
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert list(row[1:5]) == [
            sum(match[0] == kind for match in matches) for kind in PATTERNS
        ]
        assert not row.spans or re.search(r"[0-9]{2}|@|=|AKIA", document["text"])
    assert not rows_by_id
