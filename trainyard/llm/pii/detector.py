"""PII detector combining fixed patterns with candidates that boosted trees score above a threshold."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from trainyard.execution import materialize
from trainyard.functions.syntax import quote
from trainyard.llm.batches import map_rows, iter_text_slices
from trainyard.llm.calibration import fit_sigmoid, sigmoid
from trainyard.llm.columns import as_text
from trainyard.llm.pii.boosting import BoostedTrees, fit_boosted_trees
from trainyard.llm.pii.candidates import (
    CANDIDATE_KINDS,
    extract_features,
    generate_candidates,
)
from trainyard.llm.pii.patterns import BASE_KINDS, Span, find_base_spans
from trainyard.llm.pii.synthetic import generate_synthetic_examples
from trainyard.sources import files

KINDS = (*BASE_KINDS, *CANDIDATE_KINDS)

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, probability: double>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
_CANDIDATE_BATCH_SIZE = 8192
_HOLDOUT_STRIDE = 4
# Thresholds to try, sorted so that ties resolve to the one closest to 0.5.
_THRESHOLDS = sorted(
    (step / 20 for step in range(4, 19)), key=lambda threshold: abs(threshold - 0.5)
)


@dataclass(frozen=True)
class PiiDetector:
    """Detect and redact PII. ``calibration`` maps tree margins to probabilities for ``thresholds``.

    Each text is scanned in full, row by row and without a shuffle, so duplicate rows get the same
    result and empty input gives empty output. Null or empty texts have no spans and are unchanged.
    """

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def find(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``spans`` column (kind, start, end, probability), sorted in ``KINDS`` order, then by start.

        All fixed-pattern matches are kept. Overlapping candidates are resolved by highest
        probability, then longest span, then earliest start.
        """

        @arrow_udf(_SPANS_TYPE)
        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                (spans for _, spans in self._search(texts)), pa.list_(_SPAN_ARROW_TYPE)
            )

        # Mark the UDF nondeterministic so downstream filters and projections do not re-evaluate it.
        return documents.withColumn(
            "spans", find_spans.asNondeterministic()(as_text(text))
        )

    def redact(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Replace each span in ``text`` with its kind, such as ``[EMAIL]``. Other columns are unchanged."""

        @arrow_udf("string")
        def redact_batch(texts: pa.Array) -> pa.Array:
            results = (
                original and redact_text(original, spans)
                for original, spans in self._search(texts)
            )
            return pa.array(results, pa.string(), size=len(texts))

        return documents.withColumn(
            text, redact_batch.asNondeterministic()(as_text(text))
        )

    def spans_of(self, texts: Sequence[str]) -> list[list[Span]]:
        accepted: list[list[Span]] = [[] for _ in texts]
        candidates = (
            (row, span)
            for row, text in enumerate(texts)
            for span in generate_candidates(text)
        )
        slope, intercept = self.calibration
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            features = np.array(
                [extract_features(texts[row], span) for row, span in batch], np.float32
            )
            for (row, span), probability in zip(
                batch, sigmoid(slope * self.trees.margins(features) + intercept)
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[row].append(span._replace(probability=float(probability)))
        return [
            _select_spans(find_base_spans(text), spans, len(text))
            for text, spans in zip(texts, accepted)
        ]

    def save(self, spark: SparkSession, path: str) -> None:
        content = {
            "trees": [array.tolist() for array in self.trees],
            "calibration": self.calibration,
            "thresholds": dict(self.thresholds),
        }
        files.write_json(spark, path, content, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiDetector:
        content = files.read_json(spark, path)
        trees = BoostedTrees(*map(np.array, content["trees"]))
        return cls(trees, tuple(content["calibration"]), content["thresholds"])

    def _search(self, texts: pa.Array) -> Iterator[tuple[str | None, list[Span]]]:
        for row_slice in iter_text_slices(texts):
            batch = texts[row_slice].to_pylist()
            yield from zip(batch, self.spans_of([text or "" for text in batch]))


def fit_detector(
    labelled: DataFrame,
    text: str = "text",
    spans: str = "spans",
    max_candidates: int = 50_000,
    recall_weight: float = 1.0,
) -> PiiDetector:
    """Train a detector on texts whose ``spans`` annotate all their PII by kind, start and end.

    Kinds come from ``CANDIDATE_KINDS``, and a candidate is positive only if it exactly matches an
    annotated span. Executors extract features for all candidates, and the ``max_candidates`` with
    the smallest hashes are sampled. Candidates from a quarter of the texts are held out to calibrate
    probabilities and tune each kind's threshold by F-beta score, with ``recall_weight`` as beta.

    Null texts and span lists are treated as empty. Raises ``ValueError`` unless the training and
    holdout sets both contain positive and negative candidates.
    """

    def label_candidates(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in row["spans"] or []
                if span
            }
            for index, span in enumerate(generate_candidates(row["text"] or "")):
                features = list(map(float, extract_features(row["text"], span)))
                yield {
                    "source": row["source"],
                    "number": index,
                    "right": span in true_spans,
                    "features": features,
                }

    documents = labelled.select(
        as_text(text).alias("text"), col(quote(spans)).alias("spans")
    )
    candidates = map_rows(
        documents.withColumn("source", xxhash64("text")),
        label_candidates,
        "source long, number long, right boolean, features array<float>",
    )
    sample = (
        candidates.orderBy(xxhash64("source", "number")).limit(max_candidates).toArrow()
    )
    labels, is_holdout = (
        sample["right"].to_numpy(),
        sample["source"].to_numpy() % _HOLDOUT_STRIDE == 0,
    )
    if len(set(zip(labels, is_holdout))) < 4:
        raise ValueError(
            "too few labelled texts: right and wrong candidates are needed to fit and calibrate"
        )
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(labels), -1)

    trees = fit_boosted_trees(features[~is_holdout], labels[~is_holdout])
    features, labels = features[is_holdout], labels[is_holdout]
    margins = trees.margins(features)
    slope, intercept = fit_sigmoid(margins, labels)
    probabilities = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _find_best_threshold(
            probabilities[is_kind > 0], labels[is_kind > 0], recall_weight
        )
        for kind, is_kind in zip(CANDIDATE_KINDS, features.T)
    }
    return PiiDetector(trees, (slope, intercept), thresholds)


def fit_default_detector(
    spark: SparkSession, num_examples: int = 6000, seed: int = 0
) -> PiiDetector:
    """Train a detector on ``num_examples`` synthetic texts, for corpora without annotations."""
    # Materialize first: two Python operators in one task would double the workers each executor keeps alive.
    return fit_detector(
        materialize(generate_synthetic_examples(spark, num_examples, seed))
    )


def redact_text(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with ``[KIND]`` placeholders, merging overlaps under the first span's kind."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _select_spans(
    base_spans: list[Span], candidates: list[Span], text_length: int
) -> list[Span]:
    """Return the base spans plus the best non-overlapping candidates that they do not fully cover."""
    if not candidates:
        return base_spans
    base_mask = np.zeros(text_length, bool)
    candidate_mask = np.zeros(text_length, bool)
    selected = list(base_spans)
    for span in base_spans:
        base_mask[span.start : span.end] = True
    for span in sorted(
        candidates,
        key=lambda span: (-span.probability, span.start - span.end, span.start),
    ):
        if not candidate_mask[span.start : span.end].any():
            candidate_mask[span.start : span.end] = True
            if not base_mask[span.start : span.end].all():
                selected.append(span)
    return sorted(selected, key=lambda span: (KINDS.index(span.kind), span.start))


def _find_best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, recall_weight: float
) -> float:
    def f_score(threshold: float) -> float:
        predictions = probabilities >= threshold
        return (predictions & labels).sum() / max(
            recall_weight**2 * labels.sum() + predictions.sum(), 1
        )

    return max(_THRESHOLDS, key=f_score)
