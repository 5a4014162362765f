"""Hierarchical language identification: predict the family, then the language within it.

Each level is a one-vs-one ensemble of linear SVMs over hashed character n-grams. An SVM within a
family is trained on only its two languages, so it learns what distinguishes closely related
languages rather than what they share. All SVMs are trained in parallel, one task each.

The classifiers can only predict languages seen in training, so the score is also scaled by the
fraction of the text that is written in the predicted language's scripts.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from trainyard.execution import collect_small, materialize
from trainyard.llm.batches import iter_texts, map_rows
from trainyard.llm.calibration import fit_sigmoid, sigmoid
from trainyard.llm.columns import as_text
from trainyard.operators.ranking import top_k
from trainyard.sources import files

UNDETERMINED = "und"

# ISO 639-1 codes of languages that are easily confused. Any other language is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

MAX_LANGUAGES = 1000
MAX_CLASSIFIERS = 5000

_FEATURE_BITS, _LONGEST_NGRAM = 12, 3
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXCERPT_CHARS = (8, 512)
_CHARS_AT_ONCE = 1 << 18
# Minimum fraction of letters, averaged over a language's texts, for a script to be assigned to it.
_MIN_SCRIPT_FRACTION = 0.05
_CALIBRATION_STRIDE = 5
_SVM_COST = 4.0
_SVM_PASSES = 30
_SVM_TOLERANCE = 0.05

# Word separator lookup table, indexed by ASCII code. The last entry covers all non-ASCII characters.
_IS_SEPARATOR = np.array([not chr(code).isalpha() for code in range(128)] + [False])

# Indices and values of the nonzero features.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per pair of ``classes``, in ``itertools.combinations`` order.

    Each row of ``weights`` gives the calibrated log odds of the pair's first class.
    """

    classes: tuple[str, ...]
    weights: np.ndarray

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and its lowest pairwise probability (the tiebreaker)."""
        num_classes = len(self.classes)
        pairwise_probs = np.ones((num_classes, num_classes))
        probs = sigmoid(self.weights @ features)
        for (i, j), prob in zip(combinations(range(num_classes), 2), probs):
            pairwise_probs[i, j], pairwise_probs[j, i] = prob, 1 - prob
        min_probs = pairwise_probs.min(axis=1)
        best = int(np.argmax((pairwise_probs > 0.5).sum(axis=1) + min_probs / 2))
        return self.classes[best], float(min_probs[best])


@dataclass(frozen=True)
class LanguageIdentifier:
    between_families: OneVsOneClassifier
    within_family: Mapping[str, OneVsOneClassifier]
    scripts: Mapping[str, Sequence[str]]

    @property
    def languages(self) -> list[str]:
        return sorted(
            name for family in self.within_family.values() for name in family.classes
        )

    def identify(self, text: str) -> tuple[str, float]:
        fractions = script_fractions(text)
        if not self.within_family or not fractions:
            return UNDETERMINED, 0.0
        features = ngram_features(text)
        family, family_prob = self.between_families.winner(features)
        language, language_prob = self.within_family[family].winner(features)
        foreign_frac = sum(
            frac
            for script, frac in fractions.items()
            if script not in self.scripts[language]
        )
        return language, family_prob * language_prob * max(1.0 - foreign_frac, 0.0)

    def transform(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and a ``score`` in [0, 1], using only each row's full text and no shuffle.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. A text in an unknown script gets a known language with score 0. Exact ties
        resolve to the first class name. Duplicate rows get the same prediction.
        """
        model_bc = documents.sparkSession.sparkContext.broadcast(self._as_dict())

        @arrow_udf("lang_pred string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            predictions = map(
                LanguageIdentifier._from_dict(model_bc.value).identify,
                iter_texts(texts),
            )
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        # Mark the UDF nondeterministic so that a downstream filter does not evaluate it twice.
        prediction = identify.asNondeterministic()(as_text(text))
        return documents.withColumn("lang_pred", prediction).withColumns(
            {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        content = self._as_dict()
        levels = {
            name: (classes, weights.tolist())
            for name, (classes, weights) in content["levels"].items()
        }
        files.write_json(spark, path, content | {"levels": levels}, indent=None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        return cls._from_dict(files.read_json(spark, path))

    def _as_dict(self) -> dict:
        levels = {"": self.between_families, **self.within_family}
        return {
            "levels": {
                name: (level.classes, level.weights) for name, level in levels.items()
            },
            "scripts": dict(self.scripts),
        }

    @classmethod
    def _from_dict(cls, content: dict) -> LanguageIdentifier:
        levels = {
            name: _build_one_vs_one(*level) for name, level in content["levels"].items()
        }
        return cls(levels.pop(""), levels, content["scripts"])


def fit_language_identifier(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_language: int = 1000,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on a seeded sample of at most ``texts_per_language`` distinct texts per language.

    Each text is used both in full and as a short excerpt. One fifth of the texts is held out for
    score calibration. Rows with no label or no letters are skipped, and duplicates count once. A
    model trained on one language always predicts it; one trained on none predicts ``und``.
    """
    if texts_per_language < 1:
        raise ValueError("texts_per_language must be positive")
    valid_df = (
        labelled_df.select(
            as_text(label).alias("language"), as_text(text).alias("text")
        )
        .where(col("language").isNotNull() & has_letter("text"))
        .withColumn("turn", xxhash64(lit(seed), "text"))
    )
    keys_df = materialize(valid_df.select("language", "turn").distinct())
    counts = dict(
        collect_small(keys_df.groupBy("language").count(), "languages", MAX_LANGUAGES)
    )
    sampled_keys_df = _bottom_k_per_language(keys_df, counts, texts_per_language)
    family_members = _group_into_families(list(counts), families)
    levels = {"": family_members}
    levels |= {
        family: {name: [name] for name in names}
        for family, names in family_members.items()
    }

    sample = materialize(
        valid_df.join(broadcast(sampled_keys_df), ["language", "turn"]).dropDuplicates(
            ["language", "turn"]
        )
    )
    svm_weights = iter(_train_pairwise_svms(sample, levels, texts_per_language))
    classifiers = {
        name: _build_one_vs_one(
            classes, [next(svm_weights) for _ in combinations(classes, 2)]
        )
        for name, classes in levels.items()
    }
    return LanguageIdentifier(
        classifiers.pop(""), classifiers, _get_dominant_scripts(sample, list(counts))
    )


def has_letter(text: str) -> Column:
    return as_text(text).rlike(r"\p{L}")


def ngram_features(text: str) -> np.ndarray:
    """Return the square roots of hashed character n-gram relative frequencies, plus a bias term."""
    counts = np.zeros(_NUM_FEATURES + 1, np.float32)
    overlap = np.empty(0, np.uint32)
    for chunk in _iter_code_point_chunks(f" {text.lower()} "):
        # Prepend the tail of the previous chunk to count n-grams that span the chunk boundary.
        codes = np.concatenate([overlap, chunk])
        is_separator = _IS_SEPARATOR[np.minimum(codes, len(_IS_SEPARATOR) - 1)]
        is_repeated_separator = np.append(False, is_separator[1:] & is_separator[:-1])
        codes = np.where(is_separator, np.uint32(ord(" ")), codes)[
            ~is_repeated_separator
        ]
        hashes = np.zeros(len(codes) + 1, np.uint32)
        for offset in range(_LONGEST_NGRAM):
            hashes = (hashes[:-1] + codes[offset:]) * _HASH_MULTIPLIER
            new_hashes = hashes[max(len(overlap) - offset, 0) :]
            counts += np.bincount(
                new_hashes >> 32 - _FEATURE_BITS, minlength=len(counts)
            )
        overlap = codes[1 - _LONGEST_NGRAM :]
    counts[-1] = counts.sum()
    return np.sqrt(counts / counts[-1])


def script_fractions(text: str) -> dict[str, float]:
    """Return the fraction of letters per script, taken as the first word of a letter's Unicode name."""
    letter_counts: Counter[str] = Counter()
    for codes in _iter_code_point_chunks(text):
        is_ascii = codes < 128
        letter_counts["LATIN"] += int(np.count_nonzero(~_IS_SEPARATOR[codes[is_ascii]]))
        for code, count in Counter(codes[~is_ascii].tolist()).items():
            if chr(code).isalpha():
                letter_counts[
                    unicodedata.name(chr(code), "").partition(" ")[0]
                ] += count
    return {
        script: count / letter_counts.total()
        for script, count in letter_counts.items()
        if count
    }


def fit_svm(
    rows: Sequence[SparseRow], is_positive: np.ndarray, width: int
) -> np.ndarray:
    """Fit linear SVM weights by minimising the class-balanced squared hinge loss.

    Uses the dual coordinate descent method of Hsieh et al. (2008).
    """
    signs = np.where(is_positive, 1.0, -1.0)
    class_sizes = np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    penalty = class_sizes / (_SVM_COST * len(signs))
    hessian_diag = np.array([values @ values for _, values in rows]) + penalty
    weights = np.zeros(width, np.float32)
    alphas = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(_SVM_PASSES):
        max_violation = 0.0
        for i in rng.permutation(len(signs)):
            indices, values = rows[i]
            gradient = (
                signs[i] * (values @ weights[indices]) - 1 + penalty[i] * alphas[i]
            )
            step = max(-gradient / hessian_diag[i], -alphas[i])
            if step:
                alphas[i] += step
                weights[indices] += np.float32(step * signs[i]) * values
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < _SVM_TOLERANCE:
            break
    return weights


def _iter_code_point_chunks(text: str) -> Iterator[np.ndarray]:
    """Yield all code points of the text in chunks, to bound memory use on very long texts."""
    for start in range(0, len(text), _CHARS_AT_ONCE):
        yield np.frombuffer(
            text[start : start + _CHARS_AT_ONCE].encode("utf-32-le", "replace"),
            np.uint32,
        )


def _get_dominant_scripts(
    sample: DataFrame, languages: Sequence[str]
) -> dict[str, list[str]]:
    """Return each language's main scripts, ignoring rare ones from quotations or outlier texts."""

    def emit_script_fractions(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for script, frac in script_fractions(row["text"]).items():
                yield {"language": row["language"], "script": script, "share": frac}

    fractions_df = map_rows(
        sample, emit_script_fractions, "language string, script string, share double"
    )
    sums_by_language: dict[str, Counter[str]] = {
        language: Counter() for language in sorted(languages)
    }
    for language, script, total in collect_small(
        fractions_df.groupBy("language", "script").sum(), "scripts"
    ):
        sums_by_language[language][script] = total
    return {
        language: sorted(
            script
            for script in sums
            if sums[script] >= _MIN_SCRIPT_FRACTION * sums.total()
        )
        for language, sums in sums_by_language.items()
    }


def _build_one_vs_one(classes: Sequence[str], weights: Sequence) -> OneVsOneClassifier:
    return OneVsOneClassifier(
        tuple(classes), np.asarray(weights, np.float32).reshape(-1, _NUM_FEATURES + 1)
    )


def _bottom_k_per_language(
    keys_df: DataFrame, counts: Mapping[str, int], size: int
) -> DataFrame:
    """Return the ``size`` smallest sample keys (``turn``) per language, with their ``rank``.

    The keys are uniformly distributed, so the smallest fall within a known fraction of the key range,
    allowing a margin of ten standard deviations. Ranking only that fraction avoids task skew from a
    dominant language.
    """
    oversample_size = size + 10 * math.sqrt(size) + 50
    fractions = pa.table(
        {
            "language": pa.array(counts.keys(), pa.string()),
            "share": pa.array(
                (oversample_size / count for count in counts.values()), pa.float64()
            ),
        }
    )
    candidates_df = keys_df.join(
        broadcast(keys_df.sparkSession.createDataFrame(fractions)), "language"
    )
    candidates_df = candidates_df.where(
        col("turn") / 2.0**64 + 0.5 <= col("share")
    ).drop("share")
    return top_k(candidates_df, ["language"], [col("turn")], size)


def _group_into_families(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> dict[str, list[str]]:
    family_by_language = {
        name: f"family {family}" for family, names in families.items() for name in names
    }
    family_members: dict[str, list[str]] = {}
    for name in sorted(languages):
        family_members.setdefault(
            family_by_language.get(name, f"language {name}"), []
        ).append(name)
    return family_members


def _train_pairwise_svms(
    sample: DataFrame,
    levels: Mapping[str, Mapping[str, list[str]]],
    texts_per_class: int,
) -> list[np.ndarray]:
    """Return SVM weights for every class pair of every level.

    Each class's quota of texts is split evenly among its languages.
    """
    pairs = [
        pair
        for classes in levels.values()
        for pair in combinations(classes.values(), 2)
    ]
    if len(pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"more than {MAX_CLASSIFIERS} machines are needed: group the languages into families"
        )
    if not pairs:
        return []
    quotas = [
        {
            "machine": svm_id,
            "language": name,
            "first": is_first,
            "quota": math.ceil(texts_per_class / len(names)),
        }
        for svm_id, pair in enumerate(pairs)
        for is_first, names in zip((True, False), pair)
        for name in names
    ]
    weights_df = (
        map_rows(
            sample,
            _generate_examples,
            "language string, rank long, places binary, values binary",
        )
        .join(
            broadcast(
                sample.sparkSession.createDataFrame(pa.Table.from_pylist(quotas))
            ),
            "language",
        )
        .where("rank <= quota")
        .groupBy("machine")
        .applyInArrow(
            lambda examples: _train_calibrated_svm(examples),
            "machine long, weights binary",
        )
    )
    return [
        np.frombuffer(weights, np.float32)
        for _, weights in sorted(weights_df.collect())
    ]


def _generate_examples(sample: Iterator[dict]) -> Iterator[dict]:
    """Yield sparse features for each text and one random excerpt, so training also covers short texts."""
    for row in sample:
        text = row.pop("text")
        rng = np.random.default_rng(abs(row["turn"]))
        length = int(np.exp(rng.uniform(*np.log(_EXCERPT_CHARS))))
        start = rng.integers(max(len(text) - length, 0) + 1)
        for features in map(ngram_features, (text, text[start : start + length])):
            indices = np.flatnonzero(features).astype(np.uint16)
            yield row | {
                "places": indices.tobytes(),
                "values": features[indices].tobytes(),
            }


def _train_calibrated_svm(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by(
        [(name, "ascending") for name in ("rank", "language", "values")]
    )
    rows = [
        (
            np.frombuffer(indices.as_buffer(), np.uint16),
            np.frombuffer(values.as_buffer(), np.float32),
        )
        for indices, values in zip(examples["places"], examples["values"])
    ]
    labels = examples["first"].to_numpy()
    is_holdout = examples["rank"].to_numpy() % _CALIBRATION_STRIDE == 0
    weights = fit_svm(
        list(compress(rows, ~is_holdout)), labels[~is_holdout], _NUM_FEATURES + 1
    )
    if len(set(labels[is_holdout])) < 2:
        is_holdout[:] = True
    margins = np.array(
        [values @ weights[indices] for indices, values in compress(rows, is_holdout)]
    )
    # Only the slope is used: an intercept would favour whichever language has more labelled examples.
    slope, _ = fit_sigmoid(margins, labels[is_holdout])
    calibrated_weights = weights * np.float32(max(slope, 1e-3))
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [calibrated_weights.tobytes()]}
    )
