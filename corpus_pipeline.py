"""Turn raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input schema. The first stage drops null and empty texts, but
every later stage also handles them, along with null keys and sources, duplicate rows and empty
input; see the operators' docstrings for the behavior in each case.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from trainyard.execution import repartition_if_needed
from trainyard.llm import corpus
from trainyard.llm.jaccard_join import drop_near_duplicates
from trainyard.llm.language_id import UNDETERMINED, fit_language_identifier, has_letter
from trainyard.llm.mixing import plan_mixture, word_count
from trainyard.llm.packing import pack_documents
from trainyard.llm.pii.detector import fit_default_detector
from trainyard.session import build_session, make_scratch_path
from trainyard.sources.identity import table_identity
from trainyard.sources.publish import publish
from trainyard.sources.tables import load_table, save_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for a language labelled in the corpus.

    Texts without letters are always dropped. If no document is labelled, all other texts are kept.
    """
    model = fit_language_identifier(docs)
    if not model.languages:
        return docs.where(has_letter("text"))
    predictions = model.transform(_with_document_struct(docs, "text"))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return predictions.where(is_known).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(repartition_if_needed(docs), threshold=0.75, width=5)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the texts that changed."""
    redacted = fit_default_detector(spark).redact(_with_document_struct(docs, "text"))
    n_chars = expr("if(text != document.text, length(text), document.n_chars)")
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return redacted.select(document.alias("document")).select("document.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words."""
    sized_docs = _with_document_struct(
        docs, "doc_id", "source", word_count("text").alias("words")
    )
    mixture = plan_mixture(
        sized_docs, corpus.source_weights(docs), "words", max_epochs=corpus.MAX_EPOCHS
    )
    return mixture.apply(sized_docs).select("document.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed training sequence, with its token ids and source document ids."""
    tokenizer = corpus.tokenizer(spark, corpus.PACKING_TOKENIZER)
    return pack_documents(
        repartition_if_needed(docs), tokenizer, corpus.PACKING_END_ID, corpus.WINDOW
    )


def _with_document_struct(docs: DataFrame, *inputs: str | Column) -> DataFrame:
    """Select ``inputs`` plus the full row as a ``document`` struct, so operators cannot overwrite it."""
    return repartition_if_needed(docs).select(struct("*").alias("document"), *inputs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("pii", redact_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing their Parquet output to the shared folder."""
    return run_into(spark, sf_dir, make_scratch_path(spark, "corpus"))


def run_into(spark: SparkSession, sf_dir: str, output_folder: str) -> DataFrame:
    """Write each stage's output to a subfolder named after it. Reruns skip completed stages."""

    def run_stage(name: str, stage_fn: Callable, docs: DataFrame) -> DataFrame:
        folder = f"{output_folder}/{name}"
        settings = {"input": table_identity(docs)}
        publish(
            spark,
            folder,
            lambda temp_path: save_table(stage_fn(spark, docs, sf_dir), temp_path),
            settings,
        )
        return load_table(spark, folder)

    docs = corpus.table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = run_stage(name, stage_fn, docs)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="folder for the tables of the stages; the sequences are in packing/",
    )
    args = parser.parse_args()
    run_into(build_session("corpus-pipeline"), args.corpus, args.output)


if __name__ == "__main__":
    main()
