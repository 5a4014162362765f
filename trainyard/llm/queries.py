"""Predefined queries that run each operator over the full tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from trainyard.execution import materialize, repartition_if_needed
from trainyard.llm import corpus
from trainyard.llm.embedding_dedup import near_duplicate_embeddings
from trainyard.llm.exact_search import quantize, top_inner_products
from trainyard.llm.jaccard_join import near_duplicate_groups
from trainyard.llm.language_id import fit_language_identifier
from trainyard.llm.mixing import plan_mixture, word_count
from trainyard.llm.packing import split_documents, place_pieces
from trainyard.llm.page_differencing import extract_main_text
from trainyard.llm.pii.detector import fit_default_detector
from trainyard.llm.pii.patterns import BASE_KINDS
from trainyard.llm.token_store import write_token_store
from trainyard.llm.tokenization import ID_TYPE
from trainyard.session import make_scratch_path


def bit_packed_tokens(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset and checksum."""
    store = write_token_store(
        corpus.table(spark, corpus_dir, "documents"),
        corpus.tokenizer(spark, corpus.STORE_TOKENIZER),
        make_scratch_path(spark, "tokens"),
        corpus.STORE_END_ID,
    )
    return store.documents().selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def mix_sources(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mixture the size of the corpus."""
    documents = repartition_if_needed(corpus.table(spark, corpus_dir, "documents"))
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixture = plan_mixture(
        sizes, corpus.source_weights(sizes), "size", max_epochs=corpus.MAX_EPOCHS
    )
    return mixture.annotate(sizes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and the id of the page it was diffed against."""
    return extract_main_text(
        repartition_if_needed(corpus.table(spark, corpus_dir, "pages"))
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "partner_id",
        "n_shared_lines",
    )


def exact_top_k(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 inner products for every 20th embedding, with vectors quantized to steps of 1/64."""
    vectors = corpus.table(spark, corpus_dir, "embeddings").withColumn(
        "weights", quantize("embedding", 64)
    )
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def jaccard_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    documents = repartition_if_needed(corpus.table(spark, corpus_dir, "documents"))
    return near_duplicate_groups(documents, threshold=0.75, width=5).drop("copy_of")


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return near_duplicate_embeddings(
        corpus.table(spark, corpus_dir, "embeddings"), 0.98, within="label"
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return all PII spans per document, along with counts and a digest of the fixed-pattern matches."""
    detections = fit_default_detector(spark).find(
        repartition_if_needed(corpus.table(spark, corpus_dir, "documents"))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences and return the position and checksum of each piece."""
    pieces = split_documents(
        repartition_if_needed(corpus.table(spark, corpus_dir, "documents")),
        corpus.tokenizer(spark, corpus.PACKING_TOKENIZER),
        corpus.PACKING_END_ID,
        corpus.WINDOW,
    )
    packed = place_pieces(pieces.withColumn("ids_crc32", crc32("ids")), corpus.WINDOW)
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def identify_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    documents = corpus.table(spark, corpus_dir, "documents")
    documents = documents.withColumn("held_out", expr("crc32(string(doc_id)) % 4 = 2"))
    model = fit_language_identifier(documents.where("NOT held_out"))
    return model.transform(repartition_if_needed(documents)).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
