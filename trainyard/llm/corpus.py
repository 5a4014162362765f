"""Corpus table schemas and settings shared by the corpus queries and pipeline."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trainyard.execution import collect_small
from trainyard.llm.mixing import Source
from trainyard.llm.tokenization import SharedTokenizer
from trainyard.sources.tables import read_table, table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
WINDOW = 1024
SOURCE_WEIGHTS, MAX_EPOCHS = (1, 2, 3), 3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table and select the columns listed in ``TABLES``. Stored types may be wider."""
    return read_table(spark, table_path(folder, name)).select(
        *StructType.fromDDL(TABLES[name]).names
    )


def tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> SharedTokenizer:
    """Load a tokenizer file from ``folder``, defaulting to the local directory in ``TOKENIZER_DIR``."""
    return SharedTokenizer.load(
        spark, f"{folder or 'file:' + os.environ['TOKENIZER_DIR']}/{name}"
    )


def source_weights(documents: DataFrame) -> dict[Source, float]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    names = [
        row.source
        for row in collect_small(documents.select("source").distinct(), "sources")
    ]
    return dict(
        zip(
            sorted(names, key=lambda name: (name is None, name or "")),
            cycle(SOURCE_WEIGHTS),
        )
    )
