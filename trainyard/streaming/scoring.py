"""Streaming model scoring, deduplicated to one result per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trainyard.plans.model_folder import load_model
from trainyard.plans.scoring import SCORES
from trainyard.sources.tables import write_table_schema, save_table
from trainyard.streaming.sinks import append_files


def stream_scores(
    requests_df: DataFrame,
    key: str,
    model_folder: str,
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the ``SCORES`` of each request into a Parquet table by ``key``.

    Retried requests are identical and the model is frozen, so the upsert only needs to insert new
    keys. Spark's state store tracks keys without a watermark, so duplicates are dropped before
    scoring however late they arrive. Use the RocksDB state store for high key cardinality.
    """
    model = load_model(requests_df.sparkSession, model_folder)
    scores_df = model.score(requests_df.dropDuplicates([key])).select(key, *SCORES)
    write_table_schema(scores_df, output_folder)
    return append_files(scores_df, output_folder, save_table, interval)
