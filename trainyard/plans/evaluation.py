"""Jobs that evaluate models by slice, and the store used to query their results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trainyard.execution import materialize
from trainyard.functions.syntax import quote
from trainyard.models.description import describe_stage
from trainyard.models.export import ModelExport
from trainyard.operators.curves import (
    ScoreHistogram,
    fill_missing_steps,
    compute_metrics_with_auc,
)
from trainyard.operators.joins import join_null_safe
from trainyard.operators.metric_export import DOCUMENT_COLUMNS, metric_documents
from trainyard.operators.metrics import ExtraMetrics, compute_slice_metrics
from trainyard.operators.slicing import SLICE_KEY, Slices, select_slice
from trainyard.plans.model_folder import get_export_identity, load_model
from trainyard.sources import files as storage
from trainyard.sources.example_files import Files
from trainyard.sources.example_reader import Examples
from trainyard.sources.identity import digest, table_identity
from trainyard.sources.publish import publish
from trainyard.sources.result_store import ResultStore

MODEL_ID = "model_id"

_GRID_BY_PLOT = {"curves": "step", "calibration": "bucket"}


class EvaluationStore:
    """Per-slice evaluation results keyed by model. Re-evaluating a model overwrites only its results.

    The query methods take a slice ``column`` (None for the overall slice) and an optional ``value``.
    They read the stored results and never rescan the predictions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = ResultStore(spark, folder, key=MODEL_ID, main_table="metrics")

    def evaluate(
        self,
        predictions: DataFrame,
        slices: Slices,
        plots: Sequence[str] = ("curves", "calibration"),
        extra: ExtraMetrics | None = None,
        **additional_tables: DataFrame,
    ) -> None:
        """Compute and save the metrics and ``plots`` for each model_id in one pass over ``predictions``.

        ``extra`` metrics, in the format accepted by ``compute_slice_metrics``, require a second pass
        and are added as columns to the metrics table.
        """
        grids = ["area_step", *(_GRID_BY_PLOT[plot] for plot in plots)]
        histogram = ScoreHistogram.of(predictions, slices, [MODEL_ID], grids)
        if plots:
            histogram = replace(histogram, rows=materialize(histogram.rows))
        tables = {name: getattr(histogram, name)() for name in ("metrics", *plots)}
        if extra:
            join_keys = [MODEL_ID, *SLICE_KEY]
            extra_df = compute_slice_metrics(
                predictions, slices, [MODEL_ID], extra
            ).select(*join_keys, *map(quote, extra))
            tables["metrics"] = join_null_safe(
                tables["metrics"], extra_df, join_keys, "left"
            )
        self._store.save(tables | additional_tables)

    def holds(self, model_id: str, identity: str) -> bool:
        """Return whether the model's stored results came from the export and examples with this identity."""
        if not self._store.has("inputs"):
            return False
        is_match = (col(MODEL_ID) == model_id) & (col("identity") == identity)
        return not self.table("inputs").where(is_match).isEmpty()

    def table(self, name: str) -> DataFrame:
        """Load a full result table: metrics, curves, calibration or rejected."""
        return self._store.load(name)

    def metrics(self, column: str | None = None, value: object = None) -> DataFrame:
        return select_slice(self.table("metrics"), column, value)

    def threshold_plot(
        self, column: str | None = None, value: object = None
    ) -> DataFrame:
        """Return the curves with every threshold step filled in; only change points are stored."""
        return fill_missing_steps(
            select_slice(self.table("curves"), column, value), [MODEL_ID]
        )

    def calibration(self, column: str | None = None, value: object = None) -> DataFrame:
        return select_slice(self.table("calibration"), column, value)


def evaluate_model(
    spark: SparkSession,
    model_folder: str,
    files: Files | Examples,
    output_folder: str,
    slices: Slices,
    extra: ExtraMetrics | None = None,
    model_id: str | None = None,
) -> EvaluationStore:
    """Score raw example files with an exported model and save metrics and plots for each slice.

    Slices are defined on raw feature values. Results are stored under ``model_id``, which defaults to
    the fully qualified model folder path. Existing results for that ID are overwritten unless they
    are up to date. Examples already staged with the model's schema are not decoded again.
    """
    export = load_model(spark, model_folder)
    store = EvaluationStore(spark, output_folder)
    schema = export.signature.schema
    if isinstance(files, Examples):
        examples = (
            files
            if files.schema == schema
            else Examples.read(spark, files.files, schema)
        )
    else:
        examples = Examples.read(spark, files, schema)
    model_id = storage.qualify(spark, model_folder) if model_id is None else model_id
    identity = digest(
        get_export_identity(spark, model_folder),
        examples.identity,
        describe_stage([slices, extra]),
    )
    if not store.holds(model_id, identity):
        _evaluate_examples(
            export, examples.staged(), slices, extra, store, model_id, identity
        )
    return store


def _evaluate_examples(
    export: ModelExport,
    examples: Examples,
    slices: Slices,
    extra: ExtraMetrics | None,
    store: EvaluationStore,
    model_id: str,
    identity: str,
) -> None:
    def add_model_id(df: DataFrame) -> DataFrame:
        return df.withColumn(MODEL_ID, lit(model_id))

    inputs = examples.rows.sparkSession.range(1, numPartitions=1).select(
        lit(identity).alias("identity")
    )
    predictions = export.predictions(examples.records([]))
    store.evaluate(
        add_model_id(predictions),
        slices,
        extra=extra,
        rejected=add_model_id(examples.rejected()),
        inputs=add_model_id(inputs),
    )


def export_model_metrics(
    predictions: DataFrame, output_folder: str, chosen: Sequence[str] | None = None
) -> DataFrame:
    """Write the ``chosen`` overall metrics as one JSON document per model, partitioned by model_id.

    Returns model_id, name and number_value as read back from the documents.
    """
    spark = predictions.sparkSession

    def write(staging_folder: str) -> None:
        overall_metrics = compute_metrics_with_auc(predictions, [()], [MODEL_ID]).drop(
            "slice_column", "slice_value"
        )
        documents = metric_documents(overall_metrics, [MODEL_ID], chosen)
        documents.write.mode("append").partitionBy(MODEL_ID).json(staging_folder)

    publish(
        spark,
        output_folder,
        write,
        {"metrics": chosen, "input": table_identity(predictions)},
    )
    documents = spark.read.json(output_folder, f"{DOCUMENT_COLUMNS}, {MODEL_ID} string")
    # Spark reads an empty-string partition value back as null.
    return documents.selectExpr(
        f"coalesce({MODEL_ID}, '') AS {MODEL_ID}",
        "inline(metrics) AS (name, number_value)",
    )
