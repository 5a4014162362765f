"""Training queries for the tip classifier."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from trainyard.execution import stage
from trainyard.functions.numeric import is_finite, log_loss, sigmoid
from trainyard.models.checkpoint import Checkpoint
from trainyard.models.preprocessor import Preprocessor
from trainyard.models.steps import Expression, ZScore
from trainyard.models.transform import FeatureTransform
from trainyard.models.wide_deep import WideDeepClassifier, WideDeepModel
from trainyard.models.wide_only import WideClassifier
from trainyard.operators.curves import classifier_metrics
from trainyard.operators.sampling import EVAL, TRAIN
from trainyard.operators.slicing import SLICE_KEY
from trainyard.plans.dataset import ROW_ID
from trainyard.plans.evaluation import EvaluationStore
from trainyard.plans.model_folder import ModelFolder, export_model, load_history
from trainyard.plans.modelling import ModelRecipe, build_dataset_and_model, build_model
from trainyard.plans.training import (
    Trainer,
    resume_training,
    train_and_evaluate,
    train_model,
    train_on_files,
    train_to_checkpoint,
)
from trainyard.plans.transforming import (
    OUTPUT_SCHEMA,
    apply_transform,
    fit_and_apply_transform,
    save_transform,
)
from trainyard.presets import trips
from trainyard.queries.datasets import project_trip_features
from trainyard.queries.warehouse import Warehouse
from trainyard.schema import FeatureSchema
from trainyard.session import make_scratch_path
from trainyard.sources.example_files import shard_pattern
from trainyard.sources.example_folder import ExampleFolder
from trainyard.streaming.examples import stream_transformed_examples


def train_wide_deep(spark: SparkSession, folder: str) -> DataFrame:
    """Train, export and evaluate a new wide-and-deep model, then score the eval split."""
    warehouse = Warehouse(spark, folder)
    output_dir = make_scratch_path(spark, "model")
    transform = warehouse.saved_transform()
    train_df, eval_df = _transform_splits(warehouse, transform)
    export = train_and_evaluate(
        train_df, eval_df, transform, trips.trainer(), output_dir, trips.RAW_SCHEMA
    )
    return export.predictions_of_transformed(eval_df).selectExpr(
        trips.KEY, "label", "probability"
    )


def train_wide_only(spark: SparkSession, folder: str) -> DataFrame:
    """Train and export the linear baseline, then score the eval split."""
    warehouse = Warehouse(spark, folder)
    output_dir = make_scratch_path(spark, "model")
    transform = warehouse.saved_transform()
    train_df, eval_df = _transform_splits(warehouse, transform)
    trainer = trips.trainer(WideClassifier(trips.MODEL_INPUTS), regParam=0.001)
    export = train_model(train_df, transform, trainer, output_dir, trips.RAW_SCHEMA)
    return export.predictions_of_transformed(eval_df).selectExpr(
        trips.KEY, "label", "probability"
    )


def warm_start_training(spark: SparkSession, folder: str) -> DataFrame:
    """Warm-start from the saved model and score the eval split with the initial and updated weights."""
    warehouse = Warehouse(spark, folder)
    output_dir = make_scratch_path(spark, "model")
    pretrained = warehouse.saved_model()
    train_df, eval_df = _transform_splits(warehouse, pretrained.transform)
    trainer = trips.trainer(
        WideDeepClassifier(trips.MODEL_INPUTS, warm_start=pretrained.model)
    )
    export = train_model(
        train_df, pretrained.transform, trainer, output_dir, trips.RAW_SCHEMA
    )
    scored_df = export.predictions_of_transformed(eval_df).withColumn(
        "start", pretrained.model.logit()
    )
    start_probability_expr = f"{sigmoid('start')} AS start_probability"
    return scored_df.selectExpr(
        trips.KEY, "label", start_probability_expr, "probability"
    )


def resume_stopped_training(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a four-epoch run after two, resume from its checkpoint, and return the loss at each stage."""
    warehouse = Warehouse(spark, folder)
    output_dir = make_scratch_path(spark, "model")
    pretrained = warehouse.saved_model()
    train_df, _ = _transform_splits(warehouse, pretrained.transform)
    inputs = trips.MODEL_INPUTS
    staged_df = stage(train_df.where(inputs.is_usable()).selectExpr(*inputs.columns))
    trainer = trips.trainer(
        WideDeepClassifier(inputs, warm_start=pretrained.model), passes=4
    )

    def load_checkpoint() -> tuple[int, WideDeepModel]:
        state = Checkpoint.load(spark, ModelFolder(output_dir).checkpoint).state
        return int(state.progress.passes_done), WideDeepModel(inputs, state.network)

    stages = {"initial": (0, pretrained.model)}
    stages["stopped"] = 2, train_to_checkpoint(
        staged_df, pretrained.transform, trainer, output_dir, 2, trips.RAW_SCHEMA
    )
    stages["restored"] = load_checkpoint()
    resume_training(staged_df, output_dir)
    stages["finished"] = load_checkpoint()

    logits_df = staged_df.withColumns(
        {name: model.logit() for name, (_, model) in stages.items()}
    )
    summaries_sql = ", ".join(
        f"struct('{name}', {epochs}L, count(*), avg({log_loss(name, trips.LABEL)}))"
        for name, (epochs, _) in stages.items()
    )
    return logits_df.selectExpr(f"array({summaries_sql}) AS stages").selectExpr(
        "inline(stages) AS (stage, passes_done, example_count, average_loss)"
    )


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Train the saved model for two epochs and return the eval loss logged every quarter epoch."""
    warehouse = Warehouse(spark, folder)
    output_dir = make_scratch_path(spark, "model")
    pretrained = warehouse.saved_model()
    train_df, eval_df = _transform_splits(warehouse, pretrained.transform)
    estimator = WideDeepClassifier(trips.MODEL_INPUTS, warm_start=pretrained.model)
    trainer = replace(
        trips.trainer(estimator, passes=2, partsPerPass=4), keep_history=True
    )
    train_model(
        train_df, pretrained.transform, trainer, output_dir, trips.RAW_SCHEMA, eval_df
    )
    return load_history(spark, output_dir).selectExpr(
        "bigint(4 * passes_done) AS quarter",
        "examples_seen",
        "example_count AS eval_count",
        "average_loss",
    )


def stream_refresh_model(spark: SparkSession, folder: str) -> DataFrame:
    """Transform streamed example files, fine-tune the saved model, and compare loss before and after."""
    warehouse = Warehouse(spark, folder)
    output_dir = make_scratch_path(spark, "model")
    pretrained = warehouse.saved_model()
    schema_path = trips.RAW_SCHEMA.save(spark, f"{output_dir}/schema.json")
    transform_path = save_transform(
        spark, pretrained.transform, f"{output_dir}/transform", trips.RAW_SCHEMA
    )
    output_schema = FeatureSchema.load(spark, f"{transform_path}/{OUTPUT_SCHEMA}")
    dataset = ExampleFolder(
        spark, f"{output_dir}/examples", (TRAIN, EVAL), output_schema
    )
    stream_df = warehouse.stream("example_files")
    stream_transformed_examples(
        stream_df, schema_path, transform_path, dataset.path
    ).awaitTermination()

    trainer = replace(
        trips.trainer(),
        warm_start_folder=export_model(spark, pretrained, f"{output_dir}/earlier"),
    )
    patterns = dataset.pattern(TRAIN), dataset.pattern(EVAL)
    refreshed = train_on_files(
        spark, *patterns, transform_path, trainer, f"{output_dir}/refreshed"
    )
    logits_df = dataset.read().withColumns(
        {"before": pretrained.model.logit(), "after": refreshed.model.logit()}
    )
    return logits_df.groupBy("split").agg(
        expr("count(*) AS num_written"),
        expr("count(after) AS example_count"),
        expr(f"avg(nvl2(after, {trips.LABEL}, NULL)) AS label_mean"),
        expr(f"avg({log_loss('before', trips.LABEL)}) AS start_loss"),
        expr(f"avg({log_loss('after', trips.LABEL)}) AS average_loss"),
    )


def train_on_transformed_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform jobs, train on their output files, and return one row of eval metrics."""
    warehouse = Warehouse(spark, folder)
    output_dir = make_scratch_path(spark, "model")
    schema_path = trips.RAW_SCHEMA.save(spark, f"{output_dir}/schema.json")
    transform_path = f"{output_dir}/transform"
    train_files_df = warehouse.example_files(TRAIN)
    eval_files_df = warehouse.example_files(EVAL)
    train_dir = f"{output_dir}/{TRAIN}"
    eval_dir = f"{output_dir}/{EVAL}"
    fit_and_apply_transform(
        spark,
        train_files_df,
        schema_path,
        trips.PREPROCESSOR,
        f"{train_dir}/part",
        transform_path,
    )
    eval_df = apply_transform(
        spark, eval_files_df, schema_path, transform_path, f"{eval_dir}/part"
    )
    patterns = shard_pattern(train_dir), shard_pattern(eval_dir)
    export = train_on_files(
        spark, *patterns, transform_path, trips.trainer(), f"{output_dir}/model"
    )
    return classifier_metrics(export.predictions_of_transformed(eval_df))


def build_tip_model(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end model job on the example files and return its saved per-slice metrics."""
    warehouse = Warehouse(spark, folder)
    output_dir = make_scratch_path(spark, "model")
    schema_path = trips.RAW_SCHEMA.save(spark, f"{output_dir}/schema.json")
    build_model(
        spark,
        warehouse.example_files(TRAIN),
        warehouse.example_files(EVAL),
        FeatureSchema.load(spark, schema_path),
        trips.recipe(),
        f"{output_dir}/tips",
        f"{output_dir}/evaluation",
    )
    metrics_df = EvaluationStore(spark, f"{output_dir}/evaluation").table("metrics")
    return metrics_df.selectExpr(
        *SLICE_KEY, "example_count", "label_mean", "average_loss", "auc"
    )


def trips_to_evaluated_model(spark: SparkSession, folder: str) -> DataFrame:
    """Build a dataset and model from all trips and return one row of split sizes and eval metrics."""
    examples, evaluation = build_dataset_and_model(
        spark,
        project_trip_features(spark, folder),
        trips.recipe(),
        dataset_id="all-trips",
        model_id="tips",
        base_folder=make_scratch_path(spark, "project"),
    )
    return evaluation.metrics().selectExpr(
        f"{examples.records[TRAIN]}L AS train_examples",
        f"{examples.records[EVAL]}L AS eval_examples",
        "coalesce(max(example_count), 0L) AS evaluated",
        *(
            f"max({metric}) AS {metric}"
            for metric in ("label_mean", "average_loss", "auc")
        ),
    )


def query_to_custom_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a Spark ML classifier with custom features and a custom metric, splitting by company."""
    steps = [
        ZScore("miles_z", "trip_miles"),
        ZScore("fare_z", "fare"),
        Expression("is_cash", "bigint(payment_type <=> 'Cash')"),
    ]
    input_cols = [step.name for step in steps]
    classifier = Pipeline(
        stages=[
            SQLTransformer(
                statement=f"SELECT * FROM __THIS__ WHERE {' AND '.join(map(is_finite, input_cols))}"
            ),
            VectorAssembler(inputCols=input_cols, outputCol="features"),
            LogisticRegression(labelCol=trips.LABEL, standardization=False),
        ]
    )
    recipe = ModelRecipe(
        Preprocessor([*steps, Expression(trips.LABEL, trips.BIG_TIP)]),
        Trainer(
            classifier,
            trips.LABEL,
            {"regParam": 0.001, "tol": 1e-12},
            outcomes=trips.OUTCOMES,
        ),
        trips.SLICES,
        extra_metrics={"brier_score": "avg(pow(probability - label, 2))"},
    )
    trips_df = Warehouse(spark, folder).table("taxi_trips")
    source_df = trips.project_features(
        trips_df, f"coalesce(company, {trips.KEY}) AS {ROW_ID}"
    )
    _, evaluation = build_dataset_and_model(
        spark,
        source_df,
        recipe,
        "by-company",
        "cash",
        make_scratch_path(spark, "project"),
        key_hash="farm",
    )
    metrics_df = evaluation.table("metrics")
    return metrics_df.select(
        *SLICE_KEY, "example_count", "label_mean", "average_loss", "brier_score"
    )


def _transform_splits(
    warehouse: Warehouse, transform: FeatureTransform
) -> tuple[DataFrame, DataFrame]:
    transformed_df = transform.transform(warehouse.raw_trips())
    return transformed_df.where("split = 'train'"), transformed_df.where(
        "split = 'eval'"
    )
