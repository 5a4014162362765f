"""Test that completed outputs are reused only for the same input, and that jobs agree on invalid records."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import array, transform

from tests.support import plain
from trainyard.execution import materialize
from trainyard.models.description import describe_stage
from trainyard.models.input_schema import resolve_input_schema
from trainyard.models.inputs import ModelInputs
from trainyard.models.preprocessor import Preprocessor
from trainyard.models.steps import Expression, Filled, ZScore
from trainyard.models.transform import FeatureTransform
from trainyard.models.wide_deep import WideDeepClassifier
from trainyard.operators.metrics import exact_auc
from trainyard.plans import transforming
from trainyard.plans.dataset import generate_examples, shuffle_table
from trainyard.plans.evaluation import evaluate_model, export_model_metrics
from trainyard.plans.importing import import_examples
from trainyard.plans.model_folder import export_model, load_history
from trainyard.plans.modelling import build_model
from trainyard.plans.profiling import infer_table_schemas, profile_examples
from trainyard.plans.reports import load_rejected
from trainyard.plans.scoring import score_examples, score_table
from trainyard.plans.tabular import export_csv
from trainyard.plans.training import (
    Trainer,
    resume_training,
    train_and_evaluate,
    train_model,
    train_to_checkpoint,
)
from trainyard.presets import trips
from trainyard.queries.warehouse import Warehouse
from trainyard.schema import INT, Feature, FeatureSchema
from trainyard.session import get_shared_folder
from trainyard.sources.identity import table_identity
from trainyard.sources.tables import run_query

TRANSFORM = FeatureTransform(
    [Expression("x", "id / 100"), Expression("y", "bigint(id > 99)")]
)
NETWORK = Trainer(
    WideDeepClassifier(
        ModelInputs({}, ["x"], "y"), hiddenUnits=[2], shards=2, passes=1
    ),
    "y",
)


@pytest.fixture(scope="module")
def source(spark, data_folder):
    return Warehouse(spark, str(data_folder / "sf0.001"))


@pytest.fixture(scope="module")
def model_folder(spark, source, tmp_path_factory):
    return export_model(
        spark, source.saved_model(), str(tmp_path_factory.mktemp("saved") / "model")
    )


@pytest.fixture
def rows(spark):
    return TRANSFORM.transform(spark.range(200))


def make_classifier_pipeline(classifier_cls):
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=["x"], outputCol="features"),
            classifier_cls(labelCol="y"),
        ]
    )


def test_table_identity_is_stable_and_unique(spark, source):
    def build_inputs():
        requests = source.table("score_requests")
        return [
            requests,
            requests.where("fare BETWEEN 1 AND 5"),
            requests.where("fare BETWEEN 1 AND 6"),
            requests.select(
                transform(array("fare"), lambda fare: fare + 1).alias("more")
            ),
            run_query(spark, "SELECT fare FROM given", {"given": requests}),
            source.saved_transform().transform(source.raw_trips()),
            spark.createDataFrame([(1,)], "x int"),
            spark.createDataFrame([(2,)], "x int"),
            spark.sql("VALUES (1)"),
            spark.sql("VALUES (2)"),
            materialize(spark.range(3)),
            spark.range(4),
        ]

    first, second = (list(map(table_identity, build_inputs())) for _ in range(2))
    assert first == second and len(set(first)) == len(first)


def test_table_identity_changes_when_file_is_appended(spark, folder):
    identities = set()
    for _ in range(2):
        spark.range(1, numPartitions=1).write.mode("append").parquet(folder)
        identities.add(table_identity(spark.read.parquet(folder)))
    assert len(identities) == 2


@pytest.mark.parametrize(
    "job",
    [
        lambda df, folder: generate_examples(
            df.sparkSession, df.drop("split"), 1.0, 0.5, folder
        ),
        lambda df, folder: shuffle_table(df, 2, folder),
        lambda df, folder: export_csv(df, folder, ["train"]),
        lambda df, folder: infer_table_schemas(df, ["label"], folder),
        lambda df, folder: transforming.fit_on_table(
            df, Preprocessor([ZScore("z", "logit")]), folder
        ),
        export_model_metrics,
    ],
)
def test_table_job_reuses_output_only_for_same_input(spark, folder, job):
    def make_df(num_rows):
        constants = (
            "'train' AS split",
            "'m' AS model_id",
            "1L AS label",
            "0D AS logit",
            ".5D AS probability",
        )
        return spark.range(num_rows, numPartitions=1).selectExpr(
            "id AS row_id", *constants
        )

    job(make_df(3), folder)
    job(make_df(3), folder)
    with pytest.raises(FileExistsError, match="other input"):
        job(make_df(4), folder)


def test_scores_are_reused_only_for_same_requests_and_model(
    spark, source, model_folder, folder
):
    requests = source.table("score_requests")
    for _ in range(2):
        assert (
            score_table(requests.limit(5), ["request_id"], model_folder, folder).count()
            == 5
        )
    with pytest.raises(FileExistsError):
        score_table(requests, ["request_id"], model_folder, folder)
    other_model_folder = export_model(spark, source.saved_model(), f"{folder} model")
    with pytest.raises(FileExistsError):
        score_table(requests.limit(5), ["request_id"], other_model_folder, folder)


def test_single_pass_jobs_write_no_intermediate_data_and_reject_different_input(
    spark, source, model_folder, folder
):
    schema_path = trips.RAW_SCHEMA.save(spark, f"{folder}/schema.json")
    transform_path = transforming.save_transform(
        spark, source.saved_transform(), f"{folder}/transform"
    )
    jobs = [
        lambda files: transforming.apply_transform(
            spark, files, schema_path, transform_path, f"{folder}/applied/part"
        ),
        lambda files: import_examples(spark, files, schema_path, f"{folder}/imported"),
        lambda files: score_examples(spark, files, model_folder, f"{folder}/scored"),
    ]
    paths_before = set(Path(get_shared_folder(spark)).glob("*/*"))
    for job in jobs:
        job(source.example_files("eval"))
        with pytest.raises(FileExistsError, match="other input"):
            job(source.example_files("train"))
    assert set(Path(get_shared_folder(spark)).glob("*/*")) <= paths_before


def test_training_rerun_rejects_different_trainer_or_data(rows, folder):
    train_model(rows, TRANSFORM, NETWORK, folder)
    variants = [
        (rows, replace(NETWORK, warm_start_folder=folder)),
        (rows, replace(NETWORK, hyperparameters={"deepLearningRate": 0.5})),
        (rows.where("id > 0"), NETWORK),
    ]
    for train_df, trainer in variants:
        with pytest.raises(FileExistsError):
            train_model(train_df, TRANSFORM, trainer, folder)


def test_metrics_are_recomputed_when_holdout_changes(rows, folder):
    trainer = replace(NETWORK, metrics_to_export=["example_count"])
    for size in (10, 20):
        train_and_evaluate(rows, rows.limit(size), TRANSFORM, trainer, folder)
        assert (
            json.loads(Path(folder, "metrics.json").read_text())["metrics"][0][
                "numberValue"
            ]
            == size
        )


def test_resumed_run_history_matches_uninterrupted_run(spark, rows, folder):
    trainer = replace(NETWORK, hyperparameters={"partsPerPass": 2}, keep_history=True)
    train_model(rows, TRANSFORM, trainer, f"{folder}/unbroken", holdout=rows)
    train_to_checkpoint(
        rows, TRANSFORM, trainer, f"{folder}/stopped", 0.5, holdout=rows
    )
    assert load_history(spark, f"{folder}/stopped").count() == 2
    resume_training(rows, f"{folder}/stopped", rows)
    uninterrupted, resumed = (
        sorted(load_history(spark, f"{folder}/{run}").collect())
        for run in ("unbroken", "stopped")
    )
    assert [row.passes_done for row in resumed] == [0, 0.5, 1]
    assert list(map(tuple, resumed)) == [
        pytest.approx(tuple(row), rel=1e-12) for row in uninterrupted
    ]


def test_models_with_same_folder_name_have_separate_results_and_metrics(
    spark, source, folder
):
    extra_metrics = {
        "brier_score": "avg(pow(probability - label, 2))",
        "exact_auc": exact_auc,
    }
    for parent in "ab":
        model_path = export_model(
            spark, source.saved_model(), f"{folder}/{parent}/model"
        )
        store = evaluate_model(
            spark,
            model_path,
            source.example_files("eval"),
            f"{folder}/results",
            [()],
            extra_metrics,
        )
    predictions = plain.SavedModel(source.folder).predictions(
        plain.read_valid_records(source.folder, "eval")
    )
    labels, probabilities = (
        [row[name] for row in predictions] for name in ("label", "probability")
    )
    brier_score = sum(
        (probability - label) ** 2 for probability, label in zip(probabilities, labels)
    ) / len(labels)
    expected = pytest.approx((brier_score, plain.roc_auc(labels, probabilities)))
    assert (
        list(map(tuple, store.metrics().select(*extra_metrics).collect()))
        == [expected] * 2
    )


@pytest.mark.parametrize("classifier", [LogisticRegression, DecisionTreeClassifier])
def test_spark_classifier_produces_scalar_scores(rows, folder, classifier):
    assert describe_stage(make_classifier_pipeline(classifier)) == describe_stage(
        make_classifier_pipeline(classifier)
    )
    params = {"maxIter": 5} if classifier is LogisticRegression else {}
    exported_model = train_and_evaluate(
        rows,
        rows,
        TRANSFORM,
        Trainer(make_classifier_pipeline(classifier), "y", params),
        folder,
    )
    scored_df = exported_model.score(rows.where("id IN (0, 199)").select("id"))
    assert [dtype for _, dtype in scored_df.select(*plain.SCORE_COLUMNS).dtypes] == [
        "double",
        "double",
        "bigint",
    ]
    low, high = scored_df.orderBy("id").collect()
    assert low.logit < 0 < high.logit and low.probability < 0.5 < high.probability


def test_spark_logistic_regression_requires_both_labels(rows, folder):
    with pytest.raises(ValueError, match="both labels"):
        train_model(
            rows.where("y = 1"),
            TRANSFORM,
            Trainer(make_classifier_pipeline(LogisticRegression), "y"),
            folder,
        )


def test_list_feature_is_read_as_scalar_only_when_step_requires_it(spark):
    schema = FeatureSchema(Feature(name, INT, scalar=False) for name in "abcd")
    stages = [[Filled("x", "a"), ZScore("y", "size(c)")], [Expression("z", "b + x")]]
    resolved_schema = resolve_input_schema(spark, schema, stages)
    assert [feature.scalar for feature in resolved_schema] == [True, True, False, False]


def test_all_jobs_accept_inferred_schema_and_reject_same_records(
    spark, data_folder, folder
):
    source = Warehouse(spark, str(data_folder / "sf0.01"))
    train = source.example_files("train")
    holdout = source.example_files("eval")
    profile = profile_examples(spark, train, f"{folder}/profile")
    schema_path = profile.schema_path("train")
    preprocessor = trips.PREPROCESSOR
    assert not next(
        feature for feature in profile.schema("train") if feature.name == "payment_type"
    ).scalar

    transforming.fit_transform(
        spark, train, schema_path, preprocessor, f"{folder}/fitted"
    )
    transforming.apply_transform(
        spark, train, schema_path, f"{folder}/fitted", f"{folder}/applied/part"
    )
    transformed_df = transforming.fit_and_apply_transform(
        spark, train, schema_path, preprocessor, f"{folder}/both/part", f"{folder}/t"
    )
    build_model(
        spark,
        train,
        holdout,
        profile.schema("train"),
        trips.recipe(passes=1),
        f"{folder}/model",
    )

    outputs = ["fitted", "applied", "both", "model/transformed/train"]
    first, *others = (
        Counter(load_rejected(spark, f"{folder}/{name}").collect()) for name in outputs
    )
    assert others == [first] * 3
    assert ("too_many_values", "payment_type") in {
        (row.fault, row.feature) for row in first
    }
    assert transformed_df.count() == len(
        plain.read_valid_records(source.folder, "train")
    )
