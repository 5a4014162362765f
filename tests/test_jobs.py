"""Tests for job outputs on disk and rerun behaviour."""

import json
from pathlib import Path

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor

from tests.support import wire
from trainyard import cli
from trainyard.models.inputs import ModelInputs
from trainyard.models.preprocessor import Preprocessor
from trainyard.models.steps import Expression, Vocabulary, ZScore
from trainyard.models.transform import FeatureTransform
from trainyard.models.wide_deep import WideDeepClassifier
from trainyard.operators.metrics import regression_metrics
from trainyard.plans import modelling
from trainyard.plans.dataset import generate_examples
from trainyard.plans.evaluation import EvaluationStore
from trainyard.plans.importing import import_examples
from trainyard.plans.model_folder import load_model
from trainyard.plans.profiling import PeriodProfiles, profile_examples
from trainyard.plans.reports import load_rejected
from trainyard.plans.training import (
    Trainer,
    resume_training,
    train_and_evaluate,
    train_to_checkpoint,
)
from trainyard.plans.transforming import (
    OUTPUT_SCHEMA,
    apply_transform,
    fit_and_apply_transform,
)
from trainyard.presets import births, trips
from trainyard.queries.datasets import project_trip_features
from trainyard.schema import BYTES, FLOAT, INT, Feature, FeatureSchema
from trainyard.sources.tables import load_table

SCHEMA = FeatureSchema([Feature("fare", FLOAT), Feature("payment", BYTES)])


def read_records(folder, pattern):
    results = [
        wire.read_file(path.read_bytes()) for path in sorted(Path(folder).glob(pattern))
    ]
    assert results and {status for status, _ in results} == {"ok"}
    return [
        wire.parse_example(payload) for _, payloads in results for payload in payloads
    ]


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def pattern(tmp_path):
    """Return a glob for three synthetic files: one intact with a schema violation, and two corrupt."""

    def make_trip(fare, *payments):
        return wire.example(
            [
                ("fare", wire.feature("float", [fare])),
                ("payment", wire.feature("bytes", payments)),
            ]
        )

    intact = wire.encode_example_file(
        [make_trip(1, "Cash"), make_trip(9, "Cash", "Card"), make_trip(3, "Card")]
    )
    train_folder = tmp_path / "raw files" / "train"
    train_folder.mkdir(parents=True)
    for name, content in {"sound": intact, "cut": intact[:-9], "blank": b""}.items():
        (train_folder / f"{name}.tfrecord.gz").write_bytes(content)
    return f"{tmp_path}/raw files/*/*.tfrecord.gz"


@pytest.fixture
def schema_path(spark, tmp_path):
    return SCHEMA.save(spark, f"{tmp_path}/schema.json")


def collect_file_errors(spark, folder):
    rows = load_rejected(spark, folder).collect()
    return sorted((Path(row.file_path).name.split(".")[0], row.fault) for row in rows)


CORRUPT_FILES = [("blank", "bad_gzip"), ("cut", "bad_gzip")]
REJECTED_FILES = [*CORRUPT_FILES, ("sound", "too_many_values")]


def test_generated_records_include_null_features_and_omit_key(spark, folder):
    query = "SELECT id AS row_id, id AS number, string(NULL) AS never FROM range(200)"
    examples = generate_examples(spark, query, 1.0, 1.0, folder, shards=3)
    records = read_records(folder, "train/part*.tfrecord.gz")
    numbers = [record.pop("number")[1][0] for record in records]
    assert sorted(numbers) == list(range(200)) != numbers
    assert records == [{"never": ("none", None)}] * 200
    assert read_records(folder, "eval/part*.tfrecord.gz") == []
    assert examples.records == {"train": 200, "eval": 0}

    mtimes_before = get_file_mtimes(folder)
    assert generate_examples(spark, query, 1.0, 1.0, folder).records == examples.records
    assert get_file_mtimes(folder) == mtimes_before


@pytest.mark.parametrize(
    "query, error",
    [
        ("SELECT 1 AS x", ValueError),
        ("SELECT 1 AS row_id", ValueError),
        ("SELECT 1 AS row_id, 2 AS split", ValueError),
        ("SELECT 1 AS row_id, current_date() AS x", TypeError),
    ],
)
def test_invalid_query_fails_before_writing_output(spark, tmp_path, query, error):
    with pytest.raises(error):
        generate_examples(spark, query, 1.0, 0.75, f"{tmp_path}/output")
    assert not list(tmp_path.iterdir())


def test_import_reports_rejected_files_and_records(
    spark, pattern, schema_path, folder, caplog
):
    caplog.set_level("INFO", "trainyard")
    imported_df = import_examples(spark, pattern, schema_path, folder).drop("file_path")
    assert sorted(imported_df.collect()) == [
        (0, "train", 1, "Cash"),
        (2, "train", 3, "Card"),
    ]
    assert Path(folder, "split=train").is_dir()
    assert "3 damaged files or unfit records" in caplog.text
    assert collect_file_errors(spark, folder) == REJECTED_FILES


def test_import_expands_folder_path_to_shards(spark, pattern, schema_path, folder):
    assert (
        import_examples(
            spark, pattern.split("*")[0] + "train", schema_path, folder
        ).count()
        == 2
    )
    assert collect_file_errors(spark, folder) == REJECTED_FILES


@pytest.mark.parametrize("typo", ["tfrecord", "raw files"])
def test_import_raises_when_glob_matches_no_files(
    spark, pattern, schema_path, folder, typo
):
    with pytest.raises(FileNotFoundError, match="no files match"):
        import_examples(spark, pattern.replace(typo, "typo"), schema_path, folder)


def test_inferred_schema_accepts_all_profiled_records(spark, pattern, folder):
    profile = profile_examples(spark, pattern, folder)
    assert profile.schema("train").features == (
        Feature("fare", FLOAT, required=True, fixed_length=1),
        Feature("payment", BYTES, scalar=False, required=True, domain=("Card", "Cash")),
    )
    summary = Path(profile.schema_path("train", "md")).read_text()
    assert "| payment | BYTES | required | variable | 'Card', 'Cash' |" in summary
    top_values_df = profile.table("top_values").select(
        "rank", "value", "frequency", "cumulative_share"
    )
    assert sorted(top_values_df.collect()) == [(1, "Cash", 2, 0.5), (2, "Card", 2, 1.0)]
    assert collect_file_errors(spark, folder) == CORRUPT_FILES
    assert (
        import_examples(
            spark, pattern, profile.schema_path("train"), f"{folder} 2"
        ).count()
        == 3
    )
    assert collect_file_errors(spark, f"{folder} 2") == CORRUPT_FILES


def test_transform_jobs_write_under_their_own_prefix(
    spark, pattern, schema_path, folder
):
    preprocessor = Preprocessor(
        [ZScore("fare_xf", "fare"), Vocabulary("payment_xf", "payment")]
    )
    transform_path = f"{folder}/transform"
    output = f"{folder}/output"
    for _ in range(2):
        fit_and_apply_transform(
            spark,
            pattern,
            schema_path,
            preprocessor,
            f"{output}/fitted",
            transform_path,
        )
    apply_transform(spark, pattern, schema_path, transform_path, f"{output}/applied")

    expected = [
        {"fare_xf": ("float", [-1]), "payment_xf": ("int", [0])},
        {"fare_xf": ("float", [1]), "payment_xf": ("int", [1])},
    ]
    assert read_records(output, "fitted-*.tfrecord.gz") == expected
    assert read_records(output, "applied-*.tfrecord.gz") == expected
    output_schema = FeatureSchema.load(spark, f"{transform_path}/{OUTPUT_SCHEMA}")
    assert output_schema.features == (
        Feature("fare_xf", FLOAT),
        Feature("payment_xf", INT),
    )
    assert collect_file_errors(spark, transform_path) == REJECTED_FILES
    assert collect_file_errors(spark, output) == sorted(REJECTED_FILES * 2)


def test_reprofiling_overwrites_only_updated_period(spark, folder):
    profiles = PeriodProfiles(spark, folder)
    for rows in ([("2018", 1.0), ("2019", 100.0)], [("2019", 2.0), ("2019", 6.0)]):
        profiles.update(
            spark.createDataFrame(rows, "period string, fare double"), ["fare"]
        )
    means = dict(profiles.with_total().select("period", "mean").collect())
    assert means == {"2018": 1, "2019": 4, "all": 3}


def test_prepare_births_rejects_unknown_split(spark, folder):
    with pytest.raises(ValueError, match="splits must be among"):
        births.prepare_births(spark.range(1), folder, ["train", "validation"])


def test_trainer_accepts_any_spark_estimator(spark, folder):
    transform = FeatureTransform([Expression("x", "id % 2")])
    df = transform.transform(spark.range(20).selectExpr("id", "id % 2 * 10 AS y"))
    stages = [
        VectorAssembler(inputCols=["x"], outputCol="features"),
        DecisionTreeRegressor(labelCol="y"),
    ]
    trainer = Trainer(
        Pipeline(stages=stages),
        "y",
        measure=regression_metrics,
        metrics_to_export=["rmse"],
    )
    exported_model = train_and_evaluate(df, df, transform, trainer, folder)
    assert [
        row.prediction for row in exported_model.score(spark.range(2)).collect()
    ] == [0, 10]
    metrics_json = json.loads(Path(folder, "metrics.json").read_text())
    assert metrics_json == {"metrics": [{"name": "rmse", "numberValue": 0}]}
    with pytest.raises(FileExistsError, match="another transform"):
        train_and_evaluate(
            df, df, FeatureTransform([Expression("x", "id")]), trainer, folder
        )


def test_interrupted_training_resumes_and_exports_from_saved_state(spark, folder):
    transform = FeatureTransform(
        [Expression("x", "double(id)"), Expression("y", "bigint(id > 9)")]
    )
    df = transform.transform(spark.range(20))
    estimator = WideDeepClassifier(
        ModelInputs({}, ["x"], "y"), hiddenUnits=[2], shards=2
    )
    trainer = Trainer(estimator, "y", {"passes": 2}, outcomes=("payment",))
    train_to_checkpoint(df, transform, trainer, folder, 1, SCHEMA)
    assert resume_training(df, folder).signature == trainer.signature(SCHEMA)

    mtimes_before = get_file_mtimes(f"{folder}/checkpoint") | get_file_mtimes(
        f"{folder}/export"
    )
    resume_training(df, folder)
    train_and_evaluate(df, df, transform, trainer, folder, SCHEMA)
    assert mtimes_before.items() < get_file_mtimes(folder).items()


def test_evaluation_is_optional_and_reruns_for_new_model_with_same_name(
    spark, pattern, folder
):
    preprocessor = Preprocessor(
        [ZScore("x", "fare"), Expression("y", "bigint(payment = 'Card')")]
    )
    estimator = WideDeepClassifier(
        ModelInputs({}, ["x"], "y"), hiddenUnits=[], shards=1
    )

    def build_version(version, passes, results_folder=None):
        recipe = modelling.ModelRecipe(
            preprocessor, Trainer(estimator, "y", {"passes": passes})
        )
        model_folder = f"{folder}/{version}/model"
        modelling.build_model(
            spark,
            pattern,
            pattern,
            SCHEMA,
            recipe,
            model_folder,
            results_folder,
            "model",
        )

    build_version("old", passes=0)
    assert [path.name for path in Path(folder).iterdir()] == ["old"]
    losses = []
    for version, passes in (("old", 0), ("new", 1)):
        build_version(version, passes, f"{folder}/results")
        (row,) = EvaluationStore(spark, f"{folder}/results").metrics().collect()
        losses.append(row.average_loss)
    assert losses[1] < losses[0]


def test_pipeline_rerun_skips_completed_stages_after_failure(
    spark, data_folder, folder, monkeypatch
):
    source_df = project_trip_features(spark, str(data_folder / "sf0.001"))

    def run_pipeline():
        return modelling.build_dataset_and_model(
            spark, source_df, trips.recipe(passes=1), "d", "m", folder
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(EvaluationStore, "evaluate", lambda *_, **__: 1 / 0)
        run_pipeline()
    mtimes_before = get_file_mtimes(folder)
    examples, evaluation = run_pipeline()
    assert mtimes_before.items() < get_file_mtimes(folder).items()

    model_folder = Path(folder, "models/m")
    for split, record_count in examples.records.items():
        records = read_records(model_folder, f"transformed/{split}/part*.tfrecord.gz")
        assert (len(records), len(records[0])) == (record_count, 17)
    exported_metrics = json.loads((model_folder / "metrics.json").read_text())[
        "metrics"
    ]
    overall = evaluation.metrics().first()
    assert {
        metric["name"]: metric["numberValue"] for metric in exported_metrics
    } == pytest.approx(
        {
            "auc": overall.auc,
            "auc-precision-recall": overall.auc_precision_recall,
            "loss": overall.loss,
        }
    )
    assert evaluation.threshold_plot().count() == 10_001
    assert (
        evaluation.calibration().groupBy().sum("example_count").first()[0]
        == overall.example_count
    )


def test_cli_runs_individual_jobs_end_to_end(spark, data_folder, folder, capsys):
    def run(*args, **options):
        cli.main(
            [
                *args,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    tables_path = data_folder / "sf0.001"
    model_path = f"{folder}/model"
    train_files, eval_files = (
        f"{folder}/raw/{split}/*.gz" for split in ("train", "eval")
    )
    artifact_paths = {
        "schema": f"{folder}/stats/schemas/train.json",
        "transform": f"{folder}/transform",
    }
    run(
        "generate-examples",
        source=tables_path / "taxi_trips.parquet",
        output=f"{folder}/raw",
        rate=0.9,
    )
    run("profile", files=train_files, output=f"{folder}/stats")
    run("verify", files=train_files, schema=artifact_paths["schema"])
    run(
        "fit-transform",
        files=train_files,
        output_prefix=f"{folder}/xf/train",
        **artifact_paths,
    )
    run(
        "apply-transform",
        files=eval_files,
        output_prefix=f"{folder}/xf/eval",
        **artifact_paths,
    )
    train_args = {
        f"{split}_files": f"{folder}/xf/{split}-*" for split in ("train", "eval")
    }
    train_args |= {
        "transform": artifact_paths["transform"],
        "hyperparameters": '{"passes": 1}',
    }
    run("train", model=f"{folder}/first", **train_args)
    run(
        "train",
        "--history",
        model=model_path,
        warm_start=f"{folder}/first",
        metrics="accuracy",
        **train_args,
    )
    run("show-history", model=model_path)
    run("evaluate", model=model_path, files=eval_files, output=f"{folder}/results")
    run("show-metrics", results=f"{folder}/results")
    requests_path = tables_path / "score_requests.parquet"
    run(
        "score",
        model=model_path,
        table=requests_path,
        keep="request_id",
        output=f"{folder}/scores",
    )

    stdout = capsys.readouterr().out
    assert "ok|" in stdout and "Overall|" in stdout and "examples_seen" in stdout
    (exported_metric,) = json.loads(Path(model_path, "metrics.json").read_text())[
        "metrics"
    ]
    assert exported_metric["name"] == "accuracy"
    assert (
        load_table(spark, f"{folder}/scores").count()
        == spark.read.parquet(str(requests_path)).count()
    )


def test_readme_example_runs(spark, folder):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    spark.range(3000).selectExpr(
        "id DIV 2 AS order_id",
        "id * 1.5D AS price",
        "id % 50 AS quantity",
        "if(id % 3 = 0, 'open', 'shipped') AS status",
        "if(id % 50 >= 40, 'R', 'N') AS flag",
    ).createTempView("order_lines")
    namespace = {"spark": spark, "base_folder": folder}
    exec(readme.split("```python")[1].split("```")[0], namespace)
    by_status = namespace["evaluation"].metrics("status").collect()
    assert sorted(row.slice_value for row in by_status if row.auc > 0.95) == [
        "open",
        "shipped",
    ]
    unlabelled_df = spark.table("order_lines").drop("flag")
    assert (
        load_model(spark, f"{folder}/models/returns")
        .score(unlabelled_df)
        .first()
        .prediction
        == 0
    )
