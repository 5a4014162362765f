"""Tests for decoding cost and partitioning when reading example files."""

from pathlib import Path

from tests.support import wire
from trainyard.models.inputs import ModelInputs
from trainyard.models.preprocessor import Preprocessor
from trainyard.models.steps import Expression, ZScore
from trainyard.models.wide_deep import WideDeepClassifier
from trainyard.plans.evaluation import EvaluationStore, evaluate_model
from trainyard.plans.modelling import ModelRecipe, build_model
from trainyard.plans.training import Trainer
from trainyard.schema import INT, Feature, FeatureSchema
from trainyard.sources import example_files, example_reader
from trainyard.sources.example_reader import Examples
from trainyard.sources.formats.example_scan import all_features

SCHEMA = FeatureSchema([Feature("x", INT), Feature("y", INT)])


def write_files(folder, *record_counts):
    Path(folder).mkdir(parents=True)
    for index, count in enumerate(record_counts):
        rows = (
            [("x", wire.feature("int", [n])), ("y", wire.feature("int", [n % 2]))]
            for n in range(count)
        )
        content = wire.encode_example_file([wire.example(row) for row in rows])
        Path(folder, f"part-{index}.tfrecord.gz").write_bytes(content)
    return folder


def test_plan_looks_up_each_feature_once_without_array_transform(spark, folder, capsys):
    records_df = Examples.read(spark, write_files(folder, 3), SCHEMA).records([])
    records_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "transform(" not in plan
    assert plan.count("array_position(") == len(SCHEMA)
    assert sorted(records_df.collect()) == [(0, 0), (1, 1), (2, 0)]


def test_large_files_get_one_partition_each_largest_first(spark, folder, monkeypatch):
    monkeypatch.setattr(example_files, "OWN_TASK_BYTES", 100, raising=False)
    record_counts = range(20, 420, 20)
    records_df = Examples.read(
        spark, write_files(folder, *record_counts), SCHEMA
    ).records()
    partition_counts_df = (
        records_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert sorted(partition_counts_df.collect()) == list(
        enumerate(reversed(record_counts))
    )


def test_build_model_decodes_each_file_once(spark, folder, monkeypatch):
    decoded_count = spark.sparkContext.accumulator(0)

    def all_features_spy(entries, num_records):
        decoded_count.add(num_records)
        return all_features(entries, num_records)

    monkeypatch.setattr(example_reader, "all_features", all_features_spy)
    train_dir = write_files(f"{folder}/train", 50, 30)
    holdout_dir = write_files(f"{folder}/eval", 20)
    recipe = ModelRecipe(
        Preprocessor([ZScore("z", "x"), Expression("odd", "y")]),
        Trainer(
            WideDeepClassifier(
                ModelInputs({}, ["z"], "odd"), hiddenUnits=[2], passes=1
            ),
            "odd",
        ),
    )
    model_dir = f"{folder}/model"
    evaluation_dir = f"{folder}/evaluation"
    # The first run decodes each record once raw and once transformed; the rerun decodes nothing.
    for _ in range(2):
        build_model(
            spark, train_dir, holdout_dir, SCHEMA, recipe, model_dir, evaluation_dir
        )
        assert decoded_count.value == 2 * 100
    metrics_df = (
        EvaluationStore(spark, evaluation_dir)
        .metrics()
        .select("example_count", "label_mean")
    )
    assert metrics_df.collect() == [(20, 0.5)]

    # Examples read with a different schema are decoded again using the model's schema.
    unlabelled = Examples.read(spark, holdout_dir, SCHEMA.without("y"))
    reevaluation = evaluate_model(spark, model_dir, unlabelled, f"{folder}/again", [()])
    assert reevaluation.metrics().select("example_count", "label_mean").collect() == [
        (20, 0.5)
    ]
