from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from trainyard.models.checkpoint import CHECKPOINT_FILE, Checkpoint
from trainyard.models.inputs import ModelInputs
from trainyard.models.network import Network
from trainyard.models.preprocessor import Preprocessor
from trainyard.models.regression import LeastSquares
from trainyard.models.sharded_sgd import Optimizer, TrainingState, train_period
from trainyard.models.steps import Buckets, Expression, Vocabulary, ZScore
from trainyard.models.training_blocks import TrainingBlocks
from trainyard.models.wide_deep import WideDeepClassifier
from trainyard.models.wide_only import WideClassifier

INPUTS = ModelInputs({"kind": 4}, ["x"], "label")


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data whose label depends on a wide feature and, nonlinearly, on a deep feature."""
    df = spark.range(8000, numPartitions=2).selectExpr(
        "id % 4 AS kind", "sin(id) * 2 AS x"
    )
    return df.selectExpr("*", "bigint(kind = 3 OR abs(x) < 1) AS label")


def classifier(**params):
    return WideDeepClassifier(INPUTS, **{"hiddenUnits": [16, 8], "shards": 2, **params})


def column(df, name):
    return [row[name] for row in df.collect()]


def numbers(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "x double")


def test_zscore_imputes_nulls_as_zero_before_fitting(spark):
    df = numbers(spark, 1.0, 2.0, 3.0, None)
    scores = column(Preprocessor([ZScore("z", "x")]).fit(df).transform(df), "z")
    assert scores == pytest.approx([-0.447214, 0.447214, 1.341641, -1.341641], abs=1e-6)


def test_zscore_centres_constant_column_without_scaling(spark):
    transform = Preprocessor([ZScore("z", "x")]).fit(numbers(spark, 5.0, 5.0))
    assert column(transform.transform(numbers(spark, 5.0, 7.0)), "z") == [0, 2]


def test_fit_on_empty_input_uses_neutral_defaults(spark):
    steps = [
        ZScore("z", "x"),
        Buckets("b", "x"),
        Buckets("e", "x", exact=True),
        Vocabulary("v", "x"),
    ]
    row = Preprocessor(steps).fit(numbers(spark)).transform(numbers(spark, 7.0)).first()
    assert (row.z, row.b, row.e) == (7, 0, 0)
    assert 0 <= row.v < 10


@pytest.mark.parametrize("size", [2, 40])
def test_vocabulary_breaks_ties_by_descending_token(spark, size):
    valid_tokens = [f"token {index:02d}" for index in range(size + 1)]
    invalid_tokens = [None, "", "a\nb"]
    df = spark.createDataFrame(
        [(token,) for token in valid_tokens * 2 + invalid_tokens * 5], "x string"
    )
    ids = dict(
        Preprocessor([Vocabulary("id", "x", top_k=size)])
        .fit(df)
        .transform(df)
        .collect()
    )
    assert [ids[token] for token in valid_tokens[:0:-1]] == list(range(size))
    assert all(
        size <= ids[token] < size + 10 for token in [valid_tokens[0], *invalid_tokens]
    )
    assert ids[None] == ids[""]


def test_intermediate_columns_are_excluded_from_outputs(spark):
    preprocessor = Preprocessor(
        [ZScore("_z", "x")], [Expression("large", "bigint(_z > 0)")]
    )
    transform = preprocessor.fit(numbers(spark, 1.0, 3.0))
    assert transform.outputs == ["large"]
    assert column(transform.transform(numbers(spark, 1.9, 2.1)), "large") == [0, 1]


def test_out_of_range_ids_default_to_zero(spark):
    df = spark.createDataFrame(
        [(1, n, 0) for n in (-1, 0, 11, 12, None)], "a int, b int, y int"
    )
    slots = column(ModelInputs({"a": 2, "b": 12}, [], "y").assemble(df), "wide_slots")
    assert slots == [[1, 2], [1, 2], [1, 13], [1, 2], [1, 2]]


def test_model_inputs_reject_label_as_feature():
    with pytest.raises(ValueError, match="cannot also be an input"):
        ModelInputs({}, ["tips"], "tips")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network.fresh(5, [2, 4, 3, 1], seed=0)
    network = replace(network, weights=rng.normal(size=len(network.weights)))
    slots = rng.integers(0, 5, (9, 2))
    dense = rng.normal(size=(9, 2))
    labels = rng.integers(0, 2, 9)

    def loss(delta):
        logits = replace(network, weights=network.weights + delta).logits(slots, dense)
        return (np.logaddexp(0, logits) - labels * logits).mean()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.gradient(slots, dense, labels) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_logits_are_independent_of_batch_size_and_order():
    network = Network.fresh(1, [3, 100, 70, 48, 34, 1], seed=0)
    dense = np.random.default_rng(0).normal(size=(1100, 3))
    slots = np.zeros((1100, 1), int)
    logits = network.logits(slots, dense)
    for batch_slice in (slice(1, None), slice(7, 8), slice(None, None, -1)):
        assert (
            network.logits(slots[batch_slice], dense[batch_slice])
            == logits[batch_slice]
        ).all()


def test_wide_deep_outperforms_wide_only_on_nonlinear_data(planted):
    train_df, holdout_df = planted.randomSplit([3.0, 1.0], seed=0)

    def evaluate_accuracy(estimator):
        scored_df = estimator.fit(train_df).transform(holdout_df)
        return scored_df.selectExpr("avg(int(prediction = label))").first()[0]

    assert evaluate_accuracy(WideClassifier(INPUTS)) < 0.8
    assert evaluate_accuracy(classifier(passes=4)) > 0.95


def test_training_does_not_diverge_on_extreme_outlier(spark, planted):
    df = planted.union(spark.sql("SELECT 0L, 1e300D, 1L"))
    assert np.abs(classifier(passes=1).fit(df).network.weights).max() < 100


def test_resumed_training_matches_uninterrupted_weights(spark, planted, folder):
    expected = classifier(passes=3).fit(planted).network.weights
    classifier(passes=3, stopAfter=1, checkpointFolder=folder).fit(planted)
    assert Checkpoint.load(spark, folder).state.progress.passes_done == 1

    resumed = WideDeepClassifier.resuming(spark, folder)
    assert (resumed.fit(planted).network.weights == expected).all()
    assert [path.name for path in Path(folder).iterdir()] == [CHECKPOINT_FILE]
    restored_model = resumed.fit(
        planted.where("raise_error('must not be read') IS NULL")
    )
    assert (restored_model.network.weights == expected).all()
    with pytest.raises(ValueError, match="another shape"):
        classifier(hiddenUnits=[3], checkpointFolder=folder).fit(planted)


def test_mid_epoch_resume_is_independent_of_partitioning(spark, planted, folder):
    params = {"passes": 1, "checkpointSteps": 32}
    expected = classifier(**params).fit(planted).network.weights
    classifier(**params, stopAfter=0.5, checkpointFolder=folder).fit(planted)
    assert Checkpoint.load(spark, folder).state.progress.passes_done == 0.5

    with pytest.raises(ValueError, match="other rows"):
        WideDeepClassifier.resuming(spark, folder).fit(planted.where("x > 0"))
    with pytest.raises(ValueError, match="other params"):
        classifier(**params, wideLearningRate=0.1, checkpointFolder=folder).fit(planted)
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    reordered_df = other_session.createDataFrame(planted.orderBy("x").toArrow())
    assert (
        WideDeepClassifier.resuming(spark, folder).fit(reordered_df).network.weights
        == expected
    ).all()


def test_truncated_checkpoint_is_ignored(spark, folder):
    Checkpoint(TrainingState.start(Network.fresh(4, [1, 1], seed=0)), {}).save(
        spark, folder
    )
    checkpoint_path = Path(folder, CHECKPOINT_FILE)
    content = checkpoint_path.read_bytes()
    for length in (0, 3, len(content) // 2, len(content) - 5):
        checkpoint_path.write_bytes(content[:length])
        assert Checkpoint.load(spark, folder) is None


def test_warm_start_with_zero_epochs_preserves_weights(planted):
    base_model = classifier(passes=1).fit(planted)
    initial_weights = base_model.network.weights.copy()
    assert (
        classifier(warm_start=base_model, passes=0).fit(planted).network.weights
        == initial_weights
    ).all()
    assert (
        classifier(warm_start=base_model, passes=1).fit(planted).network.weights
        != initial_weights
    ).any()
    assert (base_model.network.weights == initial_weights).all()


def test_tree_aggregation_of_shards_matches_flat_aggregation(planted, folder):
    blocks = TrainingBlocks.of(
        planted, INPUTS, shards=7, parts=1, max_rows=2000, folder=folder
    )
    state = TrainingState.start(Network.fresh(4, [1, 3, 1], seed=0))
    optimizer = Optimizer(1, 40, 0.4, 0.05, 5.0, seed=0)
    flat_state, tree_state = (
        train_period(blocks, state, optimizer, size) for size in (1 << 27, 1)
    )
    assert (
        flat_state.progress == tree_state.progress
        and flat_state.progress.examples_seen == 8000
    )
    assert tree_state.network.weights == pytest.approx(
        flat_state.network.weights, abs=1e-12
    )


def test_batch_size_is_preserved_in_large_shard(spark):
    df = spark.range(25_001).selectExpr(
        "id % 4 AS kind", "double(id) AS x", "id % 2 AS label"
    )
    *_, (progress, _) = classifier(shards=1, passes=1).fit_in_parts(df)
    assert (progress.examples_seen, progress.steps_done) == (25_001, 626)


def test_blocks_respect_max_rows_despite_skew_from_duplicates(spark, folder):
    df = spark.range(30_000).selectExpr(
        "0 AS kind", "if(id % 3 = 0, 0D, id) AS x", "1 AS label"
    )
    blocks = TrainingBlocks.of(
        df, INPUTS, shards=3, parts=2, max_rows=1000, folder=folder
    )
    sizes = column(blocks.blocks.selectExpr("length(matrix) DIV 24 AS size"), "size")
    assert blocks.periods % 2 == 0 and len(sizes) == 3 * blocks.periods
    assert sum(sizes) == 30_000 and max(sizes) <= 1000


def test_epoch_with_multiple_periods_trains_on_every_row(spark):
    df = spark.range(20_000).selectExpr("id AS kind", "1L AS label")
    inputs = ModelInputs({"kind": 20_000}, [], "label")
    model = WideDeepClassifier(
        inputs, hiddenUnits=[], passes=1, batchSize=500, checkpointSteps=2
    ).fit(df)
    assert (model.network.weights > 0).all()


def test_linear_model_converges_with_ten_thousand_sparse_features(spark):
    df = spark.range(20_000).selectExpr(
        "id % 9990 AS a", "id % 7 AS b", "bigint(sin(id * id) > 0.3) AS label"
    )
    weights = (
        WideClassifier(ModelInputs({"a": 9990, "b": 10}, [], "label"))
        .fit(df)
        .network.weights
    )
    a, b, labels = (values.to_numpy() for values in df.toArrow().columns)
    errors = 1 / (1 + np.exp(-weights[a] - weights[9990 + b] - weights[-1])) - labels
    gradient = (
        np.bincount(np.append(a, 9990 + b), np.tile(errors, 2), 10_000) / 20_000
        + 0.001 * weights[:-1]
    )
    assert np.abs(np.append(gradient, errors.mean())).max() < 1e-8


@pytest.mark.parametrize(
    "rows, message", [("label = 1", "both labels"), ("false", "no usable")]
)
def test_linear_model_requires_both_classes(planted, rows, message):
    with pytest.raises(ValueError, match=message):
        WideClassifier(INPUTS).fit(planted.where(rows))


@pytest.mark.parametrize(
    "second, rows", [("2 * id + 1", 9), ("1", 9), ("id * id", 2), ("id", 0)]
)
def test_least_squares_rejects_rank_deficient_input(spark, second, rows):
    df = spark.range(rows).selectExpr("id AS a", f"{second} AS b", "sin(id) AS y")
    with pytest.raises(ValueError, match="do not determine"):
        LeastSquares(["a", "b"], "y").fit(df)


def test_pipeline_save_load_round_trip(planted, folder):
    preprocessor = Preprocessor(
        [ZScore("x", "x"), Vocabulary("kind", "kind", top_k=3, overflow_buckets=1)]
    )
    model = Pipeline(stages=[preprocessor, classifier(passes=1)]).fit(planted)
    model.save(folder)
    assert PipelineModel.load(folder).transform(planted).take(20) == model.transform(
        planted
    ).take(20)
