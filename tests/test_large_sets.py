"""Training on large, pre-aggregated sets must produce the same models as training on raw rows."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabvote.concurrency import map_concurrently
from tabvote.errors import InvalidInputError
from tabvote.features.encode import FeatureAssembler, OneHotModel
from tabvote.models import growth, shared_networks, shared_trees, training_set
from tabvote.models.binning import find_binnings
from tabvote.models.classifiers import (
    UNLIMITED_DEPTH,
    BoostedTrees,
    Perceptron,
    RandomForest,
)
from tabvote.models.training_set import TrainingSet
from tests.support.compare import physical_plan

ASSEMBLE = FeatureAssembler(["a", "kind_slot", "b"])
# Spark ML's perceptron weights rows equally only when every 128-row block is full.
N_ROWS = 24 * 128
N_VECTORS = 7 * 11 * 4


@pytest.fixture
def rows(spark):
    a = F.col("id") % 7
    b = F.col("id") % 11
    kind = F.col("id") % 4
    noise = F.pmod(F.xxhash64("id"), 19)
    label = (a * 1.7 + b + (kind == 2).cast("int") * 4 + noise > 20).cast("int")
    df = spark.range(N_ROWS).withColumns(
        {"a": a - 3, "b": b / 7, "kind": kind, "y": label}
    )
    return OneHotModel({"kind": [0, 1, 2]}, spare_slot=False).transform(df)


@pytest.fixture
def treat_as_large(monkeypatch):
    """Return a function that forces the large-set path and makes reading unaggregated rows fail."""

    def enable():
        monkeypatch.setattr(training_set, "MAX_UNMERGED_ROWS", 0)
        monkeypatch.delattr(TrainingSet, "all_rows")
        monkeypatch.delattr(TrainingSet, "distinct_rows")

    return enable


def _make_training_set(df):
    return TrainingSet(df, "id", "y", ASSEMBLE, df.count())


def _collect_scores(df, stages, names=("model",)):
    scored_df = PipelineModel([ASSEMBLE, *stages]).transform(df)
    return np.array(
        sorted(scored_df.select("id", *(f"{name}_score" for name in names)).collect())
    )[:, 1:]


@pytest.mark.parametrize(
    ("column", "value"), [("y", 2), ("y", None), ("b", float("nan"))]
)
def test_large_set_with_one_invalid_row_is_rejected(
    rows, treat_as_large, column, value
):
    invalid_df = rows.withColumn(
        column, F.when(F.col("id") == 5, value).otherwise(F.col(column))
    )
    treat_as_large()
    with pytest.raises(InvalidInputError, match="1 rows"):
        Perceptron().fit(_make_training_set(invalid_df), "model")


def test_forest_on_aggregated_rows_matches_forest_on_raw_rows(rows, monkeypatch):
    dataset = _make_training_set(rows)
    member = RandomForest(4, 3, feature_share=0.5)
    [binning] = find_binnings([dataset], member.max_bins)
    bins, codes = binning.bins, binning.codes
    samples = np.array(
        rows.orderBy("id").select(*codes, "y", F.xxhash64("id")).collect()
    )
    forest, keys, [(trees, _)] = shared_trees._init_forest_trees([member], bins)
    weights = growth.bootstrap_counts(keys, samples[:, -1])
    labels = np.tile(samples[:, -2], (len(keys), 1))
    while forest.n_open:
        request = forest.request(slice(None))
        histograms = request.histograms(
            samples[:, :-2], lambda idx: (weights[idx], labels[idx])
        )
        splits, means, is_split = request.choose(histograms)
        forest.add_level(splits, means, is_split & (means % 1 != 0))
    expected = growth.predict(
        bins, growth.prune_redundant_splits(forest.levels), trees, samples[:, :-2]
    )

    assert (
        shared_trees._aggregate_bootstrap_counts(dataset, binning, keys).count()
        <= 2 * N_VECTORS
    )
    for name, value in {"ROWS_PER_BLOCK": 8, "BINS_PER_PASS": 200, "FAN_IN": 2}.items():
        monkeypatch.setattr(shared_trees, name, value)
    [stages] = member.fit_family({"model": member}, [dataset])
    assert np.array_equal(_collect_scores(rows, stages).ravel(), expected.mean(axis=0))


def test_rows_with_the_same_bins_are_scored_once(spark, rows):
    [binning] = find_binnings([_make_training_set(rows)], 32)
    n_scored = spark.sparkContext.accumulator(0)

    def score(codes):
        n_scored.add(len(codes))
        return (codes @ [1.0, 100.0, 10_000.0])[None]

    duplicated_df = rows.union(rows)
    actual = _collect_scores(
        duplicated_df, [shared_trees.BinnedScorer(["model"], binning, score)]
    )
    assert n_scored.value == N_VECTORS
    codes = np.array(duplicated_df.orderBy("id").select(*binning.codes).collect())
    assert np.array_equal(actual.T, score(codes))


def test_network_grid_uses_one_pass_per_iteration(rows, treat_as_large, monkeypatch):
    members = {
        "flat": Perceptron((6,), 4, "gd", 0.5),
        "deep": Perceptron((4, 3), 3, "gd", 0.1),
    }
    datasets = [
        _make_training_set(rows.filter(predicate))
        for predicate in ("id < 2048", "id >= 512")
    ]
    expected = [
        _collect_scores(rows, fit, members)
        for fit in Perceptron().fit_family(members, datasets)
    ]
    requests_per_pass = []
    original_summed = shared_networks._summed

    def summed_spy(blocks, requests):
        requests_per_pass.append(len(requests))
        return original_summed(blocks, requests)

    for name, value in {
        "_summed": summed_spy,
        "MIN_VECTORS_PER_TASK": 150,
        "FAN_IN": 2,
    }.items():
        monkeypatch.setattr(shared_networks, name, value)
    treat_as_large()
    for stages, scores in zip(
        Perceptron().fit_family(members, datasets), expected, strict=True
    ):
        assert _collect_scores(rows, stages, members) == pytest.approx(
            scores, abs=1e-12
        )
    assert requests_per_pass == [4, 4, 4, 2]


def _scores_by_level_and_by_tree(df, members, datasets, monkeypatch):
    """Return scores from data-parallel training and from training with per-level jobs disabled."""

    def fit_and_score():
        fitted = next(iter(members.values())).fit_family(members, datasets)
        return np.array([_collect_scores(df, stages, members) for stages in fitted])

    with monkeypatch.context() as patch:
        for name, value in {"ROWS_PER_BLOCK": 200, "BLOCKS_PER_FOREST_PART": 1}.items():
            patch.setattr(shared_trees, name, value)
        by_level = fit_and_score()
    monkeypatch.delattr(shared_trees, "_answer")
    monkeypatch.setattr(shared_trees, "ROWS_PER_BLOCK", 200)
    monkeypatch.setattr(growth, "_BINS_AT_ONCE", 70)
    return by_level, fit_and_score()


def test_forests_on_few_distinct_rows_skip_per_level_jobs(rows, monkeypatch):
    members = {
        "deep": RandomForest(13, UNLIMITED_DEPTH),
        "flat": RandomForest(9, 2, 0.6),
    }
    # The two feature_share values produce the same trees on the first set but not on the second.
    narrow_dataset = TrainingSet(
        rows, "id", "y", FeatureAssembler(["a", "kind_slot"]), N_ROWS
    )
    datasets = [_make_training_set(rows), narrow_dataset]
    assert np.array_equal(
        *_scores_by_level_and_by_tree(rows, members, datasets, monkeypatch)
    )


def test_boosting_on_few_distinct_rows_skips_per_level_jobs(rows, monkeypatch):
    members = {
        "long": BoostedTrees(4, 2, learning_rate=0.3),
        "deep": BoostedTrees(2, 4),
    }
    datasets = [_make_training_set(rows), _make_training_set(rows.filter("id >= 512"))]
    by_level, by_tree = _scores_by_level_and_by_tree(
        rows, members, datasets, monkeypatch
    )
    assert by_tree == pytest.approx(by_level, abs=1e-12)


@pytest.mark.parametrize("hidden", [(), (7,), (5, 4, 3)])
@pytest.mark.parametrize("largest", [3.0, 1e6])
def test_gradient_is_unchanged_when_vectors_share_exponentials(hidden, largest):
    rng = np.random.default_rng(3)
    layers = [5, *hidden, 2]
    axes = np.meshgrid(range(4), np.linspace(-2, 2, 9), [*rng.normal(size=30), largest])
    kind, a, b = (axis.ravel() for axis in axes)
    counts = {
        "_n_rows": np.full(len(a), 3),
        "_n_positive": rng.integers(4, size=len(a)),
    }
    table = pa.table({"a": a, "kind": kind, "b": b, **counts})
    chunks, counts, factors = shared_networks._build_block(
        table, {"a": 1, "kind": 3, "b": 1}, ["b", "a"]
    )
    assert [len(set(indices)) for indices in factors[-1]] == [4 * 9, 31]

    def loss_and_gradient(weights, factors):
        return shared_networks._loss_and_gradient(
            layers, weights, chunks, counts, factors
        )

    weights, direction = rng.normal(
        size=(2, np.dot(np.add(layers[:-1], 1), layers[1:]))
    )
    actual = loss_and_gradient(weights, factors)
    assert actual == pytest.approx(
        loss_and_gradient(weights, None), rel=1e-11, abs=1e-11
    )
    loss_delta = (
        loss_and_gradient(weights + 1e-6 * direction, None)[0]
        - loss_and_gradient(weights - 1e-6 * direction, None)[0]
    )
    assert actual[1:] @ direction == pytest.approx(loss_delta / 2e-6, rel=1e-6)


def test_network_grid_batch_scores_match_standalone_models(rows, treat_as_large):
    members = {"flat": Perceptron((100,), 3), "deep": Perceptron((50, 50), 3, "gd")}
    members["plain"] = Perceptron((), 3)
    dataset = _make_training_set(rows)
    treat_as_large()
    [stages] = Perceptron().fit_family(members, [dataset])
    plan = physical_plan(
        PipelineModel([ASSEMBLE, *stages]).transform(rows).drop("features")
    )
    assert "UDF(" not in plan and "ArrowEvalPython" in plan

    actual = _collect_scores(rows.repartition(5), stages, members)
    standalone_stages = [
        stage for name, member in members.items() for stage in member.fit(dataset, name)
    ]
    assert actual == pytest.approx(
        _collect_scores(rows, standalone_stages, members), abs=1e-12
    )
    assert np.array_equal(actual[N_VECTORS:], actual[:-N_VECTORS])


def test_binning_is_cached_per_training_set(spark, rows):
    dataset = _make_training_set(rows)
    [first], [second], [coarse] = map_concurrently(
        spark, lambda max_bins: find_binnings([dataset], max_bins), [32, 32, 4]
    )
    assert first is second
    assert len(coarse.thresholds) < len(first.thresholds)
    assert (
        len(find_binnings([dataset, _make_training_set(rows.filter("a > 0"))], 32)) == 2
    )


def test_boosted_trees_and_forests_are_scored_with_one_join(rows):
    dataset = _make_training_set(rows)
    members = {"gbt": BoostedTrees(2, 2), "rf": RandomForest(3, 2)}
    scorers = [
        member.fit_family({name: member}, [dataset])[0][0]
        for name, member in members.items()
    ]
    [merged] = shared_trees.merge_binned_scorers(scorers)
    assert np.array_equal(
        _collect_scores(rows, [merged], members),
        _collect_scores(rows, scorers, members),
    )


def test_weights_are_initialized_once_per_shape_and_seed(rows, monkeypatch):
    networks = [
        Perceptron((3,), 1, "gd", step, seed) for seed in (1, 2) for step in (0.1, 0.5)
    ]
    monkeypatch.setattr(shared_networks, "_model", Mock(wraps=shared_networks._model))
    first, second = shared_networks.train_networks(
        networks, [_make_training_set(rows)] * 2
    )
    assert shared_networks._model.call_count == 2
    assert np.array_equal(first, second)
    assert len(np.unique(first, axis=0)) == 4


def test_linear_model_input_is_not_over_partitioned(spark):
    df = spark.range(100_000).withColumns(
        {"a": F.col("id") % 50_000, "y": F.col("id") % 2}
    )
    distinct_df = TrainingSet(
        df, "id", "y", FeatureAssembler(["a"]), 100_000
    ).distinct_rows()
    assert distinct_df.rdd.getNumPartitions() == 1
    assert distinct_df.agg(F.count("*"), F.sum(training_set.WEIGHT)).first() == (
        50_000,
        100_000,
    )
