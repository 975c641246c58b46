"""Trees trained jointly in shared data passes must match trees fitted separately."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabvote.features.encode import FeatureAssembler, OneHotModel
from tabvote.models import shared_trees
from tabvote.models.classifiers import UNLIMITED_DEPTH, BoostedTrees, RandomForest
from tabvote.models.growth import bootstrap_counts
from tabvote.models.training_set import TrainingSet

ASSEMBLE = FeatureAssembler(["a", "kind_slot", "b"])


@pytest.fixture
def rows(spark):
    a = F.col("id") % 7
    b = F.col("id") % 11
    kind = F.col("id") % 4
    noise = F.pmod(F.xxhash64("id"), 19)
    label = (a * 1.7 + b + (kind == 2).cast("int") * 4 + noise > 20).cast("int")
    df = spark.range(3000).withColumns({"a": a, "b": b, "kind": kind, "y": label})
    return OneHotModel({"kind": [0, 1, 2]}, spare_slot=False).transform(df)


def _make_training_set(rows):
    return TrainingSet(rows, "id", "y", ASSEMBLE, rows.count())


def _collect_scores(rows, stages, names):
    scored_df = PipelineModel([ASSEMBLE, *stages]).transform(rows).orderBy("id")
    return np.array(scored_df.select(*(f"{name}_score" for name in names)).collect())


def _fit_as_family(members, datasets):
    return next(iter(members.values())).fit_family(members, datasets)


def _fit_with_spark_ml(members, dataset):
    return [
        stage for name, member in members.items() for stage in member.fit(dataset, name)
    ]


def test_joint_boosting_matches_separate_spark_ml_fits(rows):
    members = {
        "long": BoostedTrees(4, 2, learning_rate=0.3),
        "deep": BoostedTrees(2, 3),
    }
    subsets = [rows.filter("id < 2000"), rows.filter("id >= 1000")]
    datasets = list(map(_make_training_set, subsets))
    for subset, dataset, stages in zip(
        subsets, datasets, _fit_as_family(members, datasets)
    ):
        expected = _collect_scores(
            subset, _fit_with_spark_ml(members, dataset), members
        )
        assert _collect_scores(subset, stages, members) == pytest.approx(
            expected, abs=1e-9
        )


def test_truncated_forest_matches_standalone_fit_across_many_tasks(rows, monkeypatch):
    dataset = _make_training_set(rows)
    shallow = {"shallow": RandomForest(5, 3, feature_share=0.5)}
    others = {
        "deep": RandomForest(8, UNLIMITED_DEPTH, 0.5),
        "wide": RandomForest(5, 3, 1.0),
    }
    [joint_stages] = _fit_as_family(others | shallow, [dataset])
    for name, value in {
        "ROWS_PER_BLOCK": 300,
        "BINS_PER_PASS": 200,
        "FAN_IN": 3,
    }.items():
        monkeypatch.setattr(shared_trees, name, value)
    [standalone_stages] = _fit_as_family(shallow, [dataset])
    assert np.array_equal(
        _collect_scores(rows, joint_stages, shallow),
        _collect_scores(rows, standalone_stages, shallow),
    )


def test_forest_matches_spark_ml_within_sampling_noise(rows):
    dataset = _make_training_set(rows)
    members = {"rf": RandomForest(300, 4)}
    [joint_stages] = _fit_as_family(members, [dataset])
    diffs = _collect_scores(rows, joint_stages, members) - _collect_scores(
        rows, _fit_with_spark_ml(members, dataset), members
    )
    assert np.abs(diffs).mean() < 0.01


def test_bootstrap_counts_are_poisson_and_independent_across_trees():
    counts = bootstrap_counts(
        np.array([17, 2**63 + 5], dtype=np.uint64), np.arange(100_000)
    )
    frequencies = [np.mean(counts == n) for n in range(4)]
    assert frequencies == pytest.approx(np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.005)
    assert abs(np.corrcoef(counts)[0, 1]) < 0.01


@pytest.mark.parametrize(
    "member", [BoostedTrees(3, 2), RandomForest(5, 2, feature_share=1.0)]
)
def test_trees_can_split_on_rare_feature_value(rows, member):
    is_rare = F.col("id") % 101 == 0
    rows = rows.withColumns(
        {"a": F.when(is_rare, 2.5).otherwise(rows.a), "y": is_rare.cast("int")}
    )
    dataset = _make_training_set(rows)
    members = {"model": member}
    for stages in (
        _fit_with_spark_ml(members, dataset),
        *_fit_as_family(members, [dataset]),
    ):
        positive_ids = np.flatnonzero(_collect_scores(rows, stages, members) > 0.5)
        assert positive_ids.tolist() == list(range(0, 3000, 101))
