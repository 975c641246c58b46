import itertools
import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabvote import presets
from tabvote.errors import InvalidInputError
from tabvote.features.encode import FeatureAssembler
from tabvote.models.classifiers import (
    BoostedTrees,
    RandomForest,
)
from tabvote.models.trainer import Trainer
from tabvote.models.training_set import WEIGHT, TrainingSet
from tabvote.passengers import KEY, LABEL
from tabvote.plans import models
from tabvote.sources.tables import TRAIN, read_table
from tests.support import brute
from tests.support.compare import assert_same_rows


def _make_trainer(df):
    return Trainer(df, presets.STUDY_FEATURES, KEY, LABEL)


def _make_training_set(df, *feature_cols):
    return TrainingSet(df, "id", "y", FeatureAssembler(feature_cols), df.count())


@pytest.mark.parametrize(
    ("query", "threshold", "lead"),
    [
        (models.random_forest, 0.5, 0.02),
        (models.boosted_trees, 0.5, 0.02),
        (models.perceptron, 0.5, 0.02),
        (models.linear_svm, 0.0, 0.02),
        (models.sigmoid_kernel_svm, 0.0, 0.0),
    ],
)
def test_model_outperforms_sex_and_class_baseline(
    spark, odd, odd_dir, query, threshold, lead
):
    passengers = {row[KEY]: row for row in odd["passengers_train"]}
    predictions = query(spark, odd_dir).collect()
    assert sorted(row[KEY] for row in predictions) == sorted(passengers)

    labels_by_group, held_out = {}, []
    for key, is_held_out, label, score, prediction in predictions:
        assert (is_held_out, label) == (key % 10 >= 7, passengers[key][LABEL])
        assert prediction == (score > threshold)
        group = passengers[key]["sex"], passengers[key]["pclass"]
        if is_held_out:
            held_out.append((label, score, group))
        else:
            labels_by_group.setdefault(group, []).append(label)
    labels, scores, groups = zip(*held_out)
    baseline_scores = [
        statistics.fmean(labels_by_group.get(group, [0.5])) for group in groups
    ]
    assert brute.auc(labels, scores) >= brute.auc(labels, baseline_scores) + lead


def test_trainer_rejects_empty_input(spark, odd_dir):
    with pytest.raises(InvalidInputError, match="no rows"):
        _make_trainer(read_table(spark, odd_dir, TRAIN).limit(0))


def test_training_set_preserves_family_counts_and_forests_use_raw_rows(
    spark, sample_dir
):
    train_df = read_table(spark, sample_dir, TRAIN).dropna(subset=["sibsp", "parch"])
    expected = Counter(map(tuple, train_df.select("sibsp", "parch").collect()))
    dataset = _make_training_set(
        train_df.withColumnsRenamed({KEY: "id", LABEL: "y"}), "sibsp", "parch"
    )
    assert (
        Counter(tuple(row.features) for row in dataset.all_rows().collect()) == expected
    )
    expanded = (
        int(row[WEIGHT]) * [tuple(row.features)]
        for row in dataset.distinct_rows().collect()
    )
    assert Counter(itertools.chain(*expanded)) == expected
    forest, _ = RandomForest(n_trees=2).fit(dataset, "rf")
    assert forest.getBootstrap() and not forest.isDefined("weightCol")
    assert forest.summary.predictions.count() == expected.total()


def test_boosting_on_weighted_distinct_rows_matches_raw_rows(spark):
    a, b = F.col("id") % 7, F.col("id") % 11
    label = (a * 1.7 + b + F.pmod(F.xxhash64("id"), 9) > 14).cast("int")
    df = spark.range(3000).withColumns({"a": a, "b": b, "y": label})
    features_df = FeatureAssembler(["a", "b"]).transform(df)
    weighted_stages = BoostedTrees(n_trees=3, max_depth=3).fit(
        _make_training_set(df, "a", "b"), "gbt"
    )
    reference_model = GBTClassifier(labelCol="y", maxIter=3, maxDepth=3).fit(
        features_df
    )
    assert_same_rows(
        PipelineModel(weighted_stages).transform(features_df).select("id", "gbt_score"),
        reference_model.transform(features_df).select(
            "id", vector_to_array("probability")[1]
        ),
    )


def test_prior_baseline_samples_at_training_positive_rate(spark, odd, odd_dir):
    rate = statistics.fmean(row[LABEL] for row in odd["passengers_train"])
    predictions = models.prior_baseline(spark, odd_dir).collect()
    draws = {row[KEY]: row[LABEL] for row in predictions}
    assert_same_rows(
        predictions, [(r[KEY], rate, draws[r[KEY]]) for r in odd["passengers_test"]]
    )
    assert statistics.fmean(draws.values()) == pytest.approx(
        rate, abs=2.5 / math.sqrt(len(draws))
    )


def test_majority_vote_of_fitted_members(
    spark, odd_dir, small_models, assert_predicts_well
):
    predictions = models.ensemble_hard_predict(spark, odd_dir).collect()
    for row in predictions:
        classes, probabilities = row[1:7:2], row[2:7:2]
        class_probabilities = [*probabilities, *(1 - p for p in probabilities)]
        assert classes == tuple(p > 0.5 for p in probabilities)
        assert row.survived == (sum(classes) >= 2)
        assert row.vote_confidence == (min if row.survived else max)(
            class_probabilities
        )
    assert_predicts_well(predictions)


def test_mean_probability_of_fitted_members(
    spark, odd_dir, small_models, assert_predicts_well
):
    predictions = models.ensemble_soft_predict(spark, odd_dir).collect()
    for _, *probabilities, mean, survived in predictions:
        assert all(0 <= p <= 1 for p in probabilities)
        assert mean == pytest.approx(statistics.fmean(probabilities))
        assert survived == (mean > 0.5)
    assert_predicts_well(predictions)
