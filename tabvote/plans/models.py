"""Queries that fit classifiers and ensembles, and score passengers with them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote import presets
from tabvote.features.recipe import FeatureRecipe
from tabvote.models.classifiers import SEED, Classifier, LinearSvm
from tabvote.models.kernel import SigmoidKernelSvm
from tabvote.models.scores import (
    HardVote,
    RandomBaselineModel,
    SoftVote,
    prediction_of,
    score_of,
)
from tabvote.models.trainer import Trainer
from tabvote.operators.metrics import positive_rate
from tabvote.passengers import KEY, LABEL
from tabvote.sources.tables import TRAIN, read_passengers, read_table

# Passengers whose ID ends in one of these digits form the holdout set.
HELD_OUT_DIGITS = (7, 8, 9)


def score_with_hold_out(
    train_df: DataFrame, recipe: FeatureRecipe, classifier: Classifier
) -> DataFrame:
    """Fit a classifier on the non-holdout rows and score all labelled passengers."""
    last_digit = F.abs(F.col(KEY) % 10)
    flagged_df = train_df.withColumn("held_out", last_digit.isin(*HELD_OUT_DIGITS))
    model = Trainer(flagged_df.filter(~F.col("held_out")), recipe, KEY, LABEL).fit(
        {"model": classifier}
    )
    score = score_of("model").alias(
        "p_survived" if classifier.gives_probability else "margin"
    )
    prediction = prediction_of("model").alias("prediction")
    return model.transform(flagged_df).select(KEY, "held_out", LABEL, score, prediction)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the non-holdout rows and score all labelled passengers."""
    train_df = read_table(spark, data_dir, TRAIN)
    return score_with_hold_out(
        train_df, presets.BATCH_FEATURES, presets.BATCH_MEMBERS["rf"]
    )


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on the non-holdout rows and score all labelled passengers."""
    train_df = read_table(spark, data_dir, TRAIN)
    return score_with_hold_out(
        train_df, presets.BATCH_FEATURES, presets.BATCH_MEMBERS["gbt"]
    )


def perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multilayer perceptron on the non-holdout rows and score all labelled passengers."""
    train_df = read_table(spark, data_dir, TRAIN)
    return score_with_hold_out(
        train_df, presets.BATCH_FEATURES, presets.BATCH_MEMBERS["mlp"]
    )


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM on the non-holdout rows and return margins for all labelled rows."""
    train_df = read_table(spark, data_dir, TRAIN)
    return score_with_hold_out(train_df, presets.STUDY_FEATURES, LinearSvm())


def sigmoid_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid-kernel SVM on the non-holdout rows and return margins for all labelled rows."""
    train_df = read_table(spark, data_dir, TRAIN)
    return score_with_hold_out(train_df, presets.STUDY_FEATURES, SigmoidKernelSvm())


def prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample random baseline predictions using the training survival rate as the class prior."""
    tables = read_passengers(spark, data_dir)
    baseline = RandomBaselineModel(
        "prior", KEY, positive_rate(tables["train"], LABEL), SEED
    )
    return baseline.transform(tables["test"]).select(
        KEY, score_of("prior").alias("prior_rate"), prediction_of("prior").alias(LABEL)
    )


def ensemble_hard_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch ensemble's per-member outputs, majority vote and vote confidence."""
    tables = read_passengers(spark, data_dir)
    members = presets.BATCH_MEMBERS
    model = Trainer(tables["train"], presets.BATCH_FEATURES, KEY, LABEL).fit(
        members, HardVote
    )
    member_cols = []
    for name in members:
        member_cols += [prediction_of(name), score_of(name).alias(f"{name}_p_survived")]
    vote = prediction_of(HardVote.name).alias(LABEL)
    return model.transform(tables["test"]).select(
        KEY, *member_cols, vote, "vote_confidence"
    )


def ensemble_soft_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untuned study ensemble's member probabilities, their mean and the prediction."""
    tables = read_passengers(spark, data_dir)
    members = presets.STUDY_MEMBERS
    model = Trainer(tables["train"], presets.STUDY_FEATURES, KEY, LABEL).fit(
        members, SoftVote
    )
    return model.transform(tables["test"]).select(
        KEY,
        *(score_of(name).alias(f"{name}_p_survived") for name in members),
        score_of(SoftVote.name).alias("p_survived"),
        prediction_of(SoftVote.name).alias(LABEL),
    )
