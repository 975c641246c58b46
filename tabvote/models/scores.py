"""Final pipeline stages: per-member scores and predictions, and ensemble voting.

Members add their columns to the same row, so an ensemble needs no join and supports streaming.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.errors import InvalidInputError
from tabvote.features.steps import Step
from tabvote.functions.numbers import total, uniform_draw
from tabvote.functions.votes import probability_to_class, majority_vote, vote_confidence


def score_of(name: str) -> Column:
    """Return the score column of a member or vote. Higher scores mean class 1 is more likely."""
    return F.col(f"{name}_score")


def prediction_of(name: str) -> Column:
    """Return the prediction column (0 or 1) of a member or vote."""
    return F.col(f"{name}_prediction")


def explode_outputs(names: Sequence[str]) -> Column:
    """Explode into one row per member or vote with ``model_name``, ``score`` and ``prediction``."""
    outputs = (
        F.struct(
            F.lit(name).alias("model_name"),
            score_of(name).alias("score"),
            prediction_of(name).alias("prediction"),
        )
        for name in names
    )
    return F.inline(F.array(*outputs))


def output_names(model: PipelineModel) -> list[str]:
    """Return a fitted model's output names: any ensemble members, followed by the final output.

    The names are saved with the last stage, so this works for any type of persisted model.
    """
    last_stage = model.stages[-1]
    return (
        [*last_stage.members, last_stage.name]
        if isinstance(last_stage, Vote)
        else [last_stage.name]
    )


def with_output_columns(
    df: DataFrame, name: str, score: Column, prediction: Column
) -> DataFrame:
    """Add score and prediction columns. ``prediction`` may reference ``score_of(name)``."""
    scored_df = df.withColumn(f"{name}_score", score)
    return scored_df.withColumn(f"{name}_prediction", prediction.cast("int"))


def with_member_output_columns(
    df: DataFrame, names: Sequence[str], probabilities: Column
) -> DataFrame:
    """Add score and prediction columns for each member from an array of member probabilities."""
    output_exprs = []
    for i, name in enumerate(names):
        output_exprs.append(f"_all[{i}] AS `{name}_score`")
        output_exprs.append(f"int(_all[{i}] > 0.5) AS `{name}_prediction`")
    return (
        df.withColumn("_all", probabilities).selectExpr("*", *output_exprs).drop("_all")
    )


@dataclass(eq=False)
class ScoreExtractor(Step):
    """Takes the weighted mean of class 1's entry in Spark ML output vectors, and thresholds it."""

    name: str
    weights: dict[str, int]
    threshold: float

    def _transform(self, df: DataFrame) -> DataFrame:
        # These vectors are always dense, so their entries can be read without a conversion.
        weighted_scores = (
            F.unwrap_udt(name)["values"][1] * weight
            for name, weight in self.weights.items()
        )
        mean = total(weighted_scores) / sum(self.weights.values())
        scored_df = with_output_columns(
            df, self.name, mean, score_of(self.name) > self.threshold
        )
        return scored_df.drop(*self.weights)


@dataclass(eq=False)
class RandomBaselineModel(Step):
    """Predicts 1 with a fixed probability, which is also the score. Deterministic per row key."""

    name: str
    key: str
    rate: float
    seed: int

    def __post_init__(self):
        super().__post_init__()
        if self.rate is None:
            raise InvalidInputError(
                "there are no labels to learn a class frequency from"
            )

    def _transform(self, df: DataFrame) -> DataFrame:
        is_positive = uniform_draw(F.col(self.key), self.seed) < self.rate
        return with_output_columns(df, self.name, F.lit(self.rate), is_positive)


@dataclass(eq=False)
class Vote(Step):
    """Combines probabilistic ensemble members into output columns prefixed with ``name``."""

    name: ClassVar[str]
    members: Sequence[str]


class HardVote(Vote):
    """Majority vote, scored by the fraction of members predicting 1. Adds ``vote_confidence``."""

    name = "hard_vote"

    def _transform(self, df: DataFrame) -> DataFrame:
        n_positive = total(map(prediction_of, self.members))
        vote = majority_vote(n_positive, F.lit(len(self.members)))
        positive_probs = list(map(score_of, self.members))
        class_probs = [
            *positive_probs,
            *(1 - probability for probability in positive_probs),
        ]
        confidence = vote_confidence(
            vote, F.least(*class_probs), F.greatest(*class_probs)
        )
        scored_df = with_output_columns(
            df, self.name, n_positive / len(self.members), vote
        )
        return scored_df.withColumn("vote_confidence", confidence)


class SoftVote(Vote):
    """Predicts the most likely class from the members' mean probability, which is the score."""

    name = "soft_vote"

    def _transform(self, df: DataFrame) -> DataFrame:
        mean = total(map(score_of, self.members)) / len(self.members)
        return with_output_columns(df, self.name, mean, probability_to_class(mean))
