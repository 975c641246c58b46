"""Ensemble voting and label joins over separately stored member scores.

A score table has one row per case and ensemble member: the case key columns, ``model_name``,
``prediction`` and ``probability`` (for class 0 and class 1). It may contain duplicate rows.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.functions.votes import probability_to_class, majority_vote, vote_confidence
from tabvote.operators.joins import Lookup
from tabvote.operators.metrics import evaluate
from tabvote.operators.relational import repeat_rows

# Floating-point means depend on summation order, so they are compared to nine decimal places.
MEAN_DECIMALS = 9
MEAN_TOLERANCE = 1e-9


def flatten_scores(scores_df: DataFrame) -> DataFrame:
    """Cast ``prediction`` to int and split ``probability`` into p_negative and p_positive."""
    probability = F.col("probability")
    flat_cols = {
        "prediction": F.col("prediction").cast("int"),
        "p_negative": probability[0],
        "p_positive": probability[1],
    }
    return scores_df.withColumns(flat_cols).drop("probability")


def distinct_scores(
    scores_df: DataFrame, case_keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Flatten and deduplicate scores to one row per case and member, with only the listed values."""
    return (
        flatten_scores(scores_df)
        .select(*case_keys, "model_name", *value_cols)
        .distinct()
    )


def labelled_scores(
    scores_df: DataFrame,
    labels_df: DataFrame,
    case_keys: Sequence[str],
    value_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join deduplicated scores to their labels on the case keys present in ``labels_df``."""
    join_keys = [column for column in case_keys if column in labels_df.columns]
    lookup = Lookup.probe(scores_df, join_keys)
    return lookup.join(
        distinct_scores(scores_df, case_keys, *value_cols), labels_df.distinct(), how
    )


def join_member_scores(
    scores_df: DataFrame, case_keys: Sequence[str], members: Sequence[str]
) -> DataFrame:
    """Inner-join the members' scores on the case keys, prefixing columns with the member name.

    As in any inner join, duplicates multiply and cases missing a member are dropped. Duplicates are
    identical, so one aggregation counts them and each row is then repeated by the counts' product.
    """
    output_cols, row_counts = [], []
    for member in members:
        is_member = F.col("model_name") == member
        row_counts.append(F.count_if(is_member))
        for value_col in ("prediction", "p_positive"):
            output_cols.append(
                F.max(F.when(is_member, F.col(value_col))).alias(
                    f"{member}_{value_col}"
                )
            )
    wide_df = (
        flatten_scores(scores_df.filter(F.col("model_name").isin(*members)))
        .groupBy(*case_keys)
        .agg(*output_cols, reduce(operator.mul, row_counts).alias("n_combinations"))
    )
    return repeat_rows(wide_df.filter(F.col("n_combinations") > 0), "n_combinations")


def _hard_vote_class() -> Column:
    return majority_vote(F.sum("prediction"), F.count("*"))


def _soft_vote_class() -> Column:
    return probability_to_class(F.avg("p_positive"), MEAN_TOLERANCE)


def hard_votes(scores_df: DataFrame, case_keys: Sequence[str]) -> DataFrame:
    """Return each case's majority ``vote`` and its confidence, using the available members."""
    probability_cols = ("p_negative", "p_positive")
    min_prob = F.min(F.least(*probability_cols))
    max_prob = F.max(F.greatest(*probability_cols))
    return (
        distinct_scores(scores_df, case_keys, "prediction", *probability_cols)
        .groupBy(*case_keys)
        .agg(
            F.count("*").cast("int").alias("n_members"),
            F.sum("prediction").cast("int").alias("n_positive"),
            _hard_vote_class().alias("vote"),
            vote_confidence(_hard_vote_class(), min_prob, max_prob).alias(
                "vote_confidence"
            ),
        )
    )


def soft_votes(scores_df: DataFrame, case_keys: Sequence[str]) -> DataFrame:
    """Return each case's mean probability over the available members and the resulting ``vote``."""
    return (
        distinct_scores(scores_df, case_keys, "p_positive")
        .groupBy(*case_keys)
        .agg(
            F.count("*").cast("int").alias("n_members"),
            F.avg("p_positive").alias("p_positive"),
            _soft_vote_class().alias("vote"),
        )
    )


def vote_disagreement(
    scores_df: DataFrame, case_keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count unanimous cases and cases where only the hard vote or only the soft vote predicts 1."""
    cases_df = (
        distinct_scores(scores_df, case_keys, "prediction", "p_positive")
        .groupBy(*case_keys)
        .agg(
            (F.min("prediction") == F.max("prediction")).alias("is_unanimous"),
            (_hard_vote_class() - _soft_vote_class()).alias("hard_lead"),
        )
    )
    return cases_df.groupBy(*by).agg(
        F.count("*").alias("n_cases"),
        F.count_if("is_unanimous").alias("n_unanimous"),
        F.count_if(F.col("hard_lead") > 0).alias("n_hard_only"),
        F.count_if(F.col("hard_lead") < 0).alias("n_soft_only"),
    )


def scorecard(
    scores_df: DataFrame, labels_df: DataFrame, case_keys: Sequence[str], label: str
) -> DataFrame:
    """Compute metrics for each ``voter``: every member, the hard vote and the soft vote."""
    labelled_df = labelled_scores(
        scores_df, labels_df, case_keys, ["prediction", "p_positive"]
    )

    def build_voter_cols(
        name: Column, score: Column, predicted: Column
    ) -> list[Column]:
        return [name.alias("voter"), score.alias("score"), predicted.alias("predicted")]

    member_name = F.concat(F.lit("member:"), "model_name")
    members_df = labelled_df.select(
        label, *build_voter_cols(member_name, F.col("p_positive"), F.col("prediction"))
    )
    mean_prob = F.round(F.avg("p_positive"), MEAN_DECIMALS)
    ensemble_votes = F.array(
        F.struct(
            *build_voter_cols(
                F.lit("hard_vote"), F.avg("prediction"), _hard_vote_class()
            )
        ),
        F.struct(
            *build_voter_cols(
                F.lit("soft_vote"), mean_prob, probability_to_class(mean_prob)
            )
        ),
    )
    cases_df = labelled_df.groupBy(*case_keys, label).agg(ensemble_votes.alias("votes"))
    voters_df = members_df.unionByName(cases_df.select(label, F.inline("votes")))
    return evaluate(voters_df, ["voter"], "score", "predicted", label)
