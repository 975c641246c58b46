"""Queries that combine the stored scores of the ensemble's members."""

from pyspark.sql import DataFrame, SparkSession

from tabvote import presets
from tabvote.operators import voting
from tabvote.passengers import KEY, LABEL
from tabvote.sources.tables import read_table

CASE = ("run_id", KEY)
MEMBERS = tuple(presets.BATCH_MEMBERS)

DISTINCT_SCORES = "(SELECT DISTINCT *, probability[2] AS score FROM member_scores)"


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each ensemble member's scores by run and passenger."""
    return read_table(spark, data_dir, "member_scores")


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three members' predictions on run and passenger into a wide table."""
    wide_df = voting.join_member_scores(read_scores(spark, data_dir), CASE, MEMBERS)
    return wide_df.withColumnsRenamed(
        {f"{m}_p_positive": f"{m}_p_survived" for m in MEMBERS}
    )


def _member_sql(model_name: str) -> str:
    return f"""(
        SELECT run_id, passenger_id, prediction::INT AS {model_name}_prediction,
               probability[2] AS {model_name}_p_survived
        FROM member_scores WHERE model_name = '{model_name}'
    )"""


JOIN_PREDICTIONS_SQL = f"""
SELECT * FROM {_member_sql("gbt")}
JOIN {_member_sql("rf")} USING (run_id, passenger_id)
JOIN {_member_sql("mlp")} USING (run_id, passenger_id)
"""


def hard_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority vote and its confidence per run and passenger."""
    return voting.hard_votes(read_scores(spark, data_dir), CASE).withColumnRenamed(
        "vote", LABEL
    )


HARD_VOTE_SQL = f"""
SELECT run_id, passenger_id, count(*)::INT AS n_members, sum(prediction)::INT AS n_positive,
       (avg(prediction) >= 0.5)::INT AS survived,
       if(survived = 0, max(list_max(probability)), min(list_min(probability))) AS vote_confidence
FROM {DISTINCT_SCORES} GROUP BY run_id, passenger_id
"""


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members' mean survival probability and predicted class per run and passenger."""
    votes_df = voting.soft_votes(read_scores(spark, data_dir), CASE)
    return votes_df.withColumnsRenamed({"p_positive": "p_survived", "vote": LABEL})


SOFT_VOTE_SQL = f"""
SELECT run_id, passenger_id, count(*)::INT AS n_members, avg(score) AS p_survived,
       (avg(score) - 0.5 > 1e-9)::INT AS survived
FROM {DISTINCT_SCORES} GROUP BY run_id, passenger_id
"""


def vote_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unanimous predictions and disagreements between hard and soft voting per run."""
    counts_df = voting.vote_disagreement(
        read_scores(spark, data_dir), CASE, by=["run_id"]
    )
    return counts_df.withColumnRenamed("n_cases", "n_passengers")


VOTE_DISAGREEMENT_SQL = f"""
SELECT run_id, count(*) AS n_passengers,
       count(*) FILTER (n_positive IN (0, hard.n_members)) AS n_unanimous,
       count(*) FILTER (hard.survived > soft.survived) AS n_hard_only,
       count(*) FILTER (hard.survived < soft.survived) AS n_soft_only
FROM ({HARD_VOTE_SQL}) AS hard JOIN ({SOFT_VOTE_SQL}) AS soft USING (run_id, passenger_id)
GROUP BY run_id
"""
