"""Streaming jobs over ensemble member scores: voting, latest predictions and daily accuracy.

None of these jobs uses a watermark, because arbitrarily late scores and labels must still count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabvote.functions.votes import majority_vote
from tabvote.operators.voting import flatten_scores
from tabvote.passengers import KEY, LABEL
from tabvote.sources.store import LatestTable, StoredTable, TotalsTable
from tabvote.streaming.runner import (
    pre_aggregate_duplicates,
    deduplicate_stream,
    start_foreach_batch,
)

SCORE_SCHEMA = (
    "run_id bigint, passenger_id bigint, model_name string, prediction double, "
    "probability array<double>, scored_at timestamp_ntz"
)
OUTCOME_SCHEMA = "passenger_id bigint, survived int, reported_at timestamp_ntz"


def _deduplicate_predictions(scores: DataFrame) -> DataFrame:
    dated = flatten_scores(scores).withColumn("scored_on", F.to_date("scored_at"))
    return deduplicate_stream(
        dated.select("run_id", KEY, "model_name", "prediction", "scored_on")
    )


def votes_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the table of majority votes emitted so far."""
    return StoredTable(spark, f"{job_dir}/votes")


def start_voting(
    scores: DataFrame, members: Sequence[str], job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append the majority vote per run and passenger as soon as all members' scores have arrived.

    Scores are deduplicated before aggregation, so a complete vote is never updated or re-emitted.
    """
    vote_counts = (
        _deduplicate_predictions(scores.filter(F.col("model_name").isin(*members)))
        .groupBy("run_id", KEY)
        .agg(
            F.count("*").alias("n_members"),
            F.sum("prediction").cast("int").alias("n_positive"),
            F.max("scored_on").alias("decided_on"),
        )
    )
    vote = majority_vote(F.col("n_positive"), F.col("n_members")).alias(LABEL)
    complete = vote_counts.filter(F.col("n_members") == len(members))
    votes = complete.select("run_id", KEY, "n_positive", vote, "decided_on")
    table = votes_table(scores.sparkSession, job_dir)
    return start_foreach_batch(votes, table.append, job_dir, every, mode="update")


def latest_predictions_table(spark: SparkSession, job_dir: str) -> LatestTable:
    """Return the table of latest predictions per passenger and member; highest run_id wins ties."""
    return LatestTable(
        spark, f"{job_dir}/latest", [KEY, "model_name"], ["scored_at", "run_id"]
    )


def start_upserting_predictions(
    scores: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch of scores. A late score never replaces a newer one."""
    probability = F.col("p_positive").alias("p_survived")
    predictions = flatten_scores(scores).select(
        KEY, "model_name", "run_id", "prediction", probability, "scored_at"
    )
    table = latest_predictions_table(scores.sparkSession, job_dir)
    return start_foreach_batch(predictions, table.upsert, job_dir, every)


def _daily_counts_table(spark: SparkSession, job_dir: str) -> TotalsTable:
    return TotalsTable(spark, f"{job_dir}/daily", ["scored_on", "model_name"])


def read_daily_accuracy(spark: SparkSession, job_dir: str) -> DataFrame:
    """Return n_labelled, n_correct and accuracy per scoring date and member."""
    counts = _daily_counts_table(spark, job_dir).read()
    return counts.withColumn("accuracy", F.col("n_correct") / F.col("n_labelled"))


def start_tracking_accuracy(
    scores: DataFrame, outcomes: DataFrame, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Join scores to their labels, in either arrival order, and update the daily counts."""
    # Dropping run_id collapses a frequently scored passenger to a few rows, reducing join skew.
    predictions = pre_aggregate_duplicates(
        _deduplicate_predictions(scores).drop("run_id")
    )
    labelled = predictions.join(deduplicate_stream(outcomes.select(KEY, LABEL)), KEY)
    n_correct = F.when(
        F.col("prediction") == F.col(LABEL), F.col("n_copies")
    ).otherwise(0)
    increments = labelled.select(
        "scored_on",
        "model_name",
        F.col("n_copies").alias("n_labelled"),
        n_correct.alias("n_correct"),
    )
    return start_foreach_batch(
        increments,
        _daily_counts_table(scores.sparkSession, job_dir).add,
        job_dir,
        every,
    )
