"""Queries that run a streaming job over a table's files to completion and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tabvote import presets
from tabvote.jobs import service
from tabvote.passengers import KEY, LABELLED_LAYOUT, UNLABELLED_LAYOUT
from tabvote.plans.evaluation import LABELLED_SCORES
from tabvote.plans.exports import export_table
from tabvote.plans.imputation import mode_sql
from tabvote.plans.uploads import VERDICTS
from tabvote.plans.votes import DISTINCT_SCORES, MEMBERS
from tabvote.session import new_work_dir
from tabvote.sources.tables import TEST, TRAIN, read_table, table_path
from tabvote.streaming import passengers, scores, uploads
from tabvote.streaming.runner import append_output_path, read_parquet_stream

_SCHEMAS = {
    TRAIN: LABELLED_LAYOUT.schema,
    TEST: UNLABELLED_LAYOUT.schema,
    "uploads": uploads.REQUEST_SCHEMA,
    "member_scores": scores.SCORE_SCHEMA,
    "outcomes": scores.OUTCOME_SCHEMA,
}


def _read_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table_name), _SCHEMAS[table_name]
    )


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict survival probability and class for streamed rows."""
    model_path = new_work_dir(spark, "model")
    work_dir = new_work_dir(spark, "predictions")
    service.train(spark, export_table(spark, data_dir, TRAIN), model_path)
    stream_df = _read_stream(spark, data_dir, TEST)
    passengers.start_predicting(stream_df, model_path, work_dir).awaitTermination()
    return spark.read.parquet(append_output_path(work_dir))


def stream_extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from the passenger stream using imputers fitted on the training set."""
    imputation_model = presets.BATCH_IMPUTATION.fit(read_table(spark, data_dir, TRAIN))
    work_dir = new_work_dir(spark, "features")
    passengers.start_feature_extraction(
        _read_stream(spark, data_dir, TEST), imputation_model, work_dir
    ).awaitTermination()
    features_df = spark.read.parquet(append_output_path(work_dir))
    return features_df.select(KEY, "accompanied", "title", "embarked", "fare", "age")


def stream_fitted_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean, stddev and mode of each numeric feature over the training stream."""
    work_dir = new_work_dir(spark, "statistics")
    stream_df = _read_stream(spark, data_dir, TRAIN)
    passengers.start_tracking_statistics(stream_df, work_dir).awaitTermination()
    return passengers.statistics_table(spark, work_dir).read()


STREAM_FITTED_STATE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count({name}) AS n_filled, count(*) - count({name}) AS n_null,
           avg({name}) AS mean_value, stddev_samp({name}) AS sample_stddev,
           {mode_sql(TRAIN, name)}::DOUBLE AS mode_value
    FROM passengers_train
    """ for name in passengers.NUMERIC_FEATURES)


def stream_validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed upload requests and return daily accepted and rejected totals."""
    work_dir = new_work_dir(spark, "validation")
    lines_path = table_path(data_dir, "upload_lines")
    requests_df = _read_stream(spark, data_dir, "uploads")
    uploads.start_validating(requests_df, lines_path, work_dir).awaitTermination()
    return uploads.daily_totals_table(spark, work_dir).read()


STREAM_VALIDATE_UPLOADS_SQL = f"""
WITH {VERDICTS}
SELECT received_at::DATE AS received_on, route, verdict, count(*) AS n_uploads,
       sum(n_records)::BIGINT AS n_records, sum(n_bad)::BIGINT AS n_bad
FROM verdicts GROUP BY ALL
"""


def stream_hard_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the majority vote per run and passenger once all three member scores have arrived."""
    work_dir = new_work_dir(spark, "votes")
    stream_df = _read_stream(spark, data_dir, "member_scores")
    scores.start_voting(stream_df, MEMBERS, work_dir).awaitTermination()
    return scores.votes_table(spark, work_dir).read()


STREAM_HARD_VOTE_SQL = f"""
SELECT run_id, passenger_id, sum(prediction)::INT AS n_positive, (n_positive >= 2)::INT AS survived,
       max(scored_at)::DATE AS decided_on
FROM {DISTINCT_SCORES} WHERE model_name IN ('gbt', 'rf', 'mlp')
GROUP BY run_id, passenger_id HAVING count(*) = 3
"""


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed scores and return the latest prediction per passenger and model."""
    work_dir = new_work_dir(spark, "latest")
    stream_df = _read_stream(spark, data_dir, "member_scores")
    scores.start_upserting_predictions(stream_df, work_dir).awaitTermination()
    return scores.latest_predictions_table(spark, work_dir).read().drop("scored_at")


STREAM_LATEST_PREDICTIONS_SQL = """
SELECT DISTINCT ON (passenger_id, model_name)
       passenger_id, model_name, run_id, prediction::INT AS prediction, probability[2] AS p_survived
FROM member_scores ORDER BY passenger_id, model_name, scored_at DESC, run_id DESC
"""


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per model and scoring date. Scores and labels may arrive in any order."""
    work_dir = new_work_dir(spark, "accuracy")
    streams = [
        _read_stream(spark, data_dir, name) for name in ("member_scores", "outcomes")
    ]
    scores.start_tracking_accuracy(*streams, work_dir).awaitTermination()
    return scores.read_daily_accuracy(spark, work_dir)


STREAM_DAILY_ACCURACY_SQL = f"""
SELECT scored_at::DATE AS scored_on, model_name, count(*) AS n_labelled,
       count(*) FILTER (prediction = survived) AS n_correct, n_correct / n_labelled AS accuracy
FROM {LABELLED_SCORES} GROUP BY scored_on, model_name
"""
