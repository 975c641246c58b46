"""Queries that evaluate stored scores against true labels and summarise hyperparameter searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.operators import metrics, search_log, voting
from tabvote.passengers import KEY, LABEL
from tabvote.plans.votes import CASE, DISTINCT_SCORES, read_scores
from tabvote.sources.tables import TRAIN, read_table

RATE_TOLERANCE = 0.2
AUC_TOLERANCE = 0.005

LABELS = "(SELECT DISTINCT passenger_id, survived FROM outcomes)"
LABELLED_SCORES = (
    f"(SELECT * FROM {DISTINCT_SCORES} JOIN {LABELS} USING (passenger_id))"
)

_RUN_MEMBER_KEYS = ["run_id", "model_name"]


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outcomes").select(KEY, LABEL)


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, value_col: str, how: str = "inner"
) -> DataFrame:
    scores_df = read_scores(spark, data_dir)
    return voting.labelled_scores(
        scores_df, _read_labels(spark, data_dir), CASE, [value_col], how
    )


def _mid_ranks_sql(source: str, partition_by: str) -> str:
    return f"""(
        SELECT *, rank() OVER (PARTITION BY {partition_by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {partition_by}, score) - 1) / 2 AS mid_rank
        FROM {source}
    )"""


# ROC AUC using the Mann-Whitney rank-sum formula.
_AUC = """(sum(mid_rank * survived) - sum(survived) * (sum(survived) + 1) / 2)
    / nullif(sum(survived) * sum(1 - survived), 0)"""


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join stored predictions to true labels, which are null if not yet known."""
    labelled_df = _read_labelled_scores(spark, data_dir, "prediction", how="left")
    is_correct = (F.col("prediction") == F.col(LABEL)).alias("is_correct")
    return labelled_df.select(*CASE, "model_name", "prediction", LABEL, is_correct)


ATTACH_LABELS_SQL = f"""
SELECT run_id, passenger_id, model_name, prediction::INT AS prediction, survived,
       prediction = survived AS is_correct
FROM {DISTINCT_SCORES} LEFT JOIN {LABELS} USING (passenger_id)
"""


def positive_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each member's positive rate per run is near the training rate; needs no outcomes."""
    training_rate = metrics.positive_rate(read_table(spark, data_dir, TRAIN), LABEL)
    scores_df = voting.distinct_scores(read_scores(spark, data_dir), CASE, "prediction")
    return metrics.positive_rate_check(
        scores_df, _RUN_MEMBER_KEYS, "prediction", training_rate, RATE_TOLERANCE
    )


POSITIVE_RATE_CHECK_SQL = f"""
SELECT *, abs(positive_rate - training_rate) <= 0.2 + 1e-12 AS is_plausible
FROM (
    SELECT run_id, model_name, count(*) AS n, avg(prediction) AS positive_rate,
           (SELECT avg(survived) FROM passengers_train) AS training_rate
    FROM {DISTINCT_SCORES} GROUP BY run_id, model_name
)
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per run and member."""
    labelled_df = _read_labelled_scores(spark, data_dir, "prediction")
    return metrics.classification_metrics(
        labelled_df, _RUN_MEMBER_KEYS, "prediction", LABEL
    )


CLASSIFICATION_METRICS_SQL = f"""
SELECT run_id, model_name,
       count(*) FILTER (prediction = 1 AND survived = 1) AS tp,
       count(*) FILTER (prediction = 1 AND survived = 0) AS fp,
       count(*) FILTER (prediction = 0 AND survived = 1) AS fn,
       count(*) FILTER (prediction = 0 AND survived = 0) AS tn,
       (tp + tn) / count(*) AS accuracy,
       if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
       if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score
FROM {LABELLED_SCORES} GROUP BY run_id, model_name
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and member."""
    labelled_df = _read_labelled_scores(spark, data_dir, "p_positive")
    return metrics.roc_auc(labelled_df, _RUN_MEMBER_KEYS, "p_positive", LABEL)


ROC_AUC_SQL = f"""
SELECT run_id, model_name, count(*) FILTER (survived = 1) AS n_positive,
       count(*) FILTER (survived = 0) AS n_negative, {_AUC} AS auc
FROM {_mid_ranks_sql(LABELLED_SCORES, "run_id, model_name")} GROUP BY run_id, model_name
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's full ROC curve over all runs, for choosing a decision threshold."""
    labelled_df = _read_labelled_scores(spark, data_dir, "p_positive")
    return metrics.roc_curve(labelled_df, ["model_name"], "p_positive", LABEL)


ROC_CURVE_SQL = f"""
SELECT DISTINCT model_name, score AS threshold,
       (sum(survived) OVER above)::BIGINT AS tp, (sum(1 - survived) OVER above)::BIGINT AS fp,
       tp / nullif(sum(survived) OVER (PARTITION BY model_name), 0) AS tpr,
       fp / nullif(sum(1 - survived) OVER (PARTITION BY model_name), 0) AS fpr
FROM {LABELLED_SCORES} WINDOW above AS (PARTITION BY model_name ORDER BY score DESC)
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each member's ROC AUC over all runs, to within AUC_TOLERANCE."""
    labelled_df = _read_labelled_scores(spark, data_dir, "p_positive")
    return metrics.approx_roc_auc(
        labelled_df, ["model_name"], "p_positive", LABEL, AUC_TOLERANCE
    )


def ensemble_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member with hard and soft voting on accuracy, F1 and ROC AUC."""
    scorecard_df = voting.scorecard(
        read_scores(spark, data_dir), _read_labels(spark, data_dir), CASE, LABEL
    )
    return scorecard_df.select(
        "voter", F.col("n_rows").alias("n"), "accuracy", "f1_score", "auc"
    )


ENSEMBLE_SCORECARD_SQL = f"""
WITH cases AS (
    SELECT survived, avg(prediction) AS hard, round(avg(score), 9) AS soft
    FROM {LABELLED_SCORES} GROUP BY run_id, passenger_id, survived
), voters AS (
    SELECT 'member:' || model_name AS voter, survived, score, prediction FROM {LABELLED_SCORES}
    UNION ALL SELECT 'hard_vote', survived, hard, (hard >= 0.5)::INT FROM cases
    UNION ALL SELECT 'soft_vote', survived, soft, (soft > 0.5)::INT FROM cases
)
SELECT voter, count(*) AS n, avg((prediction = survived)::INT) AS accuracy,
       coalesce(2 * sum(prediction * survived) / nullif(sum(prediction + survived), 0), 0)
           AS f1_score,
       {_AUC} AS auc
FROM {_mid_ranks_sql("voters", "voter")} GROUP BY voter
"""

_COMPLETE_POINTS = """
fits AS (
    SELECT *, count(DISTINCT fold_no) OVER (PARTITION BY search_id, model_name) AS n_folds
    FROM (SELECT DISTINCT * FROM fold_scores)
), points AS (
    SELECT search_id, model_name, grid_index, min(params) AS params,
           avg(accuracy) AS mean_accuracy, avg(precision_score) AS mean_precision,
           avg(recall_score) AS mean_recall, avg(f1_score) AS mean_f1, avg(auc_score) AS mean_auc,
           bool_or(is_default) AS is_default
    FROM fits GROUP BY search_id, model_name, grid_index HAVING count(accuracy) = max(n_folds)
), best AS (
    SELECT DISTINCT ON (search_id, model_name) * FROM (
        SELECT search_id, model_name, (count(*) OVER grid)::INT AS n_complete,
               * EXCLUDE (search_id, model_name, is_default)
        FROM points WINDOW grid AS (PARTITION BY search_id, model_name)
        QUALIFY max(mean_accuracy) OVER grid - mean_accuracy <= 1e-9
    ) ORDER BY search_id, model_name, grid_index
)"""


def best_params_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters and their five mean metrics per search and classifier."""
    return search_log.best_grid_points(read_table(spark, data_dir, "fold_scores"))


BEST_PARAMS_REPORT_SQL = f"WITH {_COMPLETE_POINTS} SELECT * FROM best"


def tuning_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's best hyperparameters with the defaults, fold by fold."""
    return search_log.tuning_gain(read_table(spark, data_dir, "fold_scores"))


TUNING_GAIN_SQL = f"""
WITH {_COMPLETE_POINTS}, untuned AS (
    SELECT search_id, model_name, min(grid_index) AS grid_index
    FROM points WHERE is_default GROUP BY ALL
)
SELECT search_id, model_name, b.grid_index AS best_index, d.grid_index AS default_index,
       avg(b.accuracy) AS best_accuracy, avg(d.accuracy) AS default_accuracy,
       count(*)::INT AS n_folds, (count(*) FILTER (b.accuracy > d.accuracy))::INT AS n_better,
       (count(*) FILTER (b.accuracy < d.accuracy))::INT AS n_worse
FROM (FROM fits SEMI JOIN best USING (search_id, model_name, grid_index)) AS b
JOIN (FROM fits SEMI JOIN untuned USING (search_id, model_name, grid_index)) AS d
USING (search_id, model_name, fold_no) GROUP BY ALL
"""
