"""Reports on a grid search log with one row per search, model, grid point and fold.

A grid is identified by its search and model. A grid point is complete if it has an accuracy for
every fold in its grid; only complete points are compared. Duplicate rows are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.operators.joins import Lookup
from tabvote.session import materialize

GRID = ["search_id", "model_name"]
TIE_TOLERANCE = 1e-9

_MEAN_METRICS = {
    "mean_accuracy": "accuracy",
    "mean_precision": "precision_score",
    "mean_recall": "recall_score",
    "mean_f1": "f1_score",
    "mean_auc": "auc_score",
}


def _complete_grid_points(
    log_df: DataFrame, points_df: DataFrame, grid_lookup: Lookup
) -> DataFrame:
    """Return complete points with their grid's ``n_folds``, flagging those tied for top accuracy."""
    points_df = materialize(points_df)
    fold_counts_df = log_df.groupBy(*GRID).agg(
        F.count_distinct("fold_no").alias("n_folds")
    )
    # If a grid has complete points, they are the ones with the most scored folds.
    top_scores_df = points_df.groupBy(*GRID).agg(
        F.max(F.struct("n_scored", "mean_accuracy")).alias("top")
    )
    accuracy_gap = F.col("top.mean_accuracy") - F.col("mean_accuracy")
    return (
        grid_lookup.join(points_df, fold_counts_df.join(top_scores_df, GRID))
        .filter(F.col("n_scored") == F.col("n_folds"))
        .withColumn("is_leader", accuracy_gap <= TIE_TOLERANCE)
    )


def best_grid_points(log_df: DataFrame) -> DataFrame:
    """Return each grid's most accurate point and its mean metrics. Ties go to the lowest index."""
    points_df = (
        log_df.select(*GRID, "grid_index", "fold_no", "params", *_MEAN_METRICS.values())
        .distinct()
        .groupBy(*GRID, "grid_index")
        .agg(
            F.count("accuracy").alias("n_scored"),
            F.min("params").alias("params"),
            *(
                F.avg(metric).alias(mean_col)
                for mean_col, metric in _MEAN_METRICS.items()
            ),
        )
    )
    best_point = F.min(
        F.when(F.col("is_leader"), F.struct("grid_index", "params", *_MEAN_METRICS))
    )
    return (
        _complete_grid_points(log_df, points_df, Lookup.probe(log_df, GRID))
        .groupBy(*GRID)
        .agg(F.count("*").cast("int").alias("n_complete"), best_point.alias("best"))
        .select(*GRID, "n_complete", "best.*")
    )


def tuning_gain(log_df: DataFrame) -> DataFrame:
    """Compare each grid's best and default points by mean accuracy and per-fold wins and losses."""
    grid_lookup = Lookup.probe(log_df, GRID)
    fits_df = log_df.select(*GRID, "grid_index", "fold_no", "is_default", "accuracy")
    points_df = (
        fits_df.distinct()
        .groupBy(*GRID, "grid_index")
        .agg(
            F.count("accuracy").alias("n_scored"),
            F.avg("accuracy").alias("mean_accuracy"),
            F.bool_or("is_default").alias("is_default"),
        )
    )
    grid_index = F.col("grid_index")
    best_and_default_df = (
        _complete_grid_points(log_df, points_df, grid_lookup)
        .groupBy(*GRID)
        .agg(
            F.min(F.when(F.col("is_leader"), grid_index)).alias("best_index"),
            F.min(F.when(F.col("is_default"), grid_index)).alias("default_index"),
        )
        .filter(F.col("default_index").isNotNull())
    )
    is_best = grid_index == F.col("best_index")
    is_default = grid_index == F.col("default_index")
    fold_accuracy_df = (
        grid_lookup.join(fits_df, materialize(best_and_default_df))
        .filter(is_best | is_default)
        .groupBy(*best_and_default_df.columns, "fold_no")
        .agg(
            F.max(F.when(is_best, F.col("accuracy"))).alias("best"),
            F.max(F.when(is_default, F.col("accuracy"))).alias("untuned"),
        )
    )
    return fold_accuracy_df.groupBy(*best_and_default_df.columns).agg(
        F.avg("best").alias("best_accuracy"),
        F.avg("untuned").alias("default_accuracy"),
        F.count("*").cast("int").alias("n_folds"),
        F.count_if(F.col("best") > F.col("untuned")).cast("int").alias("n_better"),
        F.count_if(F.col("best") < F.col("untuned")).cast("int").alias("n_worse"),
    )
