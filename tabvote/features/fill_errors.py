"""Evaluate imputation methods by their error on held-out observed values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.features.impute import (
    GroupMeanImputer,
    RegressionImputer,
    all_null_column_error,
)
from tabvote.features.steps import JointLearner
from tabvote.features.summary import summarize_by_fold
from tabvote.operators.folds import FOLD
from tabvote.operators.profile import aggregate_per_column
from tabvote.operators.relational import union_all
from tabvote.session import stage_to_parquet


def cross_validate_imputers(
    df: DataFrame,
    column: str,
    imputers: Mapping[str, GroupMeanImputer | RegressionImputer],
    n_folds: int,
) -> DataFrame:
    """Return (fill_method, n, rmse, mae) for each imputer, pooled across folds.

    ``df`` must already have folds assigned. Each non-null value is predicted by imputers fitted on
    the other folds. A regression with no factors is equivalent to mean imputation.
    """
    required_stats = JointLearner(list(imputers.values())).needs()
    df = stage_to_parquet(
        df.select(FOLD, *required_stats.columns), "folds", partition_by=[FOLD]
    )
    _, train_summaries = summarize_by_fold(df, required_stats, n_folds)
    if not train_summaries:
        raise all_null_column_error(column)

    def compute_fold_errors(fold: int) -> DataFrame:
        holdout_df = observed_df.filter(F.col(FOLD) == fold)
        for name, imputer in imputers.items():
            masked_df = holdout_df.withColumn(column, F.lit(None).cast("double"))
            imputed_df = imputer.learn(train_summaries[fold]).transform(masked_df)
            holdout_df = imputed_df.withColumn(name, F.col(column) - F.col("_known"))
        return holdout_df.select(*imputers)

    def build_metrics(name: str) -> dict[str, Column]:
        rmse = F.sqrt(F.avg(F.col(name) * F.col(name)))
        return {"n": F.count(name), "rmse": rmse, "mae": F.avg(F.abs(name))}

    observed_df = df.filter(F.col(column).isNotNull()).withColumn(
        "_known", F.col(column)
    )
    metrics_df = aggregate_per_column(
        union_all(map(compute_fold_errors, train_summaries)),
        list(imputers),
        build_metrics,
    )
    return metrics_df.withColumnRenamed("column_name", "fill_method")
