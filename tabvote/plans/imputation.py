"""Queries that impute missing values using imputers fitted on the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote import passengers, presets
from tabvote.features.fill_errors import cross_validate_imputers
from tabvote.features.impute import (
    GroupMeanImputer,
    MeanImputer,
    ModeImputer,
    RegressionImputer,
)
from tabvote.features.iterative import IterativeImputer
from tabvote.functions.numbers import total
from tabvote.operators.relational import union_with_source
from tabvote.passengers import KEY, LABEL
from tabvote.sources.tables import TRAIN, read_passengers, read_table


def mode_sql(table: str, column: str) -> str:
    """Build a scalar subquery for a column's non-null mode. Ties go to the smallest value."""
    return f"""(SELECT {column} FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


def _fill_scoring_table(
    spark: SparkSession, data_dir: str, imputer: ModeImputer | MeanImputer
) -> DataFrame:
    tables = read_passengers(spark, data_dir)
    n_null = total(F.col(column).isNull().cast("int") for column in imputer.columns)
    test_df = tables["test"].select(KEY, *imputer.columns, n_null.alias("n_filled"))
    return imputer.fit(tables["train"]).transform(test_df)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ``embarked`` and ``fare`` in the test set with the training modes."""
    return _fill_scoring_table(spark, data_dir, ModeImputer(["embarked", "fare"]))


IMPUTE_MODE_SQL = f"""
SELECT passenger_id, coalesce(embarked, {mode_sql(TRAIN, "embarked")}) AS embarked,
       coalesce(fare, {mode_sql(TRAIN, "fare")}) AS fare,
       (embarked IS NULL)::INT + (fare IS NULL)::INT AS n_filled
FROM passengers_test
"""


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ``fare``, ``sibsp`` and ``parch`` in the test set with the training means."""
    return _fill_scoring_table(spark, data_dir, MeanImputer(["fare", "sibsp", "parch"]))


IMPUTE_MEAN_SQL = """
SELECT passenger_id, coalesce(fare, (SELECT avg(fare) FROM passengers_train)) AS fare,
       coalesce(sibsp, (SELECT avg(sibsp) FROM passengers_train)) AS sibsp,
       coalesce(parch, (SELECT avg(parch) FROM passengers_train)) AS parch,
       (fare IS NULL)::INT + (sibsp IS NULL)::INT + (parch IS NULL)::INT AS n_filled
FROM passengers_test
"""


def impute_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute ``age`` in the test set by ridge regression on passenger class and sex."""
    tables = read_passengers(spark, data_dir)
    test_df = tables["test"].withColumn("was_missing", F.col("age").isNull())
    imputed_df = presets.AGE_REGRESSION.fit(tables["train"]).transform(test_df)
    return imputed_df.select(KEY, "age", "was_missing")


def impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively impute train and test numeric columns from each other, class and sex."""
    target_cols = ["parch", "sibsp", "fare", "age"]
    predictors = {
        "is_first_class": F.col("pclass") == 1,
        "is_second_class": F.col("pclass") == 2,
        "is_female": F.col("sex") == "female",
    }
    tables = read_passengers(spark, data_dir)
    model = IterativeImputer(target_cols, list(predictors)).fit(
        tables["train"].withColumns(predictors)
    )
    combined_df = union_with_source(tables, "dataset").withColumns(predictors)
    return model.transform(combined_df).select("dataset", KEY, *target_cols)


def compare_age_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross-validated errors of the mean, regression and per-title mean age imputers."""
    folds = presets.STUDY_FOLDS
    train_df = folds.assign(read_table(spark, data_dir, TRAIN), KEY, LABEL)
    imputers = {
        "mean": RegressionImputer("age", factors=[]),
        "regression": presets.AGE_REGRESSION,
        "title_mean": GroupMeanImputer("age", "title"),
    }
    with_title_df = train_df.withColumn("title", passengers.normalized_title())
    return cross_validate_imputers(with_title_df, "age", imputers, folds.n_folds)
