"""Exact data profiling: column types, null counts and value frequencies."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.operators.ordering import with_row_number
from tabvote.operators.relational import unpivot_categories, column_named


def aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute the aggregates from ``build_aggs`` in a single pass, returning one row per column."""
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(agg_expr.alias(name) for name, agg_expr in build_aggs(column).items()),
        )
        for column in columns
    ]
    return rows.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type, and total, non-null and null row counts."""
    dtypes = dict(rows.dtypes)
    positions = {name: i for i, name in enumerate(dtypes, start=1)}

    def build_aggs(column: str) -> dict[str, Column]:
        return {
            "column_no": F.lit(positions[column]),
            "column_type": F.lit(dtypes[column]),
            "n_rows": F.count("*"),
            "n_filled": F.count(column_named(column)),
        }

    profile_df = aggregate_per_column(rows, list(dtypes), build_aggs)
    return profile_df.withColumn("n_null", F.col("n_rows") - F.col("n_filled"))


def null_counts(rows: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return rows.agg(
        *(F.count_if(column_named(name).isNull()).alias(name) for name in rows.columns)
    )


def category_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return (feature, category, n) for each distinct value of each feature, including null."""
    return (
        unpivot_categories(rows, features)
        .groupBy("feature", "category")
        .agg(F.count("*").alias("n"))
    )


def ranked_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return category counts with a 1-based ``frequency_rank`` within each feature.

    Categories are ranked by descending count, then lexicographically. Null has no rank.
    """
    category = F.col("category")
    order = [category.isNull(), F.desc("n"), category]
    ranked_df = with_row_number(
        category_counts(rows, features), ["feature"], order, "frequency_rank"
    )
    rank = F.when(category.isNotNull(), F.col("frequency_rank"))
    return ranked_df.withColumn("frequency_rank", rank)


def most_frequent(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's non-null mode and its count, breaking ties lexicographically."""
    counts_df = category_counts(rows, features).filter(F.col("category").isNotNull())
    mode = F.min_by(F.struct("category", "n"), F.struct(-F.col("n"), "category"))
    return (
        counts_df.groupBy("feature").agg(mode.alias("top")).select("feature", "top.*")
    )


def distinct_categories(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the distinct (feature, category) pairs, including null categories."""
    return unpivot_categories(rows, features).distinct()


def unseen_categories(
    train_df: DataFrame, scoring_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return categories unseen in training, with their count and proportion of scoring rows."""
    combined_df = unpivot_categories(
        scoring_df.withColumn("weight", F.lit(1)), features, ["weight"]
    ).unionByName(
        unpivot_categories(
            train_df.withColumn("weight", F.lit(0)), features, ["weight"]
        )
    )
    n_scoring = scoring_df.agg(F.count("*")).scalar()
    return (
        combined_df.filter(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(F.sum("weight").alias("n"), F.count("*").alias("n_both"))
        .filter(F.col("n") == F.col("n_both"))
        .select(
            "feature", "category", "n", (F.col("n") / n_scoring).alias("proportion")
        )
    )
