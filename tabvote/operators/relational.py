"""DataFrame reshaping helpers shared across jobs."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COPIES_PER_BLOCK = 10_000


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and other special characters."""
    return F.col("`{}`".format(name.replace("`", "``")))


def select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the listed columns, skipping any that are missing, such as an optional label."""
    return df.select(*(column for column in columns if column in df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union named DataFrames, adding each row's source name as the first column."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def unpivot_categories(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into (*id_cols, feature, category) rows, casting values to string."""
    string_df = df.select(
        *id_cols, *(F.col(name).cast("string").alias(name) for name in features)
    )
    return string_df.unpivot(list(id_cols), list(features), "feature", "category")


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down."""
    return reduce(
        operator.and_, (column_named(column).isNotNull() for column in columns)
    )


def first_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the first n rows by key, numbered in ``row_no``. Each task keeps only its top n."""
    row_no = F.row_number().over(Window.orderBy(key))
    return df.orderBy(key).limit(n).select(row_no.alias("row_no"), "*")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, partially aggregating before the shuffle."""
    value_cols = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*df.columns)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the positive count in ``count_col``, then drop that column.

    Very large counts are split into blocks and repartitioned before exploding to avoid skew.
    """
    count = F.col(count_col)
    block_start = F.col("block_start")
    block_starts = F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_BLOCK))
    blocks_df = (
        df.filter(count > _COPIES_PER_BLOCK)
        .withColumn("block_start", F.explode(block_starts))
        .repartition(*df.columns, block_start)
        .withColumn(count_col, F.least(count - block_start, F.lit(_COPIES_PER_BLOCK)))
        .drop("block_start")
    )
    bounded_df = df.filter(count <= _COPIES_PER_BLOCK).unionByName(blocks_df)
    exploded_df = bounded_df.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), count))
    )
    return exploded_df.drop(count_col, "copy_no")
