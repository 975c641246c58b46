"""Index categorical columns of any cardinality.

Spark's StringIndexer collects every distinct value to the driver. Here the index is a distributed
lookup table, and only low-cardinality columns are inlined into the query plan.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabvote.features.steps import Step
from tabvote.functions.categories import category_index
from tabvote.operators.joins import Lookup
from tabvote.operators.ordering import with_row_number
from tabvote.operators.profile import category_counts
from tabvote.operators.relational import column_named, union_with_source
from tabvote.session import materialize


def index_by_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a (feature, category, number) lookup table of non-null values cast to string.

    Indices start at 0 and are ordered by descending count, then by string value.
    """
    counts_df = category_counts(df, columns).filter(F.col("category").isNotNull())
    return _to_zero_based_index(
        with_row_number(counts_df, ["feature"], [F.desc("n"), "category"], "rank")
    )


def index_by_value(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a (feature, category, number) lookup table of non-null values cast to string.

    Indices start at 0 and follow the sort order of each column's original data type.
    """

    def rank_values(column: str) -> DataFrame:
        distinct_df = df.select(F.col(column).alias("value")).dropna().distinct()
        ranked_df = with_row_number(distinct_df, [], ["value"], "rank")
        return ranked_df.select(F.col("value").cast("string").alias("category"), "rank")

    return _to_zero_based_index(
        union_with_source(
            {column: rank_values(column) for column in columns}, "feature"
        )
    )


def _to_zero_based_index(ranked_df: DataFrame) -> DataFrame:
    return materialize(
        ranked_df.select("feature", "category", (F.col("rank") - 1).alias("number"))
    )


def count_categories(index_df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the number of indexed categories for each column."""
    return dict.fromkeys(columns, 0) | dict(
        index_df.groupBy("feature").count().collect()
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, defaults: Mapping[str, float], suffix: str
) -> DataFrame:
    """For each column, add ``<column>_<suffix>``: its lookup value, or the default if unmatched.

    ``lookup_df`` has the columns feature, category and number.
    """
    joined_df = df
    for column, default in defaults.items():
        join_key = {"_category": F.col(column).cast("string")}
        column_lookup_df = lookup_df.filter(F.col("feature") == column).select(
            F.col("category").alias("_category"), F.col("number").alias("_number")
        )
        joined_df = (
            Lookup.probe(df.withColumns(join_key), ["_category"])
            .join(joined_df.withColumns(join_key), column_lookup_df, "left")
            .withColumn(f"{column}_{suffix}", F.coalesce("_number", F.lit(default)))
            .drop("_category", "_number")
        )
    return joined_df


@dataclass(eq=False)
class FrequencyIndexerModel(Step):
    """Adds ``<column>_index``. Null and unseen values get an index equal to the category count."""

    sizes: dict[str, int]
    inlined: dict[str, list[str]]
    numbering: DataFrame

    def _transform(self, df: DataFrame) -> DataFrame:
        join_defaults = {
            column: n for column, n in self.sizes.items() if column not in self.inlined
        }
        inlined_exprs = {
            f"{column}_index": category_index(
                F.col(column).cast("string"), StringType(), categories
            )
            for column, categories in self.inlined.items()
        }
        indexed_df = join_lookup(
            df, self.numbering, join_defaults, "index"
        ).withColumns(inlined_exprs)
        index_columns = (
            F.col(f"{column}_index").cast("bigint") for column in self.sizes
        )
        return indexed_df.select(*map(column_named, df.columns), *index_columns)


@dataclass(eq=False)
class FrequencyIndexer(Estimator):
    """Indexes each column's non-null values from 0 by descending count, then by string value."""

    columns: Sequence[str]
    max_inlined: int = 64

    def __post_init__(self):
        super().__init__()

    def _fit(self, df: DataFrame) -> FrequencyIndexerModel:
        index_df = index_by_frequency(df, self.columns)
        sizes = count_categories(index_df, self.columns)
        inlined = {
            column: [] for column, size in sizes.items() if size <= self.max_inlined
        }
        inlined_rows = index_df.filter(F.col("feature").isin(list(inlined))).collect()
        for row in sorted(inlined_rows, key=lambda row: row.number):
            inlined[row.feature].append(row.category)
        return FrequencyIndexerModel(sizes, inlined, index_df)
