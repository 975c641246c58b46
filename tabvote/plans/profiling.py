"""Exact and approximate profiling of the passenger tables: schema, nulls and distributions."""

from pyspark.sql import DataFrame, SparkSession

from tabvote import passengers
from tabvote.operators import profile, sketches
from tabvote.operators.relational import all_not_null, first_rows, union_with_source
from tabvote.passengers import KEY, LABEL, LABELLED_LAYOUT, UNLABELLED_LAYOUT
from tabvote.plans.names import NORMALIZED_TITLE
from tabvote.sources.tables import TEST, TRAIN, read_passengers, read_table

PREVIEW_ROWS = 100
CATEGORICAL = ("pclass", "sex", "sibsp", "parch", "ticket", "cabin", "embarked")
NOMINAL = ("pclass", "sex", "embarked", "cabin", "ticket")


def unpivot_categories_sql(table: str, features: tuple[str, ...]) -> str:
    """Build a subquery that unpivots features into added ``feature`` and ``category`` columns."""
    selects = (
        f"SELECT *, '{f}' AS feature, {f}::VARCHAR AS category FROM {table}"
        for f in features
    )
    return f"({' UNION ALL '.join(selects)})"


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first rows of the test set, ordered by key."""
    return first_rows(read_table(spark, data_dir, TEST), KEY, PREVIEW_ROWS)


HEAD_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY passenger_id))::INT AS row_no, *
FROM passengers_test QUALIFY row_no <= 100
"""


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, data type and non-null count for the train and test sets."""
    tables = read_passengers(spark, data_dir)
    profiles = {name: profile.column_profile(df) for name, df in tables.items()}
    return union_with_source(profiles, "dataset").drop("n_null")


SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{column.name}' AS column_name, {position} AS column_no,
           '{column.data_type}' AS column_type, count(*) AS n_rows, count({column.name}) AS n_filled
    FROM passengers_{dataset}
    """
    for dataset, layout in (("train", LABELLED_LAYOUT), ("test", UNLABELLED_LAYOUT))
    for position, column in enumerate(layout, start=1)
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column, returning one row per passenger table."""
    tables = read_passengers(spark, data_dir)
    return union_with_source(
        {name: profile.null_counts(df) for name, df in tables.items()}, "dataset"
    )


NULL_COUNTS_SQL = """
SELECT 'train' AS dataset, count(*) - count(COLUMNS(*)) FROM passengers_train
UNION ALL BY NAME
SELECT 'test' AS dataset, count(*) - count(COLUMNS(*)) FROM passengers_test
"""


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training rows with non-null age, fare and port, flagging those with no nulls."""
    train_df = read_table(spark, data_dir, TRAIN)
    required_cols = ["age", "fare", "embarked"]
    is_complete = all_not_null(train_df.columns).alias("fully_complete")
    return train_df.filter(all_not_null(required_cols)).select(
        KEY, LABEL, *required_cols, is_complete
    )


FULLY_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in LABELLED_LAYOUT.names)
COMPLETE_CASES_SQL = f"""
SELECT passenger_id, survived, age, fare, embarked, {FULLY_COMPLETE} AS fully_complete
FROM passengers_train WHERE age IS NOT NULL AND fare IS NOT NULL AND embarked IS NOT NULL
"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and frequency rank of each value in each categorical column."""
    return profile.ranked_counts(read_table(spark, data_dir, TRAIN), CATEGORICAL)


VALUE_COUNTS_SQL = f"""
SELECT feature, category, count(*) AS n,
       CASE WHEN category IS NOT NULL THEN row_number() OVER (
           PARTITION BY feature, category IS NULL ORDER BY count(*) DESC, category
       ) END AS frequency_rank
FROM {unpivot_categories_sql(TRAIN, CATEGORICAL)} GROUP BY feature, category
"""


def top_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each categorical column without ranking all values."""
    return profile.most_frequent(read_table(spark, data_dir, TRAIN), CATEGORICAL)


TOP_FREQUENT_SQL = (
    f"SELECT feature, category, n FROM ({VALUE_COUNTS_SQL}) WHERE frequency_rank = 1"
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cabins and normalized titles, including null."""
    with_title_df = read_table(spark, data_dir, TRAIN).withColumn(
        "title", passengers.normalized_title()
    )
    return profile.distinct_categories(with_title_df, ["cabin", "title"])


DISTINCT_VALUES_SQL = f"""
SELECT 'cabin' AS feature, cabin AS category FROM passengers_train
UNION SELECT 'title', {NORMALIZED_TITLE} FROM passengers_train
"""


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set categories absent from the training set, with their row counts."""
    tables = read_passengers(spark, data_dir)
    return profile.unseen_categories(tables["train"], tables["test"], NOMINAL)


UNSEEN_CATEGORIES_SQL = f"""
SELECT feature, category, count(*) AS n,
       count(*) / (SELECT count(*) FROM passengers_test) AS proportion
FROM {unpivot_categories_sql(TEST, NOMINAL)} AS scoring
ANTI JOIN {unpivot_categories_sql(TRAIN, NOMINAL)} AS training USING (feature, category)
WHERE category IS NOT NULL GROUP BY feature, category
"""


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinalities to distinguish categorical columns from keys and free text."""
    return sketches.estimate_distinct_counts(read_table(spark, data_dir, TRAIN))


def approx_deciles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age and fare deciles per label, with at most 0.1% rank error."""
    train_df = read_table(spark, data_dir, TRAIN)
    quantiles_df = sketches.estimate_quantiles(
        train_df, ["age", "fare"], LABEL, n_parts=10
    )
    return quantiles_df.select(
        "feature", LABEL, quantiles_df.cut_no.alias("decile"), "n", "cut_point"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent tickets, cabins and ports (1% minimum support) with estimated counts."""
    train_df = read_table(spark, data_dir, TRAIN)
    return sketches.estimate_frequent_items(
        train_df, ["ticket", "cabin", "embarked"], share=0.01
    )
