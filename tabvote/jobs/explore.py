"""Exploratory analysis job: build the data profile and chart tables used for feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote import passengers
from tabvote.concurrency import map_concurrently
from tabvote.operators import charts
from tabvote.operators.profile import column_profile
from tabvote.operators.relational import all_not_null, union_with_source
from tabvote.passengers import LABEL
from tabvote.sources.store import StoredReport

# Features, travel classes and exclusive upper fare limit used in the charts.
DISCRETE_FEATURES = ("pclass", "sex", "sibsp", "parch", "embarked")
TRAVEL_CLASSES = (1, 2, 3)
FARE_LIMIT = 300


def category_shares(train: DataFrame) -> DataFrame:
    """Compute the proportion of passengers by value and label for each discrete feature."""
    return charts.category_shares(train, DISCRETE_FEATURES, LABEL)


def age_histogram(train: DataFrame) -> DataFrame:
    """Build an equal-width histogram of non-null ages by label."""
    bins_df = charts.histogram(train, "age", LABEL)
    return bins_df.select("bin_no", LABEL, "bin_low", "bin_high", "n", "proportion")


def ports_and_fares_by_class(train: DataFrame) -> DataFrame:
    """Count passengers by class and label, per port and per fare bin below ``FARE_LIMIT``."""
    with_port_df = train.filter(
        F.col("pclass").isin(*TRAVEL_CLASSES) & F.col("embarked").isNotNull()
    )
    port_counts_df = charts.count_by(with_port_df, "pclass", "embarked", LABEL)
    below_limit_df = train.filter(F.col("fare") < FARE_LIMIT)
    fare_bins_df = charts.faceted_histogram(
        below_limit_df, "fare", LABEL, "pclass", TRAVEL_CLASSES
    )
    counts_by_feature = {
        "embarked": port_counts_df.withColumnRenamed("embarked", "category"),
        "fare": fare_bins_df.withColumn("category", F.col("bin_no").cast("string")),
    }
    return union_with_source(counts_by_feature, "feature").select(
        "pclass", "feature", "category", LABEL, "n", "range_low", "range_high"
    )


def decks(train: DataFrame) -> DataFrame:
    """Count passengers by cabin deck and label."""
    return charts.count_by(train.withColumn("deck", passengers.deck()), "deck", LABEL)


def titles(train: DataFrame) -> DataFrame:
    """Count passengers by normalised title and label, excluding rows with any null."""
    complete_df = train.filter(all_not_null(train.columns))
    with_title_df = complete_df.withColumn("title", passengers.normalized_title())
    return charts.count_by(with_title_df, "title", LABEL)


REPORT_TABLES = {
    "profile": column_profile,
    "category_share_by_label": category_shares,
    "histogram_by_label": age_histogram,
    "faceted_histogram": ports_and_fares_by_class,
    "deck_by_label": decks,
    "title_by_label": titles,
}


def write_report(train: DataFrame, report_path: str) -> None:
    """Write the profile and one table per chart, atomically replacing the previous report."""
    spark = train.sparkSession
    tables = map_concurrently(
        spark, lambda make_table: make_table(train), REPORT_TABLES.values()
    )
    StoredReport(spark, report_path).replace(dict(zip(REPORT_TABLES, tables)))


def read_report(spark: SparkSession, report_path: str) -> dict[str, DataFrame]:
    """Read the latest report's tables, keyed by name."""
    tables = StoredReport(spark, report_path).read()
    return {name: tables[name] for name in REPORT_TABLES}
