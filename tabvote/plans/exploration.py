"""Exploratory queries on how survival varies with each feature."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote import passengers
from tabvote.features.impute import MeanImputer, ModeImputer
from tabvote.features.steps import JointLearner
from tabvote.functions.numbers import range_label
from tabvote.jobs import explore
from tabvote.operators.relational import union_with_source
from tabvote.passengers import LABEL
from tabvote.plans.names import NORMALIZED_TITLE
from tabvote.plans.profiling import FULLY_COMPLETE, unpivot_categories_sql
from tabvote.session import new_work_dir
from tabvote.sources.tables import TRAIN, read_table

# Bin edges for the age bands.
AGE_EDGES = (8, 16, 45, 50, 60)


def _survival_aggregates() -> list[Column]:
    return [F.count("*").alias("n"), F.avg(LABEL).alias("survival_rate")]


def survival_by_title_and_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute port and fare, then compute survival rate and mean fare by normalised title and port."""
    train_df = read_table(spark, data_dir, TRAIN)
    imputer_model = JointLearner(
        [ModeImputer(["embarked"]), MeanImputer(["fare"])]
    ).fit(train_df)
    return (
        imputer_model.transform(train_df)
        .groupBy(passengers.normalized_title().alias("title"), "embarked")
        .agg(*_survival_aggregates(), F.avg("fare").alias("mean_fare"))
    )


SURVIVAL_BY_TITLE_AND_PORT_SQL = f"""
WITH filled AS (
    SELECT survived, {NORMALIZED_TITLE} AS title, coalesce(fare, avg(fare) OVER ()) AS fare,
           coalesce(embarked, (
               SELECT embarked FROM passengers_train WHERE embarked IS NOT NULL
               GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1
           )) AS embarked
    FROM passengers_train
)
SELECT title, embarked, count(*) AS n, avg(survived) AS survival_rate, avg(fare) AS mean_fare
FROM filled GROUP BY title, embarked
"""


def survival_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rate by age band, sex and class, to compare women and children with others."""
    age_band = range_label(F.col("age"), AGE_EDGES).alias("age_band")
    return (
        read_table(spark, data_dir, TRAIN)
        .groupBy(age_band, "sex", "pclass")
        .agg(*_survival_aggregates())
    )


SURVIVAL_BY_AGE_BAND_SQL = """
SELECT CASE WHEN age < 8 THEN 'under 8' WHEN age < 16 THEN '8-16' WHEN age < 45 THEN '16-45'
            WHEN age < 50 THEN '45-50' WHEN age < 60 THEN '50-60' WHEN age >= 60 THEN '60 and over'
            ELSE 'unknown' END AS age_band,
       sex, pclass, count(*) AS n, avg(survived) AS survival_rate
FROM passengers_train GROUP BY ALL
"""


def category_share_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of passengers by category and label for each discrete feature."""
    return explore.category_shares(read_table(spark, data_dir, TRAIN))


CATEGORY_SHARE_BY_LABEL_SQL = f"""
SELECT feature, category, survived, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY feature) AS proportion
FROM {unpivot_categories_sql(TRAIN, explore.DISCRETE_FEATURES)}
WHERE category IS NOT NULL GROUP BY feature, category, survived
"""


def histogram_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age histogram by label, using the same equal-width bins for both labels."""
    return explore.age_histogram(read_table(spark, data_dir, TRAIN))


HISTOGRAM_BY_LABEL_SQL = """
WITH known AS (
    SELECT survived, age, min(age) OVER () AS lo, max(age) OVER () AS hi, count(*) OVER () AS m,
           ceil(log2(m)) + 1 AS k
    FROM passengers_train WHERE age IS NOT NULL
), binned AS (
    SELECT *, if(hi = lo, 1, least(floor(k * (age - lo) / (hi - lo)) + 1, k))::INT AS bin_no
    FROM known
)
SELECT bin_no, survived, lo + (bin_no - 1) * (hi - lo) / k AS bin_low,
       lo + bin_no * (hi - lo) / k AS bin_high, count(*) AS n, count(*) / m AS proportion
FROM binned GROUP BY bin_no, survived, lo, hi, k, m
"""


def faceted_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers by class and label, per port and per fare bin (excluding outlier fares)."""
    return explore.ports_and_fares_by_class(read_table(spark, data_dir, TRAIN))


FACETED_HISTOGRAM_SQL = """
WITH fares AS (
    SELECT pclass, survived, fare, min(fare) OVER facet AS lo, max(fare) OVER facet AS hi,
           ceil(log2(count(*) OVER facet)) + 1 AS k
    FROM passengers_train WHERE pclass IN (1, 2, 3) AND fare < 300
    WINDOW facet AS (PARTITION BY pclass)
)
SELECT pclass, 'fare' AS feature,
       if(hi = lo, 1, least(floor(k * (fare - lo) / (hi - lo)) + 1, k))::INT::VARCHAR AS category,
       survived, count(*) AS n, lo AS range_low, hi AS range_high
FROM fares GROUP BY ALL
UNION ALL
SELECT pclass, 'embarked', embarked, survived, count(*), NULL, NULL
FROM passengers_train WHERE pclass IN (1, 2, 3) AND embarked IS NOT NULL GROUP BY ALL
"""


def deck_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers by cabin deck and label."""
    return explore.decks(read_table(spark, data_dir, TRAIN))


DECK_BY_LABEL_SQL = """
SELECT coalesce(substring(cabin, 1, 1), 'No-cabin') AS deck, survived, count(*) AS n
FROM passengers_train GROUP BY ALL
"""


def title_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers with no missing values by normalised title and label."""
    return explore.titles(read_table(spark, data_dir, TRAIN))


TITLE_BY_LABEL_SQL = f"""
SELECT {NORMALIZED_TITLE} AS title, survived, count(*) AS n
FROM passengers_train WHERE {FULLY_COMPLETE} GROUP BY ALL
"""


def explore_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploration report, read it back and return one row per chart bar."""
    path = new_work_dir(spark, "report")
    explore.write_report(read_table(spark, data_dir, TRAIN), path)
    report = explore.read_report(spark, path)
    no_facet = F.lit("all")
    feature = F.col("feature")
    category = F.col("category")
    axes = {
        "category_share_by_label": (no_facet, feature, category),
        "histogram_by_label": (no_facet, F.lit("age"), F.col("bin_no")),
        "faceted_histogram": (F.col("pclass"), feature, category),
        "deck_by_label": (no_facet, F.lit("deck"), F.col("deck")),
        "title_by_label": (no_facet, F.lit("title"), F.col("title")),
    }

    def get_chart_data(chart: str) -> DataFrame:
        chart_df = report[chart].select(
            *(axis.cast("string") for axis in axes[chart]), LABEL, "n"
        )
        return chart_df.toDF("facet", "feature", "category", LABEL, "n")

    return union_with_source({chart: get_chart_data(chart) for chart in axes}, "chart")


EXPLORE_REPORT_SQL = f"""
SELECT 'category_share_by_label' AS chart, 'all' AS facet, feature, category, survived, n
FROM ({CATEGORY_SHARE_BY_LABEL_SQL})
UNION ALL SELECT 'histogram_by_label', 'all', 'age', bin_no::VARCHAR, survived, n
FROM ({HISTOGRAM_BY_LABEL_SQL})
UNION ALL SELECT 'faceted_histogram', pclass::VARCHAR, feature, category, survived, n
FROM ({FACETED_HISTOGRAM_SQL})
UNION ALL SELECT 'deck_by_label', 'all', 'deck', deck, survived, n FROM ({DECK_BY_LABEL_SQL})
UNION ALL SELECT 'title_by_label', 'all', 'title', title, survived, n FROM ({TITLE_BY_LABEL_SQL})
"""
