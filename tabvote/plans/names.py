"""Queries for row-level derived columns: titles and the ``accompanied`` flag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote import passengers
from tabvote.functions.text import contains_any
from tabvote.passengers import KEY
from tabvote.sources.tables import TEST, TRAIN, read_table

_COMMON_TITLE_PATTERN = r"'(Mr|Mrs|Miss|Master|Dr|Rev)\.'"
_MRS_ALIAS_PATTERN = r"'(Mme|Ms|Countess|Lady)\.'"
_MISS_ALIAS_PATTERN = r"'Mlle\.'"
_MR_ALIAS_PATTERN = r"'(Don|Major|Sir|Col|Capt)\.'"

# Row-level SQL expressions shared by the queries here and in the other plan modules.
NORMALIZED_NAME = f"""CASE
    WHEN regexp_matches(full_name, {_MRS_ALIAS_PATTERN}) THEN regexp_replace(full_name, {_MRS_ALIAS_PATTERN}, 'Mrs.', 'g')
    WHEN regexp_matches(full_name, {_MISS_ALIAS_PATTERN}) THEN replace(full_name, 'Mlle.', 'Miss.')
    ELSE regexp_replace(full_name, {_MR_ALIAS_PATTERN}, 'Mr.', 'g') END"""
NORMALIZED_TITLE = f"""CASE WHEN full_name IS NOT NULL
    THEN coalesce(nullif(regexp_extract({NORMALIZED_NAME}, {_COMMON_TITLE_PATTERN}), ''), 'No-Title.') END"""
RAW_TITLE = f"""CASE WHEN full_name IS NOT NULL
    THEN coalesce(nullif(regexp_extract(full_name, {_COMMON_TITLE_PATTERN}), ''), 'No-Title') END"""
ACCOMPANIED = "(sibsp::BIGINT + parch >= 1)::INT"


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name with rare titles normalized, plus its normalized and raw titles."""
    return read_table(spark, data_dir, TRAIN).select(
        KEY,
        passengers.normalized_name().alias("normalized_name"),
        passengers.normalized_title().alias("title"),
        passengers.raw_title().alias("raw_title"),
    )


EXTRACT_TITLES_SQL = f"""
SELECT passenger_id, {NORMALIZED_NAME} AS normalized_name, {NORMALIZED_TITLE} AS title,
       {RAW_TITLE} AS raw_title
FROM passengers_train
"""


def uncommon_title_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names without a common title, which the normalization rules need to cover."""
    has_common_title = contains_any(F.col("full_name"), passengers.COMMON_TITLES)
    return (
        read_table(spark, data_dir, TRAIN)
        .filter(~has_common_title)
        .select(KEY, "full_name")
    )


UNCOMMON_TITLE_NAMES_SQL = f"""
SELECT passenger_id, full_name FROM passengers_train WHERE NOT regexp_matches(full_name, {_COMMON_TITLE_PATTERN})
"""


def accompanied_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag passengers with family aboard, in null-propagating and null-as-zero variants."""
    return read_table(spark, data_dir, TEST).select(
        KEY,
        passengers.accompanied().alias("accompanied"),
        passengers.accompanied_or_zero().alias("accompanied_or_zero"),
    )


ACCOMPANIED_FLAG_SQL = f"""
SELECT passenger_id, {ACCOMPANIED} AS accompanied, coalesce({ACCOMPANIED}, 0) AS accompanied_or_zero
FROM passengers_test
"""
