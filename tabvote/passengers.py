"""Schema, CSV headers and derived columns for the passenger table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.functions.numbers import sum_reaches
from tabvote.functions.text import first_character, first_token, rewrite_by_first_rule
from tabvote.sources.layout import CsvColumn, CsvLayout

KEY = "passenger_id"
LABEL = "survived"

LABELLED_LAYOUT = CsvLayout(
    (
        CsvColumn("passenger_id", "PassengerId", "bigint"),
        CsvColumn("survived", "Survived", "int"),
        CsvColumn("pclass", "Pclass", "int"),
        CsvColumn("full_name", "Name", "string"),
        CsvColumn("sex", "Sex", "string"),
        CsvColumn("age", "Age", "double"),
        CsvColumn("sibsp", "SibSp", "int"),
        CsvColumn("parch", "Parch", "int"),
        CsvColumn("ticket", "Ticket", "string", required=False),
        CsvColumn("fare", "Fare", "double"),
        CsvColumn("cabin", "Cabin", "string", required=False),
        CsvColumn("embarked", "Embarked", "string"),
    )
)
UNLABELLED_LAYOUT = LABELLED_LAYOUT.without(LABEL)
SUBMISSION_LAYOUT = LABELLED_LAYOUT.only(KEY, LABEL)

# Titles kept as separate categories, and the rare titles mapped to each of them.
COMMON_TITLES = ("Mr.", "Mrs.", "Miss.", "Master.", "Dr.", "Rev.")
RARE_TITLES = {
    "Mrs.": ("Mme.", "Ms.", "Countess.", "Lady."),
    "Miss.": ("Mlle.",),
    "Mr.": ("Don.", "Major.", "Sir.", "Col.", "Capt."),
}

# Default categories for a missing title or cabin.
NO_RAW_TITLE = "No-Title"
NO_NORMALIZED_TITLE = "No-Title."
NO_CABIN = "No-cabin"


def raw_title() -> Column:
    """Extract the first common title from the raw name."""
    return first_token(F.col("full_name"), COMMON_TITLES, NO_RAW_TITLE)


def normalized_name() -> Column:
    """Return the name with rare titles replaced by common ones."""
    return rewrite_by_first_rule(F.col("full_name"), RARE_TITLES)


def normalized_title() -> Column:
    """Extract the first common title from the normalised name."""
    return first_token(normalized_name(), COMMON_TITLES, NO_NORMALIZED_TITLE)


def accompanied() -> Column:
    """Return 1 if any relative is aboard, otherwise 0; null if either family count is null."""
    return sum_reaches([F.col("sibsp"), F.col("parch")], 1)


def accompanied_or_zero() -> Column:
    """Return the ``accompanied`` flag, defaulting to 0 if either family count is null."""
    return F.coalesce(accompanied(), F.lit(0))


def deck() -> Column:
    """Extract the deck letter, the first character of the cabin number."""
    return first_character(F.col("cabin"), NO_CABIN)


def with_raw_title_and_flag(rows: DataFrame) -> DataFrame:
    """Add the raw ``title`` and nullable ``accompanied`` flag used by the batch job."""
    return rows.withColumns({"accompanied": accompanied(), "title": raw_title()})


def with_normalized_title_and_flag(rows: DataFrame) -> DataFrame:
    """Add the normalised ``title`` and non-null ``accompanied`` flag used by the study and service."""
    return rows.withColumns(
        {"accompanied": accompanied_or_zero(), "title": normalized_title()}
    )
