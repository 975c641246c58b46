"""Strict parsing and validation of CSV lines.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Each upload
has its own header and must be rejected if its quoting is malformed, so lines are split by regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabvote.functions.numbers import finite_or_null

# Possessive quantifiers keep matching linear in time and constant in stack depth.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|{_UNQUOTED_TEXT})'
_VALID_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_TEXT_AFTER_COMMA = f',"?+((?<="){_QUOTED_TEXT}|{_UNQUOTED_TEXT})'

_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
NOT_A_NUMBER = "NaN"

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")


def split_fields(line: Column) -> Column:
    """Split a line into fields without enclosing quotes, or return null for malformed quoting."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_TEXT_AFTER_COMMA), 1
    )
    return F.when(line.rlike(_VALID_LINE), fields)


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in the field."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def is_missing(field: Column, data_type: str) -> Column:
    """Check whether the field is empty, or is NaN in a double column."""
    return field.isin("", NOT_A_NUMBER) if data_type == "double" else field == ""


def parse_field(field: Column, data_type: str) -> Column:
    """Parse the field as ``data_type`` without trimming; return null if missing or invalid."""
    if data_type == "string":
        return F.when(field != "", unescape(field))
    if data_type == "double":
        return F.when(field.rlike(_DECIMAL), finite_or_null(field.try_cast("double")))
    return F.when(field.rlike(_INTEGER), field.try_cast(data_type))


def narrowest_type(field: Column) -> Column:
    """Return the index in WIDENING_TYPES of the narrowest type that fits the field.

    Numbers that overflow every integer type are inferred as double, regardless of magnitude.
    """
    type_index = WIDENING_TYPES.index
    return (
        F.when(~field.rlike(_DECIMAL), type_index("string"))
        .when(field.contains("."), type_index("double"))
        .when(field.try_cast("int").isNotNull(), type_index("int"))
        .when(field.try_cast("bigint").isNotNull(), type_index("bigint"))
        .otherwise(type_index("double"))
    )
