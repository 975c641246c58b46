import csv
import itertools
import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabvote import passengers
from tabvote.functions import categories, csv_fields, numbers, text, votes
from tabvote.sources.tables import report_table


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against ``(*inputs, expected)`` cases."""

    def assert_expression(expression, schema, cases):
        df = report_table(spark, [case[:-1] for case in cases], schema)
        assert [row[0] for row in df.select(expression).collect()] == [
            c[-1] for c in cases
        ]

    return assert_expression


def test_extracts_raw_and_normalized_titles(check):
    titles = F.array(passengers.raw_title(), passengers.normalized_title())
    cases = [
        ("Doe, Mrs. Ann (Mr. Bob)", ["Mrs.", "Mrs."]),
        ("Doe, Col. Sam", ["No-Title", "Mr."]),
        ("Doe, Dona. Ana", ["No-Title", "No-Title."]),
        ("Doe, Mlle. Eve, Dr.", ["Dr.", "Miss."]),
        ("Doe, MR. X, Mr Y", ["No-Title", "No-Title."]),
        ("x" * 100_000 + "\nRev.", ["Rev.", "Rev."]),
        ("", ["No-Title", "No-Title."]),
        (None, [None, None]),
    ]
    check(titles, "full_name string", cases)


def test_name_normalization_applies_only_first_matching_rule(check):
    cases = [
        ("Col. and Lady. and Ms.", "Col. and Mrs. and Mrs."),
        ("Sir.Sir.", "Mr.Mr."),
    ]
    check(passengers.normalized_name(), "full_name string", cases)


def test_tokens_and_replacements_are_literal(check):
    rewritten = text.rewrite_by_first_rule(F.col("t"), {r"$1\n": ["(a+)", "b c"]})
    check(rewritten, "t string", [("(a+) aa b c", r"$1\n aa $1\n")])


def test_accompanied_flags(check):
    flags = F.array(passengers.accompanied(), passengers.accompanied_or_zero())
    cases = [
        (0, 0, [0, 0]),
        (0, 2, [1, 1]),
        (None, 1, [None, 0]),
        (2**31 - 1, 5, [1, 1]),
    ]
    check(flags, "sibsp int, parch int", cases)


def test_extracts_deck_from_cabin(check):
    cases = [
        ("B57 B59", "B"),
        (" C1", " "),
        ("😀2", "😀"),
        ("", ""),
        (None, "No-cabin"),
    ]
    check(passengers.deck(), "cabin string", cases)


def test_last_bin_includes_upper_bound(check):
    bin_no = numbers.equal_width_bin(F.col("x"), F.lit(0.0), F.col("high"), F.lit(5))
    cases = [(0.0, 10.0, 1), (2.0, 10.0, 2), (10.0, 10.0, 5), (0.0, 0.0, 1)]
    check(bin_no, "x double, high double", cases)


@pytest.mark.parametrize(
    ("n", "bins"), [(1, 1), (2, 2), (8, 4), (9, 5), (2**60 + 1, 62)]
)
def test_sturges_bins(n, bins):
    assert numbers.sturges_bins(n) == bins


def test_range_label_includes_lower_bound(check):
    cases = [(-1.0, "under 8"), (8.0, "8-16"), (16.0, "16 and over"), (None, "unknown")]
    check(numbers.range_label(F.col("x"), [8, 16]), "x double", cases)


def test_finite_or_null(check):
    cases = [
        (1.5, 1.5),
        (math.nan, None),
        (math.inf, None),
        (-math.inf, None),
        (None, None),
    ]
    check(numbers.finite_or_null(F.col("x")), "x double", cases)


def test_tie_predicts_one_by_majority_vote_and_zero_by_probability(check):
    predictions = F.array(
        votes.majority_vote(F.col("n"), F.lit(2)),
        votes.probability_to_class(F.col("p")),
    )
    check(
        predictions,
        "n int, p double",
        [(0, 0.2, [0, 0]), (1, 0.5, [1, 0]), (2, 0.51, [1, 1])],
    )


@pytest.mark.parametrize(
    ("known", "width", "expected"),
    [
        (["c", "a", '"\\'], 4, ["0100", "0010", "0001", "0001"]),
        (["c", "a", '"\\'], 3, ["010", "001", "000", "000"]),
        ([*map(str, range(99)), "a"], 100, ["0" * 99 + "1"] + ["0" * 100] * 3),
        ([], 1, ["1"] * 4),
        ([], 0, [""] * 4),
    ],
)
def test_one_hot_indicators(check, known, width, expected):
    slot = categories.category_index(F.col("v"), StringType(), known)
    cases = list(zip(["a", '"\\', "z", None], expected))
    check(categories.slot_to_bit_string(slot, width), "v string", cases)
    array_cases = [(value, list(map(float, bits))) for value, bits in cases]
    check(categories.indicators(slot, width), "v string", array_cases)


def test_split_fields_matches_csv_module_on_all_short_lines(check):
    csv_re = re.compile(r'("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a,"', repeat=n)
    ]
    lines.append('"' + 'a"",' * 20_000 + '",b')
    cases = [
        (line, next(csv.reader([line])) if csv_re.fullmatch(line) else None)
        for line in lines
    ]
    fields = F.transform(csv_fields.split_fields(F.col("line")), csv_fields.unescape)
    check(fields, "line string", cases)


def test_infers_narrowest_type(check):
    expected = {
        "int": ["0", "-007", str(2**31 - 1), str(-(2**31)), "0" * 40 + "1"],
        "bigint": [str(2**31), str(-(2**63))],
        "double": [str(2**63), "1.0", "-0.5", "9" * 400],
        "string": ["+1", "1.", ".5", "1e3", " 1", "1\n", "-", "٣", "Infinity"],
    }
    cases = [
        (field, i)
        for i, type_name in enumerate(expected)
        for field in expected[type_name]
    ]
    assert tuple(expected) == csv_fields.WIDENING_TYPES
    check(csv_fields.narrowest_type(F.col("field")), "field string", cases)
