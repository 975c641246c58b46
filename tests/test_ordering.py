import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabvote.operators import ordering
from tabvote.sources.tables import report_table
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")
parametrize_grouping = pytest.mark.parametrize(
    "group", [["g"], []], ids=["grouped", "ungrouped"]
)


@pytest.fixture
def rows(spark):
    """Skewed data: a hot key with half the rows, a null key, tiny groups and long runs of nulls."""
    rng = random.Random(1)
    groups = ["hot"] * 500 + [None] * 200 + [f"g{i // 3}" for i in range(300)]
    values = [None if 100 < i < 400 else rng.randrange(-9, 99) for i in range(1000)]
    shuffled = rng.sample(list(zip(groups, range(1000), values)), 1000)
    return report_table(spark, shuffled, "g string, k int, v bigint")


@parametrize_grouping
def test_row_numbers_match_window_function(rows, group):
    window = Window.partitionBy(*group).orderBy(F.desc("k"))
    numbered_df = ordering.with_row_number(rows, group, [F.desc("k")], "n")
    assert_same_rows(numbered_df, rows.select("*", F.row_number().over(window)))


@parametrize_grouping
@pytest.mark.parametrize(
    ("running", "aggregate"),
    [(ordering.with_running_sums, F.sum), (ordering.with_running_maxima, F.max)],
)
def test_running_aggregates_match_window_functions(rows, group, running, aggregate):
    window = Window.partitionBy(*group)
    expected = rows.select(
        "*", aggregate("v").over(window.orderBy("k")), aggregate("v").over(window)
    )
    assert_same_rows(running(rows, group, ["k"], {"r": "v"}), expected)


def test_hot_key_is_spread_across_partitions(rows):
    numbered_df = ordering.with_row_number(rows, ["g"], ["k"], "n")
    by_partition = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .filter("g = 'hot'")
        .groupBy("task")
    )
    assert max(row["count"] for row in by_partition.count().collect()) < 200


def test_empty_input_returns_empty_result(rows):
    assert ordering.with_row_number(rows.limit(0), ["g"], ["k"], "n").isEmpty()
    assert ordering.with_running_sums(rows.limit(0), [], ["k"], {"r": "v"}).isEmpty()
