from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabvote.operators import sketches
from tabvote.passengers import LABELLED_LAYOUT
from tabvote.plans import profiling
from tests.support import brute


def test_distinct_counts(spark, odd, odd_dir):
    actual = profiling.approx_distinct_counts(spark, odd_dir).collect()
    assert [row.column_name for row in actual] == LABELLED_LAYOUT.names
    for row in actual:
        values = brute.known(odd["passengers_train"], row.column_name)
        assert row.n_filled == len(values)
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_distinct_counts_beyond_sketch_capacity(spark):
    df = spark.range(400_000).select(
        (F.col("id") % 150_000 / 7).alias("many"),
        F.lit("").alias("empty"),
        F.lit(None).cast("string").alias("absent"),
    )
    actual = {
        row.column_name: row.n_distinct
        for row in sketches.estimate_distinct_counts(df).collect()
    }
    assert actual == {"many": pytest.approx(150_000, rel=0.05), "empty": 1, "absent": 0}


def test_deciles(spark, odd, odd_dir):
    actual = sorted(profiling.approx_deciles_by_label(spark, odd_dir).collect())
    assert [row.decile for row in actual] == list(range(1, 10)) * 4
    for feature, label, decile, n, quantile in actual:
        rows = [row for row in odd["passengers_train"] if row["survived"] == label]
        values = brute.known(rows, feature)
        assert n == len(values) and quantile in values
        assert sum(value < quantile for value in values) <= (decile / 10 + 0.01) * n + 1
        assert (
            sum(value <= quantile for value in values) >= (decile / 10 - 0.01) * n - 1
        )


def test_frequent_values(spark, odd, odd_dir):
    actual = profiling.approx_frequent_values(spark, odd_dir).collect()
    for feature in ("ticket", "cabin", "embarked"):
        counts = Counter(brute.known(odd["passengers_train"], feature))
        estimates = {row.category: row for row in actual if row.feature == feature}
        assert {
            value for value, n in counts.items() if n >= 0.01 * counts.total()
        } <= set(estimates)
        for value, row in estimates.items():
            assert row.n_filled == counts.total()
            assert (
                counts[value]
                >= 0.005 * row.n_filled
                >= abs(row.n_estimate - counts[value])
            )


def test_frequent_values_beyond_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    unique_value = F.col("id").cast("string")
    value = (
        F.when(bucket < 10, "common").when(bucket < 14, "rare").otherwise(unique_value)
    )
    df = spark.range(300_000).select(value.alias("v"))
    [actual] = sketches.estimate_frequent_items(df, ["v"], share=0.01).collect()
    assert (actual.category, actual.n_estimate) == (
        "common",
        pytest.approx(3000, abs=750),
    )
