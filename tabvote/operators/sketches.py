"""Approximate aggregations using mergeable sketches: single pass, with only fixed-size summaries shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.operators.profile import aggregate_per_column
from tabvote.operators.relational import unpivot_categories, column_named


def estimate_distinct_counts(df: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Return each column's exact non-null count (``n_filled``) and HyperLogLog ``n_distinct``.

    The standard error is 1.04 / sqrt(2 ** log2_registers), 0.8% by default.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        column = column_named(name)
        # Hash the values first because the sketch rejects doubles and ignores empty strings.
        hashed = F.when(column.isNotNull(), F.xxhash64(column))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, log2_registers))
        return {
            "n_filled": F.count(column),
            "n_distinct": F.least(estimate, F.count(column)),
        }

    return aggregate_per_column(df, df.columns, build_aggregates)


def estimate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    by: str,
    n_parts: int,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return approximate quantiles per feature and group as (feature, by, n, cut_no, cut_point)."""
    numeric_df = df.select(
        by, *(F.col(name).cast("double").alias(name) for name in features)
    )
    probabilities = [i / n_parts for i in range(1, n_parts)]
    quantiles = F.percentile_approx("value", probabilities, math.ceil(1 / rank_error))
    return (
        numeric_df.unpivot(by, list(features), "feature", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("feature", by)
        .agg(F.count("*").alias("n"), quantiles.alias("cuts"))
        .select("feature", by, "n", F.posexplode("cuts").alias("cut_no", "cut_point"))
        .withColumn("cut_no", F.col("cut_no") + 1)
    )


def estimate_frequent_items(
    df: DataFrame, features: Sequence[str], share: float
) -> DataFrame:
    """Return each feature's values with frequency at least ``share``, and none below ``share / 2``.

    A frequent-items sketch with m counters has a count error of at most 3.5 / m of the rows. It is
    sized to keep that error well below ``share / 4``, the margin on either side of the threshold.
    """
    n_candidates = math.ceil(2 / share)
    top_k = F.expr(f"approx_top_k(category, {n_candidates}, {20 * n_candidates})")
    return (
        unpivot_categories(df, features)
        .filter(F.col("category").isNotNull())
        .groupBy("feature")
        .agg(F.count("*").alias("n_filled"), top_k.alias("top"))
        .select("feature", "n_filled", F.inline("top").alias("category", "n_estimate"))
        .filter(F.col("n_estimate") >= 0.75 * share * F.col("n_filled"))
        .select("feature", "category", "n_filled", "n_estimate")
    )
