"""Aggregations for bar charts and histograms, grouped by label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabvote.functions.numbers import equal_width_bin, sturges_bins
from tabvote.operators.relational import unpivot_categories
from tabvote.session import materialize


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Return the row count, ``n``, for each combination of values in ``columns``."""
    return df.groupBy(*columns).agg(F.count("*").alias("n"))


def category_shares(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Count rows by feature, category and label, with their share of the feature's non-null rows."""
    non_null_df = unpivot_categories(df, features, [label]).filter(
        F.col("category").isNotNull()
    )
    counts_df = materialize(count_by(non_null_df, "feature", "category", label))
    feature_totals_df = counts_df.groupBy("feature").agg(F.sum("n").alias("n_known"))
    return counts_df.join(F.broadcast(feature_totals_df), "feature").select(
        *counts_df.columns, (F.col("n") / F.col("n_known")).alias("proportion")
    )


def faceted_histogram(
    df: DataFrame,
    column: str,
    label: str,
    facet: str,
    facet_values: Sequence,
    n_bins: int | None = None,
) -> DataFrame:
    """Compute a histogram for each of ``facet_values``, binned over that facet's own range.

    Within a facet, all labels use the same bins and ``proportion`` sums to 1. If ``n_bins`` is
    omitted, the bin count follows Sturges' rule.
    """
    value = F.col(column)
    filtered_df = df.filter(F.col(facet).isin(*facet_values) & value.isNotNull())
    facet_stats = (
        filtered_df.groupBy(facet)
        .agg(F.count("*"), F.min(value), F.max(value))
        .collect()
    )

    spec_schema = "struct<n_known bigint, low double, high double, n_bins int>"
    bin_spec = F.lit(None).cast(spec_schema)
    for facet_value, n_non_null, low, high in facet_stats:
        facet_spec = F.struct(
            *map(F.lit, (n_non_null, low, high, n_bins or sturges_bins(n_non_null)))
        )
        bin_spec = F.when(
            F.col(facet) == facet_value, facet_spec.cast(spec_schema)
        ).otherwise(bin_spec)

    binned_df = filtered_df.withColumn(
        "bin_no", equal_width_bin(value, bin_spec.low, bin_spec.high, bin_spec.n_bins)
    )
    range_width = bin_spec.high - bin_spec.low
    return count_by(binned_df, facet, "bin_no", label).withColumns(
        {
            "bin_low": bin_spec.low
            + (F.col("bin_no") - 1) * range_width / bin_spec.n_bins,
            "bin_high": bin_spec.low + F.col("bin_no") * range_width / bin_spec.n_bins,
            "proportion": F.col("n") / bin_spec.n_known,
            "range_low": bin_spec.low,
            "range_high": bin_spec.high,
        }
    )


def histogram(
    df: DataFrame, column: str, label: str, n_bins: int | None = None
) -> DataFrame:
    """Compute a single histogram over all rows, grouped by label."""
    single_facet_df = df.withColumn("facet", F.lit(0))
    return faceted_histogram(single_facet_df, column, label, "facet", [0], n_bins).drop(
        "facet"
    )
