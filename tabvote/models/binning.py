"""Bin features into candidate tree splits, independently of row order."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabvote.models.growth import Bins
from tabvote.models.training_set import TrainingSet
from tabvote.operators.ordering import with_running_sums
from tabvote.operators.relational import union_all


class Binning(NamedTuple):
    """A training set's bins, with a bin index expression for each feature column.

    ``thresholds`` holds the upper edge of each numeric bin, and NaN for categorical bins.
    """

    bins: Bins
    codes: list[Column]
    thresholds: np.ndarray


def find_binnings(sets: Sequence[TrainingSet], max_bins: int) -> list[Binning]:
    """Compute each training set's binning, with one bin per category or distinct numeric value.

    Numeric features with more than ``max_bins`` distinct values use quantile bins instead.
    Thresholds are the midpoints between adjacent values, as in Spark ML. They are computed once
    and shared across models.
    """

    def compute_binnings() -> list[Binning]:
        thresholds = _compute_thresholds(sets, max_bins)
        return [
            _build_binning(data, thresholds[set_idx])
            for set_idx, data in enumerate(sets)
        ]

    return sets[0].shared.get((find_binnings, max_bins, *sets[1:]), compute_binnings)


def _compute_thresholds(
    sets: Sequence[TrainingSet], max_bins: int
) -> dict[int, dict[str, list[float]]]:
    thresholds = defaultdict(lambda: defaultdict(list))
    unpivoted_dfs = [
        data.rows.select(
            *(numeric_col.alias(name) for name, numeric_col in data.numbers.items())
        )
        .unpivot([], list(data.numbers), "name", "value")
        .withColumn("set_no", F.lit(set_idx))
        for set_idx, data in enumerate(sets)
        if data.numbers
    ]
    if not unpivoted_dfs:
        return thresholds
    group_cols = ["set_no", "name"]
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy(*group_cols, "value")
        .count()
        .withColumn("one", F.lit(1))
    )
    ranked_df = with_running_sums(
        counts_df, group_cols, ["value"], {"rank": "one", "upto": "count"}
    )
    quantile = F.floor(
        (F.col("upto") - F.col("count") / 2) / F.col("upto_overall") * max_bins
    )
    bin_idx = F.when(F.col("rank_overall") <= max_bins, F.col("rank")).otherwise(
        quantile
    )
    ranges_df = ranked_df.groupBy(*group_cols, bin_idx).agg(
        F.min("value"), F.max("value")
    )
    for (*prev_key, _, _, prev_max), (*next_key, _, next_min, _) in pairwise(
        sorted(ranges_df.collect())
    ):
        if prev_key == next_key:
            thresholds[next_key[0]][next_key[1]].append((prev_max + next_min) / 2)
    return thresholds


def _build_binning(data: TrainingSet, thresholds: dict[str, list[float]]) -> Binning:
    codes = []
    bin_columns = []
    lowest_bins = []
    bin_features = []
    edges = []
    feature_idx = 0
    for name, width in data.block_widths.items():
        first_bin = len(bin_columns)
        if name in data.numbers:
            n_bins = len(thresholds[name]) + 1
            code = _count_thresholds_below(thresholds[name], data.numbers[name])
            lowest_bins += [first_bin] * n_bins
            bin_features += [feature_idx] * n_bins
            edges += [*thresholds[name], np.inf]
        else:
            n_bins, code = width + 1, F.col(name).cast("int")
            lowest_bins += range(first_bin, first_bin + n_bins)
            bin_features += [*range(feature_idx, feature_idx + width), data.width]
            edges += [np.nan] * n_bins
        bin_columns += [len(codes)] * n_bins
        codes.append(code + first_bin)
        feature_idx += width
    bins = Bins(*map(np.array, (bin_columns, lowest_bins, bin_features)), data.width)
    return Binning(bins, codes, np.array(edges))


def _count_thresholds_below(thresholds: Sequence[float], numeric_col: Column) -> Column:
    def bisect(value: Column, low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        above = bisect(value, middle + 1, high)
        below = bisect(value, low, middle)
        return F.when(value > thresholds[middle], above).otherwise(below)

    # Using a lambda evaluates the column only once and excludes the comparisons from codegen,
    # where they would push the generated code past the JVM's compilation size limit.
    return F.transform(
        F.array(numeric_col), lambda value: bisect(value, 0, len(thresholds))
    )[0]
