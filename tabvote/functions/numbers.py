"""Numeric expressions for flags, ratios, binning and deterministic random values."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, columns)


def sum_reaches(counts: Sequence[Column], threshold: int) -> Column:
    """Return 1 if the counts, summed as bigint, are at least the threshold, else 0."""
    return (total(count.cast("bigint") for count in counts) >= threshold).cast("int")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    return F.when(F.abs(value.cast("double")) < math.inf, value)


def sturges_bins(n_values: int) -> int:
    """Return the bin count by Sturges' rule, ceil(log2(n)) + 1, using exact integer arithmetic."""
    return (n_values - 1).bit_length() + 1


def equal_width_bin(value: Column, low: Column, high: Column, n_bins: Column) -> Column:
    """Return the one-based bin number.

    The last bin includes its upper edge. A zero-width range has a single bin.
    """
    bin_number = F.floor(n_bins * (value - low) / (high - low)) + 1
    return F.when(high == low, 1).otherwise(F.least(bin_number, n_bins)).cast("int")


def range_label(
    value: Column, edges: Sequence[float], null_label: str = "unknown"
) -> Column:
    """Return a bin label such as 'under 8', '8-16' or '60 and over'. Lower edges are inclusive."""
    label = F.when(value.isNull(), null_label).when(
        value < edges[0], f"under {edges[0]}"
    )
    for low, high in zip(edges, edges[1:]):
        label = label.when(value < high, f"{low}-{high}")
    return label.otherwise(f"{edges[-1]} and over")


def uniform_draw(key: Column, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is stable across task retries."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def random_bucket(key: Column, n_buckets: int, seed: int) -> Column:
    """Hash the key and seed to a uniformly distributed bucket from 0 to n_buckets - 1."""
    return F.floor(uniform_draw(key, seed) * n_buckets).cast("int")
