"""Cross-validation folds, assigned by an expression on the row key to avoid a join."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabvote.functions.numbers import random_bucket, total
from tabvote.operators.ordering import with_running_sums

FOLD = "fold_no"

# The quantile sketch has a relative rank error of at most 1 / accuracy. Candidate ranges extend
# twice that far on each side. Once a class has more than this many rows per fold, that margin also
# covers the few rows by which uneven fold sizes shift a boundary.
_SKETCH_ACCURACY = 2_000


@dataclass(frozen=True)
class RandomFolds:
    """Uniformly random folds, determined only by the key and the seed."""

    n_folds: int = 3
    seed: int = 11

    def assign(self, df: DataFrame, key: str, label: str) -> DataFrame:
        return df.withColumn(FOLD, random_bucket(F.col(key), self.n_folds, self.seed))


@dataclass(frozen=True)
class StratifiedFolds:
    """Split each class (0 and 1) in key order into folds whose sizes differ by at most one.

    Larger folds come first. Boundaries are exact without a global sort: a quantile sketch gives a
    candidate range for each boundary, keys in those ranges are ranked, and the rest only counted.
    """

    n_folds: int = 5

    def assign(self, df: DataFrame, key: str, label: str) -> DataFrame:
        keys_df = (
            df.select(label, key).toDF("label", "key").filter(F.col("label").isin(0, 1))
        )
        fold = F.lit(0)
        for label_value, first_key in self._block_starts(keys_df):
            fold += ((F.col(label) == label_value) & (F.col(key) >= first_key)).cast(
                "int"
            )
        return df.withColumn(FOLD, fold)

    def _block_starts(self, keys_df: DataFrame) -> list[tuple]:
        """Return (label, first key) for each class in every fold except the first."""
        is_numeric = isinstance(keys_df.schema["key"].dataType, NumericType)
        numeric_key = F.col("key").cast("double") if is_numeric else F.lit(0.0)
        later_folds = range(1, self.n_folds)
        margin = 2 / _SKETCH_ACCURACY
        quantiles = [
            i / self.n_folds + offset
            for i in later_folds
            for offset in (-margin, margin)
        ]
        bounds_agg = F.percentile_approx(numeric_key, quantiles, _SKETCH_ACCURACY)

        range_index, ranks = F.lit(1), []
        for label, n_rows, bounds in (
            keys_df.groupBy("label").agg(F.count("*"), bounds_agg).collect()
        ):
            fold_size, remainder = divmod(n_rows, self.n_folds)
            ranks += [
                (label, i * fold_size + min(i, remainder) + 1) for i in later_folds
            ]
            if fold_size > _SKETCH_ACCURACY:
                range_index = F.when(
                    F.col("label") == label, _key_range_index(numeric_key, bounds)
                ).otherwise(range_index)
        return (
            _find_keys_at_ranks(keys_df.withColumn("zone", range_index), ranks)
            if ranks
            else []
        )


def _key_range_index(numeric_key: Column, bounds: Sequence[float]) -> Column:
    """Return an index that is non-decreasing in the key: odd in candidate ranges, even outside."""
    n_entered = total((numeric_key >= low).cast("int") for low in bounds[::2])
    n_exited = total((numeric_key > high).cast("int") for high in bounds[1::2])
    return 2 * n_exited + (n_entered > n_exited).cast("int")


def _find_keys_at_ranks(
    keys_df: DataFrame, ranks: Sequence[tuple[int, int]]
) -> list[tuple]:
    """Return (label, key) for each existing (label, rank). All must fall in an odd ``zone``."""
    key = F.when(F.col("zone") % 2 == 1, F.col("key")).alias("key")
    counts_df = keys_df.groupBy("label", "zone", key).count()
    ranked_df = with_running_sums(
        counts_df, ["label"], ["zone", "key"], {"last": "count"}
    )
    min_rank = F.col("last") - F.col("count") + 1
    max_rank = F.col("last")
    conditions = [
        (F.col("label") == label) & F.lit(rank).between(min_rank, max_rank)
        for label, rank in ranks
    ]
    matched_keys = ranked_df.agg(
        *(F.max(F.when(condition, F.col("key"))) for condition in conditions)
    ).first()
    return [
        (label, key) for (label, _), key in zip(ranks, matched_keys) if key is not None
    ]


Folds = RandomFolds | StratifiedFolds
