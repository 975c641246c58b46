"""Join strategies for skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.session import materialize

MAX_BROADCAST_ROWS = 100_000

# Sampling only selects the join strategy for each key. It does not affect the result.
PROBE_FRACTION = 0.01
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1_000
N_SALTS = 4_096


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow DataFrame and hint a broadcast if it has at most ``max_rows`` rows."""
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


@dataclass(frozen=True)
class Lookup:
    """A skew-aware many-to-one join that avoids sending all rows of a hot key to one task.

    Rows with a hot key use a broadcast join to avoid a shuffle, with the broadcast size bounded by
    the number of hot keys. All other rows use a regular join.
    """

    keys: tuple[str, ...]
    hot_hashes: tuple[int, ...]

    @classmethod
    def probe(cls, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Sample for hot keys, including null. Pass the cheapest DataFrame that shows the skew."""
        hot_key_counts = (
            rows.select(F.xxhash64(*keys).alias("key_hash"))
            .sample(PROBE_FRACTION, seed=0)
            .groupBy("key_hash")
            .count()
            .filter(F.col("count") >= MIN_HOT_ROWS * PROBE_FRACTION)
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        return cls(tuple(keys), tuple(row.key_hash for row in hot_key_counts))

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to a lookup table with unique keys. Supports inner, left, semi and anti joins."""
        keys = list(self.keys)
        if not self.hot_hashes:
            return rows.join(lookup_df, keys, how)
        is_hot = self._is_hot(rows)
        hot_joined_df = rows.filter(is_hot).join(
            F.broadcast(lookup_df.filter(is_hot)), keys, how
        )
        return (
            rows.filter(~is_hot).join(lookup_df, keys, how).unionByName(hot_joined_df)
        )

    def salted_join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str, spread_by: str
    ) -> DataFrame:
        """Like ``join``, but scan each side once, salting hot keys with a hash of ``spread_by``."""
        if not self.hot_hashes:
            return rows.join(lookup_df, list(self.keys), how)
        n_salts = F.when(self._is_hot(rows), N_SALTS).otherwise(1).cast("bigint")
        salted_df = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), n_salts))
        replicated_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(n_salts * 0, n_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def _is_hot(self, rows: DataFrame) -> Column:
        # Cast first, because equal values only hash the same when their types match.
        typed_keys = [
            F.col(key).try_cast(rows.schema[key].dataType) for key in self.keys
        ]
        return F.xxhash64(*typed_keys).isin(*self.hot_hashes)
