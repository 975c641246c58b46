"""Labelled training data and its vectorized representations for Spark ML.

Spark ML scans its input once per tree level or gradient step, hundreds of times per model. Each
representation is therefore sorted and reliably checkpointed, which makes seeded fits reproducible
and avoids recomputing from the source after executor loss. Values are never modified.
"""

import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.concurrency import ResultCache
from tabvote.errors import InvalidInputError
from tabvote.features.encode import FEATURES, FeatureAssembler
from tabvote.functions.numbers import finite_or_null
from tabvote.session import materialize

TARGET = "label"
WEIGHT = "_weight"

# Above this row count, rows that a model cannot distinguish are merged before fitting.
MAX_UNMERGED_ROWS = 50_000

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000
# Below this row count, task startup takes longer than a linear model's pass over the data.
_MIN_LINEAR_ROWS_PER_TASK = 500_000


def task_count(
    spark: SparkSession,
    n_rows: int,
    min_rows: int = _MIN_ROWS_PER_TASK,
    n_sharing: int = 1,
) -> int:
    """Return enough tasks to use the cores shared by ``n_sharing`` tables, capped by data size."""
    n_cores = math.ceil(spark.sparkContext.defaultParallelism / n_sharing)
    return max(
        1, min(max(n_cores, n_rows // _MAX_ROWS_PER_TASK), math.ceil(n_rows / min_rows))
    )


def _synchronized_cache(method: Callable) -> Callable:
    """Cache a method's result. Concurrent callers block until the first call completes."""

    @wraps(method)
    def wrapper(self):
        return self.shared.get(method, lambda: method(self))

    return wrapper


class TrainingSet:
    """The ``n_rows`` training rows for a model.

    Shuffles and aggregations run on the assembler's narrow input columns, before they are
    expanded into feature vectors.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        label: str,
        assembler: FeatureAssembler,
        n_rows: int,
    ):
        self.spark = rows.sparkSession
        self.key = key
        self.label = label
        self.n_rows = n_rows
        self.rows = rows.select(key, label, *assembler.columns)
        self.numbers = assembler.numbers(self.rows)
        self.block_widths = assembler.block_widths(self.rows)
        self.width = sum(self.block_widths.values())
        self._assemble = assembler
        self.shared = ResultCache()

    @property
    def is_large(self) -> bool:
        return self.n_rows > MAX_UNMERGED_ROWS

    @_synchronized_cache
    def check(self) -> None:
        """Require finite features and binary labels, as Spark ML does, for fits that bypass it."""
        is_valid = F.col(self.label).isin(0, 1).eqNullSafe(True)
        for feature in self.numbers.values():
            is_valid &= finite_or_null(feature).isNotNull()
        if n_invalid := self.rows.agg(F.count_if(~is_valid)).first()[0]:
            raise InvalidInputError(
                f"{n_invalid} rows lack finite features or a label of 0 or 1"
            )

    @_synchronized_cache
    def positive_rate(self) -> float:
        return self.rows.agg(F.avg(self.label)).first()[0]

    @_synchronized_cache
    def all_rows(self) -> DataFrame:
        """Return all rows, evenly partitioned, for learners that sample or lack weight support."""
        partitioned_df = self.rows.repartition(
            task_count(self.spark, self.n_rows), self.key
        )
        return self._as_vectors(partitioned_df.sortWithinPartitions(self.key))

    @_synchronized_cache
    def distinct_rows(self) -> DataFrame:
        """Deduplicate by features and label, weighting by count to preserve any summed loss."""
        columns = [*self._assemble.columns, self.label]
        weight = F.count("*").cast("double").alias(WEIGHT)
        weighted_df = self.rows.withColumns(self.numbers).groupBy(*columns).agg(weight)
        # On large training sets, only linear models use this representation.
        min_rows = _MIN_LINEAR_ROWS_PER_TASK if self.is_large else _MIN_ROWS_PER_TASK
        partitioned_df = weighted_df.repartition(
            task_count(self.spark, self.n_rows, min_rows), *columns
        )
        return self._as_vectors(partitioned_df.sortWithinPartitions(*columns), WEIGHT)

    def _as_vectors(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        # Declaring two classes saves a scan per fit, and applies even if only one class is present.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        target = F.col(self.label).cast("double").alias(TARGET, metadata=label_metadata)
        # Trees split on an indicator faster when it is treated as continuous, not categorical.
        vector = F.col(FEATURES).alias(
            FEATURES, metadata={"ml_attr": {"num_attrs": self.width}}
        )
        return materialize(
            self._assemble.transform(rows).select(target, vector, *extra_cols)
        )
