"""Iterative imputation of numeric columns by repeatedly regressing each on the others.

A naive implementation scans the table once per column per iteration. However, for rows with the
same missingness pattern, each imputed value is the same affine function of the observed values,
regardless of the iteration count. A single aggregation of means and covariances per pattern is
therefore enough to solve every regression exactly. Tables with too many distinct patterns fall
back to the naive approach, which gives the same result.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tabvote.features.impute import all_null_column_error
from tabvote.features.steps import Step
from tabvote.functions.categories import array_literal
from tabvote.session import materialize

# Maximum total entries across the per-pattern covariance matrices collected to the driver.
MAX_GATHERED_ENTRIES = 2_000_000

# Relative variation below this threshold is treated as floating-point noise.
_NOISE_TOLERANCE = 1e-12


def _null_mask(targets: Sequence[str]) -> Column:
    return F.array(*(F.col(name).isNull() for name in targets))


def _zero_filled_array(columns: Sequence[str]) -> Column:
    return F.array(
        *(F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in columns)
    )


def _apply_updates(
    updates: Sequence[dict], null_mask: Column, values: Column
) -> Column:
    """Apply the regression updates in order, replacing only the targets missing from the row."""

    def apply_update(current: Column, update: Column) -> Column:
        products = F.zip_with(
            update["slopes"], current, lambda slope, value: slope * value
        )
        estimate = F.aggregate(
            products, update["intercept"], lambda acc, term: acc + term
        )
        replaced = F.transform(
            current,
            lambda value, i: F.when(i == update["target"], estimate).otherwise(value),
        )
        return F.when(F.get(null_mask, update["target"]), replaced).otherwise(current)

    update_type = DataType.fromDDL("target int, slopes array<double>, intercept double")
    imputed = F.aggregate(
        array_literal(updates, update_type), values.cast("array<double>"), apply_update
    )
    return F.when(F.array_contains(null_mask, True), imputed).otherwise(values)


@dataclass(eq=False)
class IterativeImputerModel(Step):
    """Imputes nulls in the target columns by applying the fitted regressions in order to each row.

    Each update holds a ``target`` column index, ``slopes`` with one coefficient per target and
    predictor, and an ``intercept``.
    """

    targets: list[str]
    predictors: list[str]
    updates: list[dict]

    def _transform(self, rows: DataFrame) -> DataFrame:
        values = _zero_filled_array(self.targets + self.predictors)
        imputed_df = rows.withColumn(
            "_swept", _apply_updates(self.updates, _null_mask(self.targets), values)
        )
        imputed_cols = {
            target: F.col("_swept")[i] for i, target in enumerate(self.targets)
        }
        return imputed_df.withColumns(imputed_cols).drop("_swept")


@dataclass(eq=False)
class IterativeImputer(Estimator):
    """Starts with mean imputation, then refits each target by least squares with an intercept.

    Each regression is fitted on the rows where its target is observed and immediately updates that
    target's imputed values. Predictors are used in every regression but are not imputed; null
    predictor values are treated as 0.
    """

    targets: Sequence[str]
    predictors: Sequence[str] = ()
    n_sweeps: int = 10

    def __post_init__(self):
        super().__init__()

    def _fit(self, rows: DataFrame) -> IterativeImputerModel:
        columns = [*self.targets, *self.predictors]
        width = len(columns)
        values_df = rows.select(
            _null_mask(self.targets), _zero_filled_array(columns)
        ).toDF("lacking", "values")
        max_patterns = MAX_GATHERED_ENTRIES // width**2
        patterns = (
            values_df.groupBy("lacking").agg(*_moments(width)).take(max_patterns + 1)
        )
        state = (
            _RowState(values_df, width)
            if len(patterns) > max_patterns
            else _MissingPatternStats(patterns, width)
        )

        updates = []
        for iteration, target_idx in itertools.product(
            range(self.n_sweeps + 1), range(len(self.targets))
        ):
            moments = state.moments_where_known(target_idx)
            if moments is None:
                raise all_null_column_error(self.targets[target_idx])
            (mean, covariance), others = moments, np.arange(width) != target_idx
            slopes = np.zeros(width)
            if iteration:
                slopes[others] = _solve_min_norm_slopes(
                    covariance[np.ix_(others, others)],
                    covariance[others, target_idx],
                    mean[others],
                )
            intercept = float(mean[target_idx] - slopes @ mean)
            updates.append(
                {
                    "target": target_idx,
                    "slopes": slopes.tolist(),
                    "intercept": intercept,
                }
            )
            state.apply(updates[-1])
        return IterativeImputerModel(list(self.targets), list(self.predictors), updates)


def _moments(width: int) -> list[Column]:
    values = [F.col("values")[i] for i in range(width)]
    pairs = itertools.combinations_with_replacement(values, 2)
    return [
        F.count("*").alias("n"),
        F.array(*map(F.avg, values)).alias("mean"),
        F.array(*itertools.starmap(F.covar_pop, pairs)).alias("upper"),
    ]


def _build_symmetric_matrix(upper_triangle: Sequence[float], width: int) -> np.ndarray:
    matrix, (row_idx, col_idx) = np.zeros((width, width)), np.triu_indices(width)
    matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = upper_triangle
    return matrix


class _RowState:
    """Row-level imputation state, which requires one table scan per regression."""

    def __init__(self, df: DataFrame, width: int):
        self._table, self._width = df, width

    def moments_where_known(
        self, target_idx: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        stats = (
            self._table.filter(~F.col("lacking")[target_idx])
            .agg(*_moments(self._width))
            .first()
        )
        return (
            (np.array(stats.mean), _build_symmetric_matrix(stats.upper, self._width))
            if stats.n
            else None
        )

    def apply(self, update: dict) -> None:
        values = _apply_updates([update], F.col("lacking"), F.col("values"))
        self._table = materialize(self._table.withColumn("values", values))


class _MissingPatternStats:
    """Mean and covariance of the current values for each missingness pattern in the data."""

    def __init__(self, patterns: Sequence[Row], width: int):
        self._patterns = sorted(patterns)
        self._counts = np.array([pattern.n for pattern in self._patterns])
        self._means = np.array([pattern.mean for pattern in self._patterns])
        self._covariances = np.array(
            [_build_symmetric_matrix(p.upper, width) for p in self._patterns]
        )

    def _lack(self, target_idx: int) -> np.ndarray:
        return np.array(
            [pattern.lacking[target_idx] for pattern in self._patterns], dtype=bool
        )

    def moments_where_known(
        self, target_idx: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        observed = ~self._lack(target_idx)
        if not observed.any():
            return None
        counts = self._counts[observed]
        pattern_means = self._means[observed]
        mean = np.average(pattern_means, axis=0, weights=counts)
        between_cov = np.einsum(
            "pi,pj->pij", pattern_means - mean, pattern_means - mean
        )
        return mean, np.average(
            self._covariances[observed] + between_cov, axis=0, weights=counts
        )

    def apply(self, update: dict) -> None:
        target_idx = update["target"]
        slopes = np.array(update["slopes"])
        missing = self._lack(target_idx)
        target_cov = self._covariances[missing] @ slopes
        target_cov[:, target_idx] = target_cov @ slopes
        self._means[missing, target_idx] = (
            self._means[missing] @ slopes + update["intercept"]
        )
        self._covariances[missing, target_idx, :] = self._covariances[
            missing, :, target_idx
        ] = target_cov


def _solve_min_norm_slopes(
    covariance: np.ndarray, target_cov: np.ndarray, mean: np.ndarray
):
    """Return the least-squares slopes with the minimum Euclidean norm.

    Rank is determined from the correlation matrix so that it is independent of column scale.
    """
    slopes = np.zeros(len(mean))
    stddev = np.sqrt(np.maximum(np.diag(covariance), 0))
    nonconstant = stddev > _NOISE_TOLERANCE * np.abs(mean)
    if nonconstant.any():
        scale = stddev[nonconstant]
        eigvals, eigvecs = np.linalg.eigh(
            covariance[np.ix_(nonconstant, nonconstant)] / np.outer(scale, scale)
        )
        eigvecs = eigvecs / scale[:, None]
        nonzero = eigvals > _NOISE_TOLERANCE * eigvals.max()
        solution = eigvecs[:, nonzero] @ (
            eigvecs[:, nonzero].T @ target_cov[nonconstant] / eigvals[nonzero]
        )
        null_basis, _ = np.linalg.qr(eigvecs[:, ~nonzero])
        slopes[nonconstant] = solution - null_basis @ (null_basis.T @ solution)
    return slopes
