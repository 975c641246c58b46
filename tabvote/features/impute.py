"""Impute nulls using the mode, the mean or a regression fitted on training data."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tabvote.errors import InvalidInputError
from tabvote.features.encode import FEATURES, FeatureAssembler, JoinOneHotModel
from tabvote.features.index import join_lookup, index_by_frequency, count_categories
from tabvote.features.steps import Learner, Step
from tabvote.features.summary import Cell, Moments, Needs, Summary
from tabvote.functions.categories import array_literal, translate
from tabvote.functions.numbers import total
from tabvote.session import materialize


def all_null_column_error(column: str) -> InvalidInputError:
    """Build the error for a column that cannot be imputed because all its values are null."""
    return InvalidInputError(
        f"column {column} has no training value to learn a fill from"
    )


def _require_moments(summary: Summary, column: str) -> Moments:
    moments = summary.moments(column)
    if not moments.n:
        raise all_null_column_error(column)
    return moments


@dataclass(eq=False)
class ConstantImputerModel(Step):
    """Replaces nulls with a per-column constant."""

    values: dict[str, object]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: F.coalesce(c, F.lit(v)) for c, v in self.values.items()}
        )

    def summary_after(self, summary: Summary) -> Summary:
        for column, value in self.values.items():
            summary = summary.filled(column, lambda _, value=value: value)
        return summary


@dataclass(eq=False)
class AdditiveImputerModel(Step):
    """Replaces a column's nulls with an intercept plus one effect per factor.

    Each factor has one effect per level, followed by a default for null and unseen values.
    """

    column: str
    intercept: float
    levels: dict[str, list]
    effects: dict[str, list[float]]

    def _effects_by_level(self) -> dict[str, dict]:
        return {
            f: dict(zip(levels, self.effects[f])) for f, levels in self.levels.items()
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        effects = (
            translate(
                F.col(factor),
                df.schema[factor].dataType,
                lookup,
                self.effects[factor][-1],
            )
            for factor, lookup in self._effects_by_level().items()
        )
        estimate = total([F.lit(self.intercept), *effects])
        return df.withColumn(self.column, F.coalesce(self.column, estimate))

    def summary_after(self, summary: Summary) -> Summary:
        lookups = self._effects_by_level()

        def estimate_value(cell: Cell) -> float:
            effects = (
                lookups[f].get(cell.values[f], self.effects[f][-1]) for f in lookups
            )
            return sum(effects, self.intercept)

        return summary.filled(self.column, estimate_value, given=list(self.levels))


@dataclass(eq=False)
class JoinImputerModel(Step):
    """Additive imputer for any cardinality. Joins effects from a (feature, category, number) table."""

    column: str
    intercept: float
    other_effects: dict[str, float]
    effects: DataFrame

    def _transform(self, df: DataFrame) -> DataFrame:
        joined_df = join_lookup(df, self.effects, self.other_effects, "_effect")
        effect_columns = [f"{factor}__effect" for factor in self.other_effects]
        estimate = total([F.lit(self.intercept), *map(F.col, effect_columns)])
        return joined_df.withColumn(
            self.column, F.coalesce(self.column, estimate)
        ).drop(*effect_columns)

    def summary_after(self, summary: Summary) -> Summary:
        return summary.filled(
            self.column, lambda _: None, given=list(self.other_effects)
        )


@dataclass(eq=False)
class ModeImputer(Learner):
    """Imputes string or numeric columns with the non-null mode, using the smallest value on ties."""

    columns: Sequence[str]

    def needs(self) -> Needs:
        return Needs(modes=tuple(self.columns))

    def learn(self, summary: Summary) -> ConstantImputerModel:
        for column in self.columns:
            if summary.modes[column] is None:
                raise all_null_column_error(column)
        return ConstantImputerModel(
            {column: summary.modes[column] for column in self.columns}
        )


@dataclass(eq=False)
class MeanImputer(Learner):
    """Imputes numeric columns with the mean. Integers are widened to double to avoid truncation."""

    columns: Sequence[str]

    def needs(self) -> Needs:
        return Needs(moments=tuple(self.columns))

    def learn(self, summary: Summary) -> ConstantImputerModel:
        return ConstantImputerModel(
            {c: _require_moments(summary, c).mean for c in self.columns}
        )


@dataclass(eq=False)
class GroupMeanImputer(Learner):
    """Imputes with the group mean, falling back to the overall mean for null or unseen groups."""

    column: str
    group: str

    def needs(self) -> Needs:
        return Needs(moments=(self.column,), groupings=((self.group,),))

    def learn(self, summary: Summary) -> AdditiveImputerModel | JoinImputerModel:
        if not summary.has_cells_by(self.group):
            group_key = F.lit(self.group), F.col(self.group).cast("string")
            means = summary.rows().groupBy(*group_key).agg(F.avg(self.column))
            default_effects = {self.group: _require_moments(summary, self.column).mean}
            effects_df = materialize(
                means.toDF("feature", "category", "number").dropna()
            )
            return JoinImputerModel(self.column, 0.0, default_effects, effects_df)
        group_moments = {}
        for cell in summary.cells_by(self.group):
            group_key = cell.values[self.group]
            moments = cell.moments[self.column]
            if group_key is not None and moments.n:
                group_moments[group_key] = (
                    group_moments.get(group_key, Moments()) + moments
                )
        means = [
            m.mean
            for m in (*group_moments.values(), _require_moments(summary, self.column))
        ]
        return AdditiveImputerModel(
            self.column, 0.0, {self.group: list(group_moments)}, {self.group: means}
        )


@dataclass(eq=False)
class RegressionImputer(Learner):
    """Imputes a numeric column by ridge regression on one-hot encoded categorical factors.

    The objective matches Spark's ``LinearRegression(regParam=penalty)``: mean squared error
    plus ``penalty / stddev(column)`` times the sum of ``variance(indicator) * effect ** 2``. Rows
    with the same factor levels have identical features, so it is solved from each combination's
    count and mean. If there are too many combinations to collect to the driver, Spark ML fits
    the model on sparse vectors instead.
    """

    column: str
    factors: Sequence[str]
    penalty: float = 0.3

    def needs(self) -> Needs:
        return Needs(moments=(self.column,), groupings=(tuple(self.factors),))

    def learn(self, summary: Summary) -> AdditiveImputerModel | JoinImputerModel:
        moments = _require_moments(summary, self.column)
        if not summary.has_cells_by(*self.factors):
            return self._learn_from_rows(summary.rows())
        cells = summary.cells_by(*self.factors)
        levels = {
            f: sorted({cell.values[f] for cell in cells} - {None}) for f in self.factors
        }
        terms = [
            (factor, level)
            for factor in self.factors
            for level in (*levels[factor], None)
        ]

        design = np.array(
            [[c.values[f] == level for f, level in terms] for c in cells], float
        )
        counts = np.array([cell.moments[self.column].n for cell in cells], float)
        residuals = np.array(
            [cell.moments[self.column].mean - moments.mean for cell in cells]
        )
        term_means = counts @ design / moments.n
        has_variance = (term_means > 0) & (term_means < 1)

        effects = np.zeros(len(terms))
        if moments.stddev() and has_variance.any():
            centred = (design - term_means)[:, has_variance]
            weighted = centred.T * (counts / moments.n)
            covariance = weighted @ centred
            ridge = np.diag(np.diag(covariance)) * self.penalty / moments.stddev()
            effects[has_variance] = np.linalg.lstsq(
                covariance + ridge, weighted @ residuals
            )[0]

        factor_effects = {factor: [] for factor in self.factors}
        for (factor, _), effect in zip(terms, effects.tolist()):
            factor_effects[factor].append(effect)
        return AdditiveImputerModel(
            self.column,
            moments.mean - float(term_means @ effects),
            levels,
            factor_effects,
        )

    def _learn_from_rows(self, df: DataFrame) -> JoinImputerModel:
        index_df = index_by_frequency(df, self.factors)
        sizes = count_categories(index_df, self.factors)
        observed_df = df.select(self.column, *self.factors).dropna(subset=self.column)
        encoded_df = JoinOneHotModel(sizes, index_df, spare_slot=True).transform(
            observed_df
        )
        features_df = FeatureAssembler(
            [f"{factor}_slot" for factor in self.factors]
        ).transform(encoded_df)
        estimator = LinearRegression(
            labelCol=self.column,
            regParam=self.penalty,
            solver="l-bfgs",
            maxIter=1000,
            tol=1e-14,
        )
        model = estimator.fit(materialize(features_df.select(self.column, FEATURES)))

        coefs = model.coefficients.toArray().tolist()
        offsets = dict(
            zip(sizes, accumulate((size + 1 for size in sizes.values()), initial=0))
        )
        slot = translate(F.col("feature"), StringType(), offsets, 0) + F.col(
            "number"
        ).cast("int")
        effects_df = index_df.withColumn(
            "number", F.get(array_literal(coefs, DoubleType()), slot)
        )
        default_effects = {
            factor: coefs[offsets[factor] + size] for factor, size in sizes.items()
        }
        return JoinImputerModel(
            self.column, model.intercept, default_effects, materialize(effects_df)
        )
