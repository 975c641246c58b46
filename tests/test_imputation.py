import random
import statistics

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tabvote.errors import InvalidInputError
from tabvote.features import iterative, summary
from tabvote.features.impute import (
    GroupMeanImputer,
    MeanImputer,
    ModeImputer,
    RegressionImputer,
)
from tabvote.features.iterative import IterativeImputer
from tabvote.plans import imputation
from tabvote.sources.tables import read_passengers, report_table
from tests.support import brute
from tests.support.compare import assert_same_rows


def _fit_transform(imputer, df):
    return imputer.fit(df).transform(df)


def test_mode_imputer_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    values = [("b", 10.0), ("a", 9.0), (None, None), (None, None)]
    df = report_table(spark, values, "t string, x double")
    imputed = _fit_transform(ModeImputer(["t", "x"]), df)
    assert_same_rows(imputed, [("b", 10.0)] + [("a", 9.0)] * 3)


def test_mean_of_integer_column_is_not_truncated(spark):
    df = report_table(spark, [(1,), (2,), (None,)], "n int")
    assert_same_rows(_fit_transform(MeanImputer(["n"]), df), [(1.0,), (2.0,), (1.5,)])


@pytest.mark.parametrize(
    "imputer",
    [
        ModeImputer(["x", "blank"]),
        MeanImputer(["x", "blank"]),
        RegressionImputer("blank", ["x"]),
        IterativeImputer(["x", "blank"]),
    ],
    ids=lambda imputer: type(imputer).__name__,
)
def test_all_null_column_raises_error_with_column_name(spark, imputer):
    with pytest.raises(InvalidInputError, match="column blank"):
        imputer.fit(report_table(spark, [(1.0, None)], "x double, blank double"))


def test_regression_imputer_handles_constant_target(spark):
    df = report_table(
        spark, [("a", 0.1)] * 3 + [("b", 0.1), ("c", None)], "f string, y double"
    )
    assert {
        row.y for row in _fit_transform(RegressionImputer("y", ["f"]), df).collect()
    } == {0.1}


def test_regression_imputer_matches_row_level_reference(spark, odd, odd_dir):
    predict_age = brute.fit_age_estimator(odd["passengers_train"])
    expected = [
        (
            r["passenger_id"],
            predict_age(r) if r["age"] is None else r["age"],
            r["age"] is None,
        )
        for r in odd["passengers_test"]
    ]
    assert_same_rows(imputation.impute_regression(spark, odd_dir), expected)


def test_regression_imputer_matches_spark_linear_regression(spark, sample_dir):
    tables = read_passengers(spark, sample_dir)
    index_cols = ["i1", "i2"]
    one_hot_cols = ["b1", "b2"]
    encoder = Pipeline(
        stages=[
            StringIndexer(
                inputCols=["pclass", "sex"], outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, handleInvalid="keep"
            ),
            VectorAssembler(inputCols=one_hot_cols, outputCol="features"),
        ]
    ).fit(tables["train"])
    train = encoder.transform(tables["train"]).filter("age IS NOT NULL")
    model = LinearRegression(labelCol="age", regParam=0.3).fit(train)
    expected = model.transform(encoder.transform(tables["test"]))
    assert_same_rows(
        imputation.impute_regression(spark, sample_dir).drop("was_missing"),
        expected.select("passenger_id", F.coalesce("age", "prediction")),
    )


@pytest.mark.parametrize(
    "imputer",
    [RegressionImputer("age", ["pclass", "sex"]), GroupMeanImputer("age", "sex")],
)
def test_imputed_values_are_unchanged_above_collect_limit(
    spark, odd_dir, monkeypatch, imputer
):
    train, test = read_passengers(spark, odd_dir).values()

    def impute_ages():
        return dict(
            imputer.fit(train).transform(test).select("passenger_id", "age").collect()
        )

    expected = impute_ages()
    monkeypatch.setattr(summary, "MAX_GATHERED_CELLS", 2)
    assert impute_ages() == pytest.approx(expected, abs=1e-3)


def _assert_iterative_imputer_matches_reference(spark, n_columns, n_sweeps):
    rng = random.Random(5)
    columns = [f"c{i}" for i in range(n_columns)]
    means = [rng.gauss(0, 3) for _ in range(200)]
    matrix = [
        [rng.gauss(x, 1) if rng.random() < 0.8 else None for _ in columns]
        for x in means
    ]
    df = report_table(spark, matrix, ", ".join(f"{name} double" for name in columns))
    expected = brute.iterative_fill(matrix, len(matrix), n_columns, n_sweeps)
    assert_same_rows(
        _fit_transform(IterativeImputer(columns, n_sweeps=n_sweeps), df), expected
    )


def test_iterative_imputer_handles_fifteen_columns(spark):
    _assert_iterative_imputer_matches_reference(spark, n_columns=15, n_sweeps=10)


def test_iterative_imputer_handles_missingness_patterns_above_collect_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(iterative, "MAX_GATHERED_ENTRIES", 20)
    _assert_iterative_imputer_matches_reference(spark, n_columns=3, n_sweeps=2)


def test_iterative_imputer_matches_row_level_reference(spark, odd, odd_dir):
    rows = [
        (name, row) for name in ("train", "test") for row in odd[f"passengers_{name}"]
    ]
    matrix = [
        [r["parch"], r["sibsp"], r["fare"], r["age"]]
        + [r["pclass"] == 1, r["pclass"] == 2, r["sex"] == "female"]
        for _, r in rows
    ]
    imputed = brute.iterative_fill(matrix, len(odd["passengers_train"]), n_targets=4)
    expected = [
        (name, r["passenger_id"], *values[:4])
        for (name, r), values in zip(rows, imputed)
    ]
    assert_same_rows(imputation.impute_iterative(spark, odd_dir), expected)


def test_iterative_imputer_uses_minimum_norm_solution_for_collinear_predictors(spark):
    rng = random.Random(4)

    def make_row(p):
        a = 3 * p + rng.gauss(0, 1)
        b = 1000 * p + rng.gauss(0, 400)
        return [
            a if rng.random() < 0.8 else None,
            b if rng.random() < 0.7 else None,
            p,
            2 * p,
            0.1,
        ]

    train = [make_row(rng.random()) for _ in range(80)]
    # The least-squares solutions differ only on rows that break the training data's collinearity.
    matrix = [*train, [None, None, 1.0, -5.0, 9.0], [2.0, None, 0.0, 3.0, 0.0]]
    schema = "a double, b double, p double, twice double, constant double"
    imputer = IterativeImputer(["a", "b"], ["p", "twice", "constant"])
    model = imputer.fit(report_table(spark, train, schema))
    expected = brute.iterative_fill(matrix, len(train), n_targets=2)
    assert_same_rows(model.transform(report_table(spark, matrix, schema)), expected)


def test_age_imputers_are_evaluated_on_held_out_folds(spark, odd, odd_dir):
    errors = {"mean": [], "regression": [], "title_mean": []}
    rows = [
        r | {"title": brute.title(r["full_name"], True)}
        for r in odd["passengers_train"]
    ]
    for train, held_out in brute.stratified_folds(rows):
        ages = brute.known(train, "age")
        predict_age = brute.fit_age_estimator(train)
        for row in (row for row in held_out if row["age"] is not None):
            title_group = [
                r for r in train if row["title"] and r["title"] == row["title"]
            ]
            errors["mean"].append(statistics.fmean(ages) - row["age"])
            errors["regression"].append(predict_age(row) - row["age"])
            title_mean = statistics.fmean(brute.known(title_group, "age") or ages)
            errors["title_mean"].append(title_mean - row["age"])
    expected = [
        (
            name,
            len(residuals),
            np.sqrt(np.mean(np.square(residuals))),
            np.mean(np.abs(residuals)),
        )
        for name, residuals in errors.items()
    ]
    assert_same_rows(imputation.compare_age_fills(spark, odd_dir), expected)
