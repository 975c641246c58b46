from functools import partial

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from tabvote import presets
from tabvote.features import summary
from tabvote.features.encode import (
    FrequencyOneHotEncoder,
    SortedOneHotEncoder,
    Standardizer,
    one_hot_bit_string,
)
from tabvote.features.impute import MeanImputer, ModeImputer, RegressionImputer
from tabvote.features.index import FrequencyIndexer
from tabvote.features.recipe import FeatureRecipe, ColumnRoute, build_column_pipeline
from tabvote.features.steps import FunctionStep, JointLearner
from tabvote.jobs.features import FEATURE_COLUMNS
from tabvote.plans import features
from tabvote.sources.tables import read_passengers, report_table
from tests.support import brute
from tests.support.compare import assert_same_rows, physical_plan


@given(st.lists(st.lists(st.floats(-1e6, 1e6)), min_size=1).filter(any))
def test_merged_moments_match_numpy(parts):
    empty = summary.Moments()
    merged = sum(
        (sum((summary.Moments(1, x) for x in part), empty) for part in parts), empty
    )
    values = np.concatenate(parts)
    expected = (len(values), values.mean(), values.std())
    assert (merged.n, merged.mean, merged.stddev()) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("encoder", "expected"),
    [
        (
            FrequencyOneHotEncoder,
            [("0100", "0010"), ("0001", "0001"), ("0001", "0001")],
        ),
        (SortedOneHotEncoder, [("100", "010"), ("000", "000"), ("000", "000")]),
    ],
)
@pytest.mark.parametrize("max_cells", [2, 500], ids=["joined", "inlined"])
def test_slot_order_for_strings_and_numbers(
    spark, monkeypatch, encoder, expected, max_cells
):
    monkeypatch.setattr(summary, "MAX_GATHERED_CELLS", max_cells)
    train = report_table(
        spark, [("b", 10), ("a", 9), ("c", 1), ("c", 1)], "t string, n int"
    )
    test = report_table(spark, [("a", 9), ("z", 0), (None, None)], "t string, n bigint")
    encoded = encoder(["t", "n"]).fit(train).transform(test)
    bit_strings = [one_hot_bit_string(encoded, name) for name in ("t_slot", "n_slot")]
    assert_same_rows(encoded.select(*bit_strings), expected)


def test_imputation_and_encoding_support_high_cardinality(spark, tmp_path):
    level = F.col("id") % 50_000
    value = F.when(F.col("id") < 100_000, level % 10).cast("double")
    df = spark.range(100_020).withColumns({"level": level, "value": value})
    estimators = [
        RegressionImputer("value", ["level"], penalty=1e-4),
        SortedOneHotEncoder(["level"]),
        Standardizer(["value"]),
    ]
    FeatureRecipe([], estimators, ["value_z", "level_slot"]).fit(df).save(
        str(tmp_path / "model")
    )
    actual = PipelineModel.load(str(tmp_path / "model")).transform(
        df.filter("id >= 99990")
    )
    for row in actual.collect():
        assert row.value == pytest.approx(row.level % 10, abs=0.01)
        assert (row.features.size, *row.features.indices) == (50_001, 0, row.level + 1)
        assert row.features.values == pytest.approx(
            [(row.value - 4.5) / 8.25**0.5, 1], abs=0.01
        )


@pytest.mark.parametrize(
    ("values", "ddof", "expected"),
    [
        ([1.0, 2.0, 3.0, None], 1, [-1.0, 0.0, 1.0, None]),
        ([1.0, 2.0, 3.0], 0, [-(1.5**0.5), 0.0, 1.5**0.5]),
        ([0.1] * 7, 0, [0.0] * 7),
        ([5.0, None], 1, [0.0, None]),
        ([None], 0, [None]),
    ],
)
def test_z_scores(spark, values, ddof, expected):
    df = report_table(spark, zip(values), "x double")
    assert_same_rows(
        Standardizer(["x"], ddof).fit(df).transform(df), zip(values, expected)
    )


@pytest.mark.parametrize("max_inlined", [0, 64], ids=["joined", "inlined"])
def test_frequency_indexer_save_load_round_trip(spark, tmp_path, max_inlined):
    schema = "v string, blank string"
    train = report_table(spark, [(value, None) for value in "bacc"], schema)
    model = PipelineModel([FrequencyIndexer(["v", "blank"], max_inlined).fit(train)])
    model.save(str(tmp_path / "model"))
    test = report_table(spark, [("a", "x"), ("z", None), (None, None)], schema)
    expected = [("a", "x", 1, 0), ("z", None, 3, 0), (None, None, 3, 0)]
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(test), expected
    )


def test_composite_estimator_matches_sequential_pipeline(spark, odd_dir):
    train, test = read_passengers(spark, odd_dir).values()
    estimators = [
        ModeImputer(["sex", "fare"]),
        MeanImputer(["sibsp"]),
        RegressionImputer("age", ["pclass", "sex"]),
        Standardizer(["age", "fare", "sibsp", "pclass"]),
        FrequencyOneHotEncoder(["sex", "pclass"]),
    ]
    actual = JointLearner(estimators).fit(train).transform(test)
    assert_same_rows(actual, Pipeline(stages=estimators).fit(train).transform(test))


def test_column_route_passes_output_columns_to_next_step(spark):
    df = report_table(
        spark, [(1, 1.0, 0), (2, 3.0, 0), (3, None, 0)], "k int, x double, y int"
    )
    pipeline = build_column_pipeline(
        [ColumnRoute(["x"], [partial(Standardizer, suffix="_s"), MeanImputer])], ["k"]
    )
    actual = pipeline.fit(df).transform(df)
    assert actual.columns == ["k", "x_s"]
    assert_same_rows(actual, [(1, -1.0), (2, 1.0), (3, 0.0)])


def test_function_step_rejects_non_importable_function():
    with pytest.raises(ValueError, match="importable"):
        FunctionStep.of(lambda df: df)


def test_extracted_features_match_reference(spark, odd, odd_dir):
    train = odd["passengers_train"]
    datasets = {
        "train": train,
        "test": [r | {"survived": None} for r in odd["passengers_test"]],
    }
    expected = [
        (name, *(row[column] for column in FEATURE_COLUMNS))
        for name, rows in datasets.items()
        for row in brute.filled(train, rows, study=False)
    ]
    assert_same_rows(features.extract_features(spark, odd_dir), expected)


def test_batch_feature_vectors_match_reference(spark, odd, odd_dir):
    expected = brute.vectors(
        odd["passengers_train"], odd["passengers_test"], study=False
    )
    assert_same_rows(features.encode_features(spark, odd_dir), expected)


def test_study_feature_vectors_match_reference(spark, odd, odd_dir):
    expected = brute.vectors(
        odd["passengers_train"], odd["passengers_test"], study=True
    )
    actual = features.preprocess_features(spark, odd_dir)
    assert_same_rows(
        actual.select("passenger_id", "indicators", "age_z", "fare_z"), expected
    )


@pytest.mark.parametrize("study", [False, True])
def test_assembled_vector_preserves_feature_order(spark, odd, odd_dir, study):
    train, test = read_passengers(spark, odd_dir).values()
    recipe = presets.STUDY_FEATURES if study else presets.BATCH_FEATURES
    actual = recipe.fit(train).transform(test).collect()
    vectors = brute.vectors(odd["passengers_train"], odd["passengers_test"], study)
    expected = [
        (
            (key, fare, age, *map(float, bits))
            if study
            else (key, *map(float, bits), age, fare)
        )
        for key, bits, age, fare in vectors
    ]
    assert_same_rows(
        [(r.passenger_id, *r.features.toArray().tolist()) for r in actual], expected
    )


def test_describe_vector_reports_slot_names_and_statistics(spark, odd, odd_dir):
    expected = []
    for name in ("train", "test"):
        vectors = brute.vectors(
            odd["passengers_train"], odd[f"passengers_{name}"], study=False
        )
        matrix = np.array(
            [[*map(int, bits), age, fare] for _, bits, age, fare in vectors]
        )
        for i, slot in enumerate(matrix.T):
            expected.append(
                (name, i, np.sum(abs(slot) > 1e-9), slot.mean(), slot.std(ddof=1))
            )
    actual = features.describe_vector(spark, odd_dir).collect()
    assert_same_rows((row[:2] + row[3:] for row in actual), expected)
    names = [row.slot_name for row in sorted(actual) if row.dataset == "test"]
    assert (names[0], names[3], *names[-2:]) == (
        "pclass=3",
        "pclass other",
        "age_z",
        "fare_z",
    )


def test_fitted_state_excludes_held_out_fold(spark, odd, odd_dir):
    expected = []
    for fold, (train, _) in enumerate(brute.stratified_folds(odd["passengers_train"])):
        imputed = brute.filled(train, train, study=True)
        fares, ages = (
            np.array(brute.known(imputed, column)) for column in ("fare", "age")
        )
        [(_, bits, *_)] = brute.vectors(train, train[:1], study=True)
        fill_values = brute.mode(train, "embarked"), brute.mode(train, "fare")
        moments = fares.mean(), fares.std(), ages.mean(), ages.std()
        expected.append((fold, len(train), *fill_values, *moments, len(bits) + 2))
    assert_same_rows(features.fold_fitted_state(spark, odd_dir), expected)


@pytest.mark.parametrize("recipe", [presets.BATCH_FEATURES, presets.STUDY_FEATURES])
def test_recipe_plan_has_no_shuffles_python_udfs_or_unused_columns(
    spark, odd_dir, recipe
):
    train, test = read_passengers(spark, odd_dir).values()
    plan = physical_plan(recipe.fit(train).transform(test).select("features"))
    assert not [
        token for token in ("Exchange", "Python", "ticket", "cabin") if token in plan
    ]
