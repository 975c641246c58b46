import math
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabvote.operators.folds import RandomFolds, StratifiedFolds
from tabvote.plans import features
from tabvote.sources.tables import report_table
from tests.support.compare import assert_same_rows


def test_random_fold_depends_only_on_key(spark, odd, odd_dir):
    folds = dict(features.random_folds(spark, odd_dir).collect())
    assert len(folds) == len(odd["passengers_train"])
    subset = report_table(spark, [(key,) for key in sorted(folds)[::5]], "k bigint")
    assert (
        dict(RandomFolds().assign(subset, "k", "label").collect()).items()
        <= folds.items()
    )


@pytest.mark.parametrize("step", [1, 3, 2**32])
def test_random_folds_are_balanced_for_evenly_spaced_keys(spark, step):
    keys = spark.range(9000).select((F.col("id") * step).alias("k"))
    sizes = Counter(
        row.fold_no for row in RandomFolds().assign(keys, "k", "label").collect()
    )
    assert sizes == {
        fold: pytest.approx(3000, abs=2.5 * math.sqrt(9000)) for fold in range(3)
    }


def test_stratified_folds_handle_class_with_fewer_rows_than_folds(spark):
    folds = {-5: 0, 1: 0, 2: 1, 9: 1, 10: 2, 11: 3, 2**62: 4}
    expected = [(key, 0, fold) for key, fold in folds.items()]
    expected += [(3, 1, 0), (2**62 + 1, 1, 1)]
    df = report_table(
        spark, [row[:2] for row in reversed(expected)], "k bigint, label int"
    )
    assert_same_rows(StratifiedFolds().assign(df, "k", "label"), expected)


@pytest.mark.parametrize(
    "key",
    ["id * id - 5000", "id + 4611686018427387904", "CAST(id AS string)"],
    ids=["uneven gaps", "too close for doubles", "text"],
)
def test_stratified_fold_boundaries_match_ntile(spark, many_partitions, key):
    df = spark.range(100_003).selectExpr(
        f"{key} AS k", "CAST(hash(id) % 3 = 0 AS int) AS label"
    )
    expected = F.ntile(5).over(Window.partitionBy("label").orderBy("k")) - 1
    actual = StratifiedFolds().assign(df, "k", "label").withColumn("expected", expected)
    assert actual.filter("fold_no <> expected").isEmpty()


def test_duplicate_keys_are_assigned_to_same_fold(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, 45000, id) AS k", "1 AS label")
    folds = StratifiedFolds().assign(df, "k", "label")
    assert folds.filter("k = 45000").select("fold_no").distinct().count() == 1
    assert folds.filter("fold_no = 0").count() == 18_000
