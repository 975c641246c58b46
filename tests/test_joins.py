import pytest
from pyspark.sql import functions as F

from tabvote.operators.joins import Lookup, broadcast_if_small
from tabvote.operators.relational import (
    latest_per_key,
    repeat_rows,
    select_existing_columns,
    union_with_source,
)
from tabvote.sources.tables import report_table
from tests.support.compare import assert_same_rows, physical_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with rows split evenly between hot key 7, null keys and unique keys."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") + 7)
    return spark.range(90_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(1000).selectExpr("CAST(id AS int) AS key", "id AS value")


def _max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_standard_join(skewed, table, how):
    lookup = Lookup.probe(skewed, ["key"])
    assert len(lookup.hot_hashes) == 2
    actual = lookup.join(skewed, table, how)
    expected = skewed.join(table, "key", how)
    assert actual.toArrow().sort_by("id").equals(expected.toArrow().sort_by("id"))


def test_lookup_distributes_hot_keys_across_partitions(skewed, table):
    assert _max_partition_rows(skewed.join(table, "key", "left")) >= 30_000
    assert (
        _max_partition_rows(Lookup.probe(skewed, ["key"]).join(skewed, table, "left"))
        < 10_000
    )


def test_lookup_uses_single_join_without_skew(skewed, table):
    joined = Lookup.probe(skewed, ["id"]).join(skewed, table.toDF("id", "value"))
    assert "Union" not in physical_plan(joined)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(1000, True), (999, False)])
def test_broadcast_respects_row_threshold(skewed, table, max_rows, is_broadcast):
    joined = skewed.join(broadcast_if_small(table, max_rows), "key")
    assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast


def test_repeat_rows_produces_exact_counts_without_partition_skew(spark):
    counts = [("a", 1), ("b", 10_000), ("c", 10_001), ("d", 1_234_567)]
    repeated = repeat_rows(report_table(spark, counts, "k string, n bigint"), "n")
    assert_same_rows(repeated.groupBy("k").count(), counts)
    assert _max_partition_rows(repeated) < 400_000


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = report_table(
        spark, [("x", 1, 1), (None, 1, 2), ("y", 2, 1)], "v string, k int, at int"
    )
    assert_same_rows(latest_per_key(df, ["k"], ["at"]), [(None, 1, 2), ("y", 2, 1)])


def test_union_with_source_resolves_columns_by_name(spark):
    labelled = report_table(spark, [(1, 0, "x")], "k int, label int, other string")
    unlabelled = report_table(spark, [("y", 2)], "other string, k int")
    tables = {"a": labelled, "b": unlabelled}
    projected = {
        name: select_existing_columns(df, ["k", "label"]) for name, df in tables.items()
    }
    assert_same_rows(
        union_with_source(projected, "source"), [("a", 1, 0), ("b", 2, None)]
    )
