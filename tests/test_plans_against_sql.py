"""Check each query that has a reference SQL statement against DuckDB's result for that SQL."""

import importlib
import pkgutil

import pytest

import tabvote.plans
from tabvote.operators import joins
from tests.support.compare import assert_matches_sql


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(tabvote.plans.__path__):
        module = importlib.import_module(f"tabvote.plans.{module_info.name}")
        for name, sql in vars(module).items():
            if name.endswith("_SQL"):
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(query, sql, id=query.__name__)


parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), list(_discover_queries_with_sql())
)


@parametrize_queries
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


@parametrize_queries
def test_query_matches_sql_on_edge_cases_with_hot_keys(
    spark, odd_dir, many_partitions, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 20)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
