import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tests.support.tables import SCHEMAS


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.6g}") if isinstance(value, float) else value)
        for value in row
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match DuckDB's result for `sql` on the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        expected = connection.sql(sql)
        assert actual.columns == list(expected.columns)
        assert_same_rows(actual, expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
