import random

import pytest

from tabvote.sources.tables import report_table
from tests.llm.support import CLASHING_COLUMNS


@pytest.fixture(autouse=True)
def few_partitions(settings):
    """Force multiple partitions and shuffle joins on small tables, with few tasks for speed."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def table(spark):
    """Build DataFrames with extra columns that collide with the operators' internal columns."""

    def build_df(rows, schema="doc_id long, text string"):
        df = report_table(spark, rows, schema)
        extra_columns = [
            f"'x' AS `{name}`" for name in CLASHING_COLUMNS if name not in df.columns
        ]
        return df.selectExpr("*", *extra_columns)

    return build_df
