"""Check that per-row work, such as parsing or scoring, runs only once per job."""

import threading

from pyspark.sql import functions as F
from tabvote.functions.text import default_if_empty
from tabvote.passengers import normalized_title
from tests.support.compare import physical_plan


def _make_row_counter(spark):
    """Return an integer identity UDF and an accumulator counting the rows it processes."""
    row_count = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counting_udf(value):
        row_count.add(1)
        return value

    return counting_udf, row_count


def test_title_regex_is_evaluated_once(spark):
    names_df = spark.createDataFrame(
        [("",), ("\n",), (None,), ("Mlle. A",)], "full_name string"
    )
    assert (
        physical_plan(names_df.select(normalized_title().alias("t"))).count(
            "regexp_extract"
        )
        == 1
    )
    filled = names_df.select(default_if_empty(F.col("full_name"), "$1\\")).collect()
    assert filled == [("$1\\",), ("\n",), (None,), ("Mlle. A",)]
