"""Read Parquet tables from a data directory and build small DataFrames from in-memory results."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TRAIN = "passengers_train"
TEST = "passengers_test"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_passengers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the labelled passengers as 'train' and the passengers to score as 'test'."""
    return {
        "train": read_table(spark, data_dir, TRAIN),
        "test": read_table(spark, data_dir, TEST),
    }


def report_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from a few local rows (e.g. one per grid point) without a Python task."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
