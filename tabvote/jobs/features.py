"""Jobs that write feature and staging tables for downstream training and scoring."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tabvote import presets
from tabvote.concurrency import run_concurrently
from tabvote.operators.profile import column_profile
from tabvote.operators.relational import select_existing_columns, union_with_source
from tabvote.passengers import KEY, LABEL
from tabvote.sources.store import VersionedStore, StoredTable

FEATURE_COLUMNS = (
    KEY,
    LABEL,
    "pclass",
    "sex",
    "accompanied",
    "title",
    "embarked",
    "fare",
    "age",
)
STAGED_COLUMNS = (
    KEY,
    LABEL,
    "pclass",
    "sex",
    "age",
    "sibsp",
    "parch",
    "fare",
    "embarked",
)
MAX_ROWS_PER_FILE = 10_000_000

Datasets = Mapping[str, DataFrame]


def extract_features(imputers: PipelineModel, passengers_df: DataFrame) -> DataFrame:
    """Extract features from a batch or streaming passenger DataFrame. The label is optional."""
    return select_existing_columns(imputers.transform(passengers_df), FEATURE_COLUMNS)


def write_feature_tables(datasets: Datasets, output_path: str) -> None:
    """Fit the imputers on the 'train' dataset and save them with each dataset's feature table.

    All outputs are published atomically, so the tables and imputers are always consistent.
    """
    spark = datasets["train"].sparkSession
    imputers = presets.BATCH_IMPUTATION.fit(datasets["train"])

    def write_version(version_path: str) -> None:
        write_tasks = [
            partial(
                extract_features(imputers, df).write.parquet, f"{version_path}/{name}"
            )
            for name, df in datasets.items()
        ]
        run_concurrently(
            spark, partial(imputers.save, f"{version_path}/fills"), *write_tasks
        )

    VersionedStore(spark, output_path).publish(write_version, whole=True)


def read_feature_table(
    spark: SparkSession, output_path: str, dataset: str
) -> DataFrame:
    """Read the latest feature table for a dataset."""
    return spark.read.parquet(
        f"{VersionedStore(spark, output_path).latest_path()}/{dataset}"
    )


def load_imputers(spark: SparkSession, output_path: str) -> PipelineModel:
    """Load the imputers that produced the latest feature tables, for use on new passenger data."""
    return PipelineModel.load(
        f"{VersionedStore(spark, output_path).latest_path()}/fills"
    )


def audit_nulls(datasets: Datasets) -> DataFrame:
    """Profile each dataset's columns before (``phase`` 'raw') and after ('extracted') extraction."""
    imputers = presets.BATCH_IMPUTATION.fit(datasets["train"])

    def profile_phases(df: DataFrame) -> DataFrame:
        profiles = {
            "raw": column_profile(df),
            "extracted": column_profile(extract_features(imputers, df)),
        }
        return union_with_source(profiles, "phase")

    return union_with_source(
        {name: profile_phases(df) for name, df in datasets.items()}, "dataset"
    )


def stage_datasets(
    datasets: Datasets, output_path: str, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Overwrite the staging table with the selected columns of all datasets, and read it back.

    The table is partitioned by ``dataset``. Each dataset is repartitioned round-robin in proportion
    to its row count, so file sizes stay even despite skewed inputs or duplicate rows.
    """
    row_counts = {name: df.count() for name, df in datasets.items()}
    spark = next(iter(datasets.values())).sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    rows_per_file = min(MAX_ROWS_PER_FILE, sum(row_counts.values()) // n_cores + 1)
    repartitioned = {
        name: select_existing_columns(df, columns).repartition(
            row_counts[name] // rows_per_file + 1
        )
        for name, df in datasets.items()
    }
    staged_df = union_with_source(repartitioned, "dataset")
    table = StoredTable(spark, output_path)
    table.publish(staged_df.write.partitionBy("dataset").parquet, whole=True)
    return (
        spark.read.schema(staged_df.schema)
        .parquet(table.latest_path())
        .select(*staged_df.columns)
    )
