"""Spark session setup, shared work directories, and lineage truncation by checkpoint or Parquet."""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabvote.operators.relational import column_named
from tabvote.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing each column expression's Python call site dominates build time for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM won't JIT-compile larger methods, and codegen can fuse a whole ensemble into one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_root_lock = threading.Lock()
_owned_dirs: list[str] = []


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, leaving master, memory and shuffle sizing to spark-submit."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors, setting the checkpoint dir if unset.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode, which runs on a
    single machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _root_lock:
        root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not root:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            root = tempfile.mkdtemp(prefix="tabvote-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root and register it for cleanup."""
    work_dir = f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    _owned_dirs.append(work_dir)
    return work_dir


@contextmanager
def discarding_work_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the work directories created within this context.

    Wrap the entire job: DataFrames backed by these directories cannot be read after exit.
    """
    n_existing = len(_owned_dirs)
    try:
        yield
    finally:
        while len(_owned_dirs) > n_existing:
            file_system, work_dir = resolve_hadoop_path(spark, _owned_dirs.pop())
            file_system.delete(work_dir, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving partitioning and order."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame as Parquet so later scans can prune columns and partitions."""
    spark = df.sparkSession
    path = new_work_dir(spark, prefix)
    df.write.partitionBy(*partition_by).parquet(path)
    return (
        spark.read.schema(df.schema)
        .parquet(path)
        .select(*map(column_named, df.columns))
    )
