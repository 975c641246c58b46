"""Staging of intermediate tables for multi-pass operators."""

from pyspark.sql import DataFrame

from tabvote.session import stage_to_parquet


def stage_and_release(df: DataFrame, label: str) -> DataFrame:
    """Stage a DataFrame to shared storage, then trigger JVM GC to release its shuffle files.

    Spark only cleans up shuffle files on garbage collection, which it triggers every 30 minutes by
    default. Without an explicit GC, peak disk usage is the sum of all passes, not the largest one.
    """
    staged = stage_to_parquet(df, label)
    df.sparkSession._jvm.System.gc()
    return staged
