"""Streaming job that validates uploads as their requests arrive and maintains daily totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabvote.jobs.uploads import parse_passenger_files
from tabvote.operators.uploads import ACCEPTED
from tabvote.session import materialize
from tabvote.sources.store import StoredTable, TotalsTable
from tabvote.streaming.runner import deduplicate_stream, start_foreach_batch

REQUEST_SCHEMA = (
    "upload_id bigint, route string, file_name string, received_at timestamp_ntz"
)


def rejections_table(spark: SparkSession, job_dir: str) -> StoredTable:
    """Return the rejections table: one row per upload with file name, verdict and first bad line."""
    return StoredTable(spark, f"{job_dir}/rejections")


def daily_totals_table(spark: SparkSession, job_dir: str) -> TotalsTable:
    """Return the table of n_uploads, n_records and n_bad per day, route and verdict."""
    return TotalsTable(spark, f"{job_dir}/daily", ["received_on", "route", "verdict"])


def start_validating(
    requests: DataFrame, lines_path: str, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Validate each new request. Its file must already be fully written to the lines table."""
    spark = requests.sparkSession

    def validate_batch(batch: DataFrame, batch_id: int) -> None:
        # Re-read on every batch to pick up files added since the previous one.
        lines = spark.read.parquet(lines_path)
        verdicts = materialize(parse_passenger_files(lines, only=batch).verdicts(batch))
        rejections_table(spark, job_dir).append(
            verdicts.filter(F.col("verdict") != ACCEPTED), batch_id
        )
        received_on = F.to_date("received_at").alias("received_on")
        n_uploads = F.lit(1).alias("n_uploads")
        increments = verdicts.select(
            received_on, "route", "verdict", n_uploads, "n_records", "n_bad"
        )
        daily_totals_table(spark, job_dir).add(increments, batch_id)

    return start_foreach_batch(
        deduplicate_stream(requests), validate_batch, job_dir, every
    )
