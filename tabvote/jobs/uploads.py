"""Ingestion jobs for uploaded files: import records or upsert them into the passenger table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.operators.uploads import ACCEPTED, UploadedFiles
from tabvote.passengers import KEY, LABEL, LABELLED_LAYOUT
from tabvote.session import materialize
from tabvote.sources.store import LatestTable, StoredTable


def parse_passenger_files(
    lines: DataFrame, only: DataFrame | None = None
) -> UploadedFiles:
    """Parse uploaded lines as passenger files, optionally limited to the requests in ``only``."""
    return UploadedFiles(lines, LABELLED_LAYOUT, KEY, LABEL, only)


def import_records(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Return valid typed records and overwrite the quarantine with invalid ones and their reasons."""
    records = parse_passenger_files(lines).staged_records()
    is_valid = F.col("reason").isNull()
    invalid_records = records.filter(~is_valid).select(
        "upload_id", "line_no", "line_text", "reason"
    )
    StoredTable(lines.sparkSession, quarantine_path).replace(invalid_records)
    return records.filter(is_valid).drop("line_text", "reason")


def get_passenger_table(spark: SparkSession, path: str) -> LatestTable:
    """Return the table that stores the latest record for each passenger."""
    return LatestTable(
        spark, path, [KEY], recency=["received_at", "upload_id", "line_no"]
    )


def upsert_uploads(requests: DataFrame, lines: DataFrame, table_path: str) -> None:
    """Upsert a batch's accepted uploads. Batches may overlap and arrive out of order."""
    files = parse_passenger_files(lines, only=requests)
    records = files.staged_records()
    accepted = files.verdicts(requests, records).filter(F.col("verdict") == ACCEPTED)
    arrival_times = materialize(accepted.select("upload_id", "received_at"))
    updates = files.join_by_upload(records, arrival_times)
    get_passenger_table(lines.sparkSession, table_path).upsert(
        updates.select(*LABELLED_LAYOUT.names, "upload_id", "line_no", "received_at")
    )
