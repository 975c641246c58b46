"""Shared streaming helpers for reading sources, starting queries and deduplicating rows."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tabvote.session import materialize
from tabvote.sources.files import is_file

DEFAULT_FILES_PER_BATCH = 1_000

# The jobs accept arbitrarily late rows, so their state is unbounded and best kept on disk. Each
# default is applied at query start unless the session already sets that key.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a stream."""
    # The file source requires a directory or a glob, so convert a single file path to a glob.
    if is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    # By default the source skips files that are a week older than the newest one it has seen.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def _start_query(
    writer: DataStreamWriter, job_dir: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{job_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def append_output_path(job_dir: str) -> str:
    """Return the path that ``start_appending`` writes to."""
    return f"{job_dir}/rows"


def start_appending(
    stream: DataFrame, job_dir: str, every: str | None
) -> StreamingQuery:
    """Append the stream's rows to a Parquet table exactly once.

    If ``every`` is a trigger interval such as '1 minute', the query keeps running. Otherwise it
    processes the available data and stops; restarting with the same ``job_dir`` resumes from the
    checkpoint.
    """
    writer = stream.writeStream.format("parquet").option(
        "path", append_output_path(job_dir)
    )
    return _start_query(writer, job_dir, every)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch``, which must be idempotent, with each micro-batch and its ID.

    The batch is materialized first, so its state is committed exactly once whether the function
    reads it several times or, on a replay, not at all.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda batch, batch_id: process_batch(materialize(batch), batch_id)
    )
    conf = stream.sparkSession.conf
    unset_keys = [key for key in _STATE_DEFAULTS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_DEFAULTS[key])
        return _start_query(writer, job_dir, every)
    finally:
        for key in unset_keys:
            conf.unset(key)


def pre_aggregate_duplicates(stream: DataFrame) -> DataFrame:
    """Collapse duplicate rows within each Arrow batch, counting them in ``n_copies``.

    Streaming joins and deduplication have no map-side combine. This emulates one, so heavily
    duplicated rows do not overload the single task that handles their key.
    """
    columns = stream.columns

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")]).select(
                [*columns, "count_all"]
            )
            yield from counts.rename_columns([*columns, "n_copies"]).to_batches()

    fields = [StructField(field.name, field.dataType) for field in stream.schema]
    return stream.mapInArrow(
        combine, StructType([*fields, StructField("n_copies", LongType())])
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows, no matter how late the duplicates arrive."""
    return pre_aggregate_duplicates(stream).drop("n_copies").dropDuplicates()
