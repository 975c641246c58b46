"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Intermediate arrays are many times larger than the text. Small chunks keep them in the CPU cache.
CHUNK_BYTES = 128 << 10
ROW_BYTES = 64

Columns = Sequence[Sequence]


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    limit_batch_size(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def pack_rows(matrix: np.ndarray) -> list[bytes]:
    """Serialize each matrix row to bytes for a binary column."""
    return [row.tobytes() for row in matrix]


def unpack_rows(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a non-empty column produced by ``pack_rows`` into a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    for start, end in pairwise(
        find_run_boundaries((np.cumsum(sizes) - sizes) // CHUNK_BYTES)
    ):
        yield slice(start, end)


def make_text_udf(
    func: Callable[[pa.Array], Sequence], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that computes one value per full text, treating nulls as empty strings."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)
    limit_batch_size(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        values = [
            pa.array(func(texts[chunk]), arrow_type)
            for chunk in _iter_chunk_slices(texts)
        ]
        return pa.chunked_array(values, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in schema order."""
    limit_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def to_record_batch(columns: Columns) -> pa.RecordBatch:
        typed_columns = zip(columns, arrow_schema.types, strict=True)
        return pa.record_batch(
            [pa.array(values, dtype) for values, dtype in typed_columns],
            schema=arrow_schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                pending.append(to_record_batch(columns))
                pending_bytes += pending[-1].get_total_buffer_size() + ROW_BYTES * len(
                    columns
                )
            if pending_bytes >= CHUNK_BYTES:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
        if pending:
            yield pa.concat_batches(pending)

    return df.mapInArrow(process_partition, schema)


def iter_column_batches(
    records: Iterable[tuple], batch_size: int = 1024
) -> Iterator[Columns]:
    """Transpose a stream of records into columnar batches of at most ``batch_size`` rows."""
    for batch in batched(records, batch_size):
        yield list(zip(*batch, strict=True))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into small chunks based on the byte size of a string or binary column."""
    for batch in batches:
        for chunk in _iter_chunk_slices(batch[column]):
            yield batch[chunk]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of rows to produce the output columns."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, column)), schema
    )


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield groups of consecutive rows with equal integer keys. Groups may span input batches."""
    current_key, parts = None, []
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(find_run_boundaries(*columns).tolist()):
            key = [column[start] for column in columns]
            if parts and key != current_key:
                yield pa.concat_batches(parts)
                parts = []
            current_key = key
            parts.append(batch[start:end])
    if parts:
        yield pa.concat_batches(parts)
