"""Split large CSV files into smaller chunks, each with the header and only complete records.

Spark parses a multiline CSV file in a single task. Under RFC 4180, however, a line ends a record
if and only if the cumulative quote count at that point is even, and both reading the lines and
computing the running counts can be done in parallel.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabvote.operators.joins import broadcast_if_small
from tabvote.operators.ordering import with_running_sums
from tabvote.session import stage_to_parquet, new_work_dir

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def split_large_files(spark: SparkSession, path: str) -> str:
    """Split the files and return a glob for the chunks, or ``path`` if each fits one partition."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    split_bytes = parse_bytes(spark.conf.get(_SPLIT_SETTING))
    files = spark.read.format("binaryFile").load(path)
    if files.filter(F.col("length") > split_bytes).isEmpty():
        return path

    lines = _read_lines_with_offsets(spark, path, split_bytes)
    boundaries = broadcast_if_small(_find_split_boundaries(lines))
    # A chunk is keyed by its first record's offset. Earlier lines belong to the previous chunk.
    chunk_start = F.when(F.col("offset") >= F.col("first_start"), F.col("first_start"))
    body = lines.join(boundaries, ["file", "stretch"]).withColumn(
        "piece", F.coalesce(chunk_start, "earlier_start")
    )
    later_chunks = boundaries.filter("first_start > 0").selectExpr(
        "file", "first_start AS piece"
    )
    headers = later_chunks.join(_header_lines(lines), "file").filter(
        "piece > header_offset"
    )
    columns = ["file", "piece", "offset", "value"]
    chunk_lines = (
        body.select(*columns)
        .union(headers.select(*columns))
        .select(
            F.md5(F.concat_ws(" ", "file", "piece")).alias("name"), "offset", "value"
        )
    )
    output_dir = new_work_dir(spark, "csv-pieces")
    ordered = (
        chunk_lines.repartition("name")
        .sortWithinPartitions("name", "offset")
        .drop("offset")
    )
    ordered.write.partitionBy("name").option("maxRecordsPerFile", 0).text(output_dir)
    return f"{output_dir}/*"


def _read_lines_with_offsets(
    spark: SparkSession, path: str, split_bytes: int
) -> DataFrame:
    """Read each line with its byte offset, split index and record start/end flags."""
    line = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
        line,
        (F.octet_length(line) + 1).alias("size"),
        (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))).alias(
            "n_quotes"
        ),
    )
    sums = {"end": "size", "quotes_so_far": "n_quotes"}
    with_sums = with_running_sums(
        lines, ["file"], ["file_block_start", "read_order"], sums
    )
    offset = F.col("end") - F.col("size")
    with_offsets = with_sums.select(
        "file",
        line,
        offset.alias("offset"),
        F.floor(offset / split_bytes).alias("stretch"),
        ((F.col("quotes_so_far") - F.col("n_quotes")) % 2 == 0).alias("starts_record"),
        (F.col("quotes_so_far") % 2 == 0).alias("ends_record"),
    )
    return stage_to_parquet(with_offsets, "csv-lines")


def _find_split_boundaries(lines: DataFrame) -> DataFrame:
    """Return each split's first record offset and the last such offset in any preceding split."""
    file_window = Window.partitionBy("file").orderBy("stretch")
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    first_start = F.min(F.when(F.col("starts_record"), F.col("offset"))).alias(
        "first_start"
    )
    starts = lines.groupBy("file", "stretch").agg(first_start)
    return starts.withColumn(
        "earlier_start", F.max("first_start").over(preceding_splits)
    )


def _header_lines(lines: DataFrame) -> DataFrame:
    """Return each file's lines through the end of its first non-blank record."""
    record_ends = lines.filter(F.col("ends_record") & F.col("value").rlike(r"\S"))
    header_ends = record_ends.groupBy("file").agg(
        F.min("offset").alias("header_offset")
    )
    return lines.join(broadcast_if_small(header_ends), "file").filter(
        "offset <= header_offset"
    )
