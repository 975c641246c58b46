"""Parse and validate uploaded CSV files in bulk.

The input is a single table of (upload_id, line_no, line_text), where line 1 is a file's header and
all other non-empty lines are records. Processing is per line, so one large file parallelises as
well as many small ones. Input rows are deduplicated.
"""

import operator
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabvote.functions import csv_fields
from tabvote.operators import joins
from tabvote.operators.ordering import with_running_maxima
from tabvote.session import materialize, stage_to_parquet
from tabvote.sources.layout import CsvLayout

TRAIN_ROUTE = "train"
ACCEPTED = "ok"

# Number of equal-width buckets for a batch's upload ids, and maximum number of id ranges to scan.
N_ID_BUCKETS = 65_536
MAX_ID_RANGES = 32

_LINE_COLUMNS = ["upload_id", "line_no", "line_text"]


def _split(lines: DataFrame, condition: Column) -> DataFrame:
    deduped_df = (
        lines.filter(condition & (F.col("line_text") != ""))
        .select(*_LINE_COLUMNS)
        .distinct()
    )
    return deduped_df.withColumn("fields", csv_fields.split_fields(F.col("line_text")))


def _parse_headers(lines: DataFrame) -> DataFrame:
    return _split(lines, F.col("line_no") == 1)


def _parse_records(lines: DataFrame) -> DataFrame:
    return _split(lines, F.col("line_no") != 1)


def _build_id_range_filter(upload_ids_df: DataFrame) -> Column:
    """Build a predicate that covers the upload ids with a few ranges, skipping the largest gaps."""
    upload_id = F.col("upload_id")
    bounds = F.min(upload_id), F.max(upload_id)
    min_id, max_id = upload_ids_df.agg(*bounds).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.floor(upload_id / ((max_id - min_id) // N_ID_BUCKETS + 1))
    starts, stops = zip(
        *sorted(row[1:] for row in upload_ids_df.groupBy(bucket).agg(*bounds).collect())
    )
    indices_by_gap = sorted(
        range(1, len(starts)), key=lambda i: stops[i - 1] - starts[i]
    )
    split_indices = [0, *sorted(indices_by_gap[: MAX_ID_RANGES - 1]), len(starts)]
    ranges = (
        upload_id.between(starts[a], stops[b - 1])
        for a, b in zip(split_indices, split_indices[1:])
    )
    return reduce(operator.or_, ranges)


class UploadedFiles:
    """Parse and validate uploaded lines against a CSV layout with key and label columns.

    Pass a DataFrame of requests as ``only`` to read just their files. Their id ranges are pushed
    down to the scan, so a small batch skips most of the history, even with late-arriving requests.
    The lines are scanned twice: once for the headers and once for the records.
    """

    def __init__(
        self,
        lines: DataFrame,
        layout: CsvLayout,
        key: str,
        label: str,
        only: DataFrame | None = None,
    ):
        self.layout = layout
        self.key = key
        self.label = label
        self.lines = self._scanned = lines
        if only is not None:
            upload_ids_df = materialize(only.select("upload_id").distinct())
            self._scanned = lines.filter(_build_id_range_filter(upload_ids_df))
            self.lines = self.join_by_upload(self._scanned, upload_ids_df, "semi")

    def join_by_upload(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join lines or records to an already materialised lookup table with one row per upload."""
        if lookup_df.count() <= joins.MAX_BROADCAST_ROWS:
            return df.join(F.broadcast(lookup_df), "upload_id", how)
        return self._large_files.salted_join(df, lookup_df, how, spread_by="line_no")

    @cached_property
    def _large_files(self) -> joins.Lookup:
        return joins.Lookup.probe(self._scanned, ["upload_id"])

    @cached_property
    def _header_places(self) -> DataFrame:
        """Each file's header field count and the index of each layout column (-1 if absent)."""
        fields = F.col("fields")
        positions = (
            (F.array_position(fields, column.header).cast("int") - 1).alias(
                f"{column.name}_at"
            )
            for column in self.layout
        )
        n_fields = F.array_size(fields).alias("n_fields")
        return materialize(
            _parse_headers(self.lines).select("upload_id", n_fields, *positions)
        )

    def records(self) -> DataFrame:
        """Parse each record into typed columns using its file's header.

        Invalid records have a ``reason`` and keep their ``line_text``; both are null for valid ones.
        """
        raw_df = self.join_by_upload(
            _parse_records(self.lines), self._header_places, "left"
        ).withColumns(
            {
                f"{name}_text": F.get("fields", F.col(f"{name}_at"))
                for name in self.layout.names
            }
        )
        typed_df = raw_df.withColumns(
            {
                column.name: csv_fields.parse_field(
                    F.col(f"{column.name}_text"), column.data_type
                )
                for column in self.layout
            }
        )
        invalid_line = F.when(F.col("reason").isNotNull(), F.col("line_text"))
        return typed_df.withColumn("reason", self._fault()).select(
            "upload_id",
            "line_no",
            *self.layout.names,
            invalid_line.alias("line_text"),
            "reason",
        )

    def staged_records(self) -> DataFrame:
        """Stage the parsed records to Parquet so that repeated reads do not reparse them."""
        return stage_to_parquet(self.records(), "records")

    def _fault(self) -> Column:
        error_reason = (
            F.when(F.col("n_fields").isNull(), "missing or misquoted header")
            .when(F.col("fields").isNull(), "broken quoting")
            .when(F.array_size("fields") != F.col("n_fields"), "wrong number of fields")
        )
        for column in self.layout:
            if column.data_type != "string":
                is_present = ~csv_fields.is_missing(
                    F.col(f"{column.name}_text"), column.data_type
                )
                is_invalid = is_present & F.col(column.name).isNull()
                error_reason = error_reason.when(
                    is_invalid, f"invalid number in {column.header}"
                )
        return error_reason.when(F.col(self.key).isNull(), "missing key")

    def verdicts(
        self, requests_df: DataFrame, records_df: DataFrame | None = None
    ) -> DataFrame:
        """Validate each distinct request, adding ``verdict``, n_records, n_bad and first_bad_line.

        A training file must also have the label in its header, and a 0 or 1 label in every record.
        Pass the staged records, if available, to avoid parsing them again.
        """
        records_df = self.records() if records_df is None else records_df
        is_malformed = F.col("reason").isNotNull()
        has_invalid_label = ~F.col(self.label).isin(0, 1).eqNullSafe(True)

        def summarize_errors(is_invalid: Column) -> Column:
            first_line = F.min(F.when(is_invalid, F.col("line_no")))
            return F.struct(
                F.count_if(is_invalid).alias("n"), first_line.alias("first_line")
            )

        # Count errors under both routes' rules to avoid joining the lines to the requests.
        counts_df = records_df.groupBy("upload_id").agg(
            F.count("*").alias("n_records"),
            summarize_errors(is_malformed).alias("scoring_faults"),
            summarize_errors(is_malformed | has_invalid_label).alias("training_faults"),
        )

        def has_required_columns(layout: CsvLayout) -> Column:
            positions = (
                F.col(f"{column.name}_at") for column in layout if column.required
            )
            return F.array_min(F.array(*positions)) >= 0

        headers_df = self._header_places.select(
            "upload_id",
            has_required_columns(self.layout.without(self.label)).alias("can_score"),
            has_required_columns(self.layout).alias("can_train"),
        )
        is_training = F.col("route") == TRAIN_ROUTE
        has_valid_header = F.when(is_training, F.col("can_train")).otherwise(
            F.col("can_score")
        )
        errors = F.when(is_training, F.col("training_faults")).otherwise(
            F.col("scoring_faults")
        )
        verdict = (
            F.when(F.col("n_records").isNull(), "empty")
            .when(~has_valid_header.eqNullSafe(True), "bad_header")
            .when(errors.n > 0, "bad_rows")
            .otherwise(ACCEPTED)
        )
        return (
            requests_df.distinct()
            .join(counts_df, "upload_id", "left")
            .join(headers_df, "upload_id", "left")
            .select(
                *requests_df.columns,
                verdict.alias("verdict"),
                F.coalesce("n_records", F.lit(0)).alias("n_records"),
                F.coalesce(errors.n, F.lit(0)).alias("n_bad"),
                errors.first_line.alias("first_bad_line"),
            )
        )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's schema, using the narrowest type that fits all values of each field.

    Values are pre-aggregated by field count and position, so only aggregates join to the headers.
    """

    def explode_fields(split_df: DataFrame) -> DataFrame:
        n_fields = F.array_size("fields").alias("n_fields")
        # posexplode_outer stops Spark from splitting each line again in a filter before the explode.
        exploded = F.posexplode_outer("fields").alias("place", "field")
        fields_df = (
            split_df.select("upload_id", n_fields, "fields")
            .select("*", exploded)
            .drop("fields")
        )
        return fields_df.filter(F.col("field").isNotNull())

    field = F.col("field")
    join_keys = ["upload_id", "n_fields", "place"]
    field_stats_df = (
        explode_fields(_parse_records(lines))
        .filter(~csv_fields.is_missing(field, "double"))
        .groupBy(*join_keys)
        .agg(
            F.max(csv_fields.narrowest_type(field)).alias("widest"),
            F.count("*").alias("n"),
        )
    )
    widest_type = F.get(F.lit(list(csv_fields.WIDENING_TYPES)), F.col("widest"))
    return (
        explode_fields(_parse_headers(lines))
        .join(field_stats_df, join_keys, "left")
        .select(
            "upload_id",
            (F.col("place") + 1).alias("field_no"),
            csv_fields.unescape(field).alias("field_name"),
            F.coalesce(widest_type, F.lit("string")).alias("inferred_type"),
            F.coalesce("n", F.lit(0)).alias("n_filled"),
        )
    )


def replay_requests(verdicts_df: DataFrame) -> DataFrame:
    """Add each request's ``status``, ``model_upload_id``, ``n_rows`` and ``refusal`` reason.

    In arrival order, an accepted training file replaces the active model, which then serves the
    scoring requests. This uses a running maximum instead of a join, so it scales regardless of
    the number of training requests.
    """
    order_cols = ["received_at", "upload_id"]
    is_training = F.col("route") == TRAIN_ROUTE
    is_accepted = F.col("verdict") == ACCEPTED
    marked_df = verdicts_df.withColumn(
        "model", F.when(is_training & is_accepted, F.struct(*order_cols))
    )
    replayed_df = with_running_maxima(marked_df, [], order_cols, {"in_force": "model"})
    status = (
        F.when(is_training & is_accepted, "trained")
        .when(~is_training & F.col("in_force").isNull(), "not_trained")
        .when(is_accepted, "predicted")
        .otherwise("rejected")
    )
    n_rows = F.when(status.isin("trained", "predicted"), F.col("n_records")).otherwise(
        0
    )
    rejection_reason = F.when(status == "rejected", F.col("verdict")).when(
        status == "not_trained", status
    )
    return replayed_df.select(
        *verdicts_df.columns,
        status.alias("status"),
        F.when(status == "predicted", F.col("in_force.upload_id")).alias(
            "model_upload_id"
        ),
        n_rows.alias("n_rows"),
        rejection_reason.alias("refusal"),
    )
