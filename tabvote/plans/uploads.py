"""Queries over CSV files uploaded to the training and prediction service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabvote.jobs.serve import UploadService
from tabvote.jobs.uploads import (
    import_records,
    upsert_uploads,
    parse_passenger_files,
    get_passenger_table,
)
from tabvote.operators.uploads import TRAIN_ROUTE, infer_schemas, replay_requests
from tabvote.passengers import LABEL, LABELLED_LAYOUT
from tabvote.session import new_work_dir
from tabvote.sources.layout import CsvColumn
from tabvote.sources.store import StoredTable
from tabvote.sources.tables import read_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploads")


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def _validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_passenger_files(_read_lines(spark, data_dir)).verdicts(
        _read_requests(spark, data_dir)
    )


def _text_sql(column: CsvColumn) -> str:
    text_expr = f"nullif(fields[list_position(names, '{column.header}')], '')"
    return f"nullif({text_expr}, 'NaN')" if column.data_type == "double" else text_expr


def _value_sql(column: CsvColumn) -> str:
    text_expr = _text_sql(column)
    if column.data_type == "string":
        return text_expr
    pattern = r"-?[0-9]+(\.[0-9]+)?" if column.data_type == "double" else "-?[0-9]+"
    cast_expr = f"try_cast({text_expr} AS {column.data_type})"
    return f"if(regexp_full_match({text_expr}, '{pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_SPLIT_LINES = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') THEN [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line_text, ',({_FIELD_PATTERN})', 1)
    ] END AS fields
    FROM (SELECT DISTINCT * FROM upload_lines WHERE line_text <> '')
), headers AS (
    SELECT upload_id, fields AS names FROM split WHERE line_no = 1 AND fields IS NOT NULL
)"""
_INVALID_NUMBER_CASES = " ".join(
    f"WHEN {_text_sql(c)} IS NOT NULL AND {c.name} IS NULL THEN 'invalid number in {c.header}'"
    for c in LABELLED_LAYOUT
    if c.data_type != "string"
)
_RECORDS = f"""{_SPLIT_LINES}, typed AS (
    SELECT *, {", ".join(f"{_value_sql(column)} AS {column.name}" for column in LABELLED_LAYOUT)}
    FROM split LEFT JOIN headers USING (upload_id) WHERE line_no <> 1
), records AS (
    SELECT * EXCLUDE (names, fields), CASE
        WHEN names IS NULL THEN 'missing or misquoted header'
        WHEN fields IS NULL THEN 'broken quoting'
        WHEN len(fields) <> len(names) THEN 'wrong number of fields'
        {_INVALID_NUMBER_CASES}
        WHEN passenger_id IS NULL THEN 'missing key' END AS reason
    FROM typed
)"""
_REQUIRED_HEADERS = [
    column.header for column in LABELLED_LAYOUT.without(LABEL) if column.required
]
VERDICTS = f"""{_RECORDS}, judged AS (
    SELECT requests.*, line_no,
           line_no IS NOT NULL AND (
               reason IS NOT NULL OR (route = 'train' AND coalesce(survived, -1) NOT IN (0, 1))
           ) AS is_bad,
           coalesce(
               list_has_all(names, {_REQUIRED_HEADERS}) AND (route <> 'train' OR 'Survived' IN names), false
           ) AS header_ok
    FROM (SELECT DISTINCT * FROM uploads) AS requests
    LEFT JOIN records USING (upload_id) LEFT JOIN headers USING (upload_id)
), verdicts AS (
    SELECT upload_id, route, received_at, count(line_no) AS n_records,
           count(*) FILTER (is_bad) AS n_bad, min(line_no) FILTER (is_bad) AS first_bad_line,
           CASE WHEN n_records = 0 THEN 'empty' WHEN NOT header_ok THEN 'bad_header'
                WHEN n_bad > 0 THEN 'bad_rows' ELSE 'ok' END AS verdict
    FROM judged GROUP BY upload_id, route, received_at, header_ok
)"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of all uploads as typed rows and quarantine the invalid ones."""
    return import_records(
        _read_lines(spark, data_dir), new_work_dir(spark, "quarantine")
    )


CSV_SCAN_SQL = f"""
WITH {_RECORDS} SELECT * EXCLUDE (line_text, reason) FROM records WHERE reason IS NULL
"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import uploads and return each quarantined line with its raw text and first error."""
    quarantine_path = new_work_dir(spark, "quarantine")
    import_records(_read_lines(spark, data_dir), quarantine_path)
    return StoredTable(spark, quarantine_path).read()


CSV_QUARANTINE_SQL = f"""
WITH {_RECORDS} SELECT upload_id, line_no, line_text, reason FROM records WHERE reason IS NOT NULL
"""


def csv_scan_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's file-level validation result and first invalid line, if any."""
    validation_df = _validate_uploads(spark, data_dir)
    return validation_df.select(
        "upload_id", "verdict", "n_records", "n_bad", "first_bad_line"
    )


CSV_SCAN_VALIDATED_SQL = f"""
WITH {VERDICTS} SELECT upload_id, verdict, n_records, n_bad, first_bad_line FROM verdicts
"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's schema from all of its values."""
    return infer_schemas(_read_lines(spark, data_dir))


CSV_INFER_SCHEMA_SQL = rf"""
WITH {_SPLIT_LINES}, named AS (
    SELECT upload_id, generate_subscripts(names, 1)::INT AS field_no, unnest(names) AS field_name
    FROM headers
), cells AS (
    SELECT upload_id, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS cell
    FROM split JOIN headers USING (upload_id) WHERE line_no <> 1 AND len(fields) = len(names)
), filled AS (
    SELECT *, regexp_full_match(cell, '-?[0-9]+') AS is_whole
    FROM cells WHERE cell NOT IN ('', 'NaN')
)
SELECT upload_id, named.field_no, field_name, CASE
           WHEN bool_and(is_whole AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
           WHEN bool_and(is_whole AND try_cast(cell AS BIGINT) IS NOT NULL) THEN 'bigint'
           WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
           ELSE 'string' END AS inferred_type,
       count(cell) AS n_filled
FROM named LEFT JOIN filled USING (upload_id, field_no)
GROUP BY upload_id, named.field_no, field_name
"""


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests and return each one's status and the model that served it."""
    outcomes_df = replay_requests(_validate_uploads(spark, data_dir).drop("file_name"))
    return outcomes_df.select("upload_id", "status", "model_upload_id", "n_rows")


REQUEST_OUTCOMES_SQL = f"""
WITH {VERDICTS}, replayed AS (
    SELECT *, last_value(if(route = 'train' AND verdict = 'ok', upload_id, NULL) IGNORE NULLS)
              OVER (ORDER BY received_at, upload_id) AS in_force
    FROM verdicts
)
SELECT upload_id,
       CASE WHEN route = 'train' THEN if(verdict = 'ok', 'trained', 'rejected')
            WHEN in_force IS NULL THEN 'not_trained'
            ELSE if(verdict = 'ok', 'predicted', 'rejected') END AS status,
       if(status = 'predicted', in_force, NULL) AS model_upload_id,
       if(status IN ('trained', 'predicted'), n_records, 0) AS n_rows
FROM replayed
"""


def upsert_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert training uploads, then the rest, keeping each passenger's latest accepted record."""
    requests_df = _read_requests(spark, data_dir)
    lines_df = _read_lines(spark, data_dir)
    path = new_work_dir(spark, "passengers")
    is_training = F.col("route") == TRAIN_ROUTE
    for batch_df in (requests_df.filter(is_training), requests_df.filter(~is_training)):
        upsert_uploads(batch_df, lines_df, path)
    return get_passenger_table(spark, path).read().drop("received_at")


UPSERT_PASSENGERS_SQL = f"""
WITH {VERDICTS}
SELECT {", ".join(LABELLED_LAYOUT.names)}, upload_id, line_no
FROM records JOIN verdicts USING (upload_id) WHERE verdict = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY passenger_id ORDER BY received_at DESC, upload_id DESC, line_no DESC
) = 1
"""


def serve_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all records of accepted prediction uploads with the model active at request time."""
    service = UploadService(spark, new_work_dir(spark, "service"))
    service.serve(_read_requests(spark, data_dir), _read_lines(spark, data_dir))
    return service.predictions()
