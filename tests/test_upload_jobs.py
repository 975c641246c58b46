from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabvote.jobs.serve import UploadService
from tabvote.jobs.uploads import (
    upsert_uploads,
    parse_passenger_files,
    get_passenger_table,
)
from tabvote.models.classifiers import PriorBaseline
from tabvote.operators import joins
from tabvote.plans import uploads
from tabvote.session import materialize
from tabvote.sources import store
from tabvote.sources.tables import read_table
from tests.support.compare import assert_matches_sql, physical_plan

# The model trained on upload 4 always predicts 0; the one trained on upload 9 always predicts 1.
RECORDS_BY_UPLOAD_MODEL_AND_CLASS = {(5, 4, 0): 6, (7, 4, 0): 4, (18, 9, 1): 2}


@pytest.fixture
def requests(spark, odd_dir):
    return read_table(spark, odd_dir, "uploads")


@pytest.fixture
def lines(spark, odd_dir):
    return read_table(spark, odd_dir, "upload_lines")


def _count_predictions(predictions_df):
    return Counter(
        (r.upload_id, r.model_upload_id, r.survived) for r in predictions_df.collect()
    )


def test_upload_id_range_filter_is_pushed_down(requests, lines, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    files = parse_passenger_files(lines, only=requests.filter("upload_id IN (4, 7)"))
    assert "LessThanOrEqual(upload_id,7)" in physical_plan(files.records())
    assert {row.upload_id for row in files.records().collect()} == {4, 7}


def test_late_request_does_not_scan_full_history(spark, lines, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    upload_ids_df = (
        spark.range(10**9, 10**9 + 500).union(spark.range(4, 5)).toDF("upload_id")
    )
    plan = physical_plan(parse_passenger_files(lines, only=upload_ids_df).records())
    assert (
        "LessThanOrEqual(upload_id,4)" in plan
        and f"ThanOrEqual(upload_id,{10**9})" in plan
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000], ids=["salted", "broadcast"])
def test_validation_scans_upload_lines_twice(
    spark, odd_dir, monkeypatch, max_broadcast_rows
):
    skew_settings = {
        "PROBE_FRACTION": 1.0,
        "MIN_HOT_ROWS": 20,
        "MAX_BROADCAST_ROWS": max_broadcast_rows,
    }
    for name, value in skew_settings.items():
        monkeypatch.setattr(joins, name, value)
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize(df)

    monkeypatch.setattr("tabvote.operators.uploads.materialize", materialize_spy)
    validation_df = materialize_spy(uploads.csv_scan_validated(spark, odd_dir))
    assert [plan.count("line_text:string>") for plan in plans] == [1, 1]
    assert ("_salt" in plans[-1]) == (max_broadcast_rows == 0)
    assert_matches_sql(validation_df, uploads.CSV_SCAN_VALIDATED_SQL, odd_dir)


def test_upsert_handles_late_replayed_and_empty_batches(
    spark, odd_dir, requests, lines, tmp_path
):
    is_new = F.col("upload_id").between(5, 100)
    for predicate in (is_new, ~is_new, is_new, F.lit(False)):
        upsert_uploads(requests.filter(predicate), lines, str(tmp_path))
    passengers_df = get_passenger_table(spark, str(tmp_path)).read().drop("received_at")
    assert_matches_sql(passengers_df, uploads.UPSERT_PASSENGERS_SQL, odd_dir)


def test_each_upload_is_scored_by_model_active_at_upload_time(
    spark, odd_dir, small_models
):
    assert (
        _count_predictions(uploads.serve_uploads(spark, odd_dir))
        == RECORDS_BY_UPLOAD_MODEL_AND_CLASS
    )


def test_requests_are_served_exactly_once(
    spark, requests, lines, tmp_path, monkeypatch
):
    service = UploadService(spark, str(tmp_path), PriorBaseline())
    assert service.predictions().isEmpty()
    service.serve(requests.filter("upload_id <= 5"), lines)

    create_marker = store.create_marker

    def fail_before_response_commit(spark, path):
        if "/answers/" in path:
            raise InterruptedError
        create_marker(spark, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "create_marker", fail_before_response_commit)
        service.serve(requests, lines)
    assert _count_predictions(service.predictions()) == {(5, 4, 0): 6}

    for _ in range(2):
        service.serve(requests, lines)
    assert (
        _count_predictions(service.predictions()) == RECORDS_BY_UPLOAD_MODEL_AND_CLASS
    )
    assert _count_predictions(service.predictions(upload_id=7)) == {(7, 4, 0): 4}
    assert sorted(path.parent.name for path in tmp_path.glob("models/*/*.done")) == [
        "4",
        "9",
    ]
    rejection_counts = Counter(row.refusal for row in service.refusals().collect())
    assert rejection_counts == {
        "not_trained": 4,
        "bad_rows": 2,
        "bad_header": 6,
        "empty": 2,
    }
