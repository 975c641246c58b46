import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tabvote.sources import store
from tabvote.sources.files import list_folder
from tabvote.sources.store import LatestTable, VersionedStore, StoredTable, TotalsTable
from tabvote.sources.tables import report_table
from tests.support.compare import assert_same_rows


def test_append_adds_rows_and_replace_overwrites(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(0, 1))
    table.append(spark.range(1, 2))
    assert_same_rows(table.read(), [(0,), (1,)])
    table.replace(spark.range(5, 6))
    table.append(spark.range(6, 7))
    assert_same_rows(table.read(), [(5,), (6,)])


def test_compaction_limits_listing_and_reads_after_many_appends(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(200):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    table.append(spark.range(5), 199)
    listed_names = []

    def list_folder_spy(spark, path):
        listed_names.extend(names := list_folder(spark, path))
        return names

    monkeypatch.setattr(store, "list_folder", list_folder_spy)
    assert [version.span for version in table.current()] == [64, 64, 64, 8]
    assert len(listed_names) < 5 * (2 * store.FAN_OUT + 1)
    assert_same_rows(table.read(), zip(range(200)))


def test_versions_stay_ordered_across_gaps_and_directories(spark, tmp_path):
    numbers = [3, 15, 16, 255, 256, 4097, 10**9]
    versioned_store = VersionedStore(spark, str(tmp_path))
    for number in (*numbers, 20):
        versioned_store.publish(lambda _: None, whole=number == 255, number=number)
    assert [version.number for version in versioned_store.versions()] == numbers
    assert [version.number for version in versioned_store.current()] == numbers[3:]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    failing_expr = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("stopped")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(spark.range(100).select(failing_expr.alias("id")))
    assert_same_rows(table.read(), [(0,)])


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = TotalsTable(spark, str(tmp_path), ["k"])
    for batch_id in (0, 1, 1, 2):
        table.add(
            report_table(spark, [("a", 1), (f"b{batch_id}", 5)], "k string, n bigint"),
            batch_id,
        )
    assert_same_rows(table.read(), [("a", 3), ("b0", 5), ("b1", 5), ("b2", 5)])


def test_upsert_keeps_latest_row_before_and_after_compaction(spark, tmp_path):
    table = LatestTable(spark, str(tmp_path), ["k"], ["at"], max_parts=2)
    batches = [
        [(1, 5, "new"), (1, 4, "old")],
        [(1, 3, "late"), (2, 1, "x")],
        [(2, 2, None)],
    ]
    for i, batch in enumerate([*batches, *batches]):
        table.upsert(report_table(spark, batch, "k int, at int, v string"))
        assert len(table.stored.current()) <= 2
        if i >= 2:
            assert_same_rows(table.read(), [(1, 5, "new"), (2, 2, None)])
