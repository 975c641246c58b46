from pathlib import Path
from unittest.mock import Mock

import pytest

from tabvote.concurrency import map_concurrently
from tabvote.session import (
    CHECKPOINT_SETTING,
    discarding_work_folders,
    materialize,
    get_shared_root,
    stage_to_parquet,
)


def _mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoints_and_staged_files_use_shared_root(spark):
    root = Path(spark.conf.get(CHECKPOINT_SETTING))
    before = set(root.glob("*/rdd-*"))
    checkpointed_df = materialize(spark.range(3))
    assert set(root.glob("*/rdd-*")) - before
    assert all(
        str(root) in file
        for file in stage_to_parquet(checkpointed_df, "copy").inputFiles()
    )


def test_cleanup_removes_only_work_dirs_created_in_context(spark):
    root = Path(get_shared_root(spark))
    existing_df = stage_to_parquet(spark.range(3), "earlier")
    before = set(root.iterdir())
    with discarding_work_folders(spark):
        stage_to_parquet(existing_df, "own")
        assert set(root.iterdir()) > before
    assert set(root.iterdir()) == before
    assert existing_df.count() == 3


def test_cluster_uses_configured_checkpoint_dir():
    session = _mock_session("yarn", "hdfs:///shared/")
    assert get_shared_root(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_root(_mock_session("yarn", None))
    assert Path(get_shared_root(_mock_session("local[2]", None))).is_dir()


def test_map_concurrently_propagates_local_properties_and_preserves_order(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    actual = map_concurrently(
        spark, lambda i: (i, sc.getLocalProperty("owner")), range(20)
    )
    sc.setLocalProperty("owner", None)
    assert actual == [(i, "test") for i in range(20)]


def test_map_concurrently_cancels_pending_items_on_failure(spark):
    started = []

    def fail_first(i):
        started.append(i)
        return 1 / i + spark.range(1).count()

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, fail_first, range(100), parallelism=1)
    assert started == [0]
