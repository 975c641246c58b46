import os
import statistics
from collections import defaultdict
from dataclasses import replace

import pytest

from tabvote import presets
from tabvote.models.classifiers import Perceptron
from tabvote.session import build_session
from tests.support import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tabvote tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd():
    """Return small synthetic tables covering all known edge cases, as lists of dicts by name."""
    return tables.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd, tmp_path_factory):
    return tables.write_tables(tmp_path_factory.mktemp("odd"), odd)


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and auto-broadcast so small tables behave like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def small_models(monkeypatch):
    """Use smaller models and only the first and last point of each grid, for job wiring tests."""

    def shrink(classifier):
        if isinstance(classifier, Perceptron):
            return replace(classifier, max_iterations=12)
        return replace(classifier, n_trees=3)

    for members in (presets.BATCH_MEMBERS, presets.STUDY_MEMBERS):
        for name, member in members.items():
            monkeypatch.setitem(members, name, shrink(member))
    for grids in (presets.BATCH_GRIDS, presets.STUDY_GRIDS):
        for name, grid in grids.items():
            monkeypatch.setitem(grids, name, [shrink(grid[0]), shrink(grid[-1])])
    monkeypatch.setattr(
        presets, "SERVICE_CLASSIFIER", shrink(presets.SERVICE_CLASSIFIER)
    )


@pytest.fixture(scope="session")
def group_baseline(odd):
    """Score a baseline that predicts the majority training label per sex and class on a table."""
    labels = defaultdict(list)
    for row in odd["passengers_train"]:
        labels[row["sex"], row["pclass"]].append(row["survived"])

    def compute_accuracy(table_name):
        return statistics.fmean(
            row["survived"]
            == statistics.mode(labels.get((row["sex"], row["pclass"]), [0]))
            for row in odd[table_name]
        )

    return compute_accuracy


@pytest.fixture
def assert_predicts_well(odd, group_baseline):
    """Assert one prediction per test row and accuracy above the sex-and-class baseline."""
    passengers = odd["passengers_test"]
    labels = {row["passenger_id"]: row["survived"] for row in passengers}
    survival_rate = statistics.fmean(labels.values())

    def check_predictions(rows):
        assert sorted(r.passenger_id for r in rows) == sorted(
            r["passenger_id"] for r in passengers
        )
        accuracy = statistics.fmean(
            row.survived == labels[row.passenger_id] for row in rows
        )
        assert accuracy > max(survival_rate, 1 - survival_rate) + 0.1
        assert accuracy > group_baseline("passengers_test")

    return check_predictions
