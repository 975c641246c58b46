import statistics
from collections import Counter

import pytest

from tabvote import presets
from tabvote.models.classifiers import BoostedTrees, Perceptron, RandomForest
from tabvote.passengers import LABEL
from tabvote.plans import features
from tests.support import brute


@pytest.fixture
def train(odd):
    return odd["passengers_train"]


@pytest.fixture
def commoner_share(train):
    return max(Counter(row[LABEL] for row in train).values()) / len(train)


def test_param_grid_sizes_and_order():
    assert {name: len(grid) for name, grid in presets.BATCH_GRIDS.items()} == {
        "gbt": 21,
        "rf": 28,
        "mlp": 6,
    }
    assert {name: len(grid) for name, grid in presets.STUDY_GRIDS.items()} == {
        "gbt": 28,
        "rf": 40,
        "mlp": 3,
    }
    assert presets.BATCH_GRIDS["gbt"][8] == BoostedTrees(
        20, max_depth=4, learning_rate=0.1
    )
    assert presets.BATCH_GRIDS["rf"][6] == RandomForest(
        20, max_depth=4, feature_share=0.75
    )
    assert presets.BATCH_GRIDS["mlp"][3] == Perceptron(
        (50, 50), 100, "gd", step_size=0.01
    )
    assert presets.STUDY_GRIDS["rf"][0] == RandomForest(
        100, max_depth=30, feature_share="sqrt"
    )
    assert presets.STUDY_GRIDS["gbt"][-1] == BoostedTrees(
        100, max_depth=9, learning_rate=0.3
    )


def _expected_metrics(rows):
    tp = sum(row.prediction and row[LABEL] for row in rows)
    n_predicted = sum(row.prediction for row in rows)
    n_positive = sum(row[LABEL] for row in rows)
    return (
        statistics.fmean(row.prediction == row[LABEL] for row in rows),
        tp / n_predicted,
        tp / n_positive,
        2 * tp / (n_predicted + n_positive),
        brute.auc([row[LABEL] for row in rows], [row.score for row in rows]),
    )
