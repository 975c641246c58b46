"""Check queries on small synthetic tables against hand-computed results."""

import pytest

from tabvote.plans import evaluation, exploration, profiling, votes
from tests.support import tables
from tests.support.compare import assert_same_rows

TRAIN_COLUMNS = (
    "survived",
    "pclass",
    "sex",
    "fare",
    "embarked",
    "ticket",
    "sibsp",
    "parch",
    "cabin",
)
TRAIN = [
    (1, 1, "female", 10.0, "S", "b", 0, None, None),
    (0, 1, "male", 20.0, "S", "a", 0, None, None),
    (1, 1, "female", 40.0, "C", "B", 0, None, None),
    (0, 1, None, 300.0, None, "b", 0, None, None),
    (0, 4, "female", 5.0, "S", None, 0, None, None),
]
TEST = [
    *[(None, 2, "Male", 1.0, "", "b", 9, 9, None)] * 2,
    (None, 1, None, 1.0, "S", "c", 0, 0, "A1"),
]
# (run ID, passenger ID, model name, survival probability). Passenger 4 has no label.
SCORES = [
    *[(1, 1, "gbt", 0.9)] * 2,
    (1, 1, "rf", 0.7),
    (1, 2, "gbt", 0.6),
    (1, 2, "rf", 0.1),
    (1, 3, "gbt", 0.6),
    (1, 3, "rf", 0.2),
    (2, 4, "gbt", 0.4),
    (2, 4, "rf", 0.4),
    (2, 4, "mlp", 1.0),
]
LABELS = [(1, 1), (1, 1), (2, 0), (3, 1), (9, 0)]
# Per-fold accuracy by grid index. Index 0 is the default, 1 and 2 tie, and 3 has a failed fit.
GRID = {0: (0.7, 0.8, 0.6), 1: (0.9, 0.7, 0.8), 2: (0.8, 0.8, 0.8), 3: (1.0, 1.0, None)}

EXPECTED = {
    evaluation.best_params_report: [
        (1, "rf", 3, 1, "point 1", 0.8, 0.5, None, None, 0.9)
    ],
    evaluation.tuning_gain: [(1, "rf", 1, 0, 0.8, 0.7, 3, 2, 1)],
    evaluation.roc_curve: [
        ("gbt", 0.9, 1, 0, 0.5, 0.0),
        ("gbt", 0.6, 2, 1, 1.0, 1.0),
        ("rf", 0.7, 1, 0, 0.5, 0.0),
        ("rf", 0.2, 2, 0, 1.0, 0.0),
        ("rf", 0.1, 2, 1, 1.0, 1.0),
    ],
    evaluation.ensemble_scorecard: [
        ("member:gbt", 3, 2 / 3, 0.8, 0.75),
        ("member:rf", 3, 2 / 3, 2 / 3, 1.0),
        ("hard_vote", 3, 2 / 3, 0.8, 0.75),
        ("soft_vote", 3, 2 / 3, 2 / 3, 1.0),
    ],
    votes.vote_disagreement: [(1, 3, 1, 2, 0), (2, 1, 0, 0, 1)],
    evaluation.positive_rate_check: [
        (1, "gbt", 3, 1.0, 0.4, False),
        (1, "rf", 3, 1 / 3, 0.4, True),
        (2, "gbt", 1, 0.0, 0.4, False),
        (2, "rf", 1, 0.0, 0.4, False),
        (2, "mlp", 1, 1.0, 0.4, False),
    ],
    evaluation.attach_labels: [
        *[(1, 1, member, 1, 1, True) for member in ("gbt", "rf")],
        (1, 2, "gbt", 1, 0, False),
        (1, 2, "rf", 0, 0, True),
        (1, 3, "gbt", 1, 1, True),
        (1, 3, "rf", 0, 1, False),
        *[
            (2, 4, member, int(member == "mlp"), None, None)
            for member in ("gbt", "rf", "mlp")
        ],
    ],
    profiling.unseen_categories: [
        ("pclass", "2", 2, 2 / 3),
        ("sex", "Male", 2, 2 / 3),
        ("embarked", "", 2, 2 / 3),
        ("ticket", "c", 1, 1 / 3),
        ("cabin", "A1", 1, 1 / 3),
    ],
    profiling.value_counts: [
        *[("pclass", "1", 4, 1), ("pclass", "4", 1, 2)],
        *[("sex", "female", 3, 1), ("sex", "male", 1, 2), ("sex", None, 1, None)],
        *[("sibsp", "0", 5, 1), ("parch", None, 5, None), ("cabin", None, 5, None)],
        *[("ticket", "b", 2, 1), ("ticket", "B", 1, 2), ("ticket", "a", 1, 3)],
        ("ticket", None, 1, None),
        *[
            ("embarked", "S", 3, 1),
            ("embarked", "C", 1, 2),
            ("embarked", None, 1, None),
        ],
    ],
    exploration.category_share_by_label: [
        *[
            ("pclass", "1", 0, 2, 0.4),
            ("pclass", "1", 1, 2, 0.4),
            ("pclass", "4", 0, 1, 0.2),
        ],
        *[
            ("sex", "female", 0, 1, 0.25),
            ("sex", "female", 1, 2, 0.5),
            ("sex", "male", 0, 1, 0.25),
        ],
        *[("sibsp", "0", 0, 3, 0.6), ("sibsp", "0", 1, 2, 0.4)],
        *[("embarked", "S", 0, 2, 0.5), ("embarked", "S", 1, 1, 0.25)],
        ("embarked", "C", 1, 1, 0.25),
    ],
    exploration.faceted_histogram: [
        *[
            (1, "embarked", *cell, 1, None, None)
            for cell in (("S", 0), ("S", 1), ("C", 1))
        ],
        *[(1, "fare", *cell, 1, 10.0, 40.0) for cell in (("1", 1), ("2", 0), ("3", 1))],
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    def make_passengers(rows):
        return [
            dict(zip(TRAIN_COLUMNS, row), passenger_id=rows.index(row)) for row in rows
        ]

    def make_fold_score(index, fold, accuracy):
        grid_point = {"search_id": 1, "model_name": "rf", "grid_index": index}
        grid_point |= {"params": f"point {index}", "is_default": index == 0}
        metrics = (
            {"precision_score": 0.5, "auc_score": 0.9 if fold else None}
            if accuracy
            else {}
        )
        return grid_point | metrics | {"fold_no": fold, "accuracy": accuracy}

    fold_scores = [
        make_fold_score(index, *fold)
        for index, folds in GRID.items()
        for fold in enumerate(folds)
    ]
    rows_by_table = {
        "passengers_train": make_passengers(TRAIN),
        "passengers_test": make_passengers(TEST),
        "member_scores": [tables.score(*row) for row in SCORES],
        "outcomes": [
            {"passenger_id": key, "survived": label, "reported_at": tables.START}
            for key, label in LABELS
        ],
        "fold_scores": [*fold_scores, fold_scores[3]],
    }
    return tables.write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, worked_dir, query):
    assert_same_rows(query(spark, worked_dir), EXPECTED[query])
