import random

import pytest
from pyspark.sql import functions as F

from tabvote.operators import metrics, voting
from tabvote.plans import evaluation
from tabvote.sources.tables import report_table
from tests.support import brute, tables
from tests.support.compare import assert_same_rows

SCORED_SCHEMA = "g string, label int, score double"


def _pairwise_auc_by_group(rows):
    groups = {g: [row[1:] for row in rows if row[0] == g] for g, *_ in rows}
    return {g: brute.auc(*zip(*pairs)) for g, pairs in groups.items()}


def test_auc_matches_pairwise_reference(spark, many_partitions):
    rng = random.Random(2)
    rows = [("big", rng.randrange(2), rng.randrange(150) / 150) for _ in range(400)]
    rows += [("ties", *pair) for pair in zip([0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9])]
    rows += [("one class", 1, 0.3), ("margins", 1, -2.0), ("margins", 0, -7.5)]
    auc_df = metrics.roc_auc(
        report_table(spark, rows, SCORED_SCHEMA), ["g"], "score", "label"
    )
    expected = _pairwise_auc_by_group(rows)
    assert expected["ties"] == 0.875
    assert_same_rows(auc_df.select("g", "auc"), expected.items())


def test_metrics_are_zero_when_denominator_is_zero(spark):
    df = report_table(spark, [(0, 0.1, 0)], "label int, score double, prediction int")
    actual = metrics.evaluate(df, [], "score", "prediction", "label").select(
        *metrics.METRICS
    )
    assert_same_rows(actual, [(1.0, 0.0, 0.0, 0.0, None)])


def test_approximate_auc_meets_error_bound_when_scores_fall_in_one_bin(spark):
    rng = random.Random(3)
    rows = [("spread", i % 2, rng.betavariate(2 + i % 2, 2)) for i in range(400)]
    rows += [("crowded", int(i > 50), 0.5 + i * 1e-9) for i in range(100)]
    rows += [(None, 1, 0.4)]
    scored_df = report_table(spark, rows, SCORED_SCHEMA)
    actual = metrics.approx_roc_auc(scored_df, ["g"], "score", "label", max_error=0.005)
    assert {row.g: row.auc for row in actual.collect()} == pytest.approx(
        _pairwise_auc_by_group(rows), abs=0.005
    )


def test_approximate_auc_per_member(spark, odd, odd_dir):
    labels = {row["passenger_id"]: row["survived"] for row in odd["outcomes"]}
    distinct_scores = {
        (s["model_name"], s["passenger_id"], s["run_id"]): s
        for s in odd["member_scores"]
    }
    rows = [
        (model, labels[passenger_id], score["probability"][1])
        for (model, passenger_id, _), score in distinct_scores.items()
        if passenger_id in labels
    ]
    actual = evaluation.approx_roc_auc(spark, odd_dir).collect()
    assert {r.model_name: r.auc for r in actual} == pytest.approx(
        _pairwise_auc_by_group(rows), abs=0.005
    )
    assert sum(row.n_positive for row in actual) == sum(label for _, label, _ in rows)
    assert sum(row.n_positive + row.n_negative for row in actual) == len(rows)


def test_confident_minority_flips_soft_vote_but_not_hard_vote(spark):
    members = {"a": 0.4, "b": 0.3, "c": 0.95}
    rows = [tuple(tables.score(1, 1, name, p).values()) for name, p in members.items()]
    scores_df = report_table(spark, rows * 2, tables.SCHEMAS["member_scores"])
    key_cols = ["passenger_id"]
    assert_same_rows(voting.hard_votes(scores_df, key_cols), [(1, 3, 1, 0, 0.95)])
    assert_same_rows(voting.soft_votes(scores_df, key_cols), [(1, 3, 0.55, 1)])
    assert voting.join_member_scores(scores_df, key_cols, list(members)).count() == 8
    assert voting.join_member_scores(
        scores_df.filter(F.col("model_name") != "a"), key_cols, ["a", "b"]
    ).isEmpty()
