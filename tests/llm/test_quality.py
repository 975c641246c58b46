"""The pages in these tests, including the deliberately corrupted ones, are synthetic."""

import statistics

import numpy as np
import pytest

from tabvote.llm import queries
from tabvote.llm.quality import CoTrainer
from tabvote.llm.training import fit_logistic, sigmoid
from tabvote.sources.tables import read_table
from tests.llm.support import prose, random_words
from tests.support import brute

PAGE_SCHEMA = "doc_id long, text string, source string, lang string"
LABEL_SCHEMA = "doc_id long, label int"


def test_logistic_regression_recovers_true_coefficients():
    np_rng = np.random.default_rng(0)
    features = np_rng.normal(size=(20_000, 2))
    labels = np_rng.random(20_000) < sigmoid(features @ [2.0, -1.0] + 0.5)
    model = fit_logistic(features, labels, ridge=0.1)
    assert [*model.weights, model.bias] == pytest.approx([2.0, -1.0, 0.5], abs=0.1)


def test_co_training_generalises_to_unlabelled_sources(table, rng):
    def make_page(doc_id, source, is_high_quality):
        text = (
            prose(rng, 60)
            if is_high_quality
            else " ".join(f"{w[:-1]}$" for w in random_words(rng, 64))
        )
        return doc_id, text, source, "en"

    # Only the first two sources have labels. The content view must pseudo-label the other two.
    sources = [("journal", True), ("farm", False), ("library", True), ("mill", False)]
    pages = [
        make_page(n, *sources[n % 2 if n < 120 else 2 + n % 2]) for n in range(600)
    ]
    labels_df = table([(n, int(n % 2 == 0)) for n in range(120)], LABEL_SCHEMA)

    def compute_accuracies(n_exchanges, columns):
        trainer = CoTrainer(n_exchanges=n_exchanges, n_exchanged=100)
        scores_df = trainer.score(table(pages, PAGE_SCHEMA), labels_df)
        unlabelled = [row for row in scores_df.collect() if row.doc_id >= 120]
        return [
            statistics.fmean(
                (row[name] > 0.5) == (row.doc_id % 2 == 0) for row in unlabelled
            )
            for name in columns
        ]

    assert compute_accuracies(0, ["metadata_score"])[0] < 0.8
    assert (
        min(compute_accuracies(2, ["metadata_score", "content_score", "score"])) > 0.97
    )


def test_handles_edge_case_rows(table, rng):
    pages = [
        (n, prose(rng, 30) if n % 2 else "$$$ " * 30, "s", "en") for n in range(40)
    ]
    pages += [
        (40, None, None, None),
        (41, "", "s", None),
        (42, prose(rng, 150_000), None, "en"),
    ]
    pages += [(None, *pages[1][1:]), pages[1]]
    labels = [(n, n % 2) for n in range(30)] + [(None, 1), (31, None), (1, 0), (99, 1)]
    actual = (
        CoTrainer(n_exchanges=1)
        .score(table(pages, PAGE_SCHEMA), table(labels, LABEL_SCHEMA))
        .collect()
    )
    assert len(actual) == len(pages) and all(
        0 <= value <= 1 for row in actual for value in row[1:]
    )
    duplicate_scores = [row.score for row in actual if row.doc_id in (None, 1)]
    assert (
        duplicate_scores == pytest.approx([duplicate_scores[0]] * 3)
        and duplicate_scores[0] > 0.5
    )


def test_handles_empty_labels_and_empty_input(table):
    empty_labels_df = table([], LABEL_SCHEMA)
    assert CoTrainer().score(table([], PAGE_SCHEMA), empty_labels_df).isEmpty()
    [row] = (
        CoTrainer(attributes=()).score(table([(1, "text")]), empty_labels_df).collect()
    )
    assert row == (1, 0.5, 0.5, 0.5)


def test_held_out_auc_on_sample_data(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert brute.auc(*zip(*held_out_df.select("quality", "score").collect())) > 0.9
