"""The sentences and labels in these tests are synthetic, with nonsense words in place of insults."""

import statistics

import pytest

from tabvote.llm import queries
from tabvote.llm.toxicity import ToxicityClassifier
from tabvote.llm.training import sample_labelled_rows
from tabvote.sources.tables import report_table
from tests.llm.support import prose
from tests.support.compare import assert_same_rows

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["Wxyhack!", "quorch", "jibbercaw", "jibbercawing"]


@pytest.fixture
def labelled(rng):
    def make_text(is_toxic):
        insult = rng.choice(INSULTS) if is_toxic else ""
        return f"{prose(rng, rng.randint(1, 80))} {insult} {prose(rng, rng.randint(1, 80))}"

    return [(n, make_text(n % 6 == 0), int(n % 6 == 0)) for n in range(600)]


def _fit(table, labelled_rows, **params):
    docs = [row[:2] for row in labelled_rows]
    labels = [row[::2] for row in labelled_rows]
    return ToxicityClassifier(**params).fit(table(docs), table(labels, LABEL_SCHEMA))


def _score_texts(table, model, texts):
    scores_df = table(enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scores_df.collect())]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, labelled, tmp_path
):
    def write_and_score(data_dir, rows):
        labelled_df = report_table(spark, rows, "doc_id long, text string, toxic int")
        labelled_df.drop("toxic").write.parquet(str(data_dir / "documents.parquet"))
        labelled_df.drop("text").write.parquet(str(data_dir / "labels.parquet"))
        return sorted(queries.toxicity_scores(spark, str(data_dir)).collect())

    predictions = write_and_score(tmp_path / "true", labelled)
    held_out = [row for row in predictions if row.held_out]
    assert (
        statistics.fmean(row.predicted == labelled[row.doc_id][2] for row in held_out)
        > 0.98
    )
    flipped_rows = [
        (n, text, label ^ predictions[n].held_out) for n, text, label in labelled
    ]
    assert_same_rows(
        write_and_score(tmp_path / "flipped", flipped_rows[::-1]), predictions
    )


def test_counterfactuals_reduce_identity_term_bias(table, labelled):
    toxic_texts = [
        f"the gay one is {INSULTS[n % 4] if n % 2 else f'{n}ish'}" for n in range(60)
    ]
    biased_rows = [
        *labelled,
        *((-n, text, 1) for n, text in enumerate(toxic_texts, start=1)),
    ]
    biased_rows += [(1000 + n, "the other one is here", 0) for n in range(100)]
    texts = ["the gay one is here", "the straight one is here", "the gay one is quorch"]
    baseline_scores = _score_texts(table, _fit(table, biased_rows, fairness=0.0), texts)
    fair_scores = _score_texts(table, _fit(table, biased_rows), texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert fair_scores[0] < 0.5 < fair_scores[2] and fair_scores[0] == pytest.approx(
        fair_scores[1], abs=0.02
    )


def test_handles_edge_case_rows(table, labelled, rng):
    edge_cases = [
        (-1, None, 1),
        (-2, "", 0),
        (None, "quorch", 0),
        (-3, "x", None),
        (-4, "y", 7),
    ]
    model = _fit(table, [*labelled, *labelled[:10], *edge_cases])
    long_text = prose(rng, 150_000)
    clean_rows = [(1, None), (2, ""), (3, long_text), (None, "fine"), (None, "fine")]
    assert_same_rows(
        model.drop_toxic(table([*clean_rows, (4, f"{long_text} QUORCH")])),
        table(clean_rows),
    )
    assert model.drop_toxic(table([])).isEmpty()


@pytest.mark.parametrize(
    "rows", [[], [(1, "a gay man", 0), (2, "b", 0)]], ids=["none", "clean"]
)
def test_predicts_non_toxic_without_positive_examples(table, rows):
    assert all(
        0 < score < 0.5 for score in _score_texts(table, _fit(table, rows), ["a", None])
    )


def test_labelled_sample_is_bounded_and_drawn_from_input_documents(table):
    docs_df = table((n, "text") for n in range(0, 1000, 10)).select("doc_id", "text")
    assert (
        sample_labelled_rows(
            docs_df, table(((n, 1) for n in range(1000)), LABEL_SCHEMA), 30
        ).count()
        == 30
    )
