import re

import pytest

from tabvote.llm import decontaminate, queries
from tabvote.llm.decontaminate import drop_contaminated, find_contamination
from tabvote.sources.tables import read_table
from tests.llm.support import replace_random_words, prose, shingles
from tests.support.compare import assert_same_rows, physical_plan

ITEM_SCHEMA = "item_id long, text string"


def _term_shingles(text):
    candidates = shingles(" ".join(re.findall(r"[^\W_]+", (text or "").lower())), 5)
    return {shingle for shingle in candidates if len(shingle) == 5}


def _expected_matches(docs, items):
    item_sets = [(item_id, _term_shingles(text)) for item_id, text in set(items)]
    matches = []
    for doc_id, text in docs:
        doc_set = _term_shingles(text)
        for item_id, item_set in item_sets:
            if item_set and 5 * (n_shared := len(item_set & doc_set)) >= 4 * len(
                item_set
            ):
                matches.append(
                    (doc_id, item_id, n_shared, len(item_set), n_shared / len(item_set))
                )
    return matches


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 9_000], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force(table, rng, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "INDEX_BLOCK_BYTES", block_bytes)
    sizes = [5, 5, 5, 6, 6, 7, 8, 9, 12, 13, 20, 21, 36, 37, 60, 150, 700]
    items = list(enumerate(prose(rng, size) for size in sizes))
    docs = []
    for doc_id in range(400):
        passage = replace_random_words(
            rng, rng.choice(items)[1], rng.choice([0, 0, 0, 1, 2, 5])
        )
        prefix, suffix = (prose(rng, rng.choice([0, 3, 40, 500])) for _ in range(2))
        docs.append((doc_id, f"{prefix} {passage} {suffix}"))
    expected = _expected_matches(docs, items)
    assert 200 < len(expected) < 400
    assert_same_rows(
        find_contamination(table(docs), table(items, ITEM_SCHEMA)), expected
    )
    clean_docs = [doc for doc in docs if doc[0] not in {match[0] for match in expected}]
    assert_same_rows(
        drop_contaminated(table(docs), table(items, ITEM_SCHEMA)), table(clean_docs)
    )


def test_edge_case_rows(table, rng):
    # The question is synthetic test data.
    question = "Which café, asked Zoë, opens before dawn on market days?"
    items = [
        (1, question),
        (1, question),
        (None, question),
        (2, None),
        (3, ""),
        (4, "too short"),
    ]
    variant = f"«{question.upper().replace(',', ' —')}»"
    docs = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, variant),
        (4, variant),
        (None, question),
    ]
    docs.append((5, f"{prose(rng, 200_000)} {question}"))
    expected = [(doc, item, 6, 6, 1.0) for doc in (4, 4, None, 5) for item in (1, None)]
    assert_same_rows(
        find_contamination(table(docs), table(items, ITEM_SCHEMA)), expected
    )


def test_empty_inputs_and_no_corpus_shuffle(table):
    docs = table([(1, "one two three four five")])
    assert find_contamination(
        table([]), docs.selectExpr("doc_id AS item_id", "text")
    ).isEmpty()
    clean_docs = drop_contaminated(docs, table([], ITEM_SCHEMA))
    assert_same_rows(clean_docs, docs)
    assert "Exchange" not in physical_plan(clean_docs)


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    expected = _expected_matches(
        docs, read_table(spark, sample_dir, "benchmark").collect()
    )
    assert expected
    assert_same_rows(queries.benchmark_leaks(spark, sample_dir), expected)
