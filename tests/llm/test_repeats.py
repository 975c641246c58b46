import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabvote.llm import queries, repeats
from tabvote.llm.repeats import remove_repeats
from tabvote.llm.spans import merge_overlaps
from tabvote.llm.suffix_array import find_repeated_spans, suffix_array
from tabvote.sources.tables import read_table
from tests.llm.support import replace_random_words, prose, remove_repeated_spans
from tests.support.compare import assert_same_rows


def _assert_matches_reference(table, rows, min_length):
    expected = [
        (doc_id, len((text or "").encode()), spans, deduped_bytes)
        for (doc_id, text), (spans, deduped_bytes) in zip(
            rows, remove_repeated_spans([r[1] for r in rows], min_length)
        )
    ]
    assert_same_rows(remove_repeats(table(rows), min_length), expected)


@given(st.lists(st.sampled_from([1, 2, 3]), max_size=80), st.sampled_from([1, 10**6]))
def test_suffix_array_is_sorted(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, dtype=np.int64) * scale).tolist() == expected


@given(
    st.lists(st.text("ab\0", min_size=10, max_size=40), min_size=1), st.integers(1, 10)
)
def test_find_repeated_spans_matches_reference(texts, min_length):
    doc_indices, *bounds = find_repeated_spans(
        [text.encode() for text in texts], min_length
    )
    for i, (spans, _) in enumerate(remove_repeated_spans(texts, min_length)):
        assert (
            merge_overlaps(np.column_stack(bounds)[doc_indices == i].tolist()) == spans
        )


def test_handles_edge_case_rows_and_min_length_boundary(table, rng):
    at_min, below_min, self_repeat, split_text = (
        "".join(rng.choices("abcd", k=n)) for n in (400, 399, 450, 600)
    )
    long_text = prose(rng, 60_000)
    texts = [
        None,
        "",
        f"1{at_min}2",
        f"3{at_min}4",
        f"5{below_min}6",
        f"7{below_min}8",
        f"{self_repeat}|{self_repeat}",
    ]
    texts += [
        split_text,
        split_text[:300],
        split_text[300:],
        "é" * 200,
        "ü" * 201,
        "z" * 300_000,
        "xy" * 5_000,
    ]
    texts += [
        long_text,
        long_text[115_000:122_000],
        replace_random_words(rng, long_text[:20_000], 30),
    ]
    duplicate_row = (50, prose(rng, 100))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (50, "other"),
        (None, at_min),
        (None, "tiny"),
    ]
    _assert_matches_reference(table, rows, 400)


def test_handles_passage_contexts_exceeding_max_shard_size(table, rng, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_SHARD_BYTES", 300)
    passages = [prose(rng, 3), prose(rng, 15)]

    def make_context():
        return "".join(rng.choices("ab", k=rng.randint(0, 30)))

    rows = [
        (n, make_context() + rng.choice(passages) + make_context()) for n in range(200)
    ]
    _assert_matches_reference(table, rows, 32)


@pytest.mark.parametrize(
    "rows", [[], [(1, "abca"), (2, "cd")]], ids=["empty", "single bytes"]
)
def test_handles_empty_input_and_single_byte_repeats(table, rows):
    _assert_matches_reference(table, rows, 1)


def test_matches_reference_on_sample_data(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    expected = []
    for doc, (spans, deduped_bytes) in zip(
        docs, remove_repeated_spans([doc.text for doc in docs], 400)
    ):
        n_bytes = len(doc.text.encode())
        digest = hashlib.sha256(deduped_bytes).hexdigest()
        expected.append(
            (doc.doc_id, n_bytes, n_bytes - len(deduped_bytes), len(spans), digest)
        )
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
