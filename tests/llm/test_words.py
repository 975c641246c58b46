import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tabvote.llm.spans import merge_overlaps, apply_edits
from tabvote.llm.words import HashIndex, Terms, Words, shingle_set
from tests.llm.support import shingles

text_lists = st.lists(st.text("abAÄä \t\n\x0b\x1c\0.", max_size=25), max_size=6)


@given(text_lists, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    words = Words(pa.array(texts, pa.string()))
    shingle_hashes = words.shingles(width).distinct(len(texts))
    hash_sets = [
        set(shingle_hashes.values[shingle_hashes.owners == i])
        for i in range(len(texts))
    ]
    for i, text in enumerate(texts):
        expected = shingles(text, width)
        assert shingle_set(words.spelled(i), width) == {
            " ".join(s).encode() for s in expected
        }
        for other_hashes, other_text in zip(hash_sets, texts):
            assert len(hash_sets[i] & other_hashes) == len(
                expected & shingles(other_text, width)
            )


@given(st.lists(st.text("aB1Äẞİ語 ,-«’。\xa0", max_size=20), max_size=4))
def test_term_spans_use_code_point_offsets(texts):
    terms = Terms(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert list(zip(*terms.spans(i))) == [
            match.span() for match in re.finditer(r"\w+", text)
        ]


def test_term_hashes_ignore_case_and_differ_from_stem_hashes():
    terms = Terms(pa.array(["«ÉTÉ», stem", "été stems stemmed"]))
    term_hashes, (stemmed_indices, stem_hashes) = terms.hashes.values, terms.stems(4)
    assert term_hashes[0] == term_hashes[2] and stemmed_indices.tolist() == [0, 2, 3, 4]
    assert stem_hashes.values[2] == stem_hashes.values[3] != term_hashes[1]


def test_hash_index_finds_all_matches():
    index = HashIndex(np.array([3, 3, 9], dtype=np.uint64))
    query_indices, match_indices = index.find(
        np.array([9, 4, 3, 3 + 2**40], dtype=np.uint64)
    )
    assert list(zip(query_indices, match_indices)) == [(0, 2), (2, 0), (2, 1)]


def test_overlapping_spans():
    assert merge_overlaps([(5, 7), (0, 3), (1, 2), (3, 4)]) == [(0, 4), (5, 7)]
    assert apply_edits("abcdefg", [(2, 5, "Y"), (1, 3, "X"), (5, 6, "Z")]) == "aXZg"
