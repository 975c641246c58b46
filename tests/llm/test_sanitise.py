"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabvote.llm import queries, sanitise
from tabvote.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from tabvote.llm.sanitise import DisclosureConfig, find_revealing_terms
from tabvote.sources.tables import read_table
from tests.support.compare import assert_same_rows


def _find_spans_with_regex(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        weighted = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(IDENTIFIER_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


_TEXT_FRAGMENTS = [
    *"@._+- (é٣a0",
    "a@b.c",
    "10.0.",
    "256",
    "0255",
    "+1 555",
    "4111 1111",
    "11111111",
]


@given(st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join))
def test_find_identifiers_matches_regex_reference(text):
    assert find_identifiers(text) == _find_spans_with_regex(text)


@pytest.fixture
def corpus():
    """Return rows where two names correlate with one email; other terms are common or from duplicates."""
    verbs = ["write", "reply", "send", "talk"]
    texts = [f"{verb} to Marzipana Quixley at mq@example.org" for verb in verbs]
    texts += ["forwarded: other@example.org"] * 5 + ["«QUIXLEY» at the market"]
    texts += [f"{verb} to the market at noon" for verb in verbs] * 50
    return list(enumerate(texts))


def test_information_share_matches_cooccurrence_counts(table, corpus):
    shares = [
        row.share
        for row in find_revealing_terms(table(corpus), DisclosureConfig(0.5)).collect()
    ]
    surname_share = 1 + math.log(4 / 5) / math.log(len(corpus) / 4)
    assert sorted(shares) == pytest.approx([surname_share, surname_share, 1.0])


@pytest.mark.parametrize("max_terms", [1000, 0], ids=["broadcast", "joined"])
def test_revealing_terms_are_generalised_or_removed(
    table, corpus, monkeypatch, max_terms
):
    monkeypatch.setattr(sanitise, "MAX_BROADCAST_TERMS", max_terms)
    actual = sorted(sanitise.sanitise(table(corpus)).collect())
    assert actual[0].text == "write to Mar* [REMOVED] at [EMAIL]"
    assert actual[0].spans == [
        ("email", 30, 44),
        ("generalised", 9, 18),
        ("removed", 19, 26),
    ]
    assert actual[4].text == "forwarded: [EMAIL]"
    assert actual[9].text == "«[REMOVED]» at the market"
    assert actual[10:] == [(*row, []) for row in corpus[10:]]


def test_handles_edge_case_rows(table):
    long_text = "a" * 500_000 + " " + "7" * 500_000 + ".1.1.1 😀 "
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text}192.0.2.1"),
        *[(None, "+1 202 555 0100")] * 2,
    ]
    expected = [
        (1, "", []),
        (2, "", []),
        (3, f"{long_text}[IP]", [("ip", len(long_text), len(long_text) + 9)]),
    ]
    expected += [(None, "[PHONE]", [("phone", 0, 15)])] * 2
    assert_same_rows(sanitise.sanitise(table(rows)), expected)
    assert sanitise.sanitise(table([])).isEmpty()


def test_matches_reference_on_sample_data(spark, sample_dir):
    actual = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for doc in read_table(spark, sample_dir, "documents").collect():
        spans = _find_spans_with_regex(doc.text)
        spans_str = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS)
        assert actual[doc.doc_id][1:6] == (
            *counts,
            hashlib.sha256(spans_str.encode()).hexdigest(),
        )
        assert actual[doc.doc_id].spans.startswith(spans_str)
