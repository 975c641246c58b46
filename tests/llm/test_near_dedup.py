import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabvote.llm import near_dedup, queries
from tabvote.llm.minhash import (
    MultiIndex,
    compute_signatures,
    max_hamming_distance,
    compute_row_signatures,
)
from tabvote.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tabvote.llm.words import mix64
from tabvote.sources.tables import read_table
from tests.llm.support import (
    replace_random_words,
    near_duplicate_components,
    prose,
    shingles,
    random_words,
)
from tests.support.compare import assert_same_rows


def _expected_dedup_rows(texts, width, threshold_pct):
    component_ids = near_duplicate_components(texts, width, threshold_pct)
    return [
        (n, len(shingles(texts[n], width)), min_id, n == min_id)
        for n, min_id in component_ids.items()
    ]


@given(st.integers(0, 23), st.permutations(range(24)))
def test_signatures_within_hamming_radius_share_a_key(radius, positions):
    index = MultiIndex(n_chunks=4, chunk_size=6, radius=radius)
    signatures = np.tile(np.arange(24, dtype=np.uint16), (2, 1))
    signatures[1, positions[:radius]] += 100
    left_keys, right_keys = index.keys(signatures)
    [first_probe] = index.first_probe((signatures[0] != signatures[1])[None])
    assert (
        np.flatnonzero(left_keys == right_keys)[0]
        == first_probe
        == left_keys[first_probe] % index.n_probes
    )


def test_signature_distances_follow_binomial_distribution():
    hashes = mix64(np.arange(1, 200_001, dtype=np.uint64)).reshape(2000, 100)
    left = compute_row_signatures(hashes[:, :90], 96)
    right = compute_row_signatures(hashes[:, 10:], 96)
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(96 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(96 * 0.2 * 0.8, rel=0.1)
    assert np.mean(distances > max_hamming_distance(96, 0.8, 0.01)) <= 0.015
    assert np.array_equal(
        compute_signatures(hashes[:, :90].ravel(), np.arange(0, 180_000, 90), 96), left
    )


@pytest.mark.parametrize("n_leaders", [0, 3], ids=["exhaustive only", "leaders first"])
def test_components_match_all_pairs_reference(table, rng, monkeypatch, n_leaders):
    monkeypatch.setattr(near_dedup, "N_LEADERS", n_leaders)
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 16)
    base_text = prose(rng, 120)
    shared_prefix = prose(rng, 60)
    edit_chain = [prose(rng, 100)]
    for _ in range(8):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    unique_words = [f"w{n}" for n in range(22)]
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(70)),
        *(f"{shared_prefix} {prose(rng, 8)}" for _ in range(30)),
        *edit_chain,
        *(" ".join(unique_words[:n]) for n in (22, 19, 16)),
    ]
    rng.shuffle(texts)
    actual_df = find_near_duplicates(table(enumerate(texts)), SimilarityConfig(3, 0.85))
    assert_same_rows(actual_df, _expected_dedup_rows(dict(enumerate(texts)), 3, 85))


def test_handles_edge_case_rows(table, rng):
    words = random_words(rng, 150_000)
    texts = [None, None, "", " \n", "One two", "one\tTWO ", "É", "é", " ".join(words)]
    texts = dict(enumerate([*texts, "\n".join(words[100:])], start=-2))
    rows = [*texts.items(), (2, "One two"), (None, "One two")]
    expected = [
        *_expected_dedup_rows(texts, 5, 80),
        (2, 1, 2, True),
        (None, 1, None, True),
    ]
    assert_same_rows(find_near_duplicates(table(rows)), expected)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(table):
    docs_df = table(
        [(3, "a"), (2, "a"), (2, "a"), (4, None), (5, None), (None, "a"), (None, "a")]
    )
    expected_df = table([(2, "a"), (4, None), (5, None), (None, "a"), (None, "a")])
    assert_same_rows(drop_near_duplicates(docs_df), expected_df)


def test_dedup_resolves_duplicate_ids_deterministically(table):
    schema = "text string, doc_id long"
    rows = [("b", 1), ("a", 1), ("c", 2), ("d", 2), ("b", 3)]
    assert_same_rows(
        drop_near_duplicates(table(rows, schema)), table([("a", 1), ("c", 2)], schema)
    )


def test_handles_empty_input(table):
    actual_df = find_near_duplicates(table([]))
    assert actual_df.isEmpty() and actual_df.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    ]


def test_matches_reference_on_sample_data(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.similar_documents(spark, sample_dir), _expected_dedup_rows(texts, 3, 85)
    )
