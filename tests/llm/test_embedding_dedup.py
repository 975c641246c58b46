import math

import numpy as np
import pytest

from tabvote.llm import queries
from tabvote.llm.embedding_dedup import find_embedding_duplicates
from tabvote.sources.tables import read_table
from tests.llm.support import components
from tests.support.compare import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def _expected_dedup_rows(ids, vectors, threshold):
    matrix = np.array(vectors, dtype=np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    labels = components(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))])
    return [(n, row.sum(), labels[n], n == labels[n]) for n, row in zip(ids, adjacency)]


@pytest.mark.parametrize("decay", [1.0, 0.7], ids=["even axes", "dominant axes"])
def test_duplicates_match_brute_force(table, decay):
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(150, 24)) * decay ** np.arange(24)
    cluster_ids = np.concatenate(
        [np.zeros(200, dtype=int), rng.integers(150, size=400)]
    )
    noise = 0.23 * rng.normal(size=(600, 24)) * decay ** np.arange(24)
    vectors = (centroids[cluster_ids] + noise).tolist()
    vectors += vectors[190:230]
    ids = rng.permutation(len(vectors)).tolist()
    result = find_embedding_duplicates(
        table(zip(ids, vectors), SCHEMA), 0.95, block_values=24 * 100
    )
    assert_same_rows(result, _expected_dedup_rows(ids, vectors, 0.95))


def test_edge_case_rows_and_threshold_boundary(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [*enumerate(invalid_vectors, start=100), (None, [1.0, 0.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (1, [1e300, 0.0]),
        (2, [4.0, 3.0]),
        (3, [4.0, -3.000001]),
        (4, [1.0, 0.0, 0.0]),
    ]
    expected += [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    rows += [(6, [2.0]), (6, [2.0]), (5, [1e-300])]
    expected += [(6, 2, 5, False), (6, 2, 5, False), (5, 2, 5, True)]
    assert_same_rows(
        find_embedding_duplicates(table(rows, SCHEMA), threshold=0.8), expected
    )


def test_empty_input(table):
    result = find_embedding_duplicates(table([], SCHEMA))
    assert result.isEmpty() and result.columns == [
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ]


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = (
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_same_rows(
        queries.similar_embeddings(spark, sample_dir),
        _expected_dedup_rows(*zip(*rows), 0.95),
    )
