import itertools
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabvote.llm.components import connected_components, merge_roots
from tabvote.llm.tiles import assign_tiles
from tabvote.sources.tables import report_table
from tests.llm.support import components


def test_connected_components_handles_chains_stars_and_self_loops(spark, rng):
    chain = rng.sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(chain),
        *((500, n) for n in range(100, 400)),
        (7, 7),
        (600, 600),
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        report_table(spark, edges * 2, "id long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))))
def test_merge_roots_matches_reference_across_batches(edges):
    roots = np.arange(12)
    for batch in (edges[::2], edges[1::2]):
        merge_roots(roots, *np.array(batch, dtype=int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == components(range(12), edges)


def test_tiles_are_bounded_and_cover_each_unsettled_pair_once(spark):
    rows = [(1, n, n >= 25) for n in range(200)] + [
        (2, 1, True),
        (2, 2, True),
        (3, 5, False),
    ]
    members_df = report_table(spark, rows, "group long, id long, settled boolean")
    tiles, pair_counts = {}, Counter()
    for group, left, right, block, member_id in assign_tiles(
        members_df, F.lit(1), 10
    ).collect():
        tiles.setdefault((group, left, right), []).append((member_id, block))
    for (_, left, right), tile_members in tiles.items():
        for (id_a, block_a), (id_b, block_b) in itertools.combinations(
            sorted(tile_members), 2
        ):
            pair_counts[id_a, id_b] += left == right or block_a != block_b
    assert +pair_counts == Counter((a, b) for a in range(25) for b in range(a + 1, 200))
    assert max(map(len, tiles.values())) < 40
