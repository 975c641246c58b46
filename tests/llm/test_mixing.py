from collections import Counter

import pytest

from tabvote.llm.mixing import DataMixture, named_weights
from tabvote.llm.queries import TRAINING_MIX
from tests.llm.support import prose
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id long, text string, source string"


def _targets(sizes):
    """Allocate each source's target size by weight, redistributing any excess over its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2.0 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_allocation_is_close_to_target_for_each_source(table, rng):
    sources = rng.choices(["a", "B", "b", "é", "😀", None], [1, 2, 30, 3, 8, 6], k=900)
    rows = [
        (n, prose(rng, rng.randint(1, 60)), source) for n, source in enumerate(sources)
    ]
    rows += [
        (-1, None, "a"),
        (-2, " \t", "blank"),
        (-3, "x\xa0y\x1cz\x0bw", "a"),
        (None, "v", "b"),
    ]
    rows += [rows[0], (-4, "word " * 3_000, "b")]
    actual = TRAINING_MIX.allot(table(rows, SCHEMA)).collect()
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in actual], doc_sizes)

    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    for source, target in _targets(source_sizes).items():
        source_rows = [row for row in actual if row.source == source]
        epochs = target // max(1, source_sizes[source])
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(row.source_size == source_sizes[source] for row in source_rows)
        assert {row.copies for row in source_rows} <= {epochs, min(2, epochs + 1)}
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert_same_rows(
        TRAINING_MIX.allot(table(rows[::-1], SCHEMA).repartition(5)), actual
    )


def test_sampling_is_proportional_to_quality(table):
    rows = [(n, "word", "web", (1.0, 4.0, None)[n % 3]) for n in range(15_000)]
    docs_df = table([*rows, (-1, "word", "unnamed", 9.0)], f"{SCHEMA}, merit double")
    mixed_df = DataMixture(
        named_weights({"web": 1}), total_share=0.04, quality="merit"
    ).sample(docs_df)
    sample_counts = Counter(row.merit for row in mixed_df.collect())
    assert sample_counts.total() == 600 and sample_counts.keys() == {1.0, 4.0}
    assert sample_counts[4.0] / sample_counts[1.0] == pytest.approx(4, rel=0.25)


def test_sample_repeats_full_rows_per_epoch(table):
    rows = [(1, "word " * 500_000, "s", "old"), (2, "a b", "s", "old")]
    docs_df = table(rows, f"{SCHEMA}, epoch string")
    mixed_df = DataMixture(named_weights({"s": 1}), total_share=9, max_epochs=3).sample(
        docs_df
    )
    expected = [
        (*row, epoch) for row in docs_df.drop("epoch").collect() for epoch in range(3)
    ]
    assert_same_rows(mixed_df, expected)


def test_handles_empty_input(table):
    assert TRAINING_MIX.allot(table([], SCHEMA)).isEmpty()
